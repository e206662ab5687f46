"""Decoding wide rows into log records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widelog import schemas
from widelog.functions.cells import cell_text, utf8_text


def project_cell(rows: DataFrame, family: str = "ext", qualifier: str = "userId") -> DataFrame:
    """One named cell of every row as text: ``rowkey, value``.

    ``family:qualifier`` is matched exactly (``ext:userid`` is not ``ext:userId``).
    """
    return rows.select(utf8_text(F.col("rowkey")).alias("rowkey"),
                       cell_text(f"{family}:{qualifier}").alias("value"))


def decode_log(rows: DataFrame, mapping: Mapping[str, str] = schemas.LOG_CELLS,
               keep_rowkey: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Turn every wide row into exactly one log record of text fields.

    ``mapping`` names each output field's cell (``channelCode`` becomes ``ccode``); other
    cells never appear.  A row holding none of them gives all NULLs.  With ``keep_rowkey``
    the key, as text, comes first.  ``keep`` passes further input columns through unchanged.
    Rows of the stored table have the log fields as columns, which are read in place of the map.
    """
    there = [name for name, cell in schemas.LOG_CELLS.items() if name in rows.columns and mapping.get(name) == cell]
    fields = [F.col(name) if name in there else cell_text(cell).alias(name) for name, cell in mapping.items()]
    head = [utf8_text(F.col("rowkey")).alias("rowkey")] if keep_rowkey else []
    return rows.select(*head, *fields, *keep)


def select_fields(df: DataFrame, fields: Sequence[str] = schemas.LOG_FIELDS) -> DataFrame:
    """Pick and reorder columns by exact name; batch and stream alike."""
    missing = [f for f in fields if f not in df.columns]
    if missing:
        raise ValueError(f"no such fields: {missing}")
    return df.select(*[F.col(f"`{f}`") for f in fields])
