"""Key-range scans over wide rows, and assembling versioned cells into current values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from widelog.functions import keys as K
from widelog.functions.cells import utf8_text


def check_bounds(start: str | None, stop: str | None) -> None:
    """Fail before any read when a bound is missing or the range is empty or reversed."""
    if start is None or stop is None:
        raise ValueError("both start and stop bounds are required")
    if not isinstance(start, str) or not isinstance(stop, str):
        raise TypeError("bounds are text")
    if start.encode("utf-8") >= stop.encode("utf-8"):
        raise ValueError(f"start {start!r} must be below stop {stop!r}")


def is_stored(df: DataFrame) -> bool:
    """True for the stored layout (``key_rest`` and ``key_day`` columns present)."""
    return {"key_rest", "key_day"} <= set(df.columns)


def rowkey_range(df: DataFrame, start: str | bytes, stop: str | bytes) -> DataFrame:
    """Whole rows with ``start <= rowkey < stop`` in unsigned byte order, any key form.

    A plain range on the key column, so Parquet min/max statistics skip row groups outside it.
    A start not below stop keeps nothing.  The stored table is not ordered by salt; of it only
    the days are read that hold keys of the range, see :func:`rests_in_range`.
    """
    inside = (F.col("rowkey") >= K.bytes_lit(start)) & (F.col("rowkey") < K.bytes_lit(stop))
    if is_stored(df):
        # Malformed keys have neither.  Days and rests are told apart, as only the first prune folders.
        ranges = [_stored_range(lo, hi) for lo, hi in rests_in_range(_raw(start), _raw(stop))]
        days, rests = [day for day, _ in ranges], [rest for _, rest in ranges]
        inside = inside & reduce(Column.__or__, days, F.col("key_day").isNull()) & reduce(Column.__or__, rests, F.col("key_rest").isNull())
    return df.where(inside)


def _raw(bound: str | bytes) -> bytes:
    return bound.encode() if isinstance(bound, str) else bytes(bound)


def rests_in_range(start: bytes, stop: bytes) -> list[tuple[bytes, bytes | None]]:
    """What a range of whole keys leaves of the keys after each salt, as distinct ranges.

    A range within one salt gives one range, one over two salts at most two.  Salts that lie
    wholly inside give ``(b"", None)``, which is everything.
    """
    ranges = set()
    for salt in K.SALTS:
        prefix = (salt + K.SEPARATOR).encode()
        lo = start[len(prefix):] if start.startswith(prefix) else b"" if start < prefix else None
        hi = stop[len(prefix):] if stop.startswith(prefix) else None
        if lo is not None and (stop > prefix) and (hi is None or lo < hi):
            ranges.add((lo, hi))
    return [(b"", None)] if (b"", None) in ranges else sorted(ranges, key=str)


def _stored_range(lo: bytes, hi: bytes | None) -> tuple[Column, Column]:
    """The filter ``lo <= rest < hi`` on the stored layout: on ``key_day`` (partition pruning: the day of
    any kept key lies between the bounds' first six bytes), and on ``key_rest`` (row-group pruning)."""
    # A character cut in two is left out below and lifted above, where any of its bytes comes
    # after every digit.
    day, rest = F.col("key_day") >= lo[:6].decode(errors="ignore"), F.col("key_rest") >= K.bytes_lit(lo)
    if hi is not None:
        day, rest = day & (F.col("key_day") <= hi[:6].decode(errors="replace")), rest & (F.col("key_rest") < K.bytes_lit(hi))
    return day | (F.col("key_day") == K.OTHER_DAY), rest


def salted_range_condition(df: DataFrame, start: str, stop: str) -> Column:
    """The filter of :func:`salted_range`: a valid salt and ``start <= rest < stop``.

    This one predicate equals the union of the 256 ranges ``salt|start`` to ``salt|stop``.
    """
    if is_stored(df):
        day, rest = _stored_range(start.encode(), stop.encode())
        return day & rest
    rest = K.key_rest("rowkey")
    return K.valid_key("rowkey") & (rest >= K.bytes_lit(start)) & (rest < K.bytes_lit(stop))


def salted_range(df: DataFrame, start: str, stop: str) -> DataFrame:
    """Rows of one logical key range under all 256 salts; other key forms are never returned."""
    check_bounds(start, stop)
    return df.where(salted_range_condition(df, start, stop))


def salted_range_keys(df: DataFrame, start: str, stop: str) -> DataFrame:
    """:func:`salted_range` as text columns ``rowkey, salt, rest``."""
    return salted_range(df, start, stop).select(
        utf8_text(F.col("rowkey")).alias("rowkey"),
        K.key_salt("rowkey").alias("salt"),
        utf8_text(K.key_rest("rowkey")).alias("rest"),
    )


def salts(spark: SparkSession) -> DataFrame:
    """The 256 salts with their bucket number: ``bucket INT, salt STRING``."""
    return spark.range(256).select(F.col("id").cast("int").alias("bucket"),
                                   K.salt_of_bucket("id").alias("salt"))


def salted_split_bounds(windows: DataFrame) -> DataFrame:
    """Per window and bucket 0-255, the salted start and stop keys a scan split uses.

    Windows whose start is not below their stop are kept; a split is only a pair of bounds.
    """
    return (windows
            .select("window_id", "start_row", "stop_row",
                    F.explode(F.sequence(F.lit(0), F.lit(255))).alias("bucket"))
            .select("window_id", F.col("bucket").cast("int").alias("bucket"),
                    F.concat(K.salt_of_bucket("bucket"), F.lit("|"), "start_row").alias("start_key"),
                    F.concat(K.salt_of_bucket("bucket"), F.lit("|"), "stop_row").alias("stop_key")))


def salt_bucket_counts(df: DataFrame, start: str, stop: str) -> DataFrame:
    """Rows per salt in one range, all 256 salts listed, empty ones with 0.

    Counting is a partial aggregation (one row per salt per task before the shuffle); the
    256-row salt list is joined to at most 256 counts, so both sides are bounded.
    """
    counts = (salted_range(df, start, stop)
              .groupBy(K.key_salt("rowkey").alias("salt"))
              .agg(F.count(F.lit(1)).alias("rows")))
    return (salts(df.sparkSession).join(F.broadcast(counts), "salt", "left")
            .select("salt", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def explode_cells(rows: DataFrame) -> DataFrame:
    """One row per (row key, cell): ``rowkey, cell, value`` as text; nothing dropped or merged."""
    return rows.select(
        utf8_text(F.col("rowkey")).alias("rowkey"),
        F.explode("cells").alias("cell", "raw"),
    ).select("rowkey", "cell", utf8_text(F.col("raw")).alias("value"))


def latest_cells(cells: DataFrame) -> DataFrame:
    """Newest version of each cell (rowkey, family, qualifier) in raw form.

    ``max_by`` is a partial aggregate, so a cell with very many versions is reduced on the
    map side before the shuffle.
    """
    return (cells.groupBy("rowkey", "family", "qualifier")
            .agg(F.max("version").alias("version"),
                 F.max_by("value", "version").alias("value")))


def latest_cells_text(cells: DataFrame) -> DataFrame:
    """:func:`latest_cells` with key and value as text."""
    return latest_cells(cells).select(
        utf8_text(F.col("rowkey")).alias("rowkey"), "family", "qualifier", "version",
        utf8_text(F.col("value")).alias("value"))


def cells_to_rows(cells: DataFrame) -> DataFrame:
    """Assemble the newest value of every cell into wide rows ``rowkey, cells, versions``.

    After :func:`latest_cells` a row key has one entry per cell name, so the per-key list is
    bounded by the number of distinct qualifiers, not by the number of versions.
    """
    # One list, so that each name is shuffled once for both maps.
    cell = F.struct(F.concat_ws(":", "family", "qualifier").alias("name"), "value", "version")
    rows = latest_cells(cells).groupBy("rowkey").agg(F.collect_list(cell).alias("listed"))
    return rows.select("rowkey", F.map_from_arrays("listed.name", "listed.value").alias("cells"),
                       F.map_from_arrays("listed.name", "listed.version").alias("versions"))
