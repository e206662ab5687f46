"""What several corpus operators share: words, bound values, rows kept whole, stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from widelog.session import fresh_dir
from widelog.sources.tables import table_path

#: A word is a longest run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def words(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def word_count(text: Column) -> Column:
    """The number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def packed(rows: DataFrame, **columns: Column) -> DataFrame:
    """``rows`` as one struct column ``row`` beside ``columns``, so that no names can clash."""
    return rows.select(F.struct("*").alias("row"), *(c.alias(n) for n, c in columns.items()))


def unpacked(rows: DataFrame, **columns: Column) -> DataFrame:
    """The fields of ``row`` followed by ``columns``, which replace fields of the same name."""
    added = {name.lower() for name in columns}
    kept = [F.col("row")[f].alias(f) for f in rows.schema["row"].dataType.names if f.lower() not in added]
    return rows.select(*kept, *(c.alias(n) for n, c in columns.items()))


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a new folder under the cluster's shared folder and read back.

    This cuts the lineage, so a lost executor costs at most a reread, and gives the
    optimiser the true size of the table.
    """
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


#: Key tables of up to so many rows (some 100 MB in memory) are sent to every executor.
BROADCAST_ROWS = 2_000_000


def counted(keys: DataFrame) -> DataFrame:
    """``keys`` marked for broadcast if they are at most ``BROADCAST_ROWS`` rows, so that the other
    side of a join need not be shuffled.  Only for stored tables of a few numbers per row."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def text_key(text: Column) -> Column:
    """A 128-bit key of a text, equal for equal texts; NULL counts as the empty text."""
    whole = F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(whole).alias("a"), F.xxhash64(F.lit(1), whole).alias("b"))
