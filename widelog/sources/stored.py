"""The stored log table: wide rows laid out so that key-range scans read only their data.

Layout (Parquet, partitioned by ``kind`` then ``key_day``)::

    <path>/kind=log/key_day=250312/part-*.parquet         rows with a valid salted key
    <path>/kind=quarantine/key_day=__HIVE_DEFAULT_PARTITION__/...   rows whose key is malformed

``key_day`` is the key's ``yyMMdd``, or ``other`` for valid keys that do not go on with six
digits, and ``key_rest`` the key after the salt.  Within a day the
files are range-partitioned and sorted by ``key_rest``, so a range filter prunes whole day
folders and, through Parquet min/max statistics, row groups.  The salt is deliberately not a
partition column: every range query reads every salt.

Valid and malformed rows are written by one job from one scan of the input.

Beside the map of cells stand the six log fields as text, so that a report reads only the
fields it needs, and ``versions``: when each cell was written that came by a later cell write.
Cells without a version are as old as the table.  In the files, a cell whose bytes are those of
its log field has no value in the map; :func:`read_stored` puts it back.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from widelog import schemas
from widelog.functions import keys as K
from widelog.functions.cells import cell_text, is_valid_utf8_bytes
from widelog.operators.scan import cells_to_rows

LOG_KIND = "log"
QUARANTINE_KIND = "quarantine"

#: The log fields as the stored table keeps them.
FIELDS = ", ".join(f"{name} STRING" for name in schemas.LOG_FIELDS)
STORED_SCHEMA = f"rowkey BINARY, cells MAP<STRING, BINARY>, versions MAP<STRING, BIGINT>, {FIELDS}, key_rest BINARY, kind STRING, key_day STRING"


#: Where a row stands in the stored table: its part, and its order within.  Quarantined rows have no
#: day or rest, so that their whole key orders them.
PLACE = ["kind", "key_day", "key_rest", "rowkey"]


def _place() -> dict[str, Column]:
    """What the key says of a row's place (NULL day and rest for malformed keys)."""
    valid = K.valid_key("rowkey")
    return {
        "key_rest": F.when(valid, K.key_rest("rowkey")),
        "kind": F.when(valid, F.lit(LOG_KIND)).otherwise(F.lit(QUARANTINE_KIND)),
        "key_day": F.when(valid, K.key_partition("rowkey")),
    }


def _placed(rows: DataFrame) -> DataFrame:
    """Rows with the columns of their place."""
    return rows.withColumns(_place())


#: Stands between the names and values of packed cells.
BETWEEN = "\x1f"


def _packed(rows: DataFrame) -> DataFrame:
    """Wide rows with their cells as one text, ``packed``, which takes little more than half of a map's room
    in a shuffle.

    Cells that would not come back in every byte (NULL, invalid UTF-8, a separator inside) stay a map.
    """
    parts = F.concat(F.map_keys("cells"), F.map_values("cells").cast("array<string>"))
    texts = rows.withColumn("parts", parts).withColumn("packed", F.array_join("parts", BETWEEN))
    exact = F.split("packed", BETWEEN).eqNullSafe(F.col("parts"))
    return (texts.withColumn("exact", exact)
            .withColumns({"packed": F.when(F.col("exact"), F.col("packed")), "cells": F.when(~F.col("exact"), F.col("cells"))})
            .drop("parts", "exact"))


def _unpacked(rows: DataFrame) -> DataFrame:
    """The rows that :func:`_packed` was given."""
    half = (F.size("parts") / 2).cast("int")
    cells = F.map_from_arrays(F.slice("parts", 1, half), F.slice("parts", half + 1, half).cast("array<binary>"))
    return (rows.withColumn("parts", F.split("packed", BETWEEN))
            .withColumn("cells", F.when(F.col("packed").isNull(), F.col("cells")).otherwise(cells)).drop("parts", "packed"))


def _with_fields(placed: DataFrame) -> DataFrame:
    """Placed rows with the columns of the stored table."""
    versions = F.col("versions") if "versions" in placed.columns else F.lit(None).cast("map<string,bigint>")
    return placed.select("rowkey", "cells", versions.alias("versions"),
                         *(cell_text(cell).alias(name) for name, cell in schemas.LOG_CELLS.items()),
                         "key_rest", "kind", "key_day")


def _without_fields(rows: DataFrame) -> DataFrame:
    """Stored rows as files keep them: cells that their log field holds in every byte are NULL in the map."""
    held = lambda name, value: name.isin([*schemas.LOG_CELLS.values()]) & F.coalesce(is_valid_utf8_bytes(value), F.lit(False))
    return rows.withColumn("cells", F.transform_values("cells", lambda name, value: F.when(~held(name, value), value)))


def _whole(rows: DataFrame) -> DataFrame:
    """The rows that :func:`_without_fields` was given.  A cell that is NULL itself has no log field either."""
    def field(cell: Column) -> Column:
        return F.coalesce(*(F.when(cell == name, F.col(field).cast("binary")) for field, name in schemas.LOG_CELLS.items()))
    return rows.withColumn("cells", F.transform_values("cells", lambda name, value: F.coalesce(value, field(name))))


def stored_form(rows: DataFrame) -> DataFrame:
    """Wide rows with the columns of the stored table (NULL day and rest for malformed keys)."""
    return _with_fields(_placed(rows))


def _spread(rows: DataFrame) -> DataFrame:
    """Wide rows range-partitioned the way the stored table keeps them; all rows of a key come together.

    Only keys and packed cells are shuffled.  What follows from them is worked out again afterwards.
    """
    place, packed = _place(), rows if "packed" in rows.columns else _packed(rows)
    return _placed(packed.repartitionByRange(*(place.get(name, F.col(name)) for name in PLACE)))


def _write(spread: DataFrame, path: str, mode: str, dynamic: bool = False) -> None:
    """Write rows of :func:`_spread`.  A dynamic overwrite replaces the parts that have rows once all
    rows are written, so that these may be read from the same parts."""
    writer = _without_fields(_with_fields(_unpacked(spread.sortWithinPartitions(*PLACE)))).write.mode(mode).partitionBy("kind", "key_day")
    writer = writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    writer.option("compression", "zstd").parquet(path)


def build_log_table(rows: DataFrame, path: str) -> None:
    """Write wide rows into the stored layout at ``path``, replacing any earlier build.

    Rows with malformed keys go, unchanged, to the ``kind=quarantine`` part.  The range
    shuffle spreads each day over as many tasks as its size needs, so one heavy day or hour
    never lands on a single writer; its sampling pass costs one extra read of the input,
    which buys files that each cover one contiguous stretch of keys.
    """
    _write(_spread(rows.select("rowkey", "cells")), path, "overwrite")


def insert_log_rows(rows: DataFrame, path: str) -> None:
    """Add wide rows whose key is not yet in the stored table at ``path``; the table may be new.

    Keys built from records are the same on every run, so a repeated or retried insert adds
    nothing.  Only the days of the new rows are read, of those only the keys, and only keys that may
    be among the new ones are shuffled.
    """
    spark = rows.sparkSession
    # Kept, as the rows may be costly to make and are needed several times.
    kept = _packed(rows.select("rowkey", "cells")).persist(StorageLevel.DISK_ONLY)
    new = kept.withColumn("there", F.lit(False))
    try:
        there = read_stored(spark, path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        days = [r.key_day for r in _placed(kept.select("rowkey")).where(F.col("kind") == LOG_KIND).select("key_day").distinct().collect()]
        keys = there.where(_in_parts([(QUARANTINE_KIND, None), *((LOG_KIND, day) for day in days)])).select("rowkey", F.lit(True).alias("there"))
        new = new.unionByName(_apart(keys, kept.select("rowkey"), "rowkey")[0], allowMissingColumns=True)
    # Rows that are there come first, so that a key's first row is new only if the key is.
    first = F.row_number().over(Window.partitionBy(*PLACE).orderBy(F.desc("there")))
    _write(_spread(new).withColumn("nth", first).where((F.col("nth") == 1) & ~F.col("there")), path, "append")
    kept.unpersist()


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Every stored row, both kinds, with the layout columns."""
    return _whole(spark.read.schema(STORED_SCHEMA).parquet(path))


def read_stored_log(spark: SparkSession, path: str) -> DataFrame:
    """Rows with valid keys, all columns but ``kind`` (partition-pruned to ``kind=log``)."""
    return read_stored(spark, path).where(F.col("kind") == LOG_KIND).drop("kind")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Rows set aside because their key is malformed: ``rowkey, cells``."""
    return read_stored(spark, path).where(F.col("kind") == QUARANTINE_KIND).select("rowkey", "cells")


def stream_stored_log(spark: SparkSession, path: str, max_files: int | None = 1000) -> DataFrame:
    """New valid-key rows of the stored table at ``path`` as a stream.

    Each file is read once.  Columns as :func:`read_stored_log`.
    """
    reader = spark.readStream.schema(STORED_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _whole(reader.parquet(path)).where(F.col("kind") == LOG_KIND).drop("kind")


def merge_rows(rows: DataFrame, puts: DataFrame) -> DataFrame:
    """Apply versioned cell writes to wide rows: ``rowkey, cells, versions`` for each key of either input.

    Each cell takes the value of its highest version; a cell without a version is older than all
    that have one.  So writes may be applied in any order, and again.  Empty bytes are a value,
    not a delete.  Families stay apart and names are exact.
    """
    new = cells_to_rows(puts).withColumnsRenamed({"cells": "new", "versions": "new_versions"})
    known = F.col("versions") if "versions" in rows.columns else F.lit(None).cast("map<string,bigint>")
    joined = rows.select("rowkey", F.col("cells").alias("old"), known.alias("versions")).join(new, "rowkey", "full_outer")
    version = lambda name, cell: F.try_element_at(F.col(name), cell)
    is_newer = lambda cell: F.coalesce(version("new_versions", cell) >= version("versions", cell), version("new_versions", cell).isNotNull())

    def merged(old: Column, put: Column) -> Column:
        # Only rows with both current cells and puts need the (interpreted) filters.
        both = F.map_concat(F.map_filter(old, lambda k, v: ~is_newer(k)), F.map_filter(put, lambda k, v: is_newer(k)))
        return F.when(put.isNull(), old).when(old.isNull(), put).otherwise(both)

    return joined.select("rowkey", merged(F.col("old"), F.col("new")).alias("cells"),
                         merged(F.col("versions"), F.col("new_versions")).alias("versions"))


def _in_parts(parts: Iterable[tuple[str, str | None]]) -> Column:
    """The filter for the listed parts ``(kind, key_day)`` of the stored table, which prunes its folders."""
    days = sorted({day for kind, day in parts if kind == LOG_KIND})
    condition = (F.col("kind") == LOG_KIND) & F.col("key_day").isin(days)
    return condition | (F.col("kind") == QUARANTINE_KIND) if any(kind == QUARANTINE_KIND for kind, _ in parts) else condition


#: Bits of one bitmap, as ``bitmap_construct_agg`` makes them.
BITMAP = 32768


def _apart(rows: DataFrame, keys: DataFrame, name: str, most: int = 16384) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``name`` may be among those of ``keys``, and the rows whose ``name`` is surely not.

    The first have every match and a few others, so that only they need a join; the second can stay
    where they are.  Each key sets one of about 16 bits a key, in at most ``most`` bitmaps of 4 KB,
    which every task gets.  More keys than fit in there only make the first part larger.
    """
    count = keys.agg(F.approx_count_distinct(name)).first()[0]
    position = F.pmod(F.xxhash64(name), F.lit(BITMAP * min(most, 1 + 16 * count // BITMAP)))
    place = {"bitmap": F.floor(position / BITMAP), "bit": position % BITMAP}
    bitmaps = (keys.where(F.col(name).isNotNull()).select(*(c.alias(n) for n, c in place.items())).distinct()
               .repartition("bitmap").groupBy("bitmap").agg(F.bitmap_construct_agg("bit").alias("bits")))
    byte = F.conv(F.hex(F.substring("bits", (F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    is_set = F.coalesce(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1, F.lit(False)) & F.col(name).isNotNull()
    marked = rows.withColumns(place).join(F.broadcast(bitmaps), "bitmap", "left")
    return tuple(marked.where(condition).select(*rows.columns) for condition in (is_set, ~is_set))


def merge_cell_puts(spark: SparkSession, puts: DataFrame, path: str) -> None:
    """Merge cell writes into the stored table at ``path`` in place.

    Only the partitions the puts touch are read and rewritten (dynamic partition overwrite);
    the rest of the table is left alone.  The touched partition list is bounded by the
    number of days.  In these, only rows that may have puts are shuffled; the others are copied.
    Batches of puts give the same table in whatever order they are applied, and however often.
    """
    touched = {tuple(r) for r in _placed(puts.select("rowkey")).select("kind", "key_day").distinct().collect()}
    if not touched:
        return
    there = read_stored(spark, path).where(_in_parts(touched)).select("rowkey", "cells", "versions")
    written, others = _apart(there, puts.select("rowkey"), "rowkey")
    written = _unpacked(_packed(written).repartition("rowkey"))
    _write(_placed(_packed(others)).unionByName(_spread(merge_rows(written, puts))), path, "overwrite", dynamic=True)


def erase_users(users: DataFrame, path: str) -> None:
    """Erase every row of the listed users (column ``userId``) from the stored table, set-aside rows included.

    Ids are compared in every byte; NULL and ``''`` name nobody.  Only days on which a listed
    user occurs are rewritten, so a second run changes nothing.  A run that was stopped is
    finished by running it again.  Records that arrive later are not kept out.
    """
    spark = users.sparkSession
    listed = users.select("userId").where("userId <> ''").distinct().withColumn("listed", F.lit(True))
    parts = ["kind", "key_day"]
    # Reduced to one row a user and day before the join, however busy a user was.
    found = read_stored(spark, path).select(*parts, "userId").distinct().join(listed, "userId", "left")
    counts = found.groupBy(*parts).agg(F.count("listed").alias("erased"), F.count(F.lit(1)).alias("users")).where("erased > 0").collect()
    if not counts:
        return
    table = read_stored(spark, path).where(_in_parts([(r.kind, r.key_day) for r in counts]))
    wide = table.select("rowkey", "cells", "versions", "userId")
    listed_perhaps, others = _apart(wide, listed, "userId")
    left = _spread(_packed(listed_perhaps).join(listed, "userId", "left_anti"))
    _write(_placed(_packed(others)).unionByName(left), path, "overwrite", dynamic=True)
    # The write above replaces only parts that still have rows.
    none = stored_form(table.limit(0).select("rowkey", "cells", "versions")).drop(*parts)
    for r in counts:
        if r.erased == r.users:
            none.write.mode("overwrite").parquet(f"{path}/kind={r.kind}/key_day={r.key_day or '__HIVE_DEFAULT_PARTITION__'}")


__all__ = ["build_log_table", "erase_users", "insert_log_rows", "merge_cell_puts", "merge_rows", "read_quarantine",
           "read_stored", "read_stored_log", "stored_form", "stream_stored_log"]
