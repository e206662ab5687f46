"""Reading the log tables, batch or stream, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from widelog import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` (one Parquet file or folder) inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_log_rows(spark: SparkSession, path: str) -> DataFrame:
    """Wide rows ``rowkey BINARY, cells MAP<STRING, BINARY>`` as a scan of the store returns them."""
    return spark.read.schema(schemas.LOG_ROWS).parquet(path)


def read_log_cells(spark: SparkSession, path: str) -> DataFrame:
    """Versioned cell writes ``rowkey, family, qualifier, version, value``."""
    return spark.read.schema(schemas.LOG_CELLS_SCHEMA).parquet(path)


def read_login_feed(spark: SparkSession, path: str) -> DataFrame:
    """Landed log records: the six log fields plus ``received_at``."""
    return spark.read.schema(schemas.LOGIN_FEED).parquet(path)


def read_scan_windows(spark: SparkSession, path: str) -> DataFrame:
    """Key ranges to report on: ``window_id, start_row, stop_row, label``."""
    return spark.read.schema(schemas.SCAN_WINDOWS).parquet(path)


#: Files per micro-batch of a file stream, so a large backlog is worked off in bounded batches.
MAX_FILES_PER_TRIGGER = 1000


def _stream(spark: SparkSession, tables_dir: str, name: str, schema, max_files: int | None):
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A pattern, here of one name, may match a single file as well as a folder of part files;
    # a plain path must be a folder.
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parque[t]" if name != "*" else tables_dir)


def stream_log_rows(spark: SparkSession, folder: str, name: str = "log_rows",
                    max_files: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Files of wide rows appearing in ``folder`` as a stream; each file is read once.

    The table is ``<folder>/<name>.parquet``, a file or a folder that may grow; with ``name``
    ``*`` it is ``folder`` itself.
    """
    return _stream(spark, folder, name, schemas.LOG_ROWS, max_files)


def stream_login_feed(spark: SparkSession, folder: str, name: str = "login_feed",
                      max_files: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Files of landed log records appearing in ``folder`` as a stream, in arrival order."""
    return _stream(spark, folder, name, schemas.LOGIN_FEED, max_files)


def stream_log_cells(spark: SparkSession, folder: str, name: str = "log_cells",
                     max_files: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Files of versioned cell writes appearing in ``folder`` as a stream; each file is read once."""
    return _stream(spark, folder, name, schemas.LOG_CELLS_SCHEMA, max_files)
