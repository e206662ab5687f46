"""Running a stream to the end of its available input, and closing event-time windows."""

from __future__ import annotations

import threading
import uuid
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQueryListener

from widelog import schemas

#: Arrival time carried by the end-of-input marker: so much later than any real record that the
#: watermark passes every open window once the marker is read, whatever the lateness.
END_OF_INPUT = datetime(9000, 1, 1)

#: A lateness that closes windows only at the end of the input.
UNTIL_END = "1000000 days"

MARKER = "_end_of_input"

#: The feed's columns plus the marker flag.
MARKED_FEED = T.StructType(schemas.LOGIN_FEED.fields + [T.StructField(MARKER, T.BooleanType())])


class LateRows(StreamingQueryListener):
    """Counts the rows of stream queries that came after the watermark had closed their window.

    Spark leaves such rows out without a word.  Each count is kept under ``folder`` as soon as a
    batch reports it, as neither the query's checkpoint nor its recent progress holds it for good.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.name = f"late-{uuid.uuid4().hex}"
        self.query = ""
        self.found = threading.Event()
        self.ended = threading.Event()

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self.query = str(event.id)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        late = sum(s.numRowsDroppedByWatermark for s in event.progress.stateOperators)
        if str(event.progress.id) == self.query and late:
            self.found.set()
            self.spark.range(1).select(F.lit(late).cast("long").alias("late")).coalesce(1).write.mode("append").parquet(self.folder)

    def onQueryTerminated(self, event) -> None:
        if str(event.id) == self.query:
            self.ended.set()

    def total(self) -> int:
        """All rows that were ever left out."""
        try:
            return self.spark.read.schema("late long").parquet(self.folder).agg(F.sum("late")).first()[0] or 0
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0

    def check(self) -> None:
        if late := self.total():
            raise RuntimeError(f"{late} rows came after their window was closed and are not in the result; "
                               "run the job anew, in another folder, with more lateness")


def drain(writer: DataStreamWriter, checkpoint: str, path: str | None = None,
          trigger: dict | None = None) -> None:
    """Start ``writer`` with its checkpoint, process everything available, then stop.

    With another ``trigger``, e.g. ``{"processingTime": "1 minute"}``, it runs until cancelled.
    Stops and fails if rows came after the watermark had closed their window, as they are not
    in the result.  So does every later run from the same checkpoint.
    """
    spark = SparkSession.active()
    late = LateRows(spark, f"{checkpoint}_late")
    late.check()
    spark.streams.addListener(late)
    try:
        writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
        writer = writer.queryName(late.name)
        query = writer.start(path) if path else writer.start()
        while not query.awaitTermination(1):
            if late.found.is_set():
                query.stop()
        # Reports come in order, so that after the last one none is missing.
        if not late.ended.wait(300):
            raise RuntimeError("the query's last report did not come, so rows may be missing")
    finally:
        spark.streams.removeListener(late)
    if query.exception():
        raise query.exception()
    late.check()


def started(spark: SparkSession, work: str) -> datetime:
    """When the job with the work folder ``work`` first ran: now, unless it has run before."""
    path = f"{work}/started"
    try:
        return spark.read.schema("at TIMESTAMP_NTZ").parquet(path).first().at
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    now = datetime.now()
    spark.sql(f"SELECT TIMESTAMP_NTZ'{now}' AS at").write.parquet(path)
    return now


def feed_with_end_marker(spark: SparkSession, feed: DataFrame, control_dir: str) -> DataFrame:
    """The feed stream plus marker rows that appear in ``control_dir`` when input ends.

    Windowed aggregations in append mode emit a window only after the watermark passes its
    end, so the last windows of a finished input would stay open forever.  Writing a marker
    (see :func:`end_input`) moves the watermark past every window, the way a bounded source
    ends with a final watermark; the batch Spark runs after the watermark moves emits them.  The marker column is ``True`` only on marker rows, which
    callers drop after the watermark is set.
    """
    control = spark.readStream.schema(MARKED_FEED).parquet(control_dir)
    return feed.withColumn(MARKER, F.lit(False)).unionByName(control)


def end_input(spark: SparkSession, control_dir: str) -> None:
    """Declare the feed finished: write one end-of-input marker into ``control_dir``."""
    row = [(None, None, None, None, None, None, END_OF_INPUT, True)]
    spark.createDataFrame(row, MARKED_FEED).coalesce(1).write.mode("append").parquet(control_dir)


def open_control(spark: SparkSession, control_dir: str) -> None:
    """Create ``control_dir`` (empty) so the marker stream can be started before any marker."""
    spark.createDataFrame([], MARKED_FEED).coalesce(1).write.mode("append").parquet(control_dir)
