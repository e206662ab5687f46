"""Batches of updates kept beside a table until enough of them are merged into it.

Rewriting a table for every micro-batch would cost far more than the batch.  So each batch goes
to a folder of its own; a reader takes the table and the few batches since its last merge::

    <path>/merged/                      the id of the last batch in the table, a row a merge
    <path>/after=<id>/batch=<id>/       the batches since then

A batch that is run again replaces its own folder.  Merges must not mind a batch that they have
seen already, as a run that stops between the merge and its note repeats it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Updates:
    """The updates under ``path``, rows of ``schema``."""

    def __init__(self, spark: SparkSession, path: str, schema):
        self.spark, self.path, self.schema = spark, path, schema

    def _read(self, folder: str, schema) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(f"{self.path}/{folder}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def merged(self) -> int | None:
        """The last batch that is in the table: -1 if it has none yet, None if there is no table."""
        notes = self._read("merged", "batch long")
        return notes.agg(F.max("batch")).first()[0] if notes else None

    def note_merged(self, batch_id: int) -> None:
        """Everything up to ``batch_id`` is in the table now."""
        self.spark.range(1).select(F.lit(batch_id).cast("long").alias("batch")).coalesce(1).write.mode("append").parquet(f"{self.path}/merged")

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Keep a batch until the next merge."""
        rows.write.mode("overwrite").parquet(f"{self.path}/after={self.merged()}/batch={batch_id}")

    def waiting(self) -> DataFrame | None:
        """The rows of all batches since the last merge; None if there are none."""
        return self._read(f"after={self.merged()}", self.schema)
