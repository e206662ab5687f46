"""Running SQL over the decoded log."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: The distinct-user report as SQL over the ``log`` table.
REPORT_SQL = ("SELECT appKey, ccode, scene, COUNT(DISTINCT userId) AS uv FROM log "
              "GROUP BY appKey, ccode, scene")


def query(df: DataFrame, sql: str, name: str = "log") -> DataFrame:
    """Name ``df`` as temporary view ``name`` and run ``sql`` over it (batch or stream)."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)
