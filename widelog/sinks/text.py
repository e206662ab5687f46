"""Text output: one comma-joined line per row, in a new run-stamped folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from widelog.functions.text import format_row, run_stamp


def run_folder(base: str, run_time: datetime) -> str:
    """``<base>/<run time as yyyy_MM_dd'T'HH_mm_ss>``."""
    return f"{base.rstrip('/')}/{run_stamp(run_time)}"


def write_text_lines(lines: DataFrame, folder: str) -> None:
    """Write a one-column string DataFrame as text files; fail if ``folder`` exists."""
    lines.write.mode("errorifexists").text(folder)


def write_text(df: DataFrame, base: str, run_time: datetime | None = None) -> str:
    """Write every row as a line (fields joined by ``,``, NULL as ``null``, no header).

    The folder is ``<base>/<run stamp>``; an existing folder is never overwritten, the write
    fails instead.  Returns the folder.
    """
    folder = run_folder(base, run_time or datetime.now())
    write_text_lines(df.select(format_row(*df.columns).alias("value")), folder)
    return folder


def write_text_stream(df: DataFrame, base: str, checkpoint: str, run_time: datetime | None = None,
                      trigger: dict | None = None) -> StreamingQuery:
    """Append each row of a stream as a text line to ``<base>/<run stamp>``.

    Spark's file sink only ever appends and commits each batch in its log, so a restart from
    ``checkpoint`` neither repeats nor loses a line.  A new run time gives a new folder.
    """
    folder = run_folder(base, run_time or datetime.now())
    writer = (df.select(format_row(*df.columns).alias("value")).writeStream
              .format("text").outputMode("append").option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(folder)


#: Bytes of text in one block of printed lines.
BLOCK = 16 << 20


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines as compressed blocks of text, each of about :data:`BLOCK` bytes."""
    codec = pa.Codec("zstd", compression_level=9)

    def block(lines: list[bytes]) -> pa.RecordBatch:
        text = b"\n".join(lines)
        return pa.RecordBatch.from_pydict({"size": [len(text)], "text": [codec.compress(text, asbytes=True)]})

    lines, size = [], 0
    for batch in batches:
        for line in batch.column(0).cast(pa.binary()).to_pylist():
            lines.append(line)
            size += len(line)
            if size >= BLOCK:
                yield block(lines)
                lines, size = [], 0
    if lines:
        yield block(lines)


def print_batches(folder: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that prints each value of the batch's column ``line``.

    Standard output is the driver's, so every line has to get there.  Lines are first kept under
    ``folder`` and sent from there as compressed blocks, so that little is sent and memory holds
    one partition's blocks at a time.  A batch retried after a failure is kept once, but printed again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        kept = f"{folder}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(kept)
        lines = batch.sparkSession.read.schema(batch.schema).parquet(kept).select("line")
        # Python tasks send bytes as they are; out of a DataFrame they come half as large again.
        blocks = lines.mapInArrow(_packed, "size long, text binary").rdd.map(lambda block: (block.size, bytes(block.text)))
        for size, packed in blocks.toLocalIterator():
            text = pa.Codec("zstd").decompress(packed, size, asbytes=True)
            print(text.decode(errors="replace"), flush=True)
    return write
