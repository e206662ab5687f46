import random
import uuid
from datetime import datetime, timedelta

import pyarrow as pa

from widelog import schemas
from widelog.sinks.text import _packed
from widelog.streaming.feed import run_stream_console_print


def test_every_record_is_printed_whole(spark, scratch, capsys):
    # Made-up records with NULL and empty fields, a repeat and a long value.
    at = datetime(2025, 3, 3, 10)
    rows = [("a", None, "", "pay", "é, \"x\" ", "t", at)] * 2 + [("b" * 5000, "c", "1", "click", "u", None, at)] * 30
    spark.createDataFrame(rows, schemas.LOGIN_FEED).repartition(3).write.parquet(f"{scratch}/login_feed.parquet")
    lines = sorted(r.line for r in run_stream_console_print(spark, str(scratch)).collect())
    assert lines == sorted(["a,null,,pay,é, \"x\" ,t"] * 2 + ["b" * 5000 + ",c,1,click,u,null"] * 30)
    assert sorted(capsys.readouterr().out.splitlines()) == lines


def test_lines_are_sent_small():
    # Made-up records of 500 users.
    rng, at = random.Random(1), datetime(2025, 3, 3, 10)
    users = [uuid.UUID(int=rng.getrandbits(128)) for _ in range(500)]
    lines = [f"app{i % 7},ch_store,1138,login_in,{rng.choice(users)},{(at + timedelta(seconds=i)).isoformat()}" for i in range(5000)]
    blocks = [*_packed(iter([pa.RecordBatch.from_pydict({"line": lines}), pa.RecordBatch.from_pydict({"line": pa.array([], pa.string())})]))]
    assert len(blocks) == 1 and blocks[0].nbytes < sum(map(len, lines)) / 4
