"""The restated report: its rows turn the old report into the new one."""

from widelog.operators.decode import decode_log
from widelog.operators.report import distinct_users
from widelog.functions.keys import valid_key
from widelog.plans.batch import uv_report_restatement
from widelog.sources.stored import merge_rows
from widelog.sources.tables import read_log_cells, read_log_rows, table_path


def test_lists_exactly_the_groups_whose_count_changed(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    rows = read_log_rows(spark, table_path(tables, "log_rows"))
    merged = merge_rows(rows, read_log_cells(spark, table_path(tables, "log_cells")))
    counts = lambda table: {tuple(r)[:3]: r.uv for r in distinct_users(decode_log(table.where(valid_key("rowkey")))).collect()}
    old, new = counts(rows), counts(merged)
    expected = {(*g, old.get(g), new.get(g)) for g in old.keys() | new.keys() if old.get(g) != new.get(g)}
    found = [tuple(r) for r in uv_report_restatement(spark, tables).collect()]
    assert expected and len(found) == len(expected) and set(found) == expected
