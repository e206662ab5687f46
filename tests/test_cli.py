from datetime import datetime, timedelta

import pytest

from widelog.__main__ import _jobs, _typed
from widelog.plans import batch


def test_parameters_take_the_type_of_their_default():
    assert _typed(batch.top_scenes_per_app, {"k": "5", "start": "250310"}) == {"k": 5, "start": "250310"}
    assert _typed(batch.late_records, {"threshold": "7200"}) == {"threshold": timedelta(hours=2)}
    assert _typed(batch.uv_report_event_time, {"start": "2025-03-10T00:00"}) == {"start": datetime(2025, 3, 10)}
    assert _typed(batch.project_fields, {"fields": "userId,appKey"}) == {"fields": ["userId", "appKey"]}
    with pytest.raises(SystemExit):
        _typed(batch.late_records, {"bogus": "1"})


def test_every_job_is_listed():
    jobs = _jobs()
    assert {"batch_uv_report", "stream_uv_hourly", "apply_cell_puts", "stream_poll_range_text"} <= set(jobs)
