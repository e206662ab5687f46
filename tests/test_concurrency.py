"""Peaks of active users against a count at every possible instant."""

import random
from datetime import datetime, timedelta

import pytest

from helpers import log_row, wide_rows
from widelog.operators.concurrency import peak_active_users


def _plain(events, timeout):
    """The largest count can only begin where a user becomes active or at midnight."""
    peaks = {}
    for app in {a for a, _, _ in events}:
        mine = [(u, t) for a, u, t in events if a == app]
        midnights = {datetime(2025, 3, 1) + timedelta(days=d) for d in range(12)}
        for instant in sorted({t for _, t in mine} | midnights):
            n = len({u for u, t in mine if t <= instant < t + timeout})
            if n > peaks.get((app, instant.date()), (0,))[0]:
                peaks[app, instant.date()] = n, instant
    return {(*key, *value) for key, value in peaks.items()}


@pytest.mark.parametrize("minutes", [1, 30, 60 * 7, 60 * 50])
def test_peaks_equal_counts_at_every_instant(spark, minutes):
    rng = random.Random(minutes)
    # Made-up events on whole quarters of an hour, so that many ends meet starts and midnights.
    events = [(rng.choice(["a", "a", "a", "b", None]), rng.choice(["u", "u", "v", "w", "", "x"]),
               datetime(2025, 3, 1) + timedelta(minutes=15 * rng.randrange(4 * 24 * 6))) for _ in range(250)]
    rows = [log_row(f"01|250310010000|{i}", a, "c", "s", u, time=t.isoformat(timespec="minutes")) for i, (a, u, t) in enumerate(events)]
    rows += [log_row("01|x", "a", "c", "s", None, time="2025-03-20T00:00"), log_row("02|x", "a", "c", "s", "u", time="0000-00-00 00:00:00")]
    got = peak_active_users(wide_rows(spark, rows + rows[:50]), timedelta(minutes=minutes))
    assert {tuple(r) for r in got.collect()} == _plain(events, timedelta(minutes=minutes))
    assert got.dtypes == [("appKey", "string"), ("day", "date"), ("peak", "bigint"), ("peak_at", "timestamp_ntz")]
    assert peak_active_users(wide_rows(spark, []), timedelta(minutes=minutes)).count() == 0
