"""Rendering rows and times as the text the sinks write."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Folder name format of a run: the run time as yyyy_MM_dd'T'HH_mm_ss.
RUN_STAMP_FORMAT = "%Y_%m_%dT%H_%M_%S"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def run_stamp(run_time: datetime) -> str:
    """The folder name of a run, e.g. ``2018_11_11T00_00_05``."""
    return run_time.strftime(RUN_STAMP_FORMAT)


def format_event_time(ts: Column | str) -> Column:
    """A zone-less time as ISO text, millisecond precision.

    A zero fraction is dropped, and then zero seconds too:
    ``2018-11-11T00:00:00.120``, ``2018-11-11T00:00:05``, ``2018-11-11T00:00``.
    """
    full = F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSS")
    return F.regexp_replace(full, r"(:00)?\.000$", "")


def _as_text(c: Column | str) -> Column:
    return F.coalesce(_col(c).cast("string"), F.lit("null"))


def format_row(*cols: Column | str) -> Column:
    """Fields joined by ``,``; NULL prints as ``null``; nothing is quoted or escaped."""
    return F.concat_ws(",", *[_as_text(c) for c in cols])


def format_log(time: Column | str = "time", appKey: Column | str = "appKey",
               ccode: Column | str = "ccode", scene: Column | str = "scene",
               type: Column | str = "type", userId: Column | str = "userId") -> Column:
    """A log record in its class's text form: ``Log(time, appKey, ccode, scene, type, userId)``."""
    fields = [_as_text(c) for c in (time, appKey, ccode, scene, type, userId)]
    return F.concat(F.lit("Log("), F.concat_ws(", ", *fields), F.lit(")"))
