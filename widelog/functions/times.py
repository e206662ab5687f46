"""Event-time parsing and zone-less time helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Accepted shapes of event-time text: ISO with minutes, seconds or milliseconds after 'T',
# or a date and time separated by one blank.  Every field sits at a fixed position.
_SHAPE = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}([.]\d{3})?)?| \d{2}:\d{2}:\d{2})\z"
_EPOCH_MS = r"^\d{13}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis_to_ntz(millis: Column) -> Column:
    """Epoch milliseconds as the UTC wall time, TIMESTAMP_NTZ."""
    return F.timestamp_add("MILLISECOND", millis.cast("long"), F.expr(_EPOCH_NTZ))


def utc_wall_time(ts: Column | str) -> Column:
    """A TIMESTAMP instant as its UTC wall-clock time, TIMESTAMP_NTZ, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.expr(_EPOCH_NTZ))


def parse_event_time(text: Column | str) -> Column:
    """Parse free-form event-time text into TIMESTAMP_NTZ; anything unreadable gives NULL.

    Accepted: ``yyyy-MM-ddTHH:mm``, ``yyyy-MM-ddTHH:mm:ss``, ``yyyy-MM-ddTHH:mm:ss.SSS``,
    ``yyyy-MM-dd HH:mm:ss``, and exactly 13 digits read as epoch milliseconds (UTC wall time).
    Impossible dates such as ``0000-00-00 00:00:00`` give NULL; no blanks are trimmed.
    One regular expression checks the shape; the fields are then cut at fixed positions.
    """
    t = _col(text)

    def part(pos: int, length: int) -> Column:
        return F.substring(t, pos, length).cast("int")

    n = F.length(t)
    seconds = F.when(n >= 19, F.substring(t, 18, 2)).otherwise(F.lit("00"))
    # make_timestamp reads second 60 as the next minute; as text it is not a valid time.
    real_second = seconds.cast("int") < 60
    millis = F.when(n == 23, F.substring(t, 21, 3)).otherwise(F.lit("000"))
    fields = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                                      F.concat(seconds, F.lit("."), millis).cast("decimal(16,6)"))
    return (F.when(t.rlike(_SHAPE), F.when(real_second, fields))
             .when(t.rlike(_EPOCH_MS), epoch_millis_to_ntz(t.cast("long"))))


def ntz_from_digits(digits: Column, layout: str) -> Column:
    """Fixed-width digit text (``yyyyMMdd``, ``yyyyMMddHH`` or ``yyyyMMddHHmmss``) as TIMESTAMP_NTZ.

    Returns NULL when the text is not all digits or not a real date and time.
    """
    widths = {"yyyyMMdd": 8, "yyyyMMddHH": 10, "yyyyMMddHHmmss": 14}
    width = widths[layout]
    d = digits

    def part(pos: int, length: int) -> Column:
        return F.substring(d, pos, length).cast("int")

    hour = part(9, 2) if width >= 10 else F.lit(0)
    minute = part(11, 2) if width >= 14 else F.lit(0)
    second = part(13, 2) if width >= 14 else F.lit(0)
    made = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), hour, minute,
                                    second.cast("decimal(16,6)"))
    return F.when(d.rlike(rf"^\d{{{width}}}$"), F.when(second < 60, made))
