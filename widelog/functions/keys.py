"""Salted row keys: ``<salt>|<rest>``, the salt being two lower-case hex digits.

Keys are ``BINARY`` and compare as unsigned bytes, which is how Spark orders binary values.
The rest of a valid key starts with the write time as ``yyMMddHHmmss``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from widelog.functions.cells import utf8_text
from widelog.functions.times import ntz_from_digits

#: The 256 salts, in key order.
SALTS = [f"{bucket:02x}" for bucket in range(256)]

SEPARATOR = "|"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bytes_lit(value: str | bytes) -> Column:
    """A BINARY literal holding the UTF-8 bytes of ``value``."""
    raw = value.encode("utf-8") if isinstance(value, str) else bytes(value)
    return F.lit(bytearray(raw))


def _is_hex_digit(byte: Column) -> Column:
    return (((byte >= bytes_lit("0")) & (byte <= bytes_lit("9")))
            | ((byte >= bytes_lit("a")) & (byte <= bytes_lit("f"))))


def valid_key(rowkey: Column | str = "rowkey") -> Column:
    """True when bytes 1-2 are lower-case hex digits and byte 3 is ``|``.

    Compares the first three bytes directly (no decoding), so any bytes may follow.
    """
    key = _col(rowkey)
    return F.coalesce(_is_hex_digit(F.substring(key, 1, 1)) & _is_hex_digit(F.substring(key, 2, 1))
                      & (F.substring(key, 3, 1) == bytes_lit("|")), F.lit(False))


def key_salt(rowkey: Column | str = "rowkey") -> Column:
    """The first two bytes of the key as text."""
    return F.substring(_col(rowkey), 1, 2).cast("string")


def key_rest(rowkey: Column | str = "rowkey") -> Column:
    """The key from byte 4 on, as BINARY (what a salted range compares)."""
    return F.substring(_col(rowkey), 4, 2147483647)


#: Partition of valid keys that do not go on with six digits; every range reads it.
OTHER_DAY = "other"


def key_partition(rowkey: Column | str = "rowkey") -> Column:
    """The key's day folder in the stored table: six digits, else :data:`OTHER_DAY`."""
    day = key_day(rowkey)
    return F.when(day.rlike(r"^[0-9]{6}\z"), day).otherwise(OTHER_DAY)


def key_day(rowkey: Column | str = "rowkey") -> Column:
    """Bytes 4-9 of the key (``yyMMdd`` of the write time) as text."""
    return utf8_text(F.substring(_col(rowkey), 4, 6))


def key_day_date(rowkey: Column | str = "rowkey") -> Column:
    """The key's write day as a DATE (``yyMMdd``, year 20yy); NULL when not a date."""
    digits = F.substring(_col(rowkey), 4, 6).cast("string")
    return ntz_from_digits(F.concat(F.lit("20"), digits), "yyyyMMdd").cast("date")


def key_hour(rowkey: Column | str = "rowkey") -> Column:
    """The key's write hour (``yyMMddHH``) as TIMESTAMP_NTZ; NULL when not a time."""
    digits = F.substring(_col(rowkey), 4, 8).cast("string")
    return ntz_from_digits(F.concat(F.lit("20"), digits), "yyyyMMddHH")


def key_time(rowkey: Column | str = "rowkey") -> Column:
    """The key's write time (``yyMMddHHmmss``) as TIMESTAMP_NTZ for valid keys, else NULL."""
    digits = F.substring(_col(rowkey), 4, 12).cast("string")
    return F.when(valid_key(rowkey), ntz_from_digits(F.concat(F.lit("20"), digits), "yyyyMMddHHmmss"))


def salt_of_bucket(bucket: Column | str) -> Column:
    """Bucket 0-255 as two zero-padded lower-case hex digits (0 -> 00, 10 -> 0a, 255 -> ff)."""
    return F.format_string("%02x", _col(bucket).cast("int"))


def salted_rowkey(bucket: Column | str, rest: Column | str) -> Column:
    """``<salt>|<rest>`` as BINARY (UTF-8 bytes), the salt built from ``bucket``."""
    return F.concat(salt_of_bucket(bucket), F.lit(SEPARATOR), _col(rest)).cast("binary")
