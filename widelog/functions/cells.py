"""Reading cells out of a wide row (``cells MAP<STRING, BINARY>`` keyed ``family:qualifier``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cell_bytes(name: str, cells: Column | str = "cells") -> Column:
    """The raw bytes of cell ``name`` (``family:qualifier``, matched exactly); NULL if absent."""
    return F.try_element_at(_col(cells), F.lit(name))


def utf8_text(raw: Column) -> Column:
    """BINARY as UTF-8 text, each invalid byte sequence replaced by U+FFFD; NULL stays NULL."""
    return F.make_valid_utf8(raw.cast("string"))


def cell_text(name: str, cells: Column | str = "cells") -> Column:
    """Cell ``name`` as text: missing gives NULL, empty bytes give ``''``, bad bytes give U+FFFD."""
    return utf8_text(cell_bytes(name, cells))


def is_valid_utf8_bytes(raw: Column) -> Column:
    """True when the bytes are valid UTF-8 (NULL for NULL)."""
    return F.is_valid_utf8(raw.cast("string"))
