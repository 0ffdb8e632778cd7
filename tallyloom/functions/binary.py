"""Byte-range expressions over binary columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def byte_slice(content: Column, offset: int, length: int) -> Column:
    """Bytes at zero-based positions [offset, offset + length) that exist.

    A shorter input gives a shorter or empty slice; bytes are never
    re-encoded, so a multi-byte character may be cut.
    """
    return F.substring(content, offset + 1, length)


def is_whole_utf8(data: Column) -> Column:
    """True when the bytes form valid UTF-8 on their own."""
    return F.is_valid_utf8(data.cast("string"))
