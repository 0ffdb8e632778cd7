"""Field-level parsing: trimming, strict integers, fixed-width slices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what the record formats treat as padding.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

_INTEGER_TEXT = r"^-?[0-9]+$"


def trim_padding(col: Column) -> Column:
    """Strip characters U+0000..U+0020 from both ends."""
    return F.btrim(col, F.lit(CONTROL_AND_SPACE))


def empty_to_null(col: Column) -> Column:
    return F.when(col != F.lit(""), col)


def field(parts: Column, index: int) -> Column:
    """Trimmed field ``index`` (zero-based) of a split line; null if absent or empty."""
    return empty_to_null(trim_padding(F.get(parts, index)))


def strict_integer(col: Column, type_name: str = "bigint") -> Column:
    """Integer when the text is an optional minus sign and digits within range, else null."""
    return F.when(col.rlike(_INTEGER_TEXT), col.try_cast(type_name))


def fixed_width(line: Column, start: int, end: int) -> Column:
    """Characters [start, end) of a line, or null when the line is shorter than ``end``."""
    return F.when(F.length(line) >= end, F.substring(line, start + 1, end - start))


def truncating_div(total: Column, count: Column) -> Column:
    """Exact integer quotient rounded toward zero (``-7 div 2`` is -3); null when count is 0 or null."""
    return F.when(count != 0, F.call_function("div", total, count))
