"""The table of removal patterns for word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ordered_pattern_rows(patterns: DataFrame) -> list[tuple[int, str]]:
    """``(first line_no, pattern)`` of each distinct non-empty pattern, in order.

    The pattern table is configuration: it is small and fixed, so it is
    brought to the driver once and turned into plan literals.
    """
    firsts = (
        patterns.where(F.col("pattern") != "")
        .groupBy("pattern")
        .agg(F.min("line_no").alias("line_no"))
        .orderBy("line_no")
        .collect()
    )
    return [(r["line_no"], r["pattern"]) for r in firsts]


def ordered_patterns(patterns: DataFrame) -> list[str]:
    """Distinct non-empty patterns in order of their first ``line_no``."""
    return [pattern for _, pattern in ordered_pattern_rows(patterns)]
