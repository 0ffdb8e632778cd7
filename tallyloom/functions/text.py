"""Token and pattern expressions for word counts.

Tokens are maximal runs of characters other than space, TAB, LF, CR and form
feed.  Everything else, punctuation, vertical tabs and Unicode spaces
included, stays inside a token.  Removal patterns use Java regular
expressions, which is what Spark's ``regexp_replace`` evaluates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[^ \t\n\r\f]+"
BLANK_LINE_PATTERN = r"^[ \t\n\r\f]*\z"


def tokens(text: Column) -> Column:
    """Array of the tokens of ``text`` in order."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def remove_patterns(text: Column, patterns: Sequence[str]) -> Column:
    """Delete every match of each pattern, one pattern after another.

    Each pattern sees the result of the previous one.  Empty patterns are
    skipped because they remove nothing.
    """
    out = text
    for pattern in patterns:
        if pattern:
            out = F.regexp_replace(out, F.lit(pattern), F.lit(""))
    return out


def count_nonempty_matches(text: Column, pattern: str) -> Column:
    """Number of non-empty, non-overlapping matches scanning left to right."""
    if not pattern:
        return F.lit(0).cast("bigint")
    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    return F.size(F.filter(found, lambda m: m != F.lit(""))).cast("bigint")
