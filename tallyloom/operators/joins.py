"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension with up to this many rows is broadcast to every task.
DIMENSION_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows.  Beyond the bound the
    join stays a shuffle join, which adaptive execution may still turn into a
    broadcast once it knows the real size.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
