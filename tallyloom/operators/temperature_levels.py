"""Jumps in a station's temperature level, for example because it was moved."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

SHORTEST_SEGMENT = 12
SHORTEST_SERIES = 24
PENALTY = 3.0
# Costs that differ by less count as equal, as sums of floats are not exact.
TOLERANCE = 1e-9


def segment_starts(values: np.ndarray) -> list[int]:
    """Where the segments of a series start so that their cost is smallest.

    The cost is the squared distance of all values from the mean of their
    segment, and for each segment ``3 * V * ln(n)``, with ``V`` half the mean
    squared step between successive values.  Of equal costs the fewest segments
    win, then the earliest cuts.  Sums up to each value give the cost of any
    segment at once; the best cuts are found from the end.
    """
    n = len(values)
    if n < SHORTEST_SERIES:
        return [0]
    values = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values * values))
    penalty = PENALTY * np.log(n) * (np.diff(values) ** 2).mean() / 2
    slack = TOLERANCE * max(squares[-1], 1.0)
    cost, segments, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = 0.0
    for start in range(n - SHORTEST_SEGMENT, -1, -1):
        ends = np.arange(start + SHORTEST_SEGMENT, n + 1)
        within = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = within + penalty + cost[ends]
        if not np.isfinite(total).any():
            continue
        good = ends[total <= total.min() + slack]
        best = good[segments[good].argmin()]
        cost[start], segments[start], following[start] = total[best - ends[0]], segments[best] + 1, best
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def level_breaks(anomalies: DataFrame) -> DataFrame:
    """``station, segment, first_month, last_month, months, level, shift``.

    ``anomalies`` has one ``anomaly`` per ``station, year, month``; absent months
    are skipped.  ``level`` is the mean of a segment, ``shift`` its distance from
    the level before.  A station has at most one value for each calendar month,
    so its series fits in one task.
    """

    def segments(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values(["year", "month"], ignore_index=True)
        values = series["anomaly"].to_numpy()
        starts = segment_starts(values)
        ends = [*starts[1:], len(values)]
        levels = np.array([values[a:b].mean() for a, b in zip(starts, ends)])
        first = pd.to_datetime(series[["year", "month"]].assign(day=1)).dt.date
        return pd.DataFrame({
            "station": series["station"].iloc[0],
            "segment": np.arange(1, len(starts) + 1, dtype=np.int32),
            "first_month": [first[a] for a in starts],
            "last_month": [first[b - 1] for b in ends],
            "months": np.diff([*starts, len(values)]).astype(np.int32),
            "level": levels.round(6),
            "shift": np.concatenate([[np.nan], np.diff(levels)]).round(6),
        }).astype({"shift": object}).replace({"shift": {np.nan: None}})

    schema = "station string, segment int, first_month date, last_month date, months int, level double, shift double"
    return anomalies.select("station", "year", "month", "anomaly").groupBy("station").applyInPandas(segments, schema)
