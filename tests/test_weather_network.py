"""Temperature levels and period summaries, compared with plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from functools import lru_cache
from math import log

import numpy as np
import pytest

from tallyloom.operators.period_summaries import monthly_summaries, period_summaries
from tallyloom.operators.station_network import outage_overlaps, outages
from tallyloom.operators.temperature_levels import level_breaks, segment_starts
from tallyloom.plans import weather
from tests.conftest import data_root


def brute_force_starts(values):
    """Starts of the best segments: lowest cost, then fewest, then earliest cuts."""
    n = len(values)
    if n < 24:
        return [0]
    penalty = 3 * log(n) * sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (n - 1) / 2

    @lru_cache(None)
    def best(start):
        if start == n:
            return (0.0, 0, ())
        found = []
        for end in range(start + 12, n + 1):
            if end != n and n - end < 12:
                continue
            part = values[start:end]
            mean = sum(part) / len(part)
            cost, segments, cuts = best(end)
            own = sum((v - mean) ** 2 for v in part) + penalty
            found.append((round(own + cost, 7), segments + 1, (start, *cuts)))
        return min(found)

    return list(best(0)[2])


def test_segments_match_brute_force():
    rng = random.Random(9)
    for n in (5, 23, 24, 40, 90):
        for jumps in (0, 1, 2):
            cuts = sorted(rng.sample(range(n), jumps))
            values = [rng.gauss(0, 3) + 15 * sum(i >= c for c in cuts) for i in range(n)]
            assert segment_starts(np.array(values)) == brute_force_starts(values)
    assert segment_starts(np.full(60, 0.1)) == [0]
    assert segment_starts(np.repeat([1.0, 2.0], 30)) == [0, 30]


def test_level_breaks(spark):
    rows = [("s", 1950 + i // 12, i % 12 + 1, 0.0 if i < 30 else 4.0) for i in range(60)] + [("t", 1960, 5, 1.5)]
    got = level_breaks(spark.createDataFrame(rows, "station string, year int, month int, anomaly double"))
    assert sorted(map(tuple, got.collect())) == [
        ("s", 1, dt.date(1950, 1, 1), dt.date(1952, 6, 1), 30, 0.0, None),
        ("s", 2, dt.date(1952, 7, 1), dt.date(1954, 12, 1), 30, 4.0, 4.0),
        ("t", 1, dt.date(1960, 5, 1), dt.date(1960, 5, 1), 1, 1.5, None),
    ]


def test_period_summaries(spark):
    folder = str(data_root() / "sf0.01")
    readings = weather.readings(spark, folder)
    usable = [
        r for r in readings.collect()
        if r.observed_at and r.year is not None and r.temperature is not None and r.quality in ("0", "1", "4", "5", "9")
    ]
    expected = defaultdict(list)
    for r in usable:
        month = r.observed_at.date().replace(day=1)
        expected["month", month].append(r)
        expected["year", month.replace(month=1)].append(r)
        expected["decade", month.replace(month=1, year=month.year // 10 * 10)].append(r)
    expected["all", min(d for p, d in expected if p == "month")] = usable
    got = period_summaries(monthly_summaries(readings)).collect()
    assert {(r.period, r.first_day) for r in got} == set(expected) and len(got) == len(expected)
    for r in got:
        rows = expected[r.period, r.first_day]
        temperatures = sorted(x.temperature for x in rows)
        assert r.readings == len(rows)
        assert r.stations == pytest.approx(len({x.station for x in rows}), rel=0.05)
        assert [r.p10, r.p50, r.p90] == [temperatures[-(-q * len(rows) // 100) - 1] for q in (10, 50, 90)]


@pytest.mark.parametrize("step", [dt.timedelta(hours=12), dt.timedelta(hours=12, microseconds=7)])
def test_outages_at_the_same_time(spark, step):
    rng = random.Random(4)
    times = {s: sorted(rng.sample(range(300), rng.randint(1, 60))) for s in "abcdefgh"} | {"i": [0, 299], "j": [0, 299]}
    rows = [(s, dt.datetime(1969, 11, 1) + t * step) for s, own in times.items() for t in own]
    found = {s: [(a, b) for a, b in zip(own, own[1:]) if (b - a) * step > dt.timedelta(hours=72)] for s, own in times.items()}
    expected = set()
    for station, own in found.items():
        for start, end in own:
            others = [s for s in times if s != station]
            silent = sum(any(a < end and b > start for a, b in found[s]) for s in others)
            active = sum(times[s][0] < min(end, times[s][-1]) and times[s][-1] > start for s in others)
            expected.add((station, *(dt.datetime(1969, 11, 1) + t * step for t in (start, end)), silent, active))
    got = outage_overlaps(spark.createDataFrame(rows, "station string, observed_at timestamp")).collect()
    assert len(got) == len(expected) > 50 and {tuple(r) for r in got} == expected


def test_many_stations_silent_together(spark):
    """Listing the stations of each outage would take 900 million rows."""
    stations = 30_000
    readings = spark.range(2 * stations).selectExpr(
        f"string(id % {stations}) AS station", f"timestamp_seconds(id div {stations} * 864000 + id % {stations}) AS observed_at"
    )
    assert outages(readings).count() == stations
    got = outage_overlaps(readings).groupBy("silent_stations", "active_stations").count().collect()
    assert list(map(tuple, got)) == [(stations - 1, stations - 1, stations)]
