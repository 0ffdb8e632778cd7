"""The histogram of intermediaries equals a count over all pairs."""

from __future__ import annotations

from collections import Counter

import pytest

from tallyloom.operators import hierarchy
from tallyloom.operators.distances import intermediary_histogram
from tests.test_hierarchy import brute_intermediaries, emp_frame, random_forest, walk


@pytest.mark.parametrize("seed", [4, 9])
def test_histogram_counts_every_pair(spark, seed):
    parents = random_forest(seed, 90)
    walks = [walk(parents, e) for e in parents]
    usable = [chain for chain, cyclic in walks if not cyclic]
    expected = Counter(brute_intermediaries(a, b) for i, a in enumerate(usable) for b in usable[i + 1:])
    got = intermediary_histogram(hierarchy.management_chains(emp_frame(spark, parents))).collect()
    assert {r["intermediaries"]: r["pairs"] for r in got} == expected


def test_one_employee_makes_no_pair(spark):
    chains = hierarchy.management_chains(emp_frame(spark, {1: None}))
    assert intermediary_histogram(chains).collect() == []
