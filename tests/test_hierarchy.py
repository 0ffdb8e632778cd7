from __future__ import annotations

import random
from collections import Counter

import pytest

from tallyloom.operators import hierarchy, workforce
from tallyloom.sources.staff import parse_staff_lines
from tests.fixtures import STAFF, line_frame


def walk(parents: dict[int, int | None], start: int) -> tuple[list[int], bool]:
    """Brute-force chain: follow managers that are employees until a repeat."""
    chain = [start]
    nxt = parents[start]
    while nxt is not None and nxt in parents:
        if nxt in chain:
            return chain, True
        chain.append(nxt)
        nxt = parents[nxt]
    return chain, False


def brute_intermediaries(a: list[int], b: list[int]) -> int:
    second_a = a[1] if len(a) > 1 else None
    second_b = b[1] if len(b) > 1 else None
    if second_a == second_b:
        return 0
    return len(a) + len(b) - 2 * len(set(a) & set(b)) - 1


def emp_frame(spark, parents):
    rows = [(e, m) for e, m in parents.items()]
    return spark.createDataFrame(rows, "empno bigint, mgr bigint")


@pytest.fixture(scope="module")
def fixture_chains(spark):
    emp = workforce.latest_employees(parse_staff_lines(line_frame(spark, STAFF)))
    return hierarchy.management_chains(emp)


def test_fixture_pair_counts(fixture_chains):
    rows = hierarchy.all_pair_intermediaries(fixture_chains).collect()
    assert len(rows) == 28
    hist = Counter(r["intermediaries"] for r in rows)
    assert hist == {0: 10, 1: 3, 2: 8, 3: 5, 4: 2}
    by_pair = {(r["emp_a"], r["emp_b"]): r["intermediaries"] for r in rows}
    assert by_pair[(1, 2)] == 0 and by_pair[(2, 3)] == 0 and by_pair[(1, 8)] == 0
    assert by_pair[(1, 4)] == 1 and by_pair[(2, 6)] == 3 and by_pair[(6, 8)] == 4


def random_forest(seed: int, n: int) -> dict[int, int | None]:
    rng = random.Random(seed)
    parents: dict[int, int | None] = {}
    for e in range(1, n + 1):
        roll = rng.random()
        if e == 1 or roll < 0.05:
            parents[e] = None
        elif roll < 0.08:
            parents[e] = 1000 + e  # manager missing from the employees
        elif roll < 0.10:
            parents[e] = e  # self-manager
        elif roll < 0.14:
            parents[e] = rng.randint(1, n)  # may close a loop
        else:
            parents[e] = rng.randint(1, e - 1)
    return parents


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_chains_match_brute_force(spark, seed):
    parents = random_forest(seed, 120)
    got = {r["empno"]: (list(r["chain"]), r["cyclic"]) for r in hierarchy.management_chains(emp_frame(spark, parents)).collect()}
    assert got == {e: walk(parents, e) for e in parents}


def test_pairs_match_brute_force(spark):
    parents = random_forest(5, 60)
    chains = hierarchy.management_chains(emp_frame(spark, parents))
    expected = {}
    walks = {e: walk(parents, e) for e in parents}
    usable = sorted(e for e, (_, cyc) in walks.items() if not cyc)
    for i, a in enumerate(usable):
        for b in usable[i + 1:]:
            expected[(a, b)] = brute_intermediaries(walks[a][0], walks[b][0])
    got = {(r["emp_a"], r["emp_b"]): r["intermediaries"] for r in hierarchy.all_pair_intermediaries(chains).collect()}
    assert got == expected
    pairs = spark.createDataFrame(
        [(1, usable[0], usable[1]), (2, usable[1], usable[0]), (3, usable[0], None), (4, 9999, usable[0]), (5, usable[2], usable[2])],
        "pair_id bigint, emp_a bigint, emp_b bigint",
    )
    asked = {r["pair_id"]: r["intermediaries"] for r in hierarchy.intermediary_counts_for_pairs(chains, pairs).collect()}
    assert asked[1] == asked[2] == expected[(usable[0], usable[1])]
    assert asked[3] is None and asked[4] is None and asked[5] == 0


def test_cycles_and_subtrees(spark):
    parents = {1: None, 2: 1, 3: 2, 4: 5, 5: 4, 6: 4, 7: 7, 8: 3}
    walk_df = hierarchy.chain_walk(emp_frame(spark, parents))
    cycles = {(r["empno"], r["cycle_id"], r["cycle_size"]) for r in hierarchy.reporting_cycles(walk_df).collect()}
    assert cycles == {(4, 4, 2), (5, 4, 2), (7, 7, 1)}
    chains = walk_df.select("empno", "chain", "depth", "cyclic")
    emp = spark.createDataFrame([(e, 10 * e) for e in parents], "empno bigint, sal bigint")
    sub = {r["empno"]: (r["headcount"], r["total_sal"]) for r in hierarchy.subtree_payroll(chains, emp).collect()}
    assert sub[1] == (4, 10 + 20 + 30 + 80) and sub[3] == (2, 110)
    span = {r["empno"]: (r["direct_reports"], r["all_reports"]) for r in hierarchy.span_of_control(chains).collect()}
    assert span == {1: (1, 3), 2: (1, 2), 3: (1, 1)}


def test_sampled_histogram_close_to_exact(spark):
    parents = random_forest(11, 150)
    chains = hierarchy.management_chains(emp_frame(spark, parents))
    exact_rows = hierarchy.all_pair_intermediaries(chains).collect()
    exact = Counter(r["intermediaries"] for r in exact_rows)
    total = sum(exact.values())
    sampled = {r["intermediaries"]: r["share"] for r in hierarchy.sampled_intermediary_histogram(chains, 200_000).collect()}
    assert abs(sum(sampled.values()) - 1.0) < 1e-9
    for value, count in exact.items():
        share = count / total
        if share >= 0.01:
            assert abs(sampled.get(value, 0.0) - share) <= 0.005
