import random
from itertools import combinations

from tallyloom.operators.ancestors import intermediary_counts, relay_load, reporting_lines


def chain(parents, employee):
    found = [employee]
    while (manager := parents.get(found[-1])) in parents:
        if manager in found:
            return None
        found.append(manager)
    return found


def relays(a, b):
    """Who passes a message on between two chains; None if they have no common manager."""
    common = next((m for m in a if m in b), None)
    if common is None:
        return None
    if a[1:2] == b[1:2]:
        return []
    way = a[: a.index(common)] + b[: b.index(common) + 1]
    return [m for m in way if m not in (a[0], b[0])]


def expected_count(a, b):
    if a is None or b is None:
        return None
    if a[1:2] == b[1:2]:
        return 0
    between = relays(a, b)
    return len(a) + len(b) - 1 if between is None else len(between)


def staff(spark, parents):
    return spark.createDataFrame(list(parents.items()), "empno long, mgr long")


def test_forests_with_loops(spark):
    rng = random.Random(4)
    # Long lines, bushy teams, a loop of three, one employee who manages themself, and an unknown manager.
    parents = {i: (i - 1 if i % 40 else rng.randrange(i)) if i else None for i in range(140)}
    parents |= {200: 201, 201: 202, 202: 200, 203: 201, 204: 204, 205: 999, 206: 205, 207: 205}
    chains = {e: chain(parents, e) for e in parents}
    lines = reporting_lines(staff(spark, parents))
    wanted = [(a, b) for a, b in combinations(parents, 2) if rng.random() < 0.2] + [(5, 5), (7, None), (888, 3), (202, 202)]
    pairs = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(wanted)], "pair_id long, emp_a long, emp_b long")
    got = {r.pair_id: r.intermediaries for r in intermediary_counts(lines, pairs).collect()}
    assert got == {i: expected_count(chains.get(a), chains.get(b)) for i, (a, b) in enumerate(wanted)}

    load = {e: 0 for e in parents if chains[e]}
    for a, b in combinations(load, 2):
        for m in relays(chains[a], chains[b]) or []:
            load[m] += 1
    assert dict(map(tuple, relay_load(lines).collect())) == load


def test_ten_thousand_levels(spark):
    depth = 10_000
    lines = reporting_lines(staff(spark, {i: i - 1 if i else None for i in range(depth)} | {depth: 2500}))
    pairs = spark.createDataFrame([(1, 0, depth - 1), (2, 9000, depth), (3, 17, 4097)], "pair_id long, emp_a long, emp_b long")
    got = {r.pair_id: r.intermediaries for r in intermediary_counts(lines, pairs).collect()}
    assert got == {1: depth - 2, 2: 6500, 3: 4079}
    load = {r.empno: r.relayed_pairs for r in relay_load(lines).where("empno IN (0, 1, 9998)").collect()}
    assert load == {0: 0, 1: depth - 1, 9998: depth - 1}


def test_no_staff(spark):
    lines = reporting_lines(staff(spark, {1: None}).where("empno > 1"))
    assert relay_load(lines).collect() == []
