"""Reporting lines: chains of managers and counts along them.

The reporting structure is a set of parent pointers ``empno -> mgr``.  A
chain follows ``mgr`` from an employee upward, self first, while the manager
is an employee and not already in the chain.  A manager missing from the
employees ends the chain; a manager already in the chain means the walk
entered a loop, and the chain is flagged ``cyclic``.

Chains are built by pointer doubling: every round each unfinished chain is
joined to the chain of the node it points at, so the covered length doubles
and ``log2(depth)`` rounds suffice.  Each round is checkpointed to the
shared checkpoint folder so the plan stays small and a lost executor only
costs the current round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.session import shared_dir

CHAIN_STATE = "empno bigint, path array<bigint>, nxt bigint, done boolean, cyclic boolean, closes bigint"

# 2**64 exceeds any number of employees, so more rounds mean a logic error.
_MAX_ROUNDS = 64


def _initial_state(emp: DataFrame) -> DataFrame:
    """One row per employee; ``nxt`` is the manager when that is an employee."""
    nodes = emp.select("empno", "mgr")
    known = emp.select(F.col("empno").alias("_known"))
    with_parent = nodes.join(known, nodes["mgr"] == known["_known"], "left").select(
        "empno", F.col("_known").alias("parent")
    )
    self_loop = F.col("parent") == F.col("empno")
    return with_parent.select(
        "empno",
        F.array(F.col("empno")).alias("path"),
        F.when(~self_loop, F.col("parent")).alias("nxt"),
        (F.col("parent").isNull() | self_loop).alias("done"),
        F.coalesce(self_loop, F.lit(False)).alias("cyclic"),
        F.when(self_loop, F.col("empno")).alias("closes"),
    )


def _advance(active: DataFrame, state: DataFrame) -> DataFrame:
    """One doubling step for unfinished chains."""
    a = active.alias("a")
    t = state.alias("t")
    joined = a.join(t, F.col("a.nxt") == F.col("t.empno"), "inner")

    a_path, t_path = F.col("a.path"), F.col("t.path")
    overlap = F.arrays_overlap(a_path, t_path)
    # First position in t.path of a node already in a.path: where the walk closes.
    hit = F.array_position(F.transform(t_path, lambda x: F.array_contains(a_path, x)), True)
    truncated = F.concat(a_path, F.slice(t_path, 1, F.greatest(hit - F.lit(1), F.lit(0))))
    joined_path = F.concat(a_path, t_path)
    t_nxt = F.col("t.nxt")
    loops_back = ~F.col("t.done") & F.array_contains(joined_path, t_nxt)

    path = F.when(overlap, truncated).otherwise(joined_path)
    done = overlap | F.col("t.done") | loops_back
    cyclic = overlap | (F.col("t.done") & F.col("t.cyclic")) | loops_back
    closes = (
        F.when(overlap, F.element_at(t_path, F.greatest(hit, F.lit(1)).cast("int")))
        .when(F.col("t.done"), F.col("t.closes"))
        .when(loops_back, t_nxt)
    )
    nxt = F.when(~done, t_nxt)
    return joined.select(
        F.col("a.empno").alias("empno"),
        path.alias("path"),
        nxt.alias("nxt"),
        done.alias("done"),
        cyclic.alias("cyclic"),
        closes.alias("closes"),
    )


def chain_walk(emp: DataFrame) -> DataFrame:
    """Chains with the node where a cyclic walk closed.

    Returns ``empno, chain, depth, cyclic, closes``; ``closes`` is the node the
    walk would have revisited (null for a chain that ends at a root).
    ``emp`` needs unique ``empno`` and a ``mgr`` column.
    """
    spark = emp.sparkSession
    shared_dir(spark)
    state = _initial_state(emp).checkpoint(eager=True)
    for _ in range(_MAX_ROUNDS):
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
        finished = state.where(F.col("done"))
        advanced = _advance(state.where(~F.col("done")), state)
        state = finished.unionByName(advanced).checkpoint(eager=True)
    else:
        raise RuntimeError("management chain walk did not converge")
    return state.select(
        "empno",
        F.col("path").alias("chain"),
        (F.size("path") - F.lit(1)).alias("depth"),
        "cyclic",
        "closes",
    )


def management_chains(emp: DataFrame) -> DataFrame:
    """``empno, chain, depth, cyclic``: each employee's chain of managers, self first."""
    return chain_walk(emp).select("empno", "chain", "depth", "cyclic")


def intermediaries(chain_a: Column, chain_b: Column) -> Column:
    """People relaying a message between two employees along reporting lines.

    0 when both have the same direct manager or both are roots (the second
    chain elements are equal or both absent); otherwise the edges from each
    to their lowest common manager, summed, minus 1.  Employees in different
    trees count as if their roots shared one more manager above them.
    """
    same_manager = F.get(chain_a, 1).eqNullSafe(F.get(chain_b, 1))
    common = F.size(F.array_intersect(chain_a, chain_b))
    apart = F.size(chain_a) + F.size(chain_b) - F.lit(2) * common - F.lit(1)
    return F.when(same_manager, F.lit(0)).otherwise(apart).cast("int")


def intermediary_counts_for_pairs(chains: DataFrame, pairs: DataFrame) -> DataFrame:
    """Intermediaries for each requested pair; null for unknown or cyclic employees.

    ``pairs`` has ``pair_id, emp_a, emp_b``; every row is kept.  The chain table
    joins twice on equality; when many pairs involve one employee (say the
    top manager) adaptive execution splits that hot key across tasks.
    """
    usable = chains.where(~F.col("cyclic")).select("empno", "chain")
    ca = usable.select(F.col("empno").alias("_a"), F.col("chain").alias("_chain_a"))
    cb = usable.select(F.col("empno").alias("_b"), F.col("chain").alias("_chain_b"))
    out = (
        pairs.join(ca, pairs["emp_a"] == ca["_a"], "left")
        .join(cb, pairs["emp_b"] == cb["_b"], "left")
    )
    value = F.when(
        F.col("_chain_a").isNotNull() & F.col("_chain_b").isNotNull(),
        intermediaries(F.col("_chain_a"), F.col("_chain_b")),
    )
    return out.select("pair_id", "emp_a", "emp_b", value.alias("intermediaries"))


def all_pair_intermediaries(chains: DataFrame) -> DataFrame:
    """Intermediaries for every unordered pair of non-cyclic employees.

    The result has n(n-1)/2 rows by definition.  It is planned as a nested
    loop join on ``a.empno < b.empno`` with no shuffle of the pairs: each task
    pairs one block of employees with another, so the quadratic output is
    produced where it is written.  For large staff use
    :func:`intermediary_counts_for_pairs` or a sampled histogram instead.
    """
    usable = chains.where(~F.col("cyclic")).select("empno", "chain")
    a = usable.select(F.col("empno").alias("emp_a"), F.col("chain").alias("_chain_a"))
    b = usable.select(F.col("empno").alias("emp_b"), F.col("chain").alias("_chain_b"))
    return a.join(b, F.col("emp_a") < F.col("emp_b"), "inner").select(
        "emp_a", "emp_b", intermediaries(F.col("_chain_a"), F.col("_chain_b")).alias("intermediaries")
    )


def ancestor_links(chains: DataFrame) -> DataFrame:
    """``empno, ancestor, distance`` for every non-cyclic employee and every chain member.

    Distance 0 is the employee itself, 1 the direct manager, and so on.
    """
    usable = chains.where(~F.col("cyclic"))
    return usable.select("empno", F.posexplode("chain").alias("distance", "ancestor"))


def span_of_control(chains: DataFrame) -> DataFrame:
    """``empno, direct_reports, all_reports`` for each manager of another non-cyclic employee."""
    links = ancestor_links(chains).where(F.col("distance") > 0)
    return (
        links.groupBy(F.col("ancestor").alias("empno"))
        .agg(
            F.count(F.when(F.col("distance") == 1, True)).alias("direct_reports"),
            F.count(F.lit(1)).alias("all_reports"),
        )
        .where(F.col("direct_reports") > 0)
    )


def subtree_payroll(chains: DataFrame, emp: DataFrame) -> DataFrame:
    """``empno, headcount, total_sal`` of each non-cyclic employee's subtree, self included."""
    links = ancestor_links(chains).join(emp.select("empno", "sal"), "empno")
    return links.groupBy(F.col("ancestor").alias("empno")).agg(
        F.count(F.lit(1)).alias("headcount"),
        F.coalesce(F.sum("sal"), F.lit(0).cast("bigint")).alias("total_sal"),
    )


def reporting_cycles(walk: DataFrame) -> DataFrame:
    """``empno, cycle_id, cycle_size`` for employees whose reporting line returns to them.

    ``walk`` is the output of :func:`chain_walk`.  An employee is on a loop
    exactly when its walk closes at itself; its chain is then the loop.
    """
    on_loop = walk.where(F.col("cyclic") & (F.col("closes") == F.col("empno")))
    return on_loop.select(
        "empno",
        F.array_min("chain").alias("cycle_id"),
        F.size("chain").alias("cycle_size"),
    )


def sampled_intermediary_histogram(chains: DataFrame, samples: int = 400_000, seed: int = 7) -> DataFrame:
    """``intermediaries, share`` estimated from ``samples`` uniformly drawn pairs.

    Non-cyclic employees are numbered 1..n by a distributed global sort.
    Each draw picks two distinct numbers from a hash of the draw id, so every
    unordered pair is equally likely and the draws are the same on any
    retry.  Draws meet the chains through two equality joins; no list of all
    pairs is ever built.  With the default sample size the standard error of
    any share is below 0.0008.
    """
    from tallyloom.operators.ranking import global_positions

    usable = chains.where(~F.col("cyclic")).select("empno", "chain")
    numbered = global_positions(usable, [F.col("empno")], "_idx")
    n = numbered.count()
    spark = chains.sparkSession
    if n < 2:
        return spark.createDataFrame([], "intermediaries int, share double")
    draw_id = F.col("id")
    first = F.pmod(F.xxhash64(draw_id, F.lit(seed)), F.lit(n)) + F.lit(1)
    other = F.pmod(F.xxhash64(draw_id, F.lit(seed + 1)), F.lit(n - 1)) + F.lit(1)
    draws = spark.range(samples).select(first.alias("_i"), other.alias("_j0"))
    draws = draws.select("_i", F.when(F.col("_j0") >= F.col("_i"), F.col("_j0") + 1).otherwise(F.col("_j0")).alias("_j"))
    a = numbered.select(F.col("_idx").alias("_i"), F.col("chain").alias("_chain_a"))
    b = numbered.select(F.col("_idx").alias("_j"), F.col("chain").alias("_chain_b"))
    sampled = draws.join(a, "_i").join(b, "_j")
    counts = sampled.groupBy(intermediaries(F.col("_chain_a"), F.col("_chain_b")).alias("intermediaries")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return counts.select("intermediaries", (F.col("_n") / F.lit(float(samples))).alias("share"))
