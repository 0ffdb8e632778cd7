"""Questions about reporting lines of any depth, without storing whole chains.

Each employee keeps the managers 1 to 15 levels up, then those 16, 32 .. 240
levels up, and so on.  This takes a few dozen numbers at a depth of 10,000, where
whole chains would take 10,000.  A search for a manager jumps along the longest
distances first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import broadcast_if_small
from tallyloom.session import shared_dir

# Each distance is so many times the one before.
SPAN = 16


@dataclass
class ReportingLines:
    """``tiers[k]`` has ``empno`` and ``up``, the managers 1 to 15 times ``SPAN ** k`` levels up.

    ``employees`` has ``empno, mgr, depth, top`` of everyone who isn't on or under
    a loop: the manager if known, the number of managers above, and the topmost.
    """

    tiers: list[DataFrame]
    employees: DataFrame


def _managers_up(parents: DataFrame) -> DataFrame:
    """``empno, up, further``: the nearest 15 along ``parent``, and the sixteenth; paths double in each round."""
    path = F.when(F.col("parent").isNotNull(), F.array("parent")).otherwise(F.array().cast("array<bigint>"))
    paths, length = parents.select("empno", path.alias("up")).checkpoint(), 1
    while length < SPAN and paths.where(F.size("up") == length).limit(1).count():
        beyond = paths.select(F.col("empno").alias("_at"), F.col("up").alias("_beyond"))
        reached = F.when(F.size("up") == length, F.element_at("up", -1))
        joined = paths.withColumn("_at", reached).join(broadcast_if_small(beyond), "_at", "left")
        onward = F.coalesce("_beyond", F.array().cast("array<bigint>"))
        paths, length = joined.select("empno", F.concat("up", onward).alias("up")).checkpoint(), 2 * length
    return paths.select("empno", F.slice("up", 1, SPAN - 1).alias("up"), F.get("up", SPAN - 1).alias("further"))


def reporting_lines(emp: DataFrame) -> ReportingLines:
    """Managers at growing distances; ``emp`` needs unique ``empno`` and ``mgr``.

    A manager who is no employee counts as none.
    """
    shared_dir(emp.sparkSession)
    known = emp.select(F.col("empno").alias("parent"))
    staff = emp.select("empno", F.col("mgr").alias("parent")).join(known, "parent", "left_semi")
    parents = emp.select("empno").join(staff, "empno", "left").checkpoint()
    tiers, steps, before = [], parents, None
    while True:
        found = _managers_up(steps)
        tiers.append(broadcast_if_small(found.select("empno", "up")))
        steps = found.select("empno", F.col("further").alias("parent"))
        beyond = steps.where("parent IS NOT NULL").count()
        # As long as lines end, fewer of them reach the next distance; the rest run in loops.
        if beyond in (0, before):
            break
        before = beyond
    staff = steps.where("parent IS NULL").select("empno", F.col("empno").alias("top"), F.lit(0).alias("depth"))
    for k, tier in reversed(list(enumerate(tiers))):
        staff = _joined(staff, tier, "top", "_up").select(
            "empno",
            F.coalesce(F.get("_up", F.size("_up") - 1), "top").alias("top"),
            (F.col("depth") + F.size("_up") * SPAN**k).alias("depth"),
        )
    employees = staff.join(parents, "empno").select("empno", F.col("parent").alias("mgr"), "depth", "top")
    return ReportingLines(tiers, employees.checkpoint())


def _joined(rows: DataFrame, tier: DataFrame, column: str, name: str) -> DataFrame:
    up = tier.select(F.col("empno").alias("_at"), F.col("up").alias(name))
    return rows.join(up, rows[column] == up["_at"], "left").drop("_at")


def _moved(column: str, up: str, steps: Column) -> Column:
    return F.when(steps > 0, F.get(up, steps - 1)).otherwise(F.col(column))


def intermediary_counts(lines: ReportingLines, pairs: DataFrame) -> DataFrame:
    """``pair_id, emp_a, emp_b, intermediaries`` for every row of ``pairs``.

    People between the two along reporting lines: none if both have the same
    manager or none, otherwise the steps to their lowest common manager, less
    one.  Lines without a common manager count as if their tops shared one.
    Null for unknown employees and those on or under a loop.
    """
    staff = lines.employees
    ends = {"a": "emp_a", "b": "emp_b"}
    rows = pairs.select("pair_id", "emp_a", "emp_b")
    for end, column in ends.items():
        depth = staff.select(F.col("empno").alias(column), F.col("depth").alias(f"depth_{end}"))
        rows = rows.join(broadcast_if_small(depth), column, "left")
    # First the deeper of the two goes up to the level of the other.
    a_is_deeper = F.col("depth_a") > F.col("depth_b")
    ahead = F.abs(F.col("depth_a") - F.col("depth_b"))
    rows = rows.select(
        "pair_id", "emp_a", "emp_b", ahead.alias("ahead"), ahead.alias("steps"),
        F.when(a_is_deeper, F.col("emp_a")).otherwise(F.col("emp_b")).alias("low"),
        F.when(a_is_deeper, F.col("emp_b")).otherwise(F.col("emp_a")).alias("high"),
    )
    tiers = list(enumerate(lines.tiers))[::-1]
    for k, tier in tiers:
        digit = F.floor(F.col("ahead") / SPAN**k).cast("int") % SPAN
        rows = _joined(rows, tier, "low", "_up").withColumn("low", _moved("low", "_up", digit)).drop("_up")
    # Then both go up as long as they are not under the same manager.
    for k, tier in tiers:
        rows = _joined(_joined(rows, tier, "low", "_low"), tier, "high", "_high")
        apart = F.size(F.filter(F.zip_with("_low", "_high", lambda a, b: a != b), lambda differs: differs))
        rows = (
            rows.withColumn("_apart", apart)
            .withColumn("low", _moved("low", "_low", F.col("_apart")))
            .withColumn("high", _moved("high", "_high", F.col("_apart")))
            .withColumn("steps", F.col("steps") + 2 * SPAN**k * F.col("_apart"))
            .drop("_low", "_high", "_apart")
        )
    between = (
        F.when(F.col("low") == F.col("high"), F.greatest(F.col("steps") - 1, F.lit(0)))
        .when(F.col("steps") == 0, 0)
        .otherwise(F.col("steps") + 1)
    )
    return rows.select(
        "pair_id", "emp_a", "emp_b", F.when(F.col("ahead").isNotNull(), between).cast("int").alias("intermediaries")
    )


def team_sizes(lines: ReportingLines) -> DataFrame:
    """``empno, team``: each employee with everyone below, counted.

    Those fewer than ``SPAN ** k`` levels below are known first; for each
    manager up at that distance, they add to those of the next.
    """
    sizes = lines.employees.select("empno", F.lit(1).cast("bigint").alias("team"))
    for tier in lines.tiers:
        higher = sizes.join(tier, "empno").select(F.explode("up").alias("empno"), "team")
        sizes = sizes.union(higher).groupBy("empno").agg(F.sum("team").alias("team")).checkpoint()
    return sizes


def relay_load(lines: ReportingLines) -> DataFrame:
    """``empno, relayed_pairs``: pairs of colleagues whose message this employee passes on.

    A message climbs to the lowest common manager and descends from there.  Two
    employees with the same manager talk directly.  An employee relays between
    different teams below, and between those below and everyone else under
    the same top manager.
    """
    staff = lines.employees.join(team_sizes(lines), "empno")
    below = staff.groupBy(F.col("mgr").alias("empno")).agg(
        F.count(F.lit(1)).alias("reports"), F.sum(F.col("team") * F.col("team")).alias("squares")
    )
    tops = staff.where("depth = 0").select("top", F.col("team").alias("everyone"))
    under = F.col("team") - 1
    reports, squares = (F.coalesce(c, F.lit(0)) for c in ("reports", "squares"))
    twice_between_teams = under * under - squares - reports * (reports - 1)
    return (
        staff.join(below, "empno", "left")
        .join(broadcast_if_small(tops), "top")
        .select(
            "empno",
            (F.call_function("div", twice_between_teams, F.lit(2)) + under * (F.col("everyone") - F.col("team"))).alias(
                "relayed_pairs"
            ),
        )
    )
