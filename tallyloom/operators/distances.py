"""How far apart all employees are along reporting lines, without listing pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _between(a: Column, b: Column) -> Column:
    """Intermediaries of two employees ``a`` and ``b`` levels below their lowest common manager."""
    return F.when((a == 1) & (b == 1), F.lit(0)).otherwise(a + b - 1)


def intermediary_histogram(chains: DataFrame) -> DataFrame:
    """``intermediaries, pairs``: exact number of employee pairs with each count.

    ``chains`` is the result of ``management_chains``; cyclic employees are
    left out.  Employees are counted per manager and distance, and roots share
    one unnamed manager.  The products of these counts give the pairs below
    each manager.  A pair below a manager is also below everyone above; there
    it is taken off again, one level further up, so that only its lowest common
    manager counts.  The work per manager grows with the height of the
    hierarchy, not with the staff.
    """
    upward = F.concat("chain", F.array(F.lit(None).cast("bigint")))
    counts = (
        chains.where(~F.col("cyclic"))
        .select(F.posexplode(upward).alias("distance", "manager"))
        .groupBy("manager", "distance")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    levels = counts.groupBy("manager").agg(F.collect_list(F.struct("distance", "n")).alias("levels"))
    pairs = (
        levels.select("manager", "levels", F.explode("levels").alias("a"))
        .select("manager", "a", F.explode("levels").alias("b"))
        .where("a.distance <= b.distance")
    )
    a, b = F.col("a.distance"), F.col("b.distance")
    n = F.when(a == b, F.expr("a.n * (a.n - 1) div 2")).otherwise(F.col("a.n") * F.col("b.n"))
    below = F.struct(_between(a, b).alias("intermediaries"), n.alias("pairs"))
    below_next = F.struct(_between(a + 1, b + 1).alias("intermediaries"), (-n).alias("pairs"))
    changes = F.when(F.col("manager").isNull(), F.array(below)).otherwise(F.array(below, below_next))
    return (
        pairs.select(F.inline(changes))
        .groupBy("intermediaries")
        .agg(F.sum("pairs").alias("pairs"))
        .where("pairs > 0")
    )
