"""Connected components of documents, from links or from keys that they share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.common import write_table
from tallyloom.operators.ranking import top_k_per_group

ROWS_PER_PART = 4096


def fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component_id`` for every id in ``links``; the smallest id names its component.

    ``links`` has columns ``a`` and ``b``.  Each round lets every node tie its
    neighbours to the smallest one it sees, first the larger neighbours, then
    the smaller, until only ties to the smallest id of a component are left.
    """
    ends = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    links = write_table(links.where("a <> b").select(*ends).distinct(), "links")
    before = None
    while (now := fingerprint(links)) != before:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = write_table(links.distinct(), "links")
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        tied = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = write_table(tied.union(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        before = now
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(roots)


def linked_components(shared: DataFrame, rounds: list[tuple], confirm: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``id, component_id`` of documents that links between documents with a common key connect.

    ``shared`` has ``key, id, leader``; one id leads each key.  ``confirm`` keeps
    those of the pairs ``a, b`` that are links.  To find the components without
    listing all pairs of a large group, each document is first compared with the
    leader it shares most keys with.  Each round then brings pairs of what is
    still apart; it consists of the keys to use, a table with further columns of
    each ``id``, and a function that picks pairs (see ``compare_groups``).  The last
    round must bring every pair that could be a link.
    """
    leaders = shared.where("id <> leader").groupBy("id", "leader").count()
    first = top_k_per_group(leaders, ["id"], [F.desc("count"), F.col("leader")], 1)
    links = confirm(first.select(F.col("id").alias("a"), F.col("leader").alias("b")))
    components = connected_components(links)
    for keys, details, compare in rounds:
        pairs = pairs_between_components(keys, components, details, compare)
        links = links.union(confirm(write_table(pairs, "candidate_pairs")))
        components = connected_components(links)
    return components


def pairs_between_components(
    shared: DataFrame, components: DataFrame, details: DataFrame, compare: Callable[[pa.Table, list[int]], pa.RecordBatch]
) -> DataFrame:
    """``a, b``: pairs that ``compare`` picks among documents that share a key but no component.

    Within a key, only documents outside the leader's component are compared
    with the others; a key whose documents are all connected costs nothing.
    Keys with many documents are compared in parts.
    """
    members = shared.join(components, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    mixed = (
        members.groupBy("key")
        .agg(
            F.min("component_id").alias("first"),
            F.max("component_id").alias("last"),
            F.max(F.when(F.col("id") == F.col("leader"), F.col("component_id"))).alias("home"),
            F.expr(f"int(count(*) div {ROWS_PER_PART}) + 1").alias("parts"),
        )
        .where("first < last")
        .select("key", "home", "parts")
    )
    rows = write_table(members.drop("leader").join(mixed, "key").join(details, "id"), "mixed_keys").withColumn(
        "part", F.expr("int(pmod(xxhash64(id), parts))")
    )
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    outside = rows.where("component_id <> home").withColumns({"row": F.col("part"), "outside": F.lit(True)})
    all_rows = rows.withColumns({"column": F.col("part"), "outside": F.lit(False)})
    order = ["key", "row", "column"]
    columns = [*order, "outside", *[c for c in rows.columns if c not in ("key", "parts", "part")]]
    return (
        outside.withColumn("column", every)
        .select(columns)
        .union(all_rows.withColumn("row", every).select(columns))
        .repartition(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(lambda batches: compare_groups(compare, batches), "a long, b long")
        .distinct()
    )


def compare_groups(
    compare: Callable[[pa.Table, list[int]], pa.RecordBatch], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Call ``compare`` with runs of rows that have equal first three columns, and the borders of the runs.

    There are many small groups, too many to call Python for each.
    """
    waiting = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        waiting = table if waiting is None else pa.concat_tables([waiting, table])
        groups = np.stack([waiting.column(k).to_numpy() for k in range(3)])
        starts = np.flatnonzero((groups[:, 1:] != groups[:, :-1]).any(axis=0)) + 1
        if len(starts):
            yield compare(waiting.slice(0, starts[-1]), [0, *starts])
            waiting = waiting.slice(starts[-1])
    if waiting is not None:
        yield compare(waiting, [0, len(waiting)])


def as_pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    """Columns ``a`` and ``b`` of the distinct pairs."""
    pairs = np.array(sorted(set(found)), np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])
