"""A Merkle manifest of a dataset: hash trees over its rows, and proofs for single rows.

Rows are numbered within their group.  Builders each take an aligned run of
``2 ** levels`` of them and append the nodes of its tree to a log in the order in
which they are completed: children before their parent.  The runs' top nodes
are the leaves of the next tier, until one node of each group is left.  The sizes
of the subtrees before a node give its place in the log, so a proof is read
from computed places, without pointers.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tallyloom.llm.common import write_table
from tallyloom.operators.joins import broadcast_if_small

LEVELS = 10
DIGEST_BYTES = 32
STEPS = ArrayType(StructType([StructField("left", StringType()), StructField("right", StringType())]))
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def field_text(value: Column) -> Column:
    """A field as it is hashed: its length in bytes, ``:`` and the value; ``-`` if null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*values: Column) -> Column:
    """The hash of a row: lowercase hex SHA-256 over its fields."""
    return F.sha2(F.concat(*map(field_text, values)), 256)


def number_rows(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``n``, their place in their ``tree`` from 0, and ``size``, the rows it has.

    Equal rows get places of their own.  All rows are sorted once; a tree may
    spread over many partitions, which are then counted.
    """
    rows = write_table(rows.withColumn("_row", F.monotonically_increasing_id()), "tree_rows")
    keys = ["tree", *order, "_row"]
    placed = write_table(
        rows.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumns({"_part": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}),
        "sorted_tree_rows",
    )
    earlier = Window.partitionBy("tree").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (
        placed.groupBy("_part", "tree")
        .agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_count"))
        .withColumn("_before", F.coalesce(F.sum("_count").over(earlier), F.lit(0)) - F.col("_first"))
        .withColumn("size", F.sum("_count").over(Window.partitionBy("tree")))
    )
    # One row for each tree in each partition.
    starts = broadcast_if_small(runs.select("_part", "tree", "_before", "size"))
    numbered = placed.join(starts, ["_part", "tree"]).withColumn("n", F.col("_place") + F.col("_before"))
    return numbered.drop("_part", "_place", "_before", "_row")


def combine(*digests: str) -> str:
    return sha256("".join(digests).encode("ascii")).hexdigest()


def block_height(size: int, levels: int) -> int:
    """Height of the trees over the blocks of ``size`` leaves; a single leaf is its own top node."""
    return min(levels, (size - 1).bit_length())


def completed_nodes(leaves: list[str], height: int) -> list[str]:
    """All nodes of the tree over ``leaves``, each after its children; the top node comes last.

    A node without a sibling gets a parent of its own until ``height`` is reached.
    """
    log, waiting = [], [""] * height
    for i, node in enumerate(leaves):
        log.append(node)
        level, last = 0, i == len(leaves) - 1
        while level < height and (i & 1 or last):
            node = combine(waiting[level], node) if i & 1 else combine(node)
            log.append(node)
            level, i = level + 1, i >> 1
        if level < height:
            waiting[level] = node
    return log


def log_places(level: int, leaves: int) -> np.ndarray:
    """Places in the log of a tree's nodes on one level, from left to right.

    A subtree of ``k`` leaves that all have siblings holds ``2k - 1`` nodes, and
    those complete before leaf ``x`` starts are ``2x`` less the ones in binary ``x``.
    """
    first = np.arange(0, leaves, 1 << level)
    covered = np.minimum(1 << level, leaves - first)
    before = 2 * first - np.bitwise_count(first)
    size = sum(-(-covered // (1 << below)) for below in range(level + 1))
    return before + size - 1


def top_node(nodes: Column) -> Column:
    return F.lower(F.hex(F.substring(nodes, -DIGEST_BYTES, DIGEST_BYTES)))


def append_log(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The tiers of the log over ``tree, n, size, digest``, each ``tree, block, size, nodes``.

    ``nodes`` holds the digests of a block in log order; ``size`` is the number
    of leaves that the whole tree has in that tier.
    """

    def build(block: pa.Table) -> pa.Table:
        block = block.sort_by("n")
        size = block["size"][0].as_py()
        nodes = completed_nodes(block["digest"].to_pylist(), block_height(size, levels))
        values = [block["tree"][0].as_py(), block["n"][0].as_py() >> levels, size, bytes.fromhex("".join(nodes))]
        return pa.table([[value] for value in values], names=["tree", "block", "size", "nodes"])

    tiers = []
    while True:
        blocks = leaves.select("tree", "n", "size", "digest").groupBy("tree", F.shiftright("n", levels))
        schema = "tree string, block long, size long, nodes binary"
        tiers.append(write_table(blocks.applyInArrow(build, schema), "merkle_log"))
        if not tiers[-1].where(F.col("size") > 1 << levels).limit(1).count():
            return tiers
        size = F.shiftright(F.col("size") - 1, levels) + 1
        leaves = tiers[-1].select(
            "tree", F.col("block").alias("n"), size.alias("size"), top_node(F.col("nodes")).alias("digest")
        )


def proof_steps(nodes: list[str], leaves: int, height: int, wanted: np.ndarray, above: list[dict]) -> pa.Array:
    """Siblings on the way up from each wanted leaf of a block, then the steps ``above`` the block."""
    digests = list(nodes)
    left, right = (np.full((len(wanted), height + len(above)), -1) for _ in range(2))
    for level in range(height):
        places = log_places(level, leaves)
        sibling = wanted >> level ^ 1
        there = sibling < len(places)
        for side, odd in ((left, 0), (right, 1)):
            here = there & (sibling & 1 == odd)
            side[here, level] = places[sibling[here]]
    for level, step in enumerate(above, height):
        for side, digest in ((left, step["left"]), (right, step["right"])):
            if digest is not None:
                side[:, level] = len(digests)
                digests.append(digest)

    def taken(side: np.ndarray) -> pa.Array:
        places = side.reshape(-1)
        return pc.take(pa.array(digests, pa.string()), pa.array(np.maximum(places, 0), mask=places < 0))

    steps = pa.StructArray.from_arrays([taken(left), taken(right)], ["left", "right"])
    return pa.ListArray.from_arrays(np.arange(len(wanted) + 1, dtype=np.int32) * left.shape[1], steps)


def extend_proofs(rows: DataFrame, blocks: DataFrame, levels: int) -> DataFrame:
    """``rows`` with the ``proof`` that leads from leaf ``n`` of ``tree`` to the root.

    ``blocks`` are those of a tier with ``above``, the steps from each block up;
    their further columns are passed on to the rows.
    """
    passed_on = [f for f in blocks.schema if f.name not in ("tree", "block", "size", "nodes", "above")]

    def extend(mine: pa.Table, block: pa.Table) -> pa.Table:
        first = block.slice(0, 1).to_pylist()[0]
        text, step = first["nodes"].hex(), 2 * DIGEST_BYTES
        nodes = [text[i : i + step] for i in range(0, len(text), step)]
        start = first["block"] << levels
        leaves = min(1 << levels, first["size"] - start)
        wanted = mine["n"].to_numpy() - start
        steps = proof_steps(nodes, leaves, block_height(first["size"], levels), wanted, first["above"])
        mine = mine.append_column("proof", steps)
        for f in passed_on:
            mine = mine.append_column(f.name, pa.repeat(block[f.name][0], len(mine)))
        return mine

    schema = StructType([*rows.schema, StructField("proof", STEPS), *passed_on])
    grouped = rows.groupBy("tree", F.shiftright("n", levels))
    return grouped.cogroup(blocks.groupBy("tree", "block")).applyInArrow(extend, schema)


def prove(rows: DataFrame, tiers: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """``rows``, leaves of the log's first tier, with their proofs.

    ``above`` gives for the last block of each ``tree`` the steps that follow its top node.
    """
    for tier, below in zip(tiers[:0:-1], tiers[-2::-1]):
        inner = below.select("tree", F.col("block").alias("n"))
        proofs = extend_proofs(inner, tier.join(above, ["tree", "block"]), levels)
        above = proofs.withColumnsRenamed({"n": "block", "proof": "above"})
    return extend_proofs(rows, tiers[0].join(above, ["tree", "block"]), levels)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and a proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat_ws("", step["left"], node, step["right"]), 256))


def document_proofs(docs: DataFrame, claimed: Column | None = None, levels: int = LEVELS) -> DataFrame:
    """``doc_id, leaf, claimed, subroot, root, proof`` for every row of ``docs``.

    A leaf is the hash of ``doc_id, source, lang, n_chars`` and ``text``, null or
    not.  The documents of each language form a tree in order of ``doc_id``,
    rows without one first, and equal ids in order of their leaves; repeated rows
    are leaves of their own.  The languages' roots, null first, form the top tree.
    ``proof`` lists for each level the sibling to the ``left`` or ``right``, or
    neither.  ``claimed`` is an expression over ``docs`` for the leaf that someone
    claims to hold; where it is null, that is the leaf itself.
    Without rows the result is empty.  Further columns are left out.
    """
    claimed = F.lit(None).cast("string") if claimed is None else claimed
    digest = leaf_digest(*map(F.col, LEAF_FIELDS))
    rows = docs.select(
        "doc_id", field_text(F.col("lang")).alias("tree"), digest.alias("digest"), claimed.alias("claimed")
    )
    leaves = number_rows(rows, ["doc_id", "digest"])
    tiers = append_log(leaves, levels)
    language = F.when(F.col("tree") != "-", F.expr("substring(tree, instr(tree, ':') + 1)"))
    subroots = tiers[-1].select(
        F.lit("").alias("tree"), F.col("tree").alias("member"), language.alias("language"),
        top_node(F.col("nodes")).alias("digest"),
    )
    members = number_rows(subroots, ["language"])
    top = append_log(members, levels)
    root = top[-1].select("tree", "block", F.array().cast(STEPS).alias("above"), top_node(F.col("nodes")).alias("root"))
    above = prove(members, top, root, levels).select(
        F.col("member").alias("tree"), F.lit(0).cast("long").alias("block"),
        F.col("proof").alias("above"), F.col("digest").alias("subroot"), "root",
    )
    return prove(leaves, tiers, write_table(above, "subroot_proofs"), levels).select(
        "doc_id", F.col("digest").alias("leaf"), F.coalesce("claimed", "digest").alias("claimed"), "subroot", "root", "proof"
    )
