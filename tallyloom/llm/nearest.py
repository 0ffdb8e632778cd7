"""Approximate nearest neighbours by cross-polytope hashing.

Fast pseudorandom rotations (sign flips and Hadamard transforms) turn a unit
vector, and its cell in a hash table is the signed axis it then lies closest to.
Large collections add some axes of a second rotation, so cells stay small.  A
query probes the cells whose axes it is closest to, in several tables, and all
vectors found there are ranked by their exact inner product.

Inner products also depend on length, so vectors of similar length form layers
with cells of their own, and a query probes every layer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.common import write_table
from tallyloom.operators.ranking import top_k_per_group

TABLES = 6
ROWS_PER_CELL = 2_000
# Cells probed per table if each axis is a cell; more for finer cells and for
# small collections, whose nearest vectors lie farther away.
PROBES = 12
PROBED_ROWS = 1_500
ROWS_PER_PART = 8_192
LAYER_RATIO = 1.25
CELL = ["layer", "hash_table", "cell", "part"]


@dataclass(frozen=True)
class Hashing:
    """Sizes of the hash tables for ``rows`` vectors of ``dimension`` numbers."""

    dimension: int
    rows: int

    @property
    def width(self) -> int:
        return 1 << max(1, (self.dimension - 1).bit_length())

    @property
    def second_axes(self) -> int:
        """Axes taken of a second rotation: a power of two, or none."""
        wanted = self.rows / ROWS_PER_CELL / (2 * self.width)
        return 0 if wanted < 2 else min(self.width, 1 << int(np.log2(wanted / 2)))

    @property
    def cells(self) -> int:
        return 2 * self.width * max(1, 2 * self.second_axes)

    @property
    def probes(self) -> int:
        finer = self.cells / (2 * self.width)
        few = self.cells * PROBED_ROWS / max(1, self.rows)
        return min(self.cells, int(np.ceil(max(PROBES * finer**0.8, few))))

    def closeness(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """How close each vector lies to the axes of each cell."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        padded = np.zeros((len(unit), self.width))
        padded[:, : self.dimension] = unit
        signs = np.random.default_rng(table).choice([-1.0, 1.0], (2, 3, self.width))
        first = rotate(padded, signs[0])
        first = np.concatenate([first, -first], axis=1)
        if not self.second_axes:
            return first
        second = rotate(padded, signs[1])[:, : self.second_axes]
        second = np.concatenate([second, -second], axis=1)
        return (first[:, :, None] + second[:, None, :]).reshape(len(unit), -1)


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three rounds of sign flips, each followed by a fast Hadamard transform."""
    n, width = vectors.shape
    for flips in signs:
        vectors, half = vectors * flips, 1
        while half < width:
            pairs = vectors.reshape(n, -1, 2, half)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
            half *= 2
        vectors = vectors.reshape(n, width) / np.sqrt(width)
    return vectors


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def into_cells(vectors: DataFrame, hashing: Hashing, probes: int) -> DataFrame:
    """``group_id, layer, vector, hash_table, cell``: each vector in its ``probes`` closest cells of each table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, (1 << 22) // hashing.cells)
            for at in range(0, batch.num_rows, step):
                rows = batch.slice(at, step)
                matrix = as_matrix(rows.column(2))
                for table in range(TABLES):
                    near = np.argpartition(-hashing.closeness(matrix, table), probes - 1, axis=1)[:, :probes]
                    repeated = rows.take(pa.array(np.repeat(np.arange(len(matrix)), probes)))
                    cells = near.reshape(-1).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [*repeated.columns, pa.array(np.full(len(cells), table, np.int32)), pa.array(cells)],
                        names=["group_id", "layer", "vector", "hash_table", "cell"],
                    )

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.select("group_id", "layer", "vector").mapInArrow(
        run, f"group_id long, layer int, vector {kind}, hash_table int, cell int"
    )


def usable(vector: Column) -> Column:
    """Finite numbers only, and not all of them zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def length_layer(vector: Column) -> Column:
    squares = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    return F.round(F.log(F.sqrt(squares)) / np.log(LAYER_RATIO)).cast("int")


def best_in_cell(k: int):
    """Ranks the vectors of a cell for each query that probes it; ties at the end all stay."""

    def run(stored: pa.Table, queries: pa.Table) -> pa.Table:
        ids, query_ids = stored["group_id"].to_numpy(), queries["group_id"].to_numpy()
        found = []
        if len(ids) and len(query_ids):
            vectors, wanted = as_matrix(stored["vector"]), as_matrix(queries["vector"])
            for at in range(0, len(wanted), 1024):
                scores = wanted[at : at + 1024] @ vectors.T
                least = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
                row, column = np.nonzero(scores >= least[:, None])
                found.append((query_ids[at + row], ids[column], scores[row, column]))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(columns, names=["asks", "group_id", "score"])

    return run


def nearest(rows: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` largest inner products found for each query.

    ``rows`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries
    among them.  A query is compared with all rows but its own; equal scores
    rank by ``vec_id``.  Rows without ``vec_id``, with null, zero or not
    wholly finite vectors, or with a length other than the most frequent one
    take no part, and repeated rows count once.

    Equal vectors are searched for, and found, as one.
    """
    vectors = rows.select("vec_id", F.col("embedding").alias("vector"), F.size("embedding").alias("dimension")).where(
        F.col("vec_id").isNotNull() & usable(F.col("embedding"))
    )
    sizes = vectors.groupBy("dimension").count().orderBy(F.desc("count"), "dimension").first()
    dimension = sizes["dimension"] if sizes else 1
    vectors = write_table(vectors.where(F.col("dimension") == dimension).select("vec_id", "vector").distinct(), "vectors")
    # One more than asked for, as a query may be among the members itself.
    members = top_k_per_group(vectors, ["vector"], [F.col("vec_id")], k + 1)
    groups = write_table(
        members.groupBy("vector")
        .agg(F.min("vec_id").alias("group_id"), F.collect_list("vec_id").alias("members"))
        .withColumn("layer", length_layer(F.col("vector"))),
        "vector_groups",
    )
    queries = write_table(
        vectors.where(is_query).join(groups.select("vector", "group_id"), "vector").select("vec_id", "group_id"),
        "queries",
    )
    hashing = Hashing(dimension, groups.count())

    stored = write_table(into_cells(groups, hashing, probes=1), "vector_cells")
    parts = stored.groupBy("layer", "hash_table", "cell").agg(
        F.expr(f"int(count(*) div {ROWS_PER_PART}) + 1").alias("parts")
    )
    stored = stored.join(parts, CELL[:3]).withColumn("part", F.expr("int(pmod(xxhash64(group_id), parts))")).drop("parts")
    asked = groups.join(queries.select("group_id").distinct(), "group_id", "left_semi")
    layers = groups.select("layer").distinct()
    asked = asked.drop("layer").join(F.broadcast(layers))  # a few hundred layers at most
    asked = (
        into_cells(asked, hashing, hashing.probes)
        .join(parts, CELL[:3])
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .drop("parts")
    )
    found = (
        stored.groupBy(*CELL)
        .cogroup(asked.groupBy(*CELL))
        .applyInArrow(best_in_cell(k + 1), "asks long, group_id long, score double")
        .repartition("asks")
        .dropDuplicates(["asks", "group_id"])
    )
    by_score = [F.desc("score"), F.col("vec_id")]
    best = top_k_per_group(found, ["asks"], [F.desc("score"), F.col("group_id")], k + 1).drop("rank")
    best = best.join(groups.select("group_id", "members"), "group_id").select(
        "asks", "score", F.explode("members").alias("vec_id")
    )
    best = top_k_per_group(best, ["asks"], by_score, k + 1).drop("rank")
    answers = (
        queries.select(F.col("vec_id").alias("query_id"), F.col("group_id").alias("asks"))
        .join(best, "asks")
        .where("query_id <> vec_id")
    )
    return top_k_per_group(answers, ["query_id"], by_score, k).select("query_id", "rank", "vec_id", "score")
