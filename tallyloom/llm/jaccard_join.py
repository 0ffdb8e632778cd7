"""An exact similarity join of documents on their sets of five-word shingles.

All shingles are put into one order, rarest first.  Two sets that share 80 per cent
of their union then share a shingle near the beginning, so only these prefixes
are joined.  A shingle that no other set has can't be the shared one, which
leaves most documents without any prefix.  Before their full sets are compared,
pairs must pass three bounds: on the sizes of the sets, on the number of
shingles after the shared one, and on how many must differ because a part of
one set is odd in size and the same part of the other even.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tallyloom.llm.common import flat_map_rows, forget_kept, mark_members, text_bytes, write_table
from tallyloom.llm.components import as_pairs, linked_components
from tallyloom.llm.minhash import shingles

SIMILARITY = 80  # per cent of the union
PARTS = 2048
ROWS_AT_ONCE = 1 << 16


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, digest`` of each row; ``digest`` is null for empty sets."""

    def make():
        forget_kept()

        def row(doc_id, text):
            hashes = shingles(text)
            yield doc_id, len(hashes), xxhash.xxh3_128_digest(hashes) if len(hashes) else None

        return row

    rows = docs.select(F.col("doc_id").cast("bigint"), text_bytes().alias("text"))
    return flat_map_rows(rows, make, "doc_id long, n_shingles long, digest binary")


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``id, text`` of the documents in ``ids``, and of some others."""
    rows = docs.select(F.col("doc_id").cast("bigint").alias("id"), text_bytes().alias("text")).where("id IS NOT NULL")
    return mark_members(rows, ids, ["id"], "wanted").where("wanted").select("id", "text")


def map_shingles(texts: DataFrame, arrays: Callable[..., tuple[np.ndarray, ...]], schema: str) -> DataFrame:
    """The columns that ``arrays(keys, ids)`` makes of the shingles of a few texts at a time."""
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def joined() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(a) for a in arrays(keys, ids)], names=names)

        ids, keys, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                keys.append(shingles(text.as_py()))
                held += len(keys[-1])
                if held >= ROWS_AT_ONCE:
                    yield joined()
                    ids, keys, held = [], [], 0
        if held:
            yield joined()

    return texts.mapInArrow(run, schema)


def shingle_rows(texts: DataFrame) -> DataFrame:
    """``key, id``: every shingle of every text."""

    def arrays(keys, ids):
        return np.concatenate(keys).view(np.int64), np.repeat(ids, [len(k) for k in keys])

    return map_shingles(texts, arrays, "key long, id long")


def shingle_counts(texts: DataFrame) -> DataFrame:
    """``key, docs`` for shingles of several texts.

    Most shingles have one text, so a task that grouped its shingles before dealing
    them out would hold nearly all of them.  They are counted for a few texts at a
    time, which leaves few rows of a very common one, and sorted where they arrive.
    """

    def arrays(keys, ids):
        return np.unique(np.concatenate(keys).view(np.int64), return_counts=True)

    docs = F.sum("docs").over(Window.partitionBy("key"))
    counts = map_shingles(texts, arrays, "key long, docs long")
    return counts.select("key", docs.alias("docs")).where("docs > 1").distinct()


def rare_prefixes(texts: DataFrame, sets: DataFrame) -> DataFrame:
    """``key, id, n, place, leader``: the shared shingles among the first of each set, rarest first.

    ``place`` counts from 1 over all ``n`` shingles of the set; the smallest id
    leads each shingle.
    """
    counts = write_table(shingle_counts(texts), "shingle_counts")
    shared = mark_members(shingle_rows(texts), counts, ["key"], "shared").where("shared").join(counts, "key")
    ordered = shared.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("docs", "key"))).alias("shingles"))
    unique = F.col("n") - F.size("shingles")
    length = F.col("n") - F.expr(f"({SIMILARITY} * n + 99) div 100") + 1 - unique
    prefixes = write_table(
        ordered.join(sets.select("id", "n"), "id")
        .where(length > 0)
        .select("id", "n", unique.alias("unique"), F.posexplode(F.slice("shingles", F.lit(1), length.cast("int"))))
        .select("col.key", "id", "n", (F.col("unique") + F.col("pos") + 1).alias("place")),
        "rare_prefixes",
    )
    leaders = prefixes.groupBy("key").agg(F.min("id").alias("leader"), F.count(F.lit(1)).alias("docs"))
    return write_table(prefixes.join(leaders.where("docs > 1").drop("docs"), "key"), "joined_prefixes")


def full_sets(texts: DataFrame) -> DataFrame:
    """``id, hashes, odd`` of each text; a bit of ``odd`` tells whether a part of the set is odd in size."""

    def make():
        def row(doc_id, text):
            hashes = shingles(text)
            odd = np.bincount((hashes % np.uint64(PARTS)).astype(np.int64), minlength=PARTS) & 1
            yield doc_id, hashes.tobytes(), np.packbits(odd.astype(np.uint8)).tobytes()

        return row

    return write_table(flat_map_rows(texts, make, "id long, hashes binary, odd binary"), "full_sets")


def least_overlap(sizes: np.ndarray) -> np.ndarray:
    """Shingles that two similar sets of so many shingles together have in common at least."""
    return -(-SIMILARITY * sizes // (100 + SIMILARITY))


def possible_pairs(closest_only: bool, rows: pa.Table, borders: list[int]) -> pa.RecordBatch:
    """Pairs of an outside row and another row of its group in another component that pass all bounds.

    With ``closest_only``, each outside row brings the partner with the smallest
    difference in parts.
    """
    names = ("outside", "id", "component_id", "home", "n", "place")
    outside, ids, components, homes, sizes, places = (rows[c].to_numpy() for c in names)
    odd = np.frombuffer(b"".join(rows["odd"].to_pylist()), np.uint64).reshape(len(rows), -1)
    found = []
    for start, end in zip(borders, borders[1:]):
        mine = np.arange(start, end)
        others = mine[~outside[mine]]
        for i in mine[outside[mine]]:
            elsewhere = others[components[others] != components[i]]
            if not closest_only:
                elsewhere = elsewhere[(components[elsewhere] == homes[i]) | (ids[elsewhere] < ids[i])]
            least, most = np.minimum(sizes[elsewhere], sizes[i]), np.maximum(sizes[elsewhere], sizes[i])
            elsewhere = elsewhere[100 * least >= SIMILARITY * most]
            overlap = least_overlap(sizes[elsewhere] + sizes[i])
            after = np.minimum(sizes[elsewhere] - places[elsewhere], sizes[i] - places[i])
            elsewhere, overlap = elsewhere[after + 1 >= overlap], overlap[after + 1 >= overlap]
            differences = np.bitwise_count(odd[elsewhere] ^ odd[i]).sum(axis=1, dtype=np.int64)
            close = differences <= sizes[elsewhere] + sizes[i] - 2 * overlap
            elsewhere, differences = elsewhere[close], differences[close]
            if closest_only and len(elsewhere):
                elsewhere = elsewhere[[differences.argmin()]]
            found += [(max(ids[i], ids[j]), min(ids[i], ids[j])) for j in elsewhere]
    return as_pairs(found)


@F.pandas_udf(BooleanType())
def similar(left: pd.Series, right: pd.Series) -> pd.Series:
    """Whether two full sets share enough of their union."""

    def check(a: bytes, b: bytes) -> bool:
        a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
        return len(np.intersect1d(a, b, assume_unique=True)) >= least_overlap(len(a) + len(b))

    return pd.Series([check(a, b) for a, b in zip(left, right)], dtype=bool)


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("hashes").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("hashes").alias("right"))
    return write_table(
        pairs.join(left, "a").join(right, "b").where(similar("left", "right")).select("a", "b"), "confirmed_links"
    )


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Documents are linked if their sets of five-word shingles share 80 per cent
    of their union; no link is missed.  ``component_id`` is the smallest
    ``doc_id`` that links lead to.  A text of fewer than five words is one
    shingle; one without words has none and no links.  Rows without ``doc_id``
    have no links and no component; rows that share one count as one document.
    Further columns are left out.
    """
    described = write_table(describe(docs), "shingle_sets")
    # Documents with equal sets are one from here on.
    sets = write_table(
        described.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n")),
        "distinct_sets",
    )
    prefixes = rare_prefixes(texts_of(docs, sets), sets)
    full = full_sets(texts_of(docs, prefixes.select("id").distinct()))
    details = full.select("id", "odd")
    rounds = [(prefixes, details, partial(possible_pairs, closest_only)) for closest_only in (True, False)]
    components = linked_components(prefixes, rounds, lambda pairs: confirmed(pairs, full))
    classes = (
        sets.join(components, "id", "left")
        .select("digest", F.coalesce("component_id", "id").alias("component_id"))
    )
    linked = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        described.withColumn("digest", F.coalesce("digest", F.col("doc_id").cast("string").cast("binary")))
        .join(classes, "digest", "left")
        .select("doc_id", "n_shingles", linked.alias("component_id"))
    )
