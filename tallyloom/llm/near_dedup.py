"""Near-duplicate documents by a multi-index join of MinHash signatures.

Documents whose signatures share a key become candidates, and a candidate pair
is linked if its full shingle sets are similar enough.  To find all components
without listing all pairs of a large group, each key first compares its
documents with one of them only.  What that leaves in different components is
then compared pair by pair, by signature first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tallyloom.llm import minhash
from tallyloom.llm.common import flat_map_rows, forget_kept, mark_members, text_bytes, write_table
from tallyloom.llm.components import as_pairs, linked_components

SIMILARITY = 75  # per cent of the union
HASH_BYTES = 5


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, digest, signature`` of each row; the last two are null for empty sets."""

    def make():
        forget_kept()

        def row(doc_id, text):
            hashes = minhash.shingles(text)
            if len(hashes):
                yield doc_id, len(hashes), xxhash.xxh3_128_digest(hashes), minhash.signature(hashes)
            else:
                yield doc_id, 0, None, None

        return row

    rows = docs.select(F.col("doc_id").cast("bigint"), text_bytes().alias("text"))
    return flat_map_rows(rows, make, "doc_id long, n_shingles long, digest binary, signature binary")


def signature_keys(sets: DataFrame) -> DataFrame:
    """``key, id``: the keys under which each signature is found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                rows = batch.slice(at, 2048)
                keys = minhash.chunk_keys(as_signatures(rows.column(1)))
                ids = np.repeat(rows.column(0).to_numpy(), keys.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(keys.reshape(-1)), pa.array(ids)], names=["key", "id"])

    return sets.select("id", "signature").mapInArrow(run, "key long, id long")


def as_signatures(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def key_leaders(keys: DataFrame) -> DataFrame:
    """``key, leader`` for keys of several ids; the smallest id leads.

    Most keys have one id, so a task that grouped its keys before dealing them out would hold nearly all of them.
    A single key has few of the rows, however many documents share it: each document has many keys.
    """
    groups = keys.repartition("key").groupBy("key")
    return groups.agg(F.min("id").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")


def shared_keys(sets: DataFrame) -> DataFrame:
    """``key, id, leader`` for keys of several ids."""
    keys = signature_keys(sets)
    leaders = write_table(key_leaders(keys), "key_leaders")
    # Most keys have a single document; the filter spares them the join.
    shared = mark_members(keys, leaders, ["key"], "shared").where("shared").drop("shared")
    return write_table(shared.join(leaders, "key"), "shared_keys")


def full_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``id, hashes, signature`` of the documents in ``ids``.

    ``hashes`` has five bytes for each shingle; the signature is a long one.
    """

    def make():
        def row(doc_id, text):
            hashes = minhash.shingles(text)
            if len(hashes):
                short = (hashes >> np.uint64(64 - 8 * HASH_BYTES)).astype("<u8").view(np.uint8)
                packed = short.reshape(-1, 8)[:, :HASH_BYTES].tobytes()
                yield doc_id, packed, minhash.signature(hashes, minhash.LONG_VALUES)

        return row

    rows = docs.select(F.col("doc_id").cast("bigint").alias("id"), text_bytes().alias("text"))
    wanted = mark_members(rows, ids, ["id"], "wanted").where("wanted").select("id", "text")
    return write_table(flat_map_rows(wanted, make, "id long, hashes binary, signature binary"), "full_sets")


@F.pandas_udf(BooleanType())
def similar(left: pd.Series, right: pd.Series) -> pd.Series:
    """Whether two full sets share enough of their union."""

    def numbers(packed: bytes) -> np.ndarray:
        wide = np.zeros((len(packed) // HASH_BYTES, 8), np.uint8)
        wide[:, :HASH_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, HASH_BYTES)
        return wide.view("<u8").reshape(-1)

    def check(a: bytes, b: bytes) -> bool:
        least, most = sorted((len(a) // HASH_BYTES, len(b) // HASH_BYTES))
        if 100 * least < SIMILARITY * most:
            return False
        union = len(np.union1d(numbers(a), numbers(b)))
        return 100 * (least + most - union) >= SIMILARITY * union

    return pd.Series([check(a, b) for a, b in zip(left, right)], dtype=bool)


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("hashes").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("hashes").alias("right"))
    return write_table(
        pairs.join(left, "a").join(right, "b").where(similar("left", "right")).select("a", "b"), "confirmed_links"
    )


def similar_signatures(closest_only: bool, rows: pa.Table, borders: list[int]) -> pa.RecordBatch:
    """Pairs of an outside row and another row of its group in another component, with similar signatures.

    With ``closest_only``, each outside row brings its closest partner.  Otherwise
    a pair that shares several keys is given under the first only, and of two
    outside rows only the one with the larger id brings the other.
    """
    key, outside, ids, components, homes = (rows[c].to_numpy() for c in ("key", "outside", "id", "component_id", "home"))
    signatures = as_signatures(rows["signature"])
    most = minhash.allowed_differences(signatures.shape[1], SIMILARITY / 100)
    keys = None if closest_only else minhash.chunk_keys(signatures[:, : minhash.VALUES])
    found = []
    for start, end in zip(borders, borders[1:]):
        mine = np.arange(start, end)
        others = mine[~outside[mine]]
        for i in mine[outside[mine]]:
            elsewhere = others[components[others] != components[i]]
            if not closest_only:
                elsewhere = elsewhere[(components[elsewhere] == homes[i]) | (ids[elsewhere] < ids[i])]
            if not len(elsewhere):
                continue
            differences = (signatures[elsewhere] != signatures[i]).sum(axis=1)
            if closest_only:
                nearest = differences.argmin()
                close = elsewhere[[nearest]] if differences[nearest] <= most else elsewhere[:0]
            else:
                close = elsewhere[differences <= most]
                close = close[keys[i, (keys[close] == keys[i]).argmax(axis=1)] == key[i]]
            found += [(max(ids[i], ids[j]), min(ids[i], ids[j])) for j in close]
    return as_pairs(found)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked if their sets of five-word shingles share 75 per cent
    of their union.  ``component_id`` is the smallest ``doc_id`` that links
    lead to, and that document stays.  A text of fewer than five words is one
    shingle; one without words has none and no links.  Rows without ``doc_id``
    have no links and stay; rows that share one count as one document.  Further
    columns are left out.
    """
    described = write_table(describe(docs), "shingle_sets")
    # Documents with equal sets are one from here on.
    sets = write_table(
        described.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest", "signature")
        .agg(F.min("doc_id").alias("id")),
        "distinct_sets",
    )
    shared = shared_keys(sets)
    hashes = full_sets(docs, shared.select("id").distinct())
    # One key of each chunk is enough to find close partners.
    main_keys = shared.where(F.shiftright("key", minhash.KEY_POSITION_BIT) % minhash.CHUNK == 0)
    rounds = [
        (main_keys, sets.select("id", "signature"), partial(similar_signatures, True)),
        (shared, hashes.select("id", "signature"), partial(similar_signatures, False)),
    ]
    components = linked_components(shared, rounds, lambda pairs: confirmed(pairs, hashes))
    classes = (
        sets.join(components, "id", "left")
        .withColumn("component_id", F.coalesce("component_id", "id"))
        .select("digest", "component_id")
    )
    linked = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        described.withColumn("digest", F.coalesce("digest", F.col("doc_id").cast("string").cast("binary")))
        .join(classes, "digest", "left")
        .select("doc_id", "n_shingles", linked.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
