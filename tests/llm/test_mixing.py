import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyloom.llm import jobs, mixing
from tests.llm.rows import empty_documents, odd_documents


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def targets_by_resharing(sizes):
    """The rule in plain steps: share by weight, cap, share the excess again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, free, rest = {}, set(names), 1.5 * sum(sizes.values())
    while free:
        level = rest / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level > 2 * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in free}
        target |= {s: 2.0 * sizes[s] for s in full}
        rest -= sum(2 * sizes[s] for s in full)
        free -= full
    return target


def test_sizes_targets_and_limits(spark):
    docs = odd_documents(spark, 400)
    rows = mixing.words_taken(docs).collect()
    given = docs.collect()
    assert Counter((r.doc_id, r.size) for r in rows) == Counter((r.doc_id, len(words(r.text))) for r in given)
    assert all(r.taken <= 2 * r.size for r in rows)
    sizes = Counter()
    for r in given:
        sizes[r.source] += len(words(r.text))
    expected = targets_by_resharing(sizes)
    assert {(r.source_size, round(r.target, 3)) for r in rows} == {(sizes[s], round(expected[s], 3)) for s in sizes}
    taken = defaultdict(int)
    for r in rows:
        taken[r.source_size] += r.taken
    for s in sizes:
        assert taken[sizes[s]] == pytest.approx(expected[s], abs=2 * mixing.BLOCK_WORDS)


def test_reruns_agree_whatever_the_partitions(spark):
    docs = odd_documents(spark)
    first = Counter(map(tuple, mixing.words_taken(docs).collect()))
    again = Counter(map(tuple, mixing.words_taken(docs.repartition(7, "text")).collect()))
    assert first == again


def test_mixed_documents_hold_the_words_taken(spark):
    """Repeated rows and rows without an id included."""
    docs = odd_documents(spark)
    taken = Counter()
    for r in mixing.words_taken(docs).collect():
        taken[r.doc_id] += r.taken
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    count, texts = Counter(), defaultdict(Counter)
    for r in docs.collect():
        texts[r.doc_id] |= Counter(words(r.text))
    for r in mixed.collect():
        count[r.doc_id] += len(words(r.text))
        assert not Counter(words(r.text)) - texts[r.doc_id]
    assert count == +taken


def test_shards_vary_about_their_share(spark):
    docs = spark.createDataFrame([(i, "w " * 9000, "ab"[i % 2]) for i in range(400)], "doc_id long, text string, source string")
    sizes = mixing.measure(docs)
    slots = mixing.draw_slots(mixing.source_targets(sizes))
    counts = [r["count"] for r in slots.groupBy("shard", "source_no").count().collect()]
    total = slots.groupBy("source_no").count().collect()
    assert len(counts) == 2 * len({r.shard for r in slots.select("shard").distinct().collect()})
    assert len(set(counts)) > len(total)


def test_words_taken_by_shard(spark, scratch_dir):
    docs = spark.createDataFrame([(i, "w " * 9000, "ab"[i % 2]) for i in range(400)], "doc_id long, text string, source string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    rows = jobs.mix_documents(spark, scratch_dir).collect()
    assert all(r.taken == sum(s.words for s in r.shards) for r in rows)
    sizes = mixing.measure(docs)
    mix = mixing.mix_sources(sizes, mixing.source_targets(sizes))
    expected = {r.shard: r.words for r in mix.groupBy("shard").agg(F.sum("n_words").alias("words")).collect()}
    got = Counter()
    for r in rows:
        got.update({s.shard: s.words for s in r.shards})
    assert len(got) > 1 and got == expected


def test_no_words_at_all(spark):
    assert mixing.words_taken(empty_documents(spark)).collect() == []
    blank = spark.createDataFrame([(1, None, None), (2, " ", "a")], "doc_id long, text string, source string")
    assert sorted(map(tuple, mixing.words_taken(blank).collect())) == [(1, 0, 0, 0.0, 0), (2, 0, 0, 0.0, 0)]
