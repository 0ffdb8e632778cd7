import zlib
from collections import Counter, defaultdict

from tallyloom.llm import sharding
from tests.llm.rows import empty_documents, odd_documents


def by_shard(rows):
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    return shards


def test_every_row_has_a_slot(spark):
    docs = odd_documents(spark)
    rows = sharding.assign_shards(docs, shards=5).collect()
    expected = Counter()
    for r in docs.collect():
        data = (r.text or "").encode()
        expected[r.doc_id, len(data) + 16, zlib.crc32(data)] += 1
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == expected
    for own in by_shard(rows).values():
        assert sorted(r.slot for r in own) == list(range(len(own)))


def test_shards_are_even_and_keep_groups_together(spark):
    # 300 copies of one text are more than a shard holds; groups of three are not.
    texts = ["x" * 500] * 300 + [f"{i // 3} " + "y" * (i // 3 % 90) for i in range(6000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.assign_shards(docs, shards=10).collect()
    shards = by_shard(rows)
    share = sum(r.size for r in rows) / 10
    assert set(shards) == set(range(10))
    assert all(abs(sum(r.size for r in own) - share) < 0.02 * share for own in shards.values())
    homes = defaultdict(set)
    for r in rows:
        homes[texts[r.doc_id]].add(r.shard)
    assert [t for t, found in homes.items() if len(found) > 1] == ["x" * 500]


def test_reruns_agree(spark):
    docs = odd_documents(spark)
    assert set(sharding.assign_shards(docs).collect()) == set(sharding.assign_shards(docs.repartition(9)).collect())


def test_overfull_ranges_are_cut_again(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SAMPLES_PER_RANGE", 1)
    docs = spark.createDataFrame([(i, str(i)) for i in range(3000)], "doc_id long, text string")
    sizes = Counter(r.shard for r in sharding.assign_shards(docs, shards=4).collect())
    assert max(sizes.values()) - min(sizes.values()) < 20


def test_empty_table(spark):
    assert sharding.assign_shards(empty_documents(spark)).collect() == []
