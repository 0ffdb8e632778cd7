import random
import re
import tracemalloc
from itertools import combinations

import numpy as np

from tallyloom.llm import minhash
from tallyloom.llm.components import connected_components
from tallyloom.llm.near_dedup import key_leaders, near_duplicates
from tests.llm.rows import empty_documents, odd_documents


def shingle_set(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def brute_force(docs):
    sets = {r.doc_id: shingle_set(r.text) for r in docs.collect() if r.doc_id is not None}
    links = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    return sets, components(sets, links)


def edited(rng, text, changes):
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def check(docs):
    sets, expected = brute_force(docs)
    rows = near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        if r.doc_id is None:
            assert (r.component_id, r.kept) == (None, True)
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (
                len(sets[r.doc_id]), expected[r.doc_id], expected[r.doc_id] == r.doc_id,
            )


def test_matches_brute_force_on_edited_copies(spark):
    """Groups with a common source, chains of edits, and a passage that many texts hold."""
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(3000)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    texts = []
    for group in range(40):
        source = " ".join(rng.choices(vocabulary, k=rng.choice([8, 40, 120, 400])))
        text = source
        for copy in range(6):
            text = edited(rng, text if group % 2 else source, rng.choice([0, 1, 2, 5]))
            texts.append(text)
    texts += [f"{passage} " + " ".join(rng.choices(vocabulary, k=rng.choice([5, 20, 60]))) for _ in range(150)]
    check(spark.createDataFrame([(i * 7 % 997, t) for i, t in enumerate(texts)], "doc_id long, text string"))


def test_odd_documents(spark):
    check(odd_documents(spark))
    assert near_duplicates(empty_documents(spark)).collect() == []


def test_close_signatures_always_share_a_key():
    rng = np.random.default_rng(4)
    most = minhash.CHUNKS * (minhash.CHUNK_ERRORS + 1) - 1
    for _ in range(300):
        pair = np.tile(rng.integers(0, 256, minhash.VALUES, dtype=np.uint8), (2, 1))
        pair[1, rng.choice(minhash.VALUES, most, replace=False)] ^= 85
        keys = minhash.chunk_keys(pair)
        assert set(keys[0]) & set(keys[1])


def test_keys_are_dealt_out_before_they_are_grouped(spark):
    """Tasks that make keys would otherwise hold nearly all of them."""
    leaders = key_leaders(spark.createDataFrame([(1, 5), (2, 4), (1, 3), (3, 3), (3, 3)], "key long, id long"))
    before_exchange = leaders._jdf.queryExecution().executedPlan().toString().partition("Exchange")[2]
    assert before_exchange and "Aggregate" not in before_exchange
    assert sorted(map(tuple, leaders.collect())) == [(1, 3), (3, 3)]


def test_components_of_random_graphs(spark):
    rng = random.Random(2)
    for n, m in ((50, 30), (200, 210)):
        links = [(rng.randrange(n), rng.randrange(n)) for _ in range(m)] + [(i, i + 1) for i in range(1000, 1040)]
        nodes = {x for a, b in links if a != b for x in (a, b)}
        got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
        assert sorted(map(tuple, got)) == sorted(components(nodes, [p for p in links if p[0] != p[1]]).items())
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_signatures_of_long_texts_need_little_memory():
    hashes = np.arange(1, 500_001, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    tracemalloc.start()
    long = minhash.signature(hashes, minhash.LONG_VALUES)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20
    parts = [np.frombuffer(minhash.signature(part, minhash.LONG_VALUES), np.uint8) for part in (hashes[:9000], hashes[9000:])]
    assert all(value in pair for value, pair in zip(long, zip(*parts)))
