import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa

from tallyloom.llm import jaccard_join
from tests.llm.rows import empty_documents, odd_documents
from tests.llm.test_near_dedup import components, edited, shingle_set


def check(docs):
    sets = {r.doc_id: shingle_set(r.text) for r in docs.collect() if r.doc_id is not None}
    links = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    expected = components(sets, links)
    rows = jaccard_join.similar_documents(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        if r.doc_id is None:
            assert r.component_id is None
        else:
            assert (r.doc_id, r.n_shingles, r.component_id) == (r.doc_id, len(sets[r.doc_id]), expected[r.doc_id])


def test_matches_brute_force_on_edited_copies(spark):
    """Groups with a common source, chains of edits, and a passage that many texts hold."""
    rng = random.Random(12)
    vocabulary = [f"w{i}" for i in range(3000)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    texts = []
    for group in range(40):
        source = " ".join(rng.choices(vocabulary, k=rng.choice([8, 40, 120, 400])))
        text = source
        for _ in range(6):
            text = edited(rng, text if group % 2 else source, rng.choice([0, 1, 2, 4]))
            texts.append(text)
    texts += [f"{passage} " + " ".join(rng.choices(vocabulary, k=rng.choice([5, 12, 60]))) for _ in range(150)]
    check(spark.createDataFrame([(i * 7 % 997, t) for i, t in enumerate(texts)], "doc_id long, text string"))


def test_odd_documents(spark):
    check(odd_documents(spark))
    assert jaccard_join.similar_documents(empty_documents(spark)).collect() == []


def test_shingles_are_dealt_out_before_they_are_grouped(spark, monkeypatch):
    """Tasks that make shingles would otherwise hold nearly all of them."""
    monkeypatch.setattr(jaccard_join, "ROWS_AT_ONCE", 3)  # texts with a common shingle are counted apart
    texts = ["a b c d e f", "a b c d e g", "a b c d e", "b c d e f", "", "h"]
    rows = spark.createDataFrame([(i, t.encode()) for i, t in enumerate([*texts, *texts[:1]])], "id long, text binary")
    counts = jaccard_join.shingle_counts(rows)
    before_exchange = counts._jdf.queryExecution().executedPlan().toString().partition("Exchange")[2]
    assert before_exchange and "Aggregate" not in before_exchange
    expected = Counter(r.key for r in jaccard_join.shingle_rows(rows).collect())
    assert sorted(map(tuple, counts.collect())) == sorted((k, n) for k, n in expected.items() if n > 1)
    assert sorted(expected.values()) == [1, 1, 3, 4]


def test_bounds_keep_every_similar_pair():
    rng = np.random.default_rng(8)
    for _ in range(200):
        n = int(rng.integers(1, 400))
        left = rng.choice(10**6, n, replace=False)
        changed = int(rng.integers(0, n // 9 + 1))
        right = np.concatenate([left[changed:], rng.integers(10**6, 2 * 10**6, changed)])
        overlap, union = n - changed, n + changed
        odd = [
            np.packbits((np.bincount(s % jaccard_join.PARTS, minlength=jaccard_join.PARTS) & 1).astype(np.uint8)).tobytes()
            for s in (left, right)
        ]
        rows = pa.table({
            "outside": [True, False], "id": [2, 1], "component_id": [2, 1], "home": [1, 1],
            "n": [n, n], "place": [changed + 1, changed + 1], "odd": odd,
        })
        if 100 * overlap >= 80 * union:
            for closest_only in (True, False):
                assert jaccard_join.possible_pairs(closest_only, rows, [0, 2]).to_pylist() == [{"a": 2, "b": 1}]
