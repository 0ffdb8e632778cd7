import random
import re
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from tallyloom.llm.fill_in_middle import SkipList, fill_in_middle, restored
from tests.llm.rows import empty_documents, odd_documents


def expected(doc_id, text):
    """Form, cuts and output, from the text's list of characters."""
    text = text or ""
    draws = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(draws[8 * k : 8 * k + 8], 16) for k in range(4))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(text), "plain", None, None, text
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_skip_list_adds_up_widths():
    rng = np.random.default_rng(5)
    for n in (0, 1, 15, 16, 17, 200, 5000):
        widths = rng.integers(1, 9, n)
        before = np.concatenate([[0], np.cumsum(widths)])
        units = SkipList(widths)
        assert [units.code_points_before(rank) for rank in range(n + 1)] == before.tolist()


def test_matches_cuts_by_list_index(spark):
    docs = odd_documents(spark)
    marked = spark.createDataFrame(
        [(5000 + i, t, None, None, None, 1, 2) for i, t in enumerate(["a <M> b", "<P", "<S><", "M>x" * 40, "é<P>"] * 8)],
        docs.schema,
    )
    docs = docs.union(marked)
    moved = fill_in_middle(docs).withColumn("restored", restored(F.col("output"), F.col("form"))).collect()
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    assert [tuple(r)[:-1] for r in moved] == [(doc_id, *expected(doc_id, text)) for doc_id, text in texts]
    assert [r.restored for r in moved] == [text or "" for _, text in texts]
    assert {r.form for r in moved} == {"plain", "psm", "spm"}
    assert fill_in_middle(empty_documents(spark)).collect() == []


def test_cuts_between_words(spark):
    rng = random.Random(1)
    texts = [" ".join(f"w{rng.randrange(99)}" for _ in range(rng.randint(1, 90))) + " \n" * (i % 3) for i in range(50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    moved = fill_in_middle(docs, unit=r"\S+\s*").withColumn("restored", restored(F.col("output"), F.col("form"))).collect()
    for r, text in zip(moved, texts):
        assert r.restored == text and r.n == len(text.split())
        if r.form != "plain":
            borders = {0, len(text), *(m.start() for m in re.finditer(r"\S+", text))}
            assert {r.prefix_chars, r.prefix_chars + r.middle_chars} <= borders
