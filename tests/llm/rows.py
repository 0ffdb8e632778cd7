"""Small corpora for the tests; all texts are made up."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long, keep_id long, size long"


def odd_documents(spark, n: int = 60):
    """Documents with nulls, blank and long texts, repeats, and columns named like results."""
    rng = random.Random(7)
    words = ["alpha", "Beta,", "gamma's", "żółć", "ΣΑΣ", "12", "über", "é", "😀", "<|endoftext|>"]
    texts = [None, "", " \n\t ", "one", "one ", "one", "a\x0bb", "a b", "a b", "word " * 30_000]
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 200))) for _ in range(n)]
    texts += texts[12:20] + [t.replace(" ", "\r\n") for t in texts[20:24]]
    sources = ["web", "books", "Ünicode", None, "", "code", "web", "web"]
    rows = [
        (1000 - i if i % 31 else None, t, "en" if i % 5 else None, sources[i % len(sources)], None, 1, 2)
        for i, t in enumerate(texts)
    ]
    rows.append(rows[15])
    return spark.createDataFrame(rows, DOCS)


def empty_documents(spark):
    return spark.createDataFrame([], DOCS)
