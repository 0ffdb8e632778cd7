from __future__ import annotations

import pytest

from tallyloom.operators import words
from tests.fixtures import line_frame

TEXT = ["The cat, the other cat.", "", "THE\tend"]


@pytest.fixture(scope="module")
def lines(spark):
    return line_frame(spark, TEXT, "doc.txt")


def counts(df):
    return {r["word"]: r["n"] for r in df.collect()}


def test_default_settings(lines):
    cleaned = words.cleaned_lines(lines)
    assert counts(words.word_count(cleaned)) == {w: 1 for w in ["The", "cat,", "the", "other", "cat.", "THE", "end"]}
    assert words.token_total(cleaned).collect()[0]["input_words"] == 7


def test_lower_case(lines):
    cleaned = words.cleaned_lines(lines, lower_case=True)
    assert counts(words.word_count(cleaned)) == {"the": 3, "cat,": 1, "other": 1, "cat.": 1, "end": 1}


def test_patterns_apply_after_lower_casing_in_order(lines):
    cleaned = words.cleaned_lines(lines, ["[.,]", "the"], lower_case=True)
    assert counts(words.word_count(cleaned)) == {"cat": 2, "or": 1, "end": 1}
    assert words.token_total(cleaned).collect()[0]["input_words"] == 4


def test_tokens_split_only_on_five_characters(spark):
    # Made-up line mixing separators that split and ones that stay inside tokens.
    line = "a\x0bb c d\fe\rf​g"
    got = counts(words.word_count(words.cleaned_lines(line_frame(spark, [line]))))
    assert got == {"a\x0bb": 1, "c d": 1, "e": 1, "f​g": 1}


def test_lower_case_follows_unicode_rules(spark):
    got = counts(words.word_count(words.cleaned_lines(line_frame(spark, ["İ ẞ Vo vo"]), lower_case=True)))
    assert got == {"i̇": 1, "ß": 1, "vo": 2}


def test_copies_count_once(spark):
    lines = line_frame(spark, ["vo vo"]).unionByName(line_frame(spark, ["vo vo"]))
    assert counts(words.word_count(words.cleaned_lines(lines))) == {"vo": 2}


def test_pattern_removal_counts_follow_the_chain(spark):
    lines = line_frame(spark, ["aXbXc", "XX", "qq"])
    got = {r["pattern"]: r["matches"] for r in words.pattern_removals(lines, [(1, "X"), (2, "ab"), (3, "^q"), (4, "x*")]).collect()}
    assert got == {"X": 4, "ab": 1, "^q": 1, "x*": 0}


def test_heavy_hitters_within_bound(spark):
    import random

    rng = random.Random(3)
    vocab = [f"w{i}" for i in range(3000)]
    weights = [1.0 / (i + 1) for i in range(3000)]
    text = [" ".join(rng.choices(vocab, weights, k=50)) for _ in range(2000)]
    cleaned = words.cleaned_lines(line_frame(spark, text).repartition(4))
    exact = counts(words.word_count(cleaned))
    total = sum(exact.values())
    est = {r["word"]: r["est_n"] for r in words.heavy_hitters(cleaned, 20, capacity=500).collect()}
    assert len(est) == 20
    for word, n in est.items():
        assert abs(exact[word] - n) <= 0.001 * total
    twentieth = sorted(exact.values(), reverse=True)[19]
    for word, n in exact.items():
        if n > twentieth + 0.002 * total:
            assert word in est


def test_distinct_estimate_within_five_percent(spark):
    text = [" ".join(f"t{i}-{j}" for j in range(20)) for i in range(500)]
    cleaned = words.cleaned_lines(line_frame(spark, text))
    est = words.distinct_words_estimate(cleaned).collect()[0]["distinct_words"]
    assert abs(est - 10_000) <= 500
