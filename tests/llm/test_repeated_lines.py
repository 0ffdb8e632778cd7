import random

from tallyloom.llm.repeated_lines import RUN_WORDS, drop_repeated_runs
from tests.llm.rows import empty_documents, odd_documents


def lines(rng, n, words=12):
    return [" ".join(f"w{rng.randrange(10**5)}" for _ in range(words)) for _ in range(n)]


def brute_force(texts):
    """Compare every place with every earlier one; cut the longest equal runs."""
    before, result = [], {}
    for doc_id, text in sorted(texts.items()):
        own = text.split("\n")
        drop = set()
        for earlier in [*before, own]:
            for shift in range(-len(own) + 1, len(earlier)):
                run = []
                for i in range(len(own) + 1):
                    j = i + shift
                    same = i < len(own) and 0 <= j < len(earlier) and own[i] == earlier[j] and (earlier is not own or j < i)
                    if same:
                        run.append(i)
                        continue
                    if sum(len(own[k].split()) for k in run) >= RUN_WORDS:
                        drop.update(run)
                    run = []
        before.append(own)
        result[doc_id] = "\n".join(line for i, line in enumerate(own) if i not in drop)
    return result


def test_matches_brute_force(spark):
    rng = random.Random(9)
    passages = [lines(rng, n, words) for n, words in ((5, 12), (1, 60), (3, 20), (9, 10), (4, 12), (1, 13))]
    texts = {}
    for i in range(80):
        parts = [lines(rng, rng.randint(0, 6)) for _ in range(3)]
        chosen = rng.sample(passages, 2)
        texts[i * 3 % 101] = "\n".join(x for p in (parts[0], chosen[0], parts[1], chosen[1], parts[2]) for x in p)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = drop_repeated_runs(docs).collect()
    assert len(rows) == len(texts)
    expected = brute_force(texts)
    for r in rows:
        assert r.text == expected[r.doc_id]
        assert len(texts[r.doc_id].split()) - len(r.text.split()) == r.dropped_words


def test_repeats_within_a_document(spark):
    rng = random.Random(1)
    passage, other = lines(rng, 5), lines(rng, 3)
    text = "\n".join([*passage, *other, "", *passage, "end"])
    (row,) = drop_repeated_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert row.text == "\n".join([*passage, *other, "", "end"])
    assert (row.dropped_lines, row.dropped_words) == (5, 60)


def test_lines_that_occurred_before_by_themselves(spark):
    rng = random.Random(4)
    passage = lines(rng, 6)
    texts = {i: "\n".join([*lines(rng, 1), line, *lines(rng, 1)]) for i, line in enumerate(passage)}
    texts |= {i: "\n".join([*lines(rng, 2), *passage, f"end {i}"]) for i in (10, 11, 12)}
    rows = drop_repeated_runs(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in rows} == brute_force(texts)
    assert {r.doc_id: r.dropped_lines for r in rows if r.dropped_lines} == {11: 6, 12: 6}


def test_lines_of_any_length(spark):
    rng = random.Random(5)
    pool = [" ".join(f"w{i}" for _ in range(rng.choice((1, 1, 3, 20, 30, 49, 50, 70)))) for i in range(12)]
    texts = {i: "\n".join(rng.choices(pool, k=rng.randint(1, 25))) for i in range(40)}
    texts[40] = "\n".join(["again"] * 130)
    rows = drop_repeated_runs(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in rows} == brute_force(texts)


def test_short_repeats_stay(spark):
    text = "\n".join(lines(random.Random(1), 4))
    rows = drop_repeated_runs(spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")).collect()
    assert {r.text for r in rows} == {text}


def test_odd_documents(spark):
    docs = odd_documents(spark)
    result = drop_repeated_runs(docs)
    assert result.count() == docs.count()
    assert set(docs.columns) < set(result.columns)
    assert result.where("text IS NULL").count() == docs.where("text IS NULL").count()
    assert drop_repeated_runs(empty_documents(spark)).collect() == []


def test_many_lines(spark):
    """A copied text with short own parts in between; looking up each line in a list would take minutes."""
    rng = random.Random(3)
    own = lines(rng, 40_000, 4)
    copy = [line if i % 40 else f"other {i}" for i, line in enumerate(own)]
    docs = spark.createDataFrame([(1, "\n".join(own)), (2, "\n".join(copy))], "doc_id long, text string")
    kept = {r.doc_id: r.text for r in drop_repeated_runs(docs).collect()}
    assert kept == {1: "\n".join(own), 2: "\n".join(line for line in copy if line.startswith("other"))}
