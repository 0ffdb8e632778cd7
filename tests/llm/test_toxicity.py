import random

import numpy as np
import pytest

from tallyloom.llm import toxicity
from tallyloom.llm.text_cnn import Scorer, best_threshold, train
from tallyloom.llm.toxicity import fit, fit_to_all, fold, score_documents
from tests.llm.rows import empty_documents, odd_documents

# Made-up words: stems that mark toxic texts here, with any ending.
MARKS = {"en": ["blorg", "snark"], "de": ["krumpf"]}


def labelled_texts(n, seed=0):
    rng = random.Random(seed)
    for i in range(n):
        lang = rng.choice(["en", "de"])
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(1, 80))]
        toxic = int(rng.random() < 0.2)
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(MARKS[lang]) + rng.choice(["", "en", "ish.", "s", "heit"]))
        yield i, " ".join(words), lang, toxic


@pytest.fixture(scope="module")
def tables(spark):
    rows = list(labelled_texts(1500))
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows], "doc_id long, toxic int")
    return docs, labels


def test_accuracy_on_held_out_documents(spark, tables):
    docs, labels = tables
    scored = score_documents(docs, labels).withColumn("fold", fold(docs["doc_id"])).join(labels, "doc_id")
    held_out = scored.where("fold = 0").collect()
    assert len(held_out) > 200
    assert np.mean([(r.score >= 0.5) == r.toxic for r in held_out]) > 0.97
    assert np.mean([r.rejected == r.toxic for r in held_out]) > 0.97


def test_learns_from_every_labelled_document(spark):
    """Each made-up mark is in a few of 9,000 texts only, so leaving texts out would leave marks unknown."""
    marks = ["".join(random.Random(i).choices("pqrstuvw", k=9)) for i in range(300)]
    rows = [(i, f"plain text {i % 700} {marks[i // 3 % 300] if i % 3 == 0 else 'again'}", int(i % 3 == 0)) for i in range(9000)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    texts = toxicity.labelled_texts(docs, labels)
    assert texts.count() == docs.where(fold(docs["doc_id"]) != 0).count()
    learned = texts.where("fold <> 1")
    typical = toxicity.pieces_by_class(learned)
    assert typical[:, 0].tolist() == [learned.where(f"toxic = {c}").count() for c in (0, 1)]
    assert sum(typical[:, 0]) > 5000
    held_out = score_documents(docs, labels).join(labels, "doc_id").where(fold(docs["doc_id"]) == 0).collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in held_out]) > 0.97


def test_every_label_can_set_the_thresholds(spark, tables, monkeypatch):
    docs, labels = tables
    seen, best = [], toxicity.best_threshold
    monkeypatch.setattr(toxicity, "best_threshold", lambda scores, toxic, texts: seen.append(texts.sum()) or best(scores, toxic, texts))
    model = fit_to_all(docs, labels)
    assert seen[0] == labels.count() == sum(seen[1:])
    assert set(model.thresholds) == {"en", "de"}
    few = labels.where("doc_id < 0").union(spark.createDataFrame([(1, 1), (2, 0)], labels.schema))
    assert fit_to_all(docs, few) is not None
    assert fit_to_all(docs, labels.where("toxic = 1")) is None


def test_scores_depend_on_the_text_only(spark, tables):
    docs, labels = tables
    changed = docs.selectExpr("-1 - doc_id AS doc_id", "text", "'xx' AS lang").limit(50)
    first = {r.text: r.score for r in score_documents(docs, labels).collect()}
    again = score_documents(docs.union(changed), labels).where("doc_id < 0").collect()
    assert all(r.score == pytest.approx(first[r.text]) for r in again)


def test_odd_tables(spark, tables):
    _, labels = tables
    docs = odd_documents(spark)
    rows = score_documents(docs, labels).collect()
    assert len(rows) == docs.count()
    assert all(0 <= r.score <= 1 for r in rows)
    more = labels.union(labels).union(spark.createDataFrame([(None, 1), (1, None), (2, 7)], labels.schema))
    assert fit(tables[0], more) is not None
    assert score_documents(empty_documents(spark), labels).collect() == []
    assert {r.score for r in score_documents(docs, labels.where("toxic = 0")).collect()} == {0.0}


def test_long_texts_and_unseen_endings():
    rows = list(labelled_texts(600, seed=1))
    model = train([r[1].encode() for r in rows], np.array([r[3] for r in rows], float))
    scorer = Scorer(model)
    clean = " ".join(r[1] for r in rows if not r[3])
    marked = clean + " blorgation krumpfung snarkly"
    low, high = scorer.scores([clean.encode(), marked.encode()])
    assert high > low
    assert scorer.scores([]).tolist() == []


def test_best_threshold():
    assert best_threshold(np.array([0.9, 0.8, 0.3, 0.1]), np.array([1, 1, 0, 0])) == pytest.approx(0.55)
    assert best_threshold(np.array([0.5, 0.5]), np.array([1, 0])) == 0.5
