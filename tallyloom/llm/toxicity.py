"""Finding toxic documents with a convolutional text classifier.

The classifier learns from labelled documents and scores whole texts by their
words alone.  Many tasks train it at once, each on its own part of the texts, and
their changes are averaged.  Thresholds for rejecting a document are calibrated
for each language on scores of texts by a model that has not learned from them.

``fit`` sets documents aside, so that the scores of these can be judged;
``fit_to_all`` uses every label.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tallyloom.llm.common import kept_by_worker, mark_members, text_bytes, write_table
from tallyloom.llm.text_cnn import BUCKETS, DIMENSION, Scorer, TextCnn, best_threshold, count_pieces, initial, sigmoid, train

FOLDS, HELD_OUT_FOLD, CALIBRATION_FOLD = 5, 0, 1
# Texts that are trained on together: so many, or so many bytes, at most.
TEXTS_TOGETHER, BYTES_TOGETHER = 4000, 32 << 20
# What is known of a language counts as much as the common threshold if so many
# of its calibration documents are toxic, and as many aren't.
EQUAL_WEIGHT = 20
TEXTS_AT_ONCE = 500


def fold(doc_id: Column) -> Column:
    """Which of five folds a document belongs to; those of fold 0 are the ones held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS, F.lit(HELD_OUT_FOLD))


def labelled_texts(docs: DataFrame, labels: DataFrame, hold_out: bool = True) -> DataFrame:
    """``doc_id, text, lang, toxic, fold`` of all labelled documents, with ``hold_out`` without fold 0, as a written table."""
    usable = labels.where(F.col("toxic").isin(0, 1))
    if hold_out:
        usable = usable.where(fold(F.col("doc_id")) != HELD_OUT_FOLD)
    usable = usable.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    texts = docs.select("doc_id", text_bytes().alias("text"), lang.cast("string").alias("lang"))
    likely = mark_members(texts, usable, ["doc_id"], "labelled").where("labelled").select(texts.columns)
    # Labels grow with the documents, so they are not broadcast.
    return write_table(likely.join(usable.hint("merge"), "doc_id").withColumn("fold", fold(F.col("doc_id"))), "labelled_texts")


def pieces_by_class(texts: DataFrame) -> np.ndarray:
    """``count_pieces`` of a table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((text.as_py(), label.as_py()) for batch in batches for text, label in zip(*batch.columns))
        typical = count_pieces(rows).astype(np.int64)
        found = np.flatnonzero(typical.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (found, *typical[:, found])], ["piece", "clean", "toxic"])

    counted = texts.select("text", "toxic").mapInArrow(count, "piece long, clean long, toxic long")
    # Arrow holds a million rows in a fraction of the memory that Python's objects take.
    found = counted.groupBy("piece").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    typical = np.zeros((2, BUCKETS))
    for counts, name in zip(typical, ["clean", "toxic"]):
        counts[found["piece"].to_numpy()] = found[name].to_numpy()
    return typical


def train_in_parts(texts: DataFrame, start: TextCnn, share: float, parts: int) -> TextCnn:
    """Train on parts of the texts side by side, and average the changes of a parameter where there are any.

    The texts stay in the partitions they are stored in; small ones are put together.
    """
    shared = texts.sparkSession.sparkContext.broadcast(start)
    changes = [f"change_{i}" for i in range(DIMENSION)]

    def learn(own: list[tuple[bytes, int]]) -> pa.RecordBatch:
        labels = np.array([label for _, label in own], float)
        model = train([text for text, _ in own], labels, start=shared.value, share=share)
        change = model.parameters() - shared.value.parameters()
        found = np.flatnonzero(change.any(axis=1))
        columns = [found, np.full(len(found), len(own)), *change[found].T.astype(float)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "texts", *changes])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, size = [], 0
        for batch in batches:
            for text, label in zip(*batch.columns):
                text = text.as_py()
                if own and (len(own) == TEXTS_TOGETHER or size + len(text) > BYTES_TOGETHER):
                    yield learn(own)
                    own, size = [], 0
                size += len(text)
                own.append((text, label.as_py()))
        if own:
            yield learn(own)

    ordered = texts.coalesce(parts).sortWithinPartitions("doc_id", "text").select("text", "toxic")
    schema = ", ".join(["row long", "texts long", *(f"{c} double" for c in changes)])
    average = [(F.sum(F.col(c) * F.col("texts")) / F.sum("texts")).alias(c) for c in changes]
    found = ordered.mapInArrow(run, schema).groupBy("row").agg(*average).toArrow()
    shared.destroy()
    by = np.stack([found[c].to_numpy().astype(np.float32) for c in changes], axis=1)
    return start.changed(found["row"].to_numpy(), by)


def learn_from(texts: DataFrame, typical: np.ndarray) -> TextCnn:
    """A classifier without thresholds; ``typical`` has the ``pieces_by_class`` of the texts."""
    clean, toxic = typical[:, 0]
    return train_in_parts(texts, initial(typical), toxic / (clean + toxic), -(-int(clean + toxic) // TEXTS_TOGETHER))


def scored(texts: DataFrame, model: TextCnn) -> DataFrame:
    """``lang, toxic, score`` of labelled texts."""
    return texts.select("lang", "toxic", toxicity_score(texts, model).alias("score"))


def calibrate(model: TextCnn, texts: DataFrame) -> None:
    """Set the model's shift and its thresholds of languages by ``scored`` texts.

    Scores are told apart to a hundredth of their logit.
    """
    score = F.least(F.greatest("score", F.lit(1e-9)), F.lit(1 - 1e-9))
    counted = (
        texts.groupBy("lang", "toxic", F.round(F.ln(score / (1 - score)), 2).alias("logit"))
        .agg(F.count(F.lit(1)).alias("texts"))
    )
    # Other languages have the common threshold.
    own = Window.partitionBy("lang")
    both = F.min("toxic").over(own) < F.max("toxic").over(own)
    counted = counted.withColumn("lang", F.when(both, F.col("lang"))).groupBy("lang", "toxic", "logit")
    held = counted.agg(F.sum("texts").alias("texts")).toPandas()
    toxic, logits, texts_of = (held[c].to_numpy() for c in ("toxic", "logit", "texts"))
    if held["toxic"].nunique() < 2:
        return
    best = best_threshold(sigmoid(logits), toxic, texts_of)
    model.shift = float(np.log(best / (1 - best)))
    scores = sigmoid(logits - model.shift)
    for lang, rows in held.groupby("lang").indices.items():
        weight = min((toxic * texts_of)[rows].sum(), ((1 - toxic) * texts_of)[rows].sum())
        best = best_threshold(scores[rows], toxic[rows], texts_of[rows])
        model.thresholds[lang] = float((weight * best + EQUAL_WEIGHT * 0.5) / (weight + EQUAL_WEIGHT))


def fit(docs: DataFrame, labels: DataFrame) -> TextCnn | None:
    """A classifier with calibrated thresholds; None if the labels don't show both classes."""
    texts = labelled_texts(docs, labels)
    learned = texts.where(F.col("fold") != CALIBRATION_FOLD)
    typical = pieces_by_class(learned)
    if not typical[:, 0].all():
        return None
    model = learn_from(learned, typical)
    calibrate(model, scored(texts.where(F.col("fold") == CALIBRATION_FOLD), model))
    return model


def fit_to_all(docs: DataFrame, labels: DataFrame) -> TextCnn | None:
    """Like ``fit``, but the classifier learns from every labelled document, and all of them set its thresholds.

    As it knows all labels, two other models score the texts for the thresholds:
    each has learned from one part of them and scores the other.
    """
    texts = labelled_texts(docs, labels, hold_out=False)
    parts = [texts.where(F.col("fold") % 2 == k) for k in range(2)]
    typical = [pieces_by_class(part) for part in parts]
    if not sum(typical)[:, 0].all():
        return None
    model = learn_from(texts, sum(typical))
    if all(own[:, 0].all() for own in typical):
        first, second = (learn_from(part, own) for part, own in zip(parts, typical))
        calibrate(model, scored(parts[1], first).union(scored(parts[0], second)))
    return model


def toxicity_score(docs: DataFrame, model: TextCnn) -> Column:
    """Score of the ``text`` column, from 0 to 1; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    name = uuid.uuid4().hex

    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = kept_by_worker(name, lambda: Scorer(shared.value))
        for texts in batches:
            parts = [scorer.scores(texts[i : i + TEXTS_AT_ONCE].tolist()) for i in range(0, len(texts), TEXTS_AT_ONCE)]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return score(text_bytes())


def judge(docs: DataFrame, labels: DataFrame, hold_out: bool = True) -> tuple[Column, Column]:
    """Expressions over ``docs``: the score of a document, and the score from which on it is rejected.

    ``labels`` has ``doc_id`` and ``toxic``, 1 or 0; other values, repeated
    rows and labels of unknown documents are ignored.  Without labels of both
    classes every score is 0 and nothing is rejected.  Without ``hold_out`` every
    label is learned from.
    """
    model = fit(docs, labels) if hold_out else fit_to_all(docs, labels)
    if model is None:
        return F.lit(0.0), F.lit(0.5)
    threshold = F.lit(0.5)
    for lang, value in sorted(model.thresholds.items()):
        threshold = F.when(F.col("lang") == lang, value).otherwise(threshold)
    return toxicity_score(docs, model), threshold


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``score`` and ``rejected``, which replace columns of these names.

    Null and empty texts get the score of a text without words, and repeated
    rows that of their text.  A document is rejected if its score reaches the
    threshold of its language; an unknown or null language has the common one.
    See ``judge`` for ``labels``.
    """
    score, threshold = judge(docs, labels)
    return docs.withColumn("score", score).withColumn("rejected", F.col("score") >= threshold)
