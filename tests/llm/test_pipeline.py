from pyspark.sql import functions as F

import corpus_pipeline
from tallyloom.llm import toxicity
from tallyloom.llm.repeated_lines import drop_repeated_runs
from tests.conftest import data_root


def test_stages_keep_columns_and_only_drop(spark):
    folder = str(data_root() / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert {r.doc_id for r in kept.select("doc_id").collect()} <= ids, name


def test_toxic_documents_are_learned_from_all_labels(spark, scratch_dir, monkeypatch):
    """Made-up texts, of which some hold one of 400 marks."""
    counted, initial = [], toxicity.initial
    monkeypatch.setattr(toxicity, "initial", lambda typical: counted.append(typical[:, 0].sum()) or initial(typical))
    rows = [(i, f"some text {i % 900} " + (f"{i // 3 % 400 * 7919 + 10**7}" if i % 3 == 0 else "fine"), i % 3 == 0) for i in range(12000)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], int(r[2])) for r in rows], "doc_id long, toxic int")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    kept = {r.doc_id for r in corpus_pipeline.remove_toxic(spark, docs, scratch_dir).select("doc_id").collect()}
    halves = [docs.where(toxicity.fold(docs["doc_id"]) % 2 == k).count() for k in range(2)]
    assert counted == [len(rows), *halves]  # those of the halves only score the texts of the other one
    assert sum((r[0] in kept) == r[2] for r in rows) < 0.02 * len(rows)


def test_one_row_of_each_text_stays_whatever_the_ids(spark):
    long = " ".join(f"w{i}" for i in range(200))
    rows = [
        (None, "copied text"), (None, "copied text"), (5, "copied text"), (3, "copied text"),
        (7, "same row"), (7, "same row"), (3, "another text of 3"), (None, "no id"), (None, "no id"),
        (9, long), (None, long + " end"), (8, long + " more"), (8, "another text of 8"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    exact = corpus_pipeline.remove_exact_copies(spark, docs, "")
    expected = [(3, "copied text"), (7, "same row"), (3, "another text of 3"), (None, "no id"), *rows[9:]]
    assert sorted(map(tuple, exact.collect()), key=repr) == sorted(expected, key=repr)
    near = corpus_pipeline.remove_near_copies(spark, exact, "")
    expected = [*expected[:4], *rows[11:]]
    assert sorted(map(tuple, near.collect()), key=repr) == sorted(expected, key=repr)


def test_whole_run(spark):
    encoded = corpus_pipeline.run(spark, str(data_root() / "sf0.001"))
    assert encoded.columns == ["doc_id", "token_ids", "decoded"]
    assert encoded.where("length(token_ids) > 0").count() > 50


def test_columns_of_any_name_stay_as_they_are(spark):
    folder = str(data_root() / "sf0.001")
    names = ["key", "repeat", "score", "rejected", "_row", "row", "id", "words", "document"]
    plain = spark.read.parquet(f"{folder}/documents.parquet")
    docs = plain.select("*", *[F.concat(F.lit(f"{n} "), "doc_id").alias(n) for n in names])
    stages = [stage for _, stage in corpus_pipeline.STAGES[:-1]]
    for stage in [*stages, lambda spark, docs, folder: drop_repeated_runs(docs).select(docs.columns)]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        rows = kept.select("doc_id", *names).collect()
        assert rows and all(r[n] == f"{n} {r.doc_id}" for r in rows for n in names)
