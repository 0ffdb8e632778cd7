"""From raw documents to encoded training text.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps,
with all their columns; the last returns token ids.  ``run`` applies them to the
``documents`` of a data folder and writes each result to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.bpe import encode_and_decode
from tallyloom.llm.common import tokenizer_file, without_members, write_table
from tallyloom.llm.exact_dedup import without_exact_copies
from tallyloom.llm.jobs import WORD_TOKENIZER
from tallyloom.llm.mixing import mixed_documents
from tallyloom.llm.near_dedup import near_duplicates
from tallyloom.llm.toxicity import judge
from tallyloom.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, which learns from every label, doesn't reject."""
    score, threshold = judge(docs, read_table(spark, data_dir, "labels"), hold_out=False)
    return docs.where(score < threshold)


def numbered(docs: DataFrame) -> DataFrame:
    """``document, row``: each row as a struct, with a number of its own, as ``doc_id`` may be missing or shared."""
    rows = docs.select(F.struct(*docs.columns).alias("document"), F.monotonically_increasing_id().alias("row"))
    return write_table(rows, "numbered_documents")


def precedence() -> Column:
    """Smallest for the row that stays: that with the smallest ``doc_id``; rows without one come last."""
    doc_id = F.col("document.doc_id")
    return F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), "row")


def remove_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return without_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    rows = numbered(docs)
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text"))
    members = write_table(
        groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", precedence().alias("place")), "row"),
        "near_copies",
    )
    kept = members.groupBy("component_id").agg(F.min("place").alias("first")).select("first.row")
    dropped = write_table(members.join(kept, "row", "left_anti").select("row"), "dropped_near_copies")
    return without_members(rows, dropped, "row").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The words that a mix of all sources by weight takes, as documents."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    return encode_and_decode(docs, tokenizer_file(WORD_TOKENIZER))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact deduplication", remove_exact_copies),
    ("near-duplicate removal", remove_near_copies),
    ("source mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
