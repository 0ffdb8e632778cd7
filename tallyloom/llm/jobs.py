"""The corpus operators applied to the tables of a data folder.

Each job takes ``(spark, data_dir)`` and covers its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm import (
    bpe, exact_dedup, fill_in_middle, jaccard_join, merkle, mixing, near_dedup, nearest, repeated_lines, sharding,
    token_files, toxicity, warc,
)
from tallyloom.llm.common import tokenizer_file
from tallyloom.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
QUERY_STEP = 20
ALTERED_SHARE = 7


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one."""
    return nearest.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from labels of other documents."""
    documents, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    return toxicity.score_documents(documents, labels).select(
        "doc_id",
        (toxicity.fold(F.col("doc_id")) == toxicity.HELD_OUT_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "rejected",
    )


def deduplicate_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the documents with equal texts stays, with the hash of every text."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"), hash_all=True)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes, and into which shards."""
    return mixing.words_taken(read_table(spark, data_dir, "documents"), by_shard=True)


def package_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC records into ZIP packages and list the records read back."""
    packages = warc.write_packages(read_table(spark, data_dir, "pages"))
    return warc.read_packages(packages, with_payload=False).drop("payload")


def deduplicate_near(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their shingles, and which one stays."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))


def write_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to binary files and list what the files hold."""
    files = token_files.write_token_files(
        read_table(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENIZER), END_OF_DOCUMENT
    )
    return token_files.token_file_documents(files)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; sizes and hashes of what came out."""
    encoded = bpe.encode_and_decode(read_table(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENIZER))
    return encoded.select(
        "doc_id",
        F.expr("length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def drop_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that earlier ones have."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_lines.drop_repeated_runs(documents)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document; shards hold nearly equal numbers of bytes."""
    placed = sharding.assign_shards(read_table(spark, data_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def reorder_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document was cut and reordered for learning to fill gaps, with a check that it can be restored."""
    moved = fill_in_middle.fill_in_middle(read_table(spark, data_dir, "documents"))
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def prove_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document belongs to the dataset, by its Merkle proof.

    For about one document in seven the check gets a wrong ``n_chars``, which it must notice.
    """
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % ALTERED_SHARE == 0
    fields = [F.col(name) + 1 if name == "n_chars" else F.col(name) for name in merkle.LEAF_FIELDS]
    claimed = F.when(altered, merkle.leaf_digest(*fields))
    siblings = F.transform("proof", lambda step: F.concat_ws("", step["left"], step["right"]))
    return (
        merkle.document_proofs(read_table(spark, data_dir, "documents"), claimed)
        .withColumn("folded_root", merkle.folded(F.col("claimed"), F.col("proof")))
        .select(
            "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
            "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
        )
    )


def link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents connected by sharing 80 per cent of their shingles, without a miss."""
    return jaccard_join.similar_documents(read_table(spark, data_dir, "documents"))
