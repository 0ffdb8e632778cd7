"""Exact duplicates by progressive refinement.

Texts are first told apart by length, then by a hash of their beginning.  Only
texts that still have a possible partner are hashed whole and compared by that
hash.  Which pairs of length and beginning occur more than once is passed on
as a bitmap of fixed size, so no text leaves the task that reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.common import WHITE_SPACE, mark_members, write_table

PREFIX_CHARS = 64


def normalised(text: Column) -> Column:
    """``text`` with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE + "+", " ")


def mark_possible_copies(texts: DataFrame) -> DataFrame:
    """Add ``repeats`` to normalised texts: false where length and beginning tell that a ``text`` is single."""
    texts = texts.select(
        "*",
        F.length("text").alias("length"),
        F.xxhash64(F.substring("text", 1, PREFIX_CHARS)).alias("prefix"),
    )
    traits = write_table(texts.select("length", "prefix"), "text_traits")
    lengths = traits.groupBy("length").count().where("count > 1").select("length")
    repeated = (
        traits.join(lengths, "length", "left_semi").groupBy("length", "prefix").count().where("count > 1")
    )
    return mark_members(texts, repeated, ["length", "prefix"], "repeats")


def exact_duplicates(docs: DataFrame, hash_all: bool = False) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts are equal when they are so after each run of white space became one
    space.  Of equal texts the one with the smallest ``doc_id`` stays, with
    all rows that repeat it; rows without ``doc_id`` stay only where no equal
    text has one.  ``text_sha256`` is null for texts that soon turned out to be
    single, unless ``hash_all`` asks for every hash.  Further columns are left
    out.
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    hashed = F.sha2("text", 256)
    digests = write_table(
        mark_possible_copies(texts).select(
            "doc_id",
            "repeats",
            (hashed if hash_all else F.when(F.col("repeats"), hashed)).alias("text_sha256"),
        ),
        "text_digests",
    )
    groups = (
        digests.where("repeats")
        .groupBy("text_sha256")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    single = digests.where("NOT repeats").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), "text_sha256"
    )
    return (
        digests.where("repeats")
        .join(groups, "text_sha256")
        .select("doc_id", "keep_id", "group_size", "text_sha256")
        .union(single)
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text; texts are equal as in ``exact_duplicates``.

    The row with the smallest ``doc_id`` stays, one without ``doc_id`` only if no
    equal text has one; of rows that share it, that with the smallest text.  All
    columns stay as they are, whatever their names.  Only rows with a possible
    partner are moved, and of a large group each task passes on a single row.
    """
    # Inside a struct, columns of the documents can't clash with those used here.
    texts = docs.select(F.struct(*docs.columns).alias("document"), normalised(docs["text"]).alias("text"))
    marked = mark_possible_copies(texts)
    first = Window.partitionBy("text_sha256").orderBy(F.col("document.doc_id").asc_nulls_last(), "document.text")
    copies = (
        marked.where("repeats")
        .select("document", F.sha2("text", 256).alias("text_sha256"))
        .withColumn("place", F.row_number().over(first))
        .where("place = 1")
    )
    return marked.where("NOT repeats").select("document.*").union(copies.select("document.*"))
