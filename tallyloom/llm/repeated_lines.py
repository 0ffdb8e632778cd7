"""Removing passages that an earlier document, or an earlier place, already has.

From every line, the fewest lines onward and the fewest lines back that hold
``RUN_WORDS`` words each form a window.  Its smallest line hash is its
fingerprint, so a passage has the same fingerprints wherever it occurs.  Only
around fingerprints that occur at several places are whole windows compared, by
the hash of all their lines.  Those that occurred before are joined into runs in
both directions and removed.  They cover a repeated passage whole, even if its
parts first occur in different places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.common import WHITE_SPACE, mark_members, with_value, write_table
from tallyloom.llm.mixing import document_key, word_count

RUN_WORDS = 50
LAST_ID = 2**63 - 1


def document_identity(docs: DataFrame) -> list[Column]:
    """``id`` and ``key``, which together tell documents apart, with or without a ``doc_id``."""
    return [F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST_ID)).alias("id"), document_key(docs).alias("key")]


def hashed_lines(docs: DataFrame) -> DataFrame:
    """``key, id, line_no, n, hash, start, words``: the lines of each document that have words.

    ``line_no`` counts all lines from 0, ``n`` those with words; ``start`` is
    the number of words before the line.
    """
    lines = docs.select(
        *document_identity(docs), F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    ).select("key", "id", "line_no", line_hash(F.col("line")).alias("hash"), word_count(F.col("line")).alias("words"))
    order = Window.partitionBy("id", "key").orderBy("line_no")
    before = F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return write_table(
        lines.where("words > 0")
        .repartition("id", "key")
        .dropDuplicates(["id", "key", "line_no"])
        .withColumn("n", F.row_number().over(order))
        .withColumn("start", F.coalesce(before, F.lit(0))),
        "hashed_lines",
    )


def line_hash(line: Column) -> Column:
    """Equal for lines that differ only in white space."""
    return F.xxhash64(F.trim(F.regexp_replace(line, WHITE_SPACE + "+", " ")))


def windows(lines: DataFrame) -> DataFrame:
    """``hash, fingerprint, at, id, key, start_n, end_n``: the windows of ``RUN_WORDS`` words from and up to each line.

    ``hash`` stands for all lines of a window, ``fingerprint`` is the smallest of
    their hashes and ``at`` its line.  The same window may come twice.
    """
    document = Window.partitionBy("id", "key")
    onward = document.orderBy("start").rangeBetween(0, RUN_WORDS - 1)
    back = document.orderBy("end").rangeBetween(1 - RUN_WORDS, 0)

    def window(frame) -> Column:
        return F.struct(
            F.xxhash64(F.collect_list("hash").over(frame)).alias("hash"),
            F.min(F.struct("hash", "n")).over(frame).alias("smallest"),
            F.min("n").over(frame).alias("start_n"),
            F.max("n").over(frame).alias("end_n"),
            F.sum("words").over(frame).alias("words"),
        )

    return (
        lines.withColumn("end", F.col("start") + F.col("words"))
        .select("id", "key", window(onward).alias("onward"), window(back).alias("back"))
        .select("id", "key", F.explode(F.array("onward", "back")).alias("window"))
        # At either end of a document there may be too few words left.
        .where(F.col("window.words") >= RUN_WORDS)
        .select(
            "window.hash", F.col("window.smallest.hash").alias("fingerprint"), F.col("window.smallest.n").alias("at"),
            "id", "key", "window.start_n", "window.end_n",
        )
    )


def at_several_places(rows: DataFrame, value: str, place: str) -> DataFrame:
    """``value, first``: values found at more than one place, with the first place."""
    places = F.struct("id", "key", place)
    found = rows.groupBy(value).agg(F.min(places).alias("first"), F.max(places).alias("last"))
    return found.where("first <> last").select(value, "first")


def repeated_runs(lines: DataFrame) -> DataFrame:
    """``id, key, start_n, end_n``: first and last of the lines in windows that occurred before.

    Documents are in order of ``doc_id``.  No line is in two runs.
    """
    found = write_table(windows(lines), "line_windows")
    fingerprints = write_table(at_several_places(found, "fingerprint", "at").select("fingerprint"), "fingerprints")
    likely = mark_members(found, fingerprints, ["fingerprint"], "likely").where("likely")
    repeated = likely.join(at_several_places(likely, "hash", "start_n"), "hash").where(
        "id <> first.id OR key <> first.key OR start_n <> first.start_n"
    )
    earlier = Window.partitionBy("id", "key").orderBy("start_n", "end_n").rowsBetween(Window.unboundedPreceding, -1)
    return (
        repeated.select("id", "key", "start_n", "end_n")
        .withColumn("covered", F.coalesce(F.max("end_n").over(earlier), F.lit(0)))
        .select("id", "key", F.greatest("start_n", F.col("covered") + 1).alias("start_n"), "end_n")
        .where("start_n <= end_n")
    )


def drop_repeated_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated runs of lines cut out of ``text``, and ``dropped_lines``, ``dropped_words``.

    A run is cut if it has at least 50 words in whole lines and occurs earlier
    in its document or in one with a smaller ``doc_id``; rows without one come
    last.  Its first occurrence stays.  Lines that differ only in white space
    are equal, and blank lines between others neither count nor go.  Null and
    empty texts stay as they are, and rows with equal ``doc_id`` and ``text``
    count as one.  Other columns stay as they are, whatever their names.
    """
    lines = hashed_lines(docs)
    runs = repeated_runs(lines).select("id", "key", F.explode(F.sequence("start_n", "end_n")).alias("n"))
    dropped = (
        lines.join(runs, ["id", "key", "n"])
        .groupBy("id", "key")
        .agg(F.collect_list("line_no").alias("numbers"), F.sum("words").alias("words"))
    )

    def without_dropped(text_lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(text_lines) - 1), F.col("numbers"))
        return F.array_join(F.transform(kept, lambda i: F.get(text_lines, i)), "\n")

    text = F.col("document.text")
    cut = F.when(F.col("numbers").isNull(), text).otherwise(with_value(F.split(text, "\n"), without_dropped))
    # Inside a struct, columns of the documents can't clash with those used here.
    return (
        docs.select(F.struct(*docs.columns).alias("document"), *document_identity(docs))
        .join(dropped, ["id", "key"], "left")
        .select(
            *[F.col(f"document.`{c}`") for c in docs.columns if c not in ("text", "dropped_lines", "dropped_words")],
            cut.alias("text"),
            F.when(F.col("numbers").isNull(), 0).otherwise(F.size("numbers")).alias("dropped_lines"),
            F.coalesce("words", F.lit(0)).alias("dropped_words"),
        )
    )
