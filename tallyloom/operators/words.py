"""Word counts over lines of text.

A line is optionally lower-cased (Unicode default rules, independent of
locale), then every match of each removal pattern is deleted, pattern after
pattern, and what remains is split into tokens on space, TAB, LF, CR and
form feed.  Lines are counted once per ``(path, line_no)`` however often they
were delivered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import BLANK_LINE_PATTERN, count_nonempty_matches, remove_patterns, tokens
from tallyloom.operators.ranking import top_k, top_k_per_group
from tallyloom.sources.tables import distinct_lines


def cleaned_lines(
    lines: DataFrame, patterns: Sequence[str] = (), *, lower_case: bool = False
) -> DataFrame:
    """``path, line_no, cleaned``: one row per distinct line, empty results kept."""
    text: Column = F.col("line")
    if lower_case:
        text = F.lower(text)
    text = remove_patterns(text, patterns)
    return distinct_lines(lines).select("path", "line_no", text.alias("cleaned"))


def token_occurrences(cleaned: DataFrame) -> DataFrame:
    """``path, line_no, position, word``: one row per token, ``position`` 1-based."""
    exploded = cleaned.select(
        "path", "line_no", F.posexplode(tokens(F.col("cleaned"))).alias("_pos", "word")
    )
    return exploded.select("path", "line_no", (F.col("_pos") + 1).alias("position"), "word")


def _words(cleaned: DataFrame) -> DataFrame:
    return cleaned.select(F.explode(tokens(F.col("cleaned"))).alias("word"))


def word_count(cleaned: DataFrame) -> DataFrame:
    """``word, n``; the partial aggregate before the shuffle absorbs very frequent words."""
    return _words(cleaned).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def token_total(cleaned: DataFrame) -> DataFrame:
    """``input_words``: all token occurrences, summed per line without exploding."""
    return cleaned.agg(
        F.coalesce(F.sum(F.size(tokens(F.col("cleaned")))), F.lit(0)).cast("bigint").alias("input_words")
    )


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """``rank, word, n``: most frequent first, ties by binary word order."""
    ranked = top_k(counts, [F.col("n").desc(), F.col("word").asc()], k)
    return ranked.select("rank", "word", "n")


def word_count_by_path(cleaned: DataFrame) -> DataFrame:
    """``path, word, n``: occurrences of each word within each document."""
    words = cleaned.select("path", F.explode(tokens(F.col("cleaned"))).alias("word"))
    return words.groupBy("path", "word").agg(F.count(F.lit(1)).alias("n"))


def document_frequency(cleaned: DataFrame) -> DataFrame:
    """``word, docs, n``: documents (paths) containing each word and total occurrences.

    Counted in two aggregation levels, (path, word) then word, each with a
    map-side partial step.
    """
    per_doc = word_count_by_path(cleaned)
    return per_doc.groupBy("word").agg(
        F.count(F.lit(1)).alias("docs"), F.sum("n").cast("bigint").alias("n")
    )


def keywords(per_doc: DataFrame, documents: int, k: int = 10) -> DataFrame:
    """``path, rank, word, n, docs, score``: the ``k`` words that best tell each document apart.

    ``per_doc`` has the occurrences ``n`` of each word in each document.  They
    weigh more the fewer of all ``documents`` have the word; a word that all of
    them have says nothing.
    """
    docs = per_doc.groupBy("word").agg(F.count(F.lit(1)).alias("docs")).where(F.col("docs") < documents)
    score = F.round(F.col("n") * F.log(F.lit(float(documents)) / F.col("docs")), 6)
    scored = per_doc.join(docs, "word").withColumn("score", score).where("score > 0")
    best = top_k_per_group(scored, ["path"], [F.desc("score"), F.col("word")], k)
    return best.select("path", "rank", "word", "n", "docs", "score")


def line_stats(lines: DataFrame) -> DataFrame:
    """``path, lines, blank, tokens, max_chars`` per document."""
    rows = distinct_lines(lines)
    return rows.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("line").rlike(BLANK_LINE_PATTERN), True)).alias("blank"),
        F.coalesce(F.sum(F.size(tokens(F.col("line")))), F.lit(0)).cast("bigint").alias("tokens"),
        F.max(F.char_length("line")).alias("max_chars"),
    )


def pattern_removals(lines: DataFrame, patterns: Sequence[tuple[int, str]]) -> DataFrame:
    """``line_no, pattern, matches``: matches each pattern deletes, in the given order.

    Each pattern is counted on the text left by the patterns before it, so
    the counts are those of the actual removal chain.  The per-pattern sums
    are one global aggregate with a partial step per task.
    """
    rows = distinct_lines(lines).select(F.col("line").alias("_t0"))
    sums = []
    current = "_t0"
    for i, (_, pattern) in enumerate(patterns):
        nxt = f"_t{i + 1}"
        rows = rows.select(
            "*",
            count_nonempty_matches(F.col(current), pattern).alias(f"_m{i}"),
            F.regexp_replace(F.col(current), F.lit(pattern), F.lit("")).alias(nxt),
        ).drop(current)
        current = nxt
        sums.append(F.coalesce(F.sum(f"_m{i}"), F.lit(0)).cast("bigint").alias(f"_m{i}"))
    spark = lines.sparkSession
    meta = spark.createDataFrame(
        [(i, line_no, pattern) for i, (line_no, pattern) in enumerate(patterns)],
        "_i int, line_no bigint, pattern string",
    )
    if not patterns:
        return meta.select("line_no", "pattern", F.lit(0).cast("bigint").alias("matches"))
    totals = rows.agg(*sums)
    stacked = totals.select(
        F.explode(F.array(*[F.struct(F.lit(i).alias("_i"), F.col(f"_m{i}").alias("matches"))
                            for i in range(len(patterns))])).alias("_s")
    ).select("_s._i", "_s.matches")
    return meta.join(F.broadcast(stacked), "_i").select("line_no", "pattern", "matches")


def distinct_words_estimate(cleaned: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``distinct_words``: HyperLogLog++ estimate of the number of distinct tokens."""
    return _words(cleaned).agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def heavy_hitters(cleaned: DataFrame, k: int = 20, capacity: int = 10_000) -> DataFrame:
    """``word, est_n`` for about the ``k`` most frequent words, in bounded memory.

    Spark's frequent-items sketch tracks at most ``capacity`` words per task
    and merges the sketches.  With the default capacity, estimates are off by
    less than 0.03% of all tokens.
    """
    top = _words(cleaned).agg(F.expr(f"approx_top_k(word, {k}, {capacity})").alias("top"))
    return top.select(F.inline("top").alias("word", "est_n"))
