"""Word count jobs over ``text_lines`` and ``skip_patterns``.

The word count job is case-sensitive and removes the configured patterns
(distinct patterns in order of their first line).  Variants fold case or
skip the patterns, as their names say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import remove_patterns, tokens
from tallyloom.operators import words
from tallyloom.session import fresh_dir
from tallyloom.sources.sinks import publish_report
from tallyloom.sources.stored_files import read_text, read_text_lines
from tallyloom.sources.tables import read_table
from tallyloom.sources.text import ordered_pattern_rows, ordered_patterns


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines").select("path", "line_no", "line")


def removal_patterns(spark: SparkSession, data_dir: str) -> list[str]:
    return ordered_patterns(read_table(spark, data_dir, "skip_patterns"))


def job_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines under the word count job's settings (case kept, patterns removed)."""
    return words.cleaned_lines(text_lines(spark, data_dir), removal_patterns(spark, data_dir))


def run_word_count_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> tuple[DataFrame, int]:
    """Write the word count report and return the counts and the token counter."""
    return _count_words(job_lines(spark, data_dir), out_dir or fresh_dir(spark, "word_count"))


def count_words_of_files(
    spark: SparkSession, folder: str, pattern_file: str, out_dir: str
) -> tuple[DataFrame, int]:
    """The word count job over the text files below ``folder``, with one removal pattern per line of a file."""
    patterns = read_text_lines(spark, pattern_file).withColumnRenamed("line", "pattern")
    cleaned = remove_patterns(F.col("line"), ordered_patterns(patterns)).alias("cleaned")
    return _count_words(read_text(spark, folder).select(cleaned), out_dir)


def _count_words(cleaned: DataFrame, out_dir: str) -> tuple[DataFrame, int]:
    """Counts, written as a report, and the token total.

    The total is collected as an observed metric of the pass that counts, like
    a job counter.
    """
    counter = Observation("word_count")
    observed = cleaned.observe(
        counter, F.coalesce(F.sum(F.size(tokens(F.col("cleaned")))), F.lit(0)).cast("bigint").alias("input_words")
    )
    counts = publish_report(words.word_count(observed), out_dir)
    return counts, int(counter.get["input_words"])


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each token after pattern removal, written as a report."""
    counts, _ = run_word_count_job(spark, data_dir)
    return counts


def word_count_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.word_count(words.cleaned_lines(text_lines(spark, data_dir)))


def word_count_lower_case(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.word_count(words.cleaned_lines(text_lines(spark, data_dir), lower_case=True))


def token_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.token_total(job_lines(spark, data_dir))


def text_lines_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line lower-cased, then with the removal patterns applied."""
    return words.cleaned_lines(
        text_lines(spark, data_dir), removal_patterns(spark, data_dir), lower_case=True
    )


def text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.token_occurrences(job_lines(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return words.top_words(words.word_count(job_lines(spark, data_dir)), k)


def word_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.document_frequency(text_lines_clean(spark, data_dir))


def document_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The words that best tell each document apart from the others."""
    documents = text_lines(spark, data_dir).select("path").distinct().count()
    return words.keywords(words.word_count_by_path(text_lines_clean(spark, data_dir)), documents, k)


def word_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.word_count_by_path(job_lines(spark, data_dir))


def skip_pattern_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    patterns = ordered_pattern_rows(read_table(spark, data_dir, "skip_patterns"))
    return words.pattern_removals(text_lines(spark, data_dir), patterns)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.distinct_words_estimate(job_lines(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return words.heavy_hitters(job_lines(spark, data_dir), k)


def corpus_line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.line_stats(text_lines(spark, data_dir))
