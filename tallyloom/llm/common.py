"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.session import fresh_dir

# Space, TAB, LF, VT, FF and CR; everything else belongs to a word.
WHITE_SPACE = r"[\x20\x09-\x0D]"
WORD_CHAR = r"[^\x20\x09-\x0D]"

# A filter of members has eight to sixteen bits for each, but at least and at most so many.
LEAST_FILTER_BITS, MOST_FILTER_BITS = 1 << 22, 1 << 27

MAX_BATCH_BYTES = 8 << 20
MAX_BATCH_ROWS = 4096


def write_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Later steps start from the written files, so they neither repeat the work
    before them nor lose it with an executor.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mark_members(df: DataFrame, members: DataFrame, columns: Sequence[str], mark: str) -> DataFrame:
    """Add the boolean ``mark``: true where ``members`` has a row with the same ``columns``.

    The members travel as a bitmap, so the rows of ``df`` stay where they are;
    about one in ten other rows is marked too.  The bitmap grows with the members,
    which are counted first.  If there are too many for it, an ordinary join marks
    the rows exactly.
    """
    bits = max(LEAST_FILTER_BITS, 1 << (8 * members.count()).bit_length())
    if bits > MOST_FILTER_BITS:
        marked = members.select(*columns).distinct().withColumn(mark, F.lit(True))
        return df.join(marked, list(columns), "left").withColumn(mark, F.coalesce(mark, F.lit(False)))
    bit = F.pmod(F.xxhash64(*columns), F.lit(bits))
    word, place = F.expr("_bit div 64"), F.expr("int(_bit % 64)")
    bitmap = (
        members.select(bit.alias("_bit"))
        .groupBy(word.alias("_word"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), place)).alias("_bits"))
    )
    return (
        df.withColumn("_bit", bit)
        .withColumn("_word", word)
        .join(F.broadcast(bitmap), "_word", "left")
        .withColumn(mark, F.coalesce(F.bit_get("_bits", place) == 1, F.lit(False)))
        .drop("_word", "_bit", "_bits")
    )


def without_members(df: DataFrame, members: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` has no equal in ``members``, a written table.

    Only rows that look like members are moved to be compared.
    """
    marked = mark_members(df, members, [column], "_likely")
    likely = marked.where("_likely").join(members.select(column), column, "left_anti")
    return marked.where("NOT _likely").select(df.columns).union(likely.select(df.columns))


def text_bytes(column: str = "text") -> Column:
    """The UTF-8 bytes of a text column; null counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once.

    Spark would compute it again for each element in functions over arrays.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


_kept: dict = {}


def forget_kept() -> None:
    """Free what this Python worker keeps for another operator."""
    _kept.clear()


def kept_by_worker(key, make: Callable):
    """What ``make()`` returned for ``key`` in an earlier task of this Python worker, or a new one.

    A worker keeps one such object at a time, so caches of different
    operators don't add up.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def flat_map_rows(df: DataFrame, make: Callable[[], Callable], schema: str) -> DataFrame:
    """Apply a Python function to each row, sending results on in batches of bounded size.

    ``make()`` runs once per task and returns the function; that takes a row's
    values and returns any number of new rows.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function, rows, held = make(), [], 0
        for batch in batches:
            for values in zip(*batch.columns):
                for row in function(*(value.as_py() for value in values)):
                    rows.append(row)
                    held += sum(len(v) for v in row if isinstance(v, (bytes, str)))
                    if held >= MAX_BATCH_BYTES or len(rows) >= MAX_BATCH_ROWS:
                        yield as_batch(rows, arrow_schema)
                        rows, held = [], 0
        if rows:
            yield as_batch(rows, arrow_schema)

    return df.mapInArrow(run, schema)


def as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """An Arrow batch of at least one row."""
    columns = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(values, type=field.type) for values, field in zip(columns, schema)], schema=schema
    )
