"""Mixing sources to target weights.

The words of each source, with its documents in a shuffled but fixed order, form
blocks of equal length.  A source gets as many slots of the mix as its target
holds blocks, and each slot draws its output shard, so the source counts of the
shards are multinomial while every source still meets its target.  The slots of
a source run through pseudorandom permutations of its block indexes, a new one
each time all blocks are used, and a join by index brings in the blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.common import WHITE_SPACE, WORD_CHAR, with_value, write_table

WEIGHTS = (5, 2, 1)
VOLUME = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 256
SHARD_SLOTS = 4096
DOCS_PER_BUCKET = 100_000
SLOTS_PER_TASK = 1_000_000
# A prime above any number of blocks: its multiples visit each index once.
STRIDE = 2_305_843_009_213_693_951


def word_count(text: Column) -> Column:
    """Number of words; each becomes its first character, white space nothing."""
    firsts = F.regexp_replace(text, f"({WORD_CHAR}){WORD_CHAR}*+|{WHITE_SPACE}++", "$1")
    return F.coalesce(F.length(firsts), F.lit(0)).cast("bigint")


def document_key(docs: DataFrame) -> Column:
    """Tells documents apart even without a ``doc_id``."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def measure(docs: DataFrame, row: Column | None = None) -> DataFrame:
    """``doc_id, key, source, size, row`` of every document, written once; ``row`` numbers them."""
    row = F.monotonically_increasing_id() if row is None else row
    size = word_count(F.col("text")).alias("size")
    return write_table(docs.select("doc_id", document_key(docs).alias("key"), "source", size, row.alias("row")), "document_sizes")


def source_targets(sizes: DataFrame, volume: float = VOLUME) -> DataFrame:
    """``source, source_no, source_size, target, blocks, slots``: one row per source.

    Sources in code-point order, null last, weigh 5, 2, 1, 5, ... and share
    ``volume`` times all words.  No target exceeds twice the source's words;
    what it would exceed is shared again among the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("source_no") % len(WEIGHTS) + 1).cast("int"))
    catalogue = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight)
        .withColumn("most", F.lit(float(MOST_REPEATS)) * F.col("source_size"))
        .withColumn("fills_at", F.col("most") / F.col("weight"))
    )
    # Words per unit of weight if the sources that fill up earlier are full and
    # the others share the rest; it is right for the first source it doesn't fill.
    everything = Window.partitionBy()
    by_level = Window.orderBy("fills_at", "source_no")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(0, Window.unboundedFollowing)
    rest = volume * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    levels = catalogue.withColumn("level", rest / F.sum("weight").over(onward))
    level = F.min_by(F.when(F.col("level") <= F.col("fills_at"), F.col("level")), F.when(F.col("level") <= F.col("fills_at"), F.col("fills_at"))).over(everything)
    targets = levels.withColumn("target", F.least("most", F.col("weight") * F.coalesce(level, F.lit(0.0))))
    slots_until = F.round(F.sum("target").over(by_name) / BLOCK_WORDS).cast("bigint")
    return (
        targets.withColumn("slots_until", slots_until)
        .withColumn("slots", F.col("slots_until") - F.coalesce(F.lag("slots_until").over(by_name), F.lit(0)))
        .withColumn("blocks", F.ceil(F.col("source_size") / BLOCK_WORDS))
        .select("source", "source_no", "source_size", "target", "blocks", "slots")
    )


def block_pieces(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """``source_no, block, row, first_word, n_words``: which words of a document lie in which block."""
    buckets = sizes.count() // DOCS_PER_BUCKET + 1
    placed = (
        sizes.where("size > 0")
        .join(sources, sizes["source"].eqNullSafe(sources["source"]))
        .select("source_no", "row", "key", "size", F.pmod("key", F.lit(buckets)).alias("bucket"))
    )
    totals = placed.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        "source_no", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("bucket_start")
    )
    order = Window.partitionBy("source_no", "bucket").orderBy("key", "row")
    end = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (
        placed.withColumn("end", end)
        .join(starts, ["source_no", "bucket"])
        .withColumn("end", F.col("bucket_start") + F.col("end"))
        .withColumn("start", F.col("end") - F.col("size"))
        .withColumn("block", F.explode(F.expr(f"sequence(start div {BLOCK_WORDS}, (end - 1) div {BLOCK_WORDS})")))
        .withColumn("from", F.greatest("start", F.col("block") * BLOCK_WORDS))
        .withColumn("until", F.least("end", (F.col("block") + 1) * BLOCK_WORDS))
        .select(
            "source_no", "block", "row",
            (F.col("from") - F.col("start")).alias("first_word"),
            (F.col("until") - F.col("from")).alias("n_words"),
        )
    )


def draw_slots(sources: DataFrame) -> DataFrame:
    """``source_no, slot, repeat, shard, block`` for every slot of the mix."""
    slots = sources.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    shards = slots // SHARD_SLOTS + 1
    step = SLOTS_PER_TASK // 8
    runs = (
        sources.where("slots > 0")
        .select("source_no", "blocks", "slots", F.explode(F.expr(f"sequence(0L, slots - 1, {step}L)")).alias("first"))
        .repartition(slots // SLOTS_PER_TASK + 1, "source_no", "first")
    )
    wide = "decimal(20, 0)"
    shift = F.xxhash64("source_no", "repeat").cast(wide)
    index = (F.col("slot") % F.col("blocks")).cast(wide) * F.lit(STRIDE).cast(wide) + shift
    return (
        runs.withColumn("slot", F.explode(F.expr(f"sequence(first, least(first + {step}, slots) - 1)")))
        .withColumn("repeat", F.expr("slot div blocks"))
        .withColumn("shard", F.pmod(F.xxhash64(F.lit("shard"), "source_no", "slot"), F.lit(shards)))
        .withColumn("block", F.pmod(index, F.col("blocks").cast(wide)).cast("bigint"))
        .select("source_no", "slot", "repeat", "shard", "block")
    )


def mix_sources(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """``shard, source_no, slot, repeat, row, first_word, n_words``: the content of the mix.

    Each row is a stretch of words of one document in one slot.  No word is
    taken more than twice.  Reruns over the same documents agree.
    """
    # Spark takes the slots for few, as they come from a few sources, and would broadcast them.
    slots = draw_slots(sources).hint("merge")
    return slots.join(block_pieces(sizes, sources), ["source_no", "block"]).drop("block")


def words_taken(docs: DataFrame, by_shard: bool = False) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every row of ``docs``.

    ``size`` counts its words, ``taken`` those in the mix.  ``by_shard`` adds
    ``shards``, a list of the shards they go to with the ``words`` each gets.  Documents without
    words, or without text, take no part; a null source is a source of its
    own; repeated rows are documents of their own; further columns are left
    out.
    """
    sizes = measure(docs)
    sources = write_table(source_targets(sizes), "source_targets")
    mix = mix_sources(sizes, sources)
    if by_shard:
        part = F.struct("shard", F.col("n_words").alias("words"))
        each = mix.repartition("row").groupBy("row", "shard").agg(F.sum("n_words").alias("n_words"))
        taken = each.groupBy("row").agg(F.sum("n_words").alias("taken"), F.array_sort(F.collect_list(part)).alias("shards"))
    else:
        taken = mix.groupBy("row").agg(F.sum("n_words").alias("taken"))
    shards = [F.coalesce("shards", F.expr("array()")).alias("shards")] if by_shard else []
    return (
        sizes.join(taken, "row", "left")
        .join(sources, sizes["source"].eqNullSafe(sources["source"]))
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), *shards)
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents: rows like those of ``docs`` that hold the words taken.

    A document appears once for each permutation that took words of it, at
    most twice, and not at all if none did.  White space before a word stays.
    Repeated rows are documents of their own, and columns other than ``text``
    stay as they are, whatever their names.
    """
    # Inside a struct, columns of the documents can't clash with those used here.
    numbered = write_table(
        docs.select(F.struct(*docs.columns).alias("document"), F.monotonically_increasing_id().alias("row")),
        "numbered_documents",
    )
    fields = {c: numbered[f"document.{c}"].alias(c) for c in ("doc_id", "text", "source")}
    sizes = measure(numbered.select(*fields.values(), F.col("row").alias("row")), F.col("row"))
    sources = write_table(source_targets(sizes), "source_targets")
    stretch = F.struct("first_word", "n_words")
    taken = (
        mix_sources(sizes, sources).groupBy("row", "repeat").agg(F.array_sort(F.collect_set(stretch)).alias("stretches"))
    )
    words = F.regexp_extract_all("document.text", F.lit(f"{WHITE_SPACE}*+{WORD_CHAR}++"), F.lit(0))

    def joined(words: Column) -> Column:
        parts = F.transform("stretches", lambda s: F.slice(words, (s["first_word"] + 1).cast("int"), s["n_words"].cast("int")))
        return F.array_join(F.flatten(parts), "")

    return (
        numbered.join(taken, "row")
        .withColumn("document", F.col("document").withField("text", with_value(words, joined)))
        .select("document.*")
    )
