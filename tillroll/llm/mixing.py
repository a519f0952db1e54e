"""Mixing of sources to target weights by a low-discrepancy schedule of equal-token blocks.

The documents of a source are shuffled by a hash and cut into blocks of equal word counts. A
van der Corput sequence spreads the places of the mix evenly over the cumulative weights, so
every stretch of the mix holds the sources in their target proportions. The k-th place of a
source takes its k-th block, starting over when the blocks are used up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.shared import cut_lineage, row_tag, stored, with_stream_start

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 64
#: Shuffle buckets per source: no task orders more than this fraction of a source.
BUCKETS = 4096
_SLOTS_PER_TASK = 1 << 16


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target``: words per source, and how many of them the mix should hold.

    Sources in code point order, NULL last, take the weights in turn and share the total size.
    A target stops at ``max_repeats`` times its source; the excess goes to the others by weight.
    The input and output have one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    limit = F.col("source_size") * max_repeats
    # Going from the soonest to the latest exhausted source, the level is the share per weight
    # that is left for it and all later ones. The first source that can take its share sets the
    # level; the shares computed for later sources are lower.
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(1))
    taken = F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = weighed.withColumn("level", (F.sum("source_size").over(everything) - taken) / open_weight)
    level = F.max(F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))).over(everything)
    return levels.select("source", "source_size", F.least(limit.cast("double"), level * F.col("weight")).alias("target"))


def block_schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``source, slot, pass, block``: which block each place of the mix takes, ordered by ``slot``."""
    blocks = F.ceil(F.col("source_size") / block_words)
    planned = targets.where("source_size > 0").withColumn("blocks", blocks).withColumn(
        "slots", F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("bigint"))
    before = F.sum("slots").over(Window.orderBy(F.col("source").asc_nulls_last()))
    total = F.sum("slots").over(Window.partitionBy(F.lit(1)))
    planned = planned.select("source", "blocks", (before - F.col("slots")).alias("low"), (before - 1).alias("high"),
                             F.length(F.bin(total)).alias("bits")).where("high >= low")
    # With their number given, Spark keeps the tasks apart although the rows to start from are few.
    tasks, = planned.agg(F.sum(F.ceil((F.col("high") - F.col("low") + 1) / _SLOTS_PER_TASK))).first()
    chunks = planned.withColumn("from", F.explode(F.sequence("low", "high", F.lit(_SLOTS_PER_TASK)))).repartition(tasks or 1)
    points = chunks.withColumn("point", F.explode(F.sequence("from", F.least(F.col("from") + _SLOTS_PER_TASK - 1, F.col("high")))))
    # The point with its binary digits mirrored is its place in the van der Corput sequence.
    slot = F.conv(F.reverse(F.lpad(F.bin("point"), F.col("bits"), F.lit("0"))), 2, 10).cast("bigint")
    # Stored, so that the joins to come are planned by the size of the schedule, not of the few rows it is made from.
    slots = stored(points.select("source", "blocks", slot.alias("slot"), "bits").withColumn(
        "stretch", F.expr("shiftright(slot, greatest(bits - 12, 0))")).drop("bits"), "mix_schedule")
    ranked = with_stream_start(slots, "source", "stretch", [F.col("slot")], F.lit(1), "rank")
    return ranked.select("source", "slot", F.expr("rank div blocks").alias("pass"), (F.col("rank") % F.col("blocks")).alias("block"))


def place_documents(sizes: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Cut each source's shuffled documents into blocks: one row per document and block it reaches into.

    ``sizes`` has ``source, size, key``; rows tie by ``key``. Adds ``place`` (unique per row within
    its source), ``block`` and ``words``, the overlap with that block. Empty documents have one row
    without a block.
    """
    shuffled = sizes.withColumn("_shelf", F.pmod(F.xxhash64("key"), F.lit(BUCKETS)))
    order = [F.xxhash64("key", F.lit(1)), F.col("key"), F.col("size")]
    placed = with_stream_start(shuffled, "source", "_shelf", order, F.col("size"), "start")
    placed = placed.join(targets.select(F.col("source").alias("_s"), "source_size", "target"), F.col("source").eqNullSafe(F.col("_s")))
    # The first ``longer`` blocks have one word more than the others.
    blocks = F.greatest(F.ceil(F.col("source_size") / block_words), F.lit(1))
    placed = placed.withColumn("_n", blocks).withColumn("_short", F.expr("source_size div _n")).withColumn("_longer", F.expr("source_size % _n"))
    split = F.col("_longer") * (F.col("_short") + 1)

    def block_of(word: str) -> Column:
        return F.when(F.expr(word) < split, F.expr(f"({word}) div (_short + 1)")).otherwise(
            F.col("_longer") + F.expr(f"({word} - _longer * (_short + 1)) div _short"))

    def first_word(block: Column) -> Column:
        return block * F.col("_short") + F.least(block, F.col("_longer"))

    pieces = placed.withColumn("block", F.explode_outer(
        F.when(F.col("size") > 0, F.sequence(block_of("start"), block_of("start + size - 1")))))
    words = F.least(F.col("start") + F.col("size"), first_word(F.col("block") + 1)) - F.greatest(F.col("start"), first_word(F.col("block")))
    return pieces.withColumn("words", words).drop("_shelf", "_s", "_n", "_short", "_longer")


def mixed_passes(docs: DataFrame, text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: each document once per pass of its source that takes words of it.

    Adds to the columns of ``docs``: ``mix_slot``, the place in the mix where its first block of that
    pass stands (order by it to read the mix), ``mix_pass`` from 0, and ``mix_words``, the words taken.
    Documents that the mix leaves out, and those without words, have no row.
    """
    tagged = docs.withColumn("_tag", row_tag(docs))
    sizes = cut_lineage(tagged.dropDuplicates(["_tag"]).select(
        F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), F.col("_tag").alias("key")))
    targets = cut_lineage(source_targets(sizes))
    pieces = place_documents(sizes, targets).alias("p")
    schedule = block_schedule(targets).alias("s")
    uses = (pieces.join(schedule, F.col("p.source").eqNullSafe(F.col("s.source")) & (F.col("p.block") == F.col("s.block")))
            .groupBy("p.key", "p.source", "p.start", "pass").agg(F.min("slot").alias("mix_slot"), F.sum("words").alias("mix_words"))
            .select(F.col("key").alias("_tag"), "mix_slot", F.col("pass").alias("mix_pass"), "mix_words"))
    return tagged.dropDuplicates(["_tag"]).join(uses, "_tag").drop("_tag")


def words_taken(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: id, ``size``, ``source_size``, ``target`` of its source and words ``taken``, repeats counted.

    NULL and empty texts have size 0 and nothing taken; a NULL source is a source of its own.
    """
    sizes = cut_lineage(docs.select(
        F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), F.col(id_col).alias("key")))
    targets = cut_lineage(source_targets(sizes))
    uses = block_schedule(targets).groupBy(F.col("source").alias("_s"), F.col("block").alias("_b")).agg(F.count(F.lit(1)).alias("uses"))
    pieces = place_documents(sizes, targets)
    used = pieces.join(uses, F.col("source").eqNullSafe(F.col("_s")) & (F.col("block") == F.col("_b")), "left")
    empty = F.when(F.col("size") == 0, F.monotonically_increasing_id())
    return (used.groupBy("key", "size", "source", "source_size", "target", "start", empty.alias("_row"))
            .agg(F.coalesce(F.sum(F.col("words") * F.col("uses")), F.lit(0)).alias("taken"))
            .select(F.col("key").alias(id_col), "size", "source_size", "target", "taken"))


def source_mixing_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the mix of the ``documents`` table takes."""
    return words_taken(spark.read.parquet(f"{base_dir}/documents.parquet"))
