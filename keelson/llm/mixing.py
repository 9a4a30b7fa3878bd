"""Mixing sources to target weights along a low-discrepancy schedule.

Each source is a stream of its documents in shuffled order, cut into blocks of
equally many words.  The target of a source sets how many blocks it gives, and so
how long its interval is when the sources are laid side by side from 0 to 1.  The
van der Corput sequence visits the unit interval evenly from its first point on;
the source whose interval holds a point fills that slot with its next block.  So
every stretch of the mix has nearly the wanted shares, and the whole mix has them
to the word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm.tables import SPACE
from keelson.operators.evaluation import running_total_before
from keelson.sources.tables import read_table, stored

#: Words in a block.
BLOCK = 1024
#: Slots that one row of the schedule's outline stands for.
_RUN = 65_536


def source_targets(df: DataFrame, weights: Sequence[float], repeats: int = 3,
                   source: str = "source", size: str = "size") -> DataFrame:
    """One row per source: ``number``, ``source``, ``source_size`` and ``target``, the words that the mix takes.

    Sources take ``weights`` in turn, ordered by code point, null last.  All
    targets together make up the size of all sources.  None exceeds ``repeats``
    times its source's size: what it would take beyond goes to the other sources
    by weight.  One row per source passes through a single task.
    """
    sizes = df.groupBy(F.col(source).alias("source")).agg(F.sum(size).cast("bigint").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    listed = F.array(*[F.lit(float(w)) for w in weights])
    rows = sizes.select(number.alias("number"), "source", "source_size").select(
        "*", F.get(listed, F.pmod("number", F.lit(len(weights)))).alias("weight"),
        (F.col("source_size") * repeats).cast("double").alias("most"))
    # Filled in order of most / weight, sources reach their limit one after the other.  The level at which the rest
    # share what is left rises up to the first source that stays below its limit, and falls after it.
    order = Window.orderBy(F.col("most") / F.col("weight"), "number")
    full = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = F.max("level").over(everything)
    return (rows.withColumn("all", F.sum("source_size").over(everything))
            .withColumn("level", (F.col("all") - full) / open_weight)
            .select("number", "source", "source_size", F.least("most", level * F.col("weight")).alias("target")))


def schedule(targets: DataFrame, block: int = BLOCK) -> DataFrame:
    """The slots of the mix: ``slot``, ``number``, ``block`` and ``until``, the source's word at which the slot ends.

    Slots are ordered by ``slot``; numbers may be missing.  A source that gives
    more than its size starts again at its first block.
    """
    plan = targets.where("source_size > 0").withColumn("goal", F.round("target").cast("bigint")).select(
        "number", "source_size", F.ceil(F.col("source_size") / block).alias("blocks"),
        F.expr("goal div source_size").alias("passes"), F.expr("goal % source_size").alias("rest"))
    plan = plan.withColumn("slots", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / block))
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    plan = plan.select("*", F.coalesce(F.sum("slots").over(before), F.lit(0)).alias("first"),
                       F.length(F.bin(F.sum("slots").over(Window.partitionBy()))).alias("bits")).where("slots > 0")
    runs = plan.withColumn("run", F.explode(F.expr(f"sequence(0, (slots - 1) div {_RUN})"))).repartition("number", "run")
    start, last = F.col("run") * _RUN, F.least(F.col("run") * _RUN + _RUN, "slots") - 1
    points = runs.withColumn("point", F.explode(F.sequence(F.col("first") + start, F.col("first") + last)))
    # Point p of 2^bits is visited at the number whose binary digits are those of p in reverse.
    slot = F.conv(F.reverse(F.lpad(F.bin("point"), F.col("bits"), F.lit("0"))), 2, 10).cast("bigint")
    slots = points.select("number", "source_size", "blocks", "passes", "rest", slot.alias("slot"), F.lit(1).alias("one"))
    ranked = running_total_before(slots, ["number"], "slot", "one", "rank")
    block_no = F.col("rank") % F.col("blocks")
    end = F.when(F.col("rank") >= F.col("passes") * F.col("blocks"), F.col("rest")).otherwise(F.col("source_size"))
    return ranked.select("slot", "number", block_no.alias("block"), F.least((block_no + 1) * block, end).alias("until"))


def mix(df: DataFrame, targets: DataFrame, key: str, source: str = "source", size: str = "size",
        block: int = BLOCK) -> DataFrame:
    """The mixed sequence: ``slot``, ``key``, ``start`` and ``length``, the words taken there of the row with that key.

    ``targets`` comes from :func:`source_targets`.  Rows are shuffled by a hash of
    their key, so the same rows give the same mix.  Rows of size 0 or null are in no slot.
    """
    rows = df.where(F.col(size) > 0).select(F.col(key).alias("key"), F.col(source).alias("source"), F.col(size).alias("size"))
    numbers = targets.select("number", F.col("source").alias("_source"))
    rows = rows.join(numbers, F.col("source").eqNullSafe(F.col("_source"))).select(
        "number", "key", "size", F.struct(F.xxhash64("key").alias("hash"), "key").alias("order"))
    placed = running_total_before(rows, ["number"], "order", "size", "at").select("number", "key", "size", "at")
    pieces = placed.withColumn("block", F.explode(F.expr(f"sequence(at div {block}, (at + size - 1) div {block})")))
    taken_from = F.greatest("at", F.col("block") * block)
    taken_to = F.least(F.col("at") + F.col("size"), "until")
    return (pieces.join(schedule(targets, block), ["number", "block"])
            .select("slot", "key", (taken_from - F.col("at")).alias("start"), (taken_to - taken_from).alias("length"))
            .where("length > 0"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words, and how many the mix takes of them with source weights 5, 2 and 1 in turn.

    Null texts have no words.  A document is known by its id and text; of equal
    ones each is taken on its own.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(rf"[^{SPACE}]+")), F.lit(0)).cast("bigint")
    mark = F.struct(F.xxhash64("doc_id", "text").alias("hash"), F.monotonically_increasing_id().alias("row"))
    docs = stored(read_table(spark, data_dir, "documents").select(
        "doc_id", "source", words.alias("size"), mark.alias("mark")), "mix-sizes")
    targets = stored(source_targets(docs, (5, 2, 1)), "mix-targets")
    taken = mix(docs, targets, "mark").groupBy(F.col("key")["row"].alias("row")).agg(F.sum("length").alias("taken"))
    shares = targets.select(F.col("source").alias("_source"), "source_size", "target")
    return (docs.withColumn("row", F.col("mark")["row"]).join(taken, "row", "left")
            .join(shares, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
