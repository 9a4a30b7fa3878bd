"""Stable sharding by rendezvous hashing.

Every shard draws a score from the hash of the record key and the shard number;
the record goes to the shard with the best score.  A new shard therefore only
takes records into itself, and a removed one only gives its own away.  Weights
scale the share of records that a shard receives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.tables import numbered
from keelson.sources.tables import read_table

SHARDS = 40


def rendezvous(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of ``key``.

    Equal keys share a shard, and so do null keys.  A shard of weight ``w``
    receives a share of ``w`` over the sum of weights.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    shards = F.from_json(F.lit("[" + ",".join(f"[{i},{float(w)}]" for i, w in enumerate(weights)) + "]"),
                         "array<array<double>>")

    def score(shard: Column) -> Column:
        number = F.get(shard, F.lit(0)).cast("int")
        bits = F.shiftrightunsigned(F.xxhash64(key, number), 11)
        unit = (bits.cast("double") + 0.5) / F.lit(float(2**53))
        return F.struct((-F.ln(unit) / F.get(shard, F.lit(1))).alias("cost"), number.alias("shard"))

    return F.array_min(F.transform(shards, score))["shard"]


def assign_shards(df: DataFrame, key: str, weights: Sequence[float], out: str = "shard") -> DataFrame:
    """``df`` with its shard in ``out``; all other columns and rows stay as they are."""
    return df.withColumn(out, rendezvous(F.col(key), weights))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard out of 40, its slot there, and its shard if there were one more.

    Null texts count as empty.  Slots run from 0 without gaps in every shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    rows = assign_shards(rows, "doc_id", [1.0] * SHARDS)
    rows = assign_shards(rows, "doc_id", [1.0] * (SHARDS + 1), "grown_shard")
    return numbered(rows, ["shard"], "slot", "shards").select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("bigint").alias("slot"), "grown_shard")
