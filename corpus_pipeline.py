"""From raw documents to packed training sequences.

Each stage takes all rows that the one before kept.  The result of a stage is
written as Parquet below ``spark.checkpoint.dir`` and read again by the next.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.decontamination import decontaminate
from keelson.llm.near_duplicates import near_duplicate_groups
from keelson.llm.packing import pack, tokenized_pieces
from keelson.llm.quality import filter_quality
from keelson.llm.secrets import redact_secrets
from keelson.sources.tables import read_table, stored


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` of texts that a stage may have shortened."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def _from_files(docs: DataFrame) -> DataFrame:
    """``docs`` as rows of Parquet files; other rows are written first."""
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        return stored(docs, "documents")
    return docs


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return filter_quality(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The row with the smallest doc_id of every group of near duplicates.

    Rows without doc_id stay only if their group has no other.  Of rows that share
    a doc_id within a group the first stays; rows of different groups all stay,
    whatever their doc_id.  A row is known by its file and its place there.
    """
    docs = _from_files(docs)
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    rank = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", place.alias("place"))
    groups = near_duplicate_groups(docs.select(rank.alias("rank"), "text"), key="rank")
    first = groups.select(F.col("component_id")["place"].alias("_place")).distinct()
    return docs.withColumn("_place", place).join(first, "_place", "left_semi").select(docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without contaminated ones; shorter benchmark passages are cut out of the rest."""
    return _counted(decontaminate(docs, read_table(spark, sf_dir, "benchmark")))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with secrets replaced by a mark."""
    return _counted(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents, with their place in sequences of at most 2048 tokens."""
    return pack(tokenized_pieces(docs, "doc_id", "text", os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("secret scans", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
