"""The live boarding feed: ingest one record per passenger, and score passengers as they board."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.plans import stages
from keelson.plans.spec import PipelineSpec
from keelson.streaming.first_records import append_earliest, earliest_per_key, read_earliest

DELIVERY_ORDER = ("received_at", "delivery_id")


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet file, or the files of the folder, at ``path``, read as a stream.

    The schema is taken from the files present now, so the stream does not
    infer it on every start.  Files count however old they are.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # Streams take a plain path for a folder; a pattern may also name a single file.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def kept_records(feed: DataFrame, spec: PipelineSpec) -> DataFrame:
    """Batch form of the ingest: each passenger's earliest delivery."""
    return earliest_per_key(feed, spec.id_col, DELIVERY_ORDER)


def ingest(stream: DataFrame, folder: str, spec: PipelineSpec) -> DataFrame:
    """Store each passenger's earliest delivery below ``folder`` and return the table; resumable."""
    append_earliest(stream, spec.id_col, DELIVERY_ORDER, f"{folder}/table", f"{folder}/checkpoint")
    return read_earliest(stream.sparkSession, f"{folder}/table", stream.schema, spec.id_col, DELIVERY_ORDER)


def score_stream(stream: DataFrame, model: PipelineModel, folder: str, spec: PipelineSpec) -> DataFrame:
    """Predictions for each passenger's earliest delivery, stored below ``folder``; resumable.

    Returns the id, ``received_at`` and the label column as 0/1.
    """
    kept = [spec.id_col, *DELIVERY_ORDER]

    def score(records: DataFrame) -> DataFrame:
        scored = model.transform(stages.clean(records, spec))
        return scored.select(*kept, F.col("prediction").cast("int").alias(spec.label))

    append_earliest(stream, spec.id_col, DELIVERY_ORDER, f"{folder}/table", f"{folder}/checkpoint", score)
    schema = stream.select(*kept, F.lit(0).alias(spec.label)).schema
    stored = read_earliest(stream.sparkSession, f"{folder}/table", schema, spec.id_col, DELIVERY_ORDER)
    return stored.select(spec.id_col, "received_at", spec.label)
