"""Alerts for booked passengers who haven't turned up in time.

The clock of a stream is the latest arrival that it has read, never the time of
day.  Each micro-batch first adds the arrivals that it brings, then raises an
alert for everyone whose time the clock has passed since the batch before and of
whom no arrival is known.  A batch that is replayed after a stop adds the same
rows once more, which changes nothing when they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.workspace import path_exists

_CLOCK = "batch bigint, clock timestamp"


def _arrivals(spark: SparkSession, folder: str, key: str, kind: str) -> DataFrame:
    """Earliest arrival of every passenger that the stream has brought."""
    path, schema = f"{folder}/arrivals", f"{key} {kind}, arrived_at timestamp, batch bigint"
    rows = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    return rows.groupBy(key).agg(F.min("arrived_at").alias("arrived_at"))


def watch(stream: DataFrame, bookings: DataFrame, folder: str, key: str, arrived_at: str = "received_at") -> None:
    """Read what ``stream`` holds now and write alerts below ``folder``; a later call goes on from there.

    ``bookings`` has one row per passenger with ``key`` and ``due_at``.
    """
    spark, kind = stream.sparkSession, bookings.schema[key].dataType.simpleString()

    def store(batch: DataFrame, number: int) -> None:
        found = batch.groupBy(key).agg(F.min(arrived_at).alias("arrived_at"))
        found.write.mode("append").parquet(f"{folder}/arrivals/batch={number}")
        before = None
        if path_exists(spark, f"{folder}/clock"):
            before = spark.read.schema(_CLOCK).parquet(f"{folder}/clock").where(F.col("batch") < number).agg(F.max("clock")).first()[0]
        clock = found.agg(F.greatest(F.max("arrived_at"), F.lit(before).cast("timestamp")).alias("clock"))
        # The clock is a single value; it only ever moves on.
        now = clock.first()[0]
        due = bookings.where(F.col("due_at") < F.lit(now).cast("timestamp"))
        if before is not None:
            due = due.where(F.col("due_at") >= F.lit(before))
        known = _arrivals(spark, folder, key, kind).withColumnRenamed(key, "_key")
        in_time = (F.col(key) == F.col("_key")) & (F.col("arrived_at") <= F.col("due_at"))
        due.select(key, "due_at").join(known, in_time, "left_anti").write.mode("append").parquet(f"{folder}/alerts/batch={number}")
        clock.write.mode("append").parquet(f"{folder}/clock/batch={number}")

    (stream.writeStream.foreachBatch(store).option("checkpointLocation", f"{folder}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def alerts(spark: SparkSession, folder: str, bookings: DataFrame, key: str) -> DataFrame:
    """All alerts below ``folder`` as ``key``, ``due_at`` and ``arrived_at``, null while the passenger is missing.

    An alert goes if an arrival turns out to have been in time but was read late.
    """
    kind = bookings.schema[key].dataType.simpleString()
    schema, path = f"{key} {kind}, due_at timestamp, batch bigint", f"{folder}/alerts"
    if not path_exists(spark, path):
        return spark.createDataFrame([], f"{key} {kind}, due_at timestamp, arrived_at timestamp")
    raised = spark.read.schema(schema).parquet(path).select(key, "due_at").distinct()
    return raised.join(_arrivals(spark, folder, key, kind), key, "left").where(
        F.col("arrived_at").isNull() | (F.col("arrived_at") > F.col("due_at"))).select(key, "due_at", "arrived_at")
