"""Keep one record per key from a stream, exactly once, in any order of arrival.

The record kept for a key is its earliest by the given order columns (for
deliveries: ``received_at``, then the lowest ``delivery_id``), however late it
arrives.

Each micro-batch appends its own earliest record of every key it holds, and
reading takes the earliest over all batches.  So the stream keeps no state, files
may land in any order, and a batch that is replayed after a stop adds rows that
change nothing.  Reading costs one aggregation by key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keelson.workspace import path_exists


def earliest_per_key(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order_cols`` (in that order).

    A ``min`` over a struct, which Spark pre-aggregates inside each task, so a
    key with many rows is never gathered in one place.
    """
    cols = df.columns
    rest = [c for c in cols if c != key and c not in order_cols]
    first = df.groupBy(key).agg(F.min(F.struct(*order_cols, *rest)).alias("__first"))
    return first.select(key, "__first.*").select(*cols)


def append_earliest(stream: DataFrame, key: str, order_cols: Sequence[str], table: str, checkpoint: str,
                    transform: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Append the earliest records of everything the source holds now to ``table``, then stop.

    ``transform`` (optional) turns the records of a micro-batch into the rows to
    store, for example their predictions; it must keep ``key`` and
    ``order_cols``.  Rerunning with the same ``table`` and ``checkpoint`` resumes
    where it stopped.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        first = earliest_per_key(batch, key, order_cols)
        (transform(first) if transform else first).write.mode("append").parquet(table)

    (stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def read_earliest(spark: SparkSession, table: str, schema: StructType | str, key: str,
                  order_cols: Sequence[str]) -> DataFrame:
    """The earliest stored row of every key; no rows if nothing was stored yet."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return earliest_per_key(spark.read.schema(schema).parquet(table), key, order_cols)
