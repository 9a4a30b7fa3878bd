"""Counts, error rates and the area under the ROC curve.

The AUC is exact, with ties counting one half.  It is computed from per-score
class counts and a running count of negatives below each score.  The running
count is a distributed prefix sum: the aggregated scores are range-partitioned,
summed within each partition, and offset by the totals of earlier partitions --
a table of one row per partition -- so no step needs all scores in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.workspace import checkpoint_root


def counts(df: DataFrame, predicate: Column) -> DataFrame:
    """One row: ``n_rows`` and ``n_matching`` (rows where ``predicate`` holds)."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(predicate).alias("n_matching"))


def error_rate(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: ``n``, ``n_wrong`` and ``error_rate`` (null when there are no rows)."""
    wrong = F.col(label) != F.col(prediction)
    return counts(df, F.coalesce(wrong, F.lit(False))).select(
        F.col("n_rows").alias("n"),
        F.col("n_matching").alias("n_wrong"),
        F.try_divide(F.col("n_matching").cast("double"), F.col("n_rows").cast("double")).alias("error_rate"),
    )


def running_total_before(
    df: DataFrame, group_cols: Sequence[str], order_col: str, value_col: str, out: str
) -> DataFrame:
    """Add ``out`` = sum of ``value_col`` over rows of the same group with a smaller ``order_col``.

    ``order_col`` must be unique within a group (aggregate first).  The rows are
    range-partitioned on (group, order); each partition sums locally and adds
    the totals of the partitions before it.  The range-partitioned rows are
    checkpointed (to ``spark.checkpoint.dir``), so the input is computed once
    for both uses and the partition numbers stay fixed if a task is retried.
    This runs a job when called.
    """
    group_cols = list(group_cols)
    checkpoint_root(df.sparkSession)
    ranged = (df.repartitionByRange(*group_cols, order_col)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    local_w = (Window.partitionBy("_part", *group_cols).orderBy(order_col)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumn("_local", F.coalesce(F.sum(value_col).over(local_w), F.lit(0)))
    totals = ranged.groupBy("_part", *group_cols).agg(F.sum(value_col).alias("_total"))
    offset_w = (Window.partitionBy(*group_cols).orderBy("_part")
                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_total").over(offset_w), F.lit(0)))
    joined = local.join(offsets.drop("_total"), ["_part", *group_cols])
    return joined.withColumn(out, F.col("_local") + F.col("_offset")).drop("_part", "_local", "_offset")


def _rows_where(condition: Column, weight: str | None) -> Column:
    if weight is None:
        return F.count_if(condition)
    return F.sum(F.when(condition, F.col(weight)).otherwise(0)).cast("bigint")


def auc(
    df: DataFrame, label: str, score: str, group_cols: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Area under the ROC curve of ``score`` for a 0/1 ``label``, per group.

    Over all pairs of one label-1 and one label-0 row, the share where the
    label-1 row scores higher, ties counting one half.  Returns ``group_cols``,
    ``n_pos``, ``n_neg`` and ``auc`` (null when either class is empty).  Rows
    with a null label or score are left out.  With ``weight``, a row stands for
    that many equal ones.
    """
    group_cols = list(group_cols)
    rows = df.where(F.col(label).isNotNull() & F.col(score).isNotNull())
    per_score = rows.groupBy(*group_cols, F.col(score).alias("_score")).agg(
        *[_rows_where(F.col(label) == x, weight).alias(c) for x, c in ((1, "_pos"), (0, "_neg"))]
    )
    ranked = running_total_before(per_score, group_cols, "_score", "_neg", "_neg_below")
    wins = F.col("_pos").cast("double") * (F.col("_neg_below").cast("double") + F.col("_neg") / F.lit(2.0))
    summed = ranked.groupBy(*group_cols).agg(
        F.coalesce(F.sum("_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.sum("_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
        F.sum(wins).alias("_wins"),
    )
    pairs = F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    return summed.select(
        *group_cols, "n_pos", "n_neg",
        F.when(pairs > 0, F.col("_wins") / pairs).alias("auc"),
    )
