"""Category vocabularies, index encoding and feature vectors.

A vocabulary ranks a column's non-null values by descending row count, ties by
ascending value (Spark compares strings by code point), from 0.  It is computed
with one aggregation over all category columns at once -- partial aggregation
collapses hot values before the shuffle -- and only the vocabulary itself reaches
the driver.  Encoding then uses one Spark ML
``StringIndexerModel`` per column, so the fitted vocabularies can be saved
inside a ``PipelineModel`` and reused by later scoring jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.operators.evaluation import running_total_before


def stack_columns(df: DataFrame, cols: Sequence[str], name: str = "feature",
                  value: str = "value", value_type: str = "string") -> DataFrame:
    """Unpivot ``cols`` into (``name``, ``value``) rows, one per input row and column."""
    pairs = [F.struct(F.lit(c).alias(name), F.col(c).cast(value_type).alias(value)) for c in cols]
    return df.select(F.inline(F.array(*pairs)))


def category_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per non-null value of each column: ``feature, category, n``.

    Rows that agree in all columns are counted first, so that few of them are unpivoted.
    """
    alike = df.groupBy(*[F.col(c).cast("string").alias(c) for c in cols]).agg(F.count(F.lit(1)).alias("_n"))
    pairs = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("category")) for c in cols]
    return (alike.select("_n", F.inline(F.array(*pairs))).where(F.col("category").isNotNull())
            .groupBy("feature", "category").agg(F.sum("_n").alias("n")))


def vocabulary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequency-rank vocabulary of each column: ``feature, category, idx, n``.

    ``idx`` runs 0..k-1 per feature by descending ``n``, ties by ascending
    category.  Nulls get no entry.  The rank is a distributed running count
    over the counted categories, so no feature's vocabulary is sorted in a
    single task; this runs a job when called.
    """
    order = F.struct((-F.col("n")).alias("neg_n"), F.col("category").alias("category"))
    counts = category_counts(df, cols).withColumn("__order", order).withColumn("__one", F.lit(1))
    ranked = running_total_before(counts, ["feature"], "__order", "__one", "idx")
    return ranked.select("feature", "category", F.col("idx").cast("int").alias("idx"), "n")


def fit_index(df: DataFrame, cols: Sequence[str], output_cols: Sequence[str]) -> PipelineModel:
    """Fit one frequency-rank vocabulary per column; one ``StringIndexerModel`` each.

    Null and unseen values map to one extra index equal to that column's
    vocabulary size.  The vocabularies are counted together in one aggregation.
    Spark ML keeps them on the driver, so ``cols`` should be categories, not ids.
    """
    labels: dict[str, list[tuple[int, str]]] = {c: [] for c in cols}
    for r in category_counts(df, cols).collect():
        labels[r["feature"]].append((-r["n"], r["category"]))
    return PipelineModel(stages=[
        StringIndexerModel.from_labels([v for _, v in sorted(labels[c])], inputCol=c, outputCol=out, handleInvalid="keep")
        for c, out in zip(cols, output_cols)])


def numeric_fill(cols: Sequence[str], fill: float = 0.0, suffix: str = "__num") -> SQLTransformer:
    """Pipeline stage adding ``<col><suffix>`` = double value of ``col``, null as ``fill``.

    The result carries no column metadata, so learners treat category indexes as
    ordered numbers rather than nominal values.
    """
    exprs = ", ".join(
        f"coalesce(CAST(`{c}` AS DOUBLE), CAST({float(fill)!r} AS DOUBLE)) AS `{c}{suffix}`"
        for c in cols
    )
    return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")


def vector_assembler(cols: Sequence[str], output: str = "features", suffix: str = "__num") -> VectorAssembler:
    """Pipeline stage packing the filled columns into one vector, in order."""
    return VectorAssembler(inputCols=[f"{c}{suffix}" for c in cols], outputCol=output)


def feature_array(cols: Sequence[str], fill: float = 0.0):
    """Column: ``array<double>`` of ``cols`` with nulls filled."""
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(float(fill))) for c in cols])
