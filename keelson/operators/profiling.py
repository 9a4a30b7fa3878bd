"""Data profiles: label balance, nulls, duplicates, value frequencies and rates.

Each profile is one aggregation.  Several columns are profiled together by
unpivoting them into (feature, value) rows and grouping once; partial
aggregation collapses repeated values inside each task before the shuffle, so a
value shared by a large share of all rows never reaches a single task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.encoding import stack_columns
from keelson.operators.evaluation import running_total_before


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def label_balance(df: DataFrame, label: str, positive: int = 1) -> DataFrame:
    """One row: ``n_rows``, ``n_labelled``, ``n_positive``, ``n_unlabelled``."""
    lab = F.col(label)
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(lab.isNotNull()).alias("n_labelled"),
        F.count_if(lab == F.lit(positive)).alias("n_positive"),
        F.count_if(lab.isNull()).alias("n_unlabelled"),
    )


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column_name``, ``n_rows``, ``n_null`` (empty strings are not null)."""
    cols = list(cols or df.columns)
    wide = df.agg(F.count(F.lit(1)).alias("__n"),
                  *[F.count_if(F.col(c).isNull()).alias(f"__null_{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"{_sql_str(c)}, __null_{i}" for i, c in enumerate(cols))
    return wide.selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, n_null)", "__n AS n_rows") \
        .select("column_name", "n_rows", "n_null")


def duplicate_keys(df: DataFrame, key: str, label: str) -> DataFrame:
    """Keys found on two or more rows: ``n_rows``, ``n_labelled``, ``n_distinct``.

    ``n_distinct`` counts distinct rows over all columns, nulls equal to each
    other.  Whole rows are grouped before keys, so a key with very many rows is
    pre-aggregated rather than sent to one task.
    """
    by_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__c"))
    return (by_row.groupBy(key)
            .agg(F.sum("__c").alias("n_rows"),
                 F.sum(F.when(F.col(label).isNotNull(), F.col("__c")).otherwise(F.lit(0))).alias("n_labelled"),
                 F.count(F.lit(1)).alias("n_distinct"))
            .where(F.col("n_rows") >= 2))


def rate_by_value(df: DataFrame, cols: Sequence[str], label: str, positive: int = 1) -> DataFrame:
    """Per column and value (as text, null its own group): ``n``, ``survivors``, ``rate``."""
    stacked = df.select(F.col(label).alias("__label"),
                        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"),
                                                    F.col(c).cast("string").alias("value")) for c in cols])))
    return (stacked.groupBy("feature", "value")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("__label") == F.lit(positive)).alias("survivors"))
            .withColumn("rate", F.col("survivors") / F.col("n")))


def frequency_by_split(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Per column and value (null its own group): rows with and without a label."""
    stacked = df.select(F.col(label).isNotNull().alias("__has"),
                        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"),
                                                    F.col(c).cast("string").alias("value")) for c in cols])))
    return (stacked.groupBy("feature", "value")
            .agg(F.count_if(F.col("__has")).alias("n_labelled"), F.count_if(~F.col("__has")).alias("n_unlabelled")))


def group_sizes(df: DataFrame, key: str, label: str, positive: int = 1, out_key: str | None = None) -> DataFrame:
    """Per non-null ``key``: ``n_rows``, ``n_labelled``, ``n_survived``."""
    lab = F.col(label)
    return (df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(out_key or key))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(lab.isNotNull()).alias("n_labelled"),
                 F.count_if(lab == F.lit(positive)).alias("n_survived")))


def top_values(df: DataFrame, col: str, k: int, out: str = "value") -> DataFrame:
    """The ``k`` most frequent non-null values: ``rank``, ``out``, ``n``; ties by ascending value.

    Runs as a per-partition top-k followed by a merge of those candidates.
    """
    counted = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias(out)).agg(F.count(F.lit(1)).alias("n"))
    top = counted.orderBy(F.desc("n"), F.asc(out)).limit(k)
    # At most k rows remain, so one ordered window over them is cheap.
    rank = Window.orderBy(F.desc("n"), F.asc(out))
    return top.select(F.row_number().over(rank).cast("int").alias("rank"), out, "n")


def approx_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per column over its non-null values: ``feature, p, value, n``.

    Uses mergeable quantile sketches (``percentile_approx``); the rank error is at
    most ``n / accuracy``.
    """
    stacked = stack_columns(df, cols, "feature", "value", "double").where(F.col("value").isNotNull())
    probs = [float(p) for p in probs]
    agg = stacked.groupBy("feature").agg(
        F.percentile_approx("value", probs, accuracy).alias("__q"), F.count(F.lit(1)).alias("n"))
    return (agg.select("feature", "n", F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"),
                                                     F.col("__q").alias("value")).alias("__z"))
            .select("feature", F.inline("__z"), "n")
            .select("feature", F.col("p").cast("double"), F.col("value").cast("double"), "n"))


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.01) -> DataFrame:
    """One row: approximate distinct non-null values of ``col`` (HyperLogLog++)."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("double").alias("approx_distinct"))


def rate_by_group(df: DataFrame, group_cols: Sequence[str], flag: Column | str) -> DataFrame:
    """Per group (nulls their own group): ``n``, ``predicted_survivors`` (flag = 1), ``rate``."""
    f = F.col(flag) if isinstance(flag, str) else flag
    return (df.groupBy(*group_cols)
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(f == F.lit(1)).alias("predicted_survivors"))
            .withColumn("rate", F.col("predicted_survivors") / F.col("n")))


def confusion_matrix(df: DataFrame, label: str, prediction: str, classes: Sequence[int] = (0, 1)) -> DataFrame:
    """One row per (label, prediction) pair of ``classes``, all present, with row count ``n``."""
    pairs = [(a, b) for a in classes for b in classes]
    aggs = [F.count_if((F.col(label) == a) & (F.col(prediction) == b)).alias(f"__n{i}") for i, (a, b) in enumerate(pairs)]
    stack = ", ".join(f"{a}, {b}, __n{i}" for i, (a, b) in enumerate(pairs))
    return df.agg(*aggs).selectExpr(f"stack({len(pairs)}, {stack}) AS (label, prediction, n)") \
        .select(F.col("label").cast("int"), F.col("prediction").cast("int"), F.col("n").cast("bigint"))


def cumulative_share(counts: DataFrame, value: str, n: str, out: str) -> DataFrame:
    """Add ``out``: the share of ``n`` on rows up to this ``value``, out of all with a value.

    ``counts`` has one row per ``value``; the row without one gets null.  The
    running count is distributed, so any number of values will do.
    """
    known = counts.where(F.col(value).isNotNull())
    total = known.agg(F.sum(n)).first()[0]
    shared = running_total_before(known, [], value, n, "__before").withColumn(
        out, (F.col("__before") + F.col(n)) / F.lit(total)).drop("__before")
    return shared.unionByName(counts.where(F.col(value).isNull()).withColumn(out, F.lit(None).cast("double")))


def distribution_gap(df: DataFrame, key: str, value: str, in_a: Column) -> DataFrame:
    """Per ``key``, rows in sample a and b (``n_a``, ``n_b``) and ``gap``, the largest difference of their shares up to any value.

    This is the Kolmogorov-Smirnov distance.  It is summed in whole numbers, so
    equal distributions give exactly 0; it is null if either sample is empty.
    """
    counts = df.groupBy(key, value).agg(F.count_if(in_a).alias("a"), F.count_if(~in_a).alias("b"))
    totals = counts.groupBy(key).agg(F.sum("a").alias("n_a"), F.sum("b").alias("n_b"))
    whole = "decimal(38,0)"
    steps = counts.join(totals, key).withColumn("step", (
        F.col("a").cast("decimal(19,0)") * F.col("n_b").cast("decimal(19,0)")
        - F.col("b").cast("decimal(19,0)") * F.col("n_a").cast("decimal(19,0)")).cast(whole))
    sums = running_total_before(steps, [key], value, "step", "before")
    size = F.col("n_a").cast("double") * F.col("n_b").cast("double")
    return sums.groupBy(key, "n_a", "n_b").agg(F.max(F.abs(F.col("before") + F.col("step"))).cast("double").alias("most")).select(
        key, "n_a", "n_b", F.try_divide(F.col("most"), size).alias("gap"))
