"""Categories as the outcome rate of other rows that share them.

Rows of one fold are encoded from the other folds only, so no row's own outcome
reaches its features.  One aggregation counts the rows of every value and fold;
the rates follow from that small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Stands for "no fold": rates over all labelled rows, for rows without a label.
ALL = -1


def value_rates(df: DataFrame, cols: Sequence[str], label: str, fold: Column, folds: int, prior: float = 10.0) -> DataFrame:
    """Smoothed share of label 1 per value of each column, without each fold in turn: ``feature, value, held, rate``.

    ``held`` is the fold left out, or :data:`ALL`.  The rate of a value draws
    towards the share among all counted rows, which counts like ``prior`` rows.
    Null is a value.  The rows without a feature hold that overall share, for
    values not seen yet.
    """
    # Rows that agree in all columns are counted first, so that few of them are unpivoted.
    alike = df.select(F.col(label).alias("_label"), fold.alias("fold"), *[F.col(c).cast("string").alias(f"_{i}") for i, c in enumerate(cols)]).groupBy(
        "fold", *[f"_{i}" for i in range(len(cols))]).agg(F.count("_label").alias("n"), F.count_if(F.col("_label") == 1).alias("s"))
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"_{i}").alias("value")) for i, c in enumerate(cols)]))
    counts = alike.select("fold", "n", "s", values).groupBy("feature", "value", "fold").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    held = counts.select("*", F.explode(F.sequence(F.lit(ALL), F.lit(folds - 1))).alias("held"))
    counted = F.col("fold") != F.col("held")
    seen = held.groupBy("feature", "value", "held").agg(
        F.coalesce(F.sum(F.when(counted, F.col("n"))), F.lit(0)).alias("n"), F.coalesce(F.sum(F.when(counted, F.col("s"))), F.lit(0)).alias("s"))
    every = Window.partitionBy("feature", "held")
    seen = seen.withColumn("overall", F.try_divide(F.sum("s").over(every), F.sum("n").over(every)))
    rates = seen.select("feature", "value", "held", ((F.col("s") + F.col("overall") * prior) / (F.col("n") + prior)).alias("rate"))
    return rates.union(seen.groupBy("held").agg(F.first("overall").alias("rate")).select(
        F.lit(None).cast("string"), F.lit(None).cast("string"), "held", "rate"))


def encode_rates(df: DataFrame, rates: DataFrame, cols: Sequence[str], held: Column, suffix: str = "_rate") -> DataFrame:
    """``df`` with the rate of each of ``cols``, without the fold ``held``.

    ``rates`` comes from :func:`value_rates`, also over earlier rows; ``held`` is
    :data:`ALL` for new ones.  Values that it lacks get the overall share.
    """
    out = df.withColumn("_held", held)
    overall = rates.where("feature is null").select(F.col("held").alias("_held"), F.col("rate").alias("_overall"))
    out = out.join(overall, "_held", "left")
    for c in cols:
        table = rates.where(F.col("feature") == c).select(
            F.col("value").alias("_value"), F.col("held").alias("_fold"), F.col("rate").alias("_rate"))
        same = F.col(c).cast("string").eqNullSafe(F.col("_value")) & (F.col("_held") == F.col("_fold"))
        out = out.join(table, same, "left").withColumn(f"{c}{suffix}", F.coalesce("_rate", "_overall")).drop("_value", "_fold", "_rate")
    return out.drop("_held", "_overall")
