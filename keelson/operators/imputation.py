"""Filling missing numbers with the median of similar rows.

A histogram of the known values per combination of keys is one plain aggregation
over the rows; the exact medians of every level follow from that small table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def level_medians(df: DataFrame, value: Column, levels: Mapping[str, Sequence[str]]) -> DataFrame:
    """Median of ``value`` per level, one row for each combination of the levels' columns in ``df``.

    ``levels`` maps a name to the columns that rows must share; none for all rows.
    Null values do not count.  A row with a null in a level's columns has no median there.
    """
    keys = list(dict.fromkeys(c for cols in levels.values() for c in cols))
    histogram = df.groupBy(*keys, value.alias("_value")).agg(F.count(F.lit(1)).alias("_n"))

    def median(cols: Sequence[str]) -> Column:
        present = F.lit(True)
        for c in cols:
            present = present & F.col(c).isNotNull()
        return F.when(present, F.percentile("_value", 0.5, F.col("_n")).over(Window.partitionBy(*cols)))

    return histogram.select(*keys, *[median(cols).alias(f"median_{name}") for name, cols in levels.items()]).distinct()


def fill_from_levels(df: DataFrame, value: Column, medians: DataFrame, levels: Mapping[str, Sequence[str]],
                     filled: str, source: str) -> DataFrame:
    """``df`` with ``filled``, the value or else the median of the first level that has one, and its name in ``source``.

    The source is ``own`` where the value is known and ``none`` where no level has
    a median.  ``medians`` comes from :func:`level_medians`, also over earlier rows.
    """
    found = {name: f"median_{name}" for name in levels}
    keys = [c for c in medians.columns if c not in found.values()]
    table = medians.select(*[F.col(c).alias(f"_{c}") for c in keys], *found.values())
    same = F.lit(True)
    for c in keys:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    steps = {"own": F.col("_known")} | {name: F.col(c) for name, c in found.items()}
    first = F.coalesce(*[F.when(v.isNotNull(), F.lit(name)) for name, v in steps.items()], F.lit("none"))
    joined = df.withColumn("_known", value).join(table, same, "left")
    return joined.select(*[df[c] for c in df.columns], F.coalesce(*steps.values()).alias(filled), first.alias(source))
