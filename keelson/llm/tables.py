"""Helpers shared by the training-data operators: values used twice, row numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.sources.tables import stored

#: ASCII white space between words, as a Java character class.
SPACE = r"\x20\x09-\x0D"


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def numbered(df: DataFrame, keys: list[str], out: str, purpose: str) -> DataFrame:
    """Add ``out``: row numbers from 0 without gaps within each combination of ``keys``.

    Rows are numbered within the rows of one input task and offset by the counts
    of earlier tasks, so a key that holds most rows is still numbered by many
    tasks.  ``df`` is written once; ``keys`` must not be null.
    """
    rows = stored(df.withColumn("_at", F.monotonically_increasing_id()), purpose)
    rows = rows.withColumn("_lane", F.shiftright("_at", 33))
    earlier = Window.partitionBy(*keys).orderBy("_lane").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(*keys, "_lane").agg(F.count(F.lit(1)).alias("_n"))
               .select(*keys, "_lane", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    place = F.row_number().over(Window.partitionBy(*keys, "_lane").orderBy("_at")) - 1
    return (rows.withColumn("_place", place).join(offsets, [*keys, "_lane"])
            .withColumn(out, F.col("_before") + F.col("_place"))
            .drop("_at", "_lane", "_place", "_before"))
