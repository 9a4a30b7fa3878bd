"""Row and column operators over whole DataFrames: stacking, labelling, filtering.

These are plain projections, filters and unions, so they add no shuffle and
Catalyst pushes their predicates and column choices down to the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType


def add_null_column(df: DataFrame, name: str, dtype: DataType | str) -> DataFrame:
    """Append (or replace) ``name`` as an all-null column of a concrete type."""
    return df.withColumn(name, F.lit(None).cast(dtype))


def derive(
    df: DataFrame, exprs: Mapping[str, Column], drop: Sequence[str] = ()
) -> DataFrame:
    """Append computed columns in the given order, then drop consumed ones.

    The remaining columns keep their order; Catalyst collapses the whole thing
    into a single projection.
    """
    return df.withColumns(dict(exprs)).drop(*drop)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Stack tables by column name; the first table sets the column order.

    Duplicates are kept.  A column that one table lacks is an error.  Where the same column is text on one side and
    something else on another, every side is cast to text first, so a
    mismatch never fails under ANSI mode or silently turns into a number.
    """
    if not dfs:
        raise ValueError("union_by_name needs at least one DataFrame")
    head = dfs[0]
    types: dict[str, list[DataType]] = {}
    for df in dfs:
        for f in df.schema.fields:
            types.setdefault(f.name, []).append(f.dataType)
    to_text = {
        name for name, ts in types.items()
        if len({t.simpleString() for t in ts}) > 1 and any(isinstance(t, StringType) for t in ts)
    }

    def normalise(df: DataFrame) -> DataFrame:
        casts = {c: F.col(c).cast("string") for c in df.columns if c in to_text}
        return df.withColumns(casts) if casts else df

    out = normalise(head)
    for df in dfs[1:]:
        out = out.unionByName(normalise(df))
    return out


def labelled(df: DataFrame, label: str) -> DataFrame:
    """Rows that carry a label."""
    return df.where(F.col(label).isNotNull())


def unlabelled(df: DataFrame, label: str) -> DataFrame:
    """Rows without a label: the ones to score."""
    return df.where(F.col(label).isNull())


def misclassified(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Labelled rows whose prediction differs from the label."""
    return df.where(F.col(label).isNotNull() & (F.col(label) != F.col(prediction)))


def to_submission(
    df: DataFrame, id_col: str, label: str, prediction: str = "prediction"
) -> DataFrame:
    """Reduce scored rows to the id and the integer class, named after the label."""
    return df.select(F.col(id_col), F.col(prediction).cast("int").alias(label))
