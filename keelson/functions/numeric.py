"""Numeric column expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column

from keelson.functions.text import ColumnOrName, _col


def row_sum(*cols: ColumnOrName) -> Column:
    """Sum of the given columns in one row; null if any of them is null."""
    return reduce(lambda a, b: a + b, [_col(c) for c in cols])
