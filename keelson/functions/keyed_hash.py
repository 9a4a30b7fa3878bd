"""Deterministic row keys from a hash of an id.

Random splits and folds that depend on partitioning or row order are not
repeatable on a cluster.  These expressions instead derive a number from the md5
of ``"<seed>:<id>"``: the first eight hex digits, read as an unsigned 32-bit
integer.  Equal ids always land in the same split or fold, whatever the
partitioning, and the same text gives the same answer in any SQL engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelson.functions.text import ColumnOrName, _col

_TWO_TO_32 = 4294967296.0


def keyed_hash(id_col: ColumnOrName, seed: int = 42) -> Column:
    """Unsigned 32-bit number from the first 8 hex digits of md5('<seed>:<id>')."""
    text = F.concat(F.lit(f"{seed}:"), _col(id_col).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def keyed_unit(id_col: ColumnOrName, seed: int = 42) -> Column:
    """The keyed hash scaled into [0, 1)."""
    return keyed_hash(id_col, seed) / F.lit(_TWO_TO_32)


def keyed_fold(id_col: ColumnOrName, k: int, seed: int = 42) -> Column:
    """Fold number in 0..k-1: the keyed hash modulo ``k``."""
    return F.pmod(keyed_hash(id_col, seed), F.lit(k)).cast("int")


def keyed_split_label(
    id_col: ColumnOrName, train_fraction: float = 0.7, seed: int = 42,
    train: str = "train", test: str = "test",
) -> Column:
    """``train`` when the scaled keyed hash is below ``train_fraction``, else ``test``."""
    return F.when(keyed_unit(id_col, seed) < F.lit(train_fraction), F.lit(train)).otherwise(F.lit(test))
