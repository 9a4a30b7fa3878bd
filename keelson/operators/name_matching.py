"""Finding names that differ by one character.

Two names with one character replaced are equal once both lose every third
character from the right start.  Two names with one character inserted or missing
are equal once both lose that character wherever it stands, with the others of its
group; all characters are dealt over five groups.  So every name is filed under
three entries for the places and five for the groups, however long it is, and only
names that share an entry are compared.  Distinct names are compared once, however
many rows carry them.

Spark's size estimates don't foresee that a name has several entries.  So the joins
ask for a merge join; otherwise Spark may take the entries of all names for a small
table and collect them on the driver to broadcast them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.sources.tables import stored


_PLACES = 3
_GROUPS = 5


def _entries(characters: Column) -> Column:
    """Hashes of a name's ``characters`` without every third place, and without each group of characters."""
    def other_places(part: int) -> Column:
        return F.filter(characters, lambda _, place: place % _PLACES != part)

    def other_groups(part: int) -> Column:
        return F.filter(characters, lambda c: F.pmod(F.hash(c), F.lit(_GROUPS)) != part)

    return F.array(*[F.xxhash64(F.lit(part), F.size(characters), other_places(part)) for part in range(_PLACES)],
                   *[F.xxhash64(F.lit(_PLACES + part), other_groups(part)) for part in range(_GROUPS)])


def similar_names(asked: DataFrame, known: DataFrame, name: str) -> DataFrame:
    """Pairs of distinct names ``asked`` and ``known`` that are equal or one character apart."""
    def filed(df: DataFrame, out: str) -> DataFrame:
        names = df.where(F.col(name).isNotNull()).select(F.col(name).alias(out)).distinct()
        # Splitting an empty name gives one empty text.
        split = names.withColumn("characters", F.array_remove(F.split(out, ""), ""))
        return split.select(out, F.explode(_entries(F.col("characters"))).alias("entry"))

    pairs = filed(asked, "asked").join(filed(known, "known").hint("merge"), "entry").select("asked", "known").distinct()
    return pairs.where(F.levenshtein("asked", "known", 1) >= 0)


def match_records(records: DataFrame, passengers: DataFrame, key: str, name: str, ticket: str) -> DataFrame:
    """``records`` with ``n_candidates``, passengers of a similar name, and ``matched_id``, the only one with the same ticket.

    ``passengers`` has one row per ``key``.  ``matched_id`` is null if no candidate
    has the record's ticket, or several have it; two null tickets are the same.
    Both tables are read once; what is needed of them again is stored.
    """
    records = stored(records, "records")
    held = stored(passengers.groupBy(F.col(name).alias("known"), F.col(ticket).alias("_held")).agg(
        F.count(F.lit(1)).alias("n"), F.min(key).alias("one")), "held-tickets")
    named = held.groupBy("known").agg(F.sum("n").alias("n_named"))
    near = similar_names(records, held.withColumnRenamed("known", name), name).join(named.hint("merge"), "known")
    # Only tickets of the records are looked up: a frequent name has many tickets and many similar names.
    asked = records.select(F.col(name).alias("asked"), F.col(ticket).alias("_asked")).distinct()
    candidates = asked.join(near.hint("merge"), "asked").withColumnRenamed("known", "_known")
    holds = (F.col("_known") == F.col("known")) & F.col("_asked").eqNullSafe(F.col("_held"))
    found = stored(candidates.join(held.hint("merge"), holds, "left").groupBy("asked", "_asked").agg(
        F.sum("n_named").alias("n_candidates"), F.sum("n").alias("n"), F.min("one").alias("one")), "candidates")
    same = (F.col(name) == F.col("asked")) & F.col(ticket).eqNullSafe(F.col("_asked"))
    return records.join(found.hint("merge"), same, "left").select(
        *[records[c] for c in records.columns], F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"),
        F.when(found["n"] == 1, found["one"]).alias("matched_id"))
