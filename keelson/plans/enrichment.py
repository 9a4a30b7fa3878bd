"""Jobs that learn about a passenger from others: travel parties, filled ages and survival rates per category.

Each takes ``(spark, data_dir)`` as the jobs of :mod:`keelson.plans.catalog` do.
What later records are scored with, medians and rates, is kept as a new version
per data folder; :func:`saved_table` finds the newest one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import keyed_fold
from keelson.operators.components import connected
from keelson.operators.imputation import fill_from_levels, level_medians
from keelson.operators.target_rates import ALL, encode_rates, value_rates
from keelson.plans.manifests import Manifests
from keelson.plans.spec import PipelineSpec
from keelson.sources.tables import stored
from keelson.workspace import latest_version, new_version, path_key, publish, shared_dir

#: Passengers whose ages stand in for an unknown one, nearest first.
AGE_LEVELS = {"title_class": ("Title", "Pclass"), "title": ("Title",), "class": ("Pclass",), "all": ()}


def _saved(m: Manifests, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as the newest version of the data folder's table ``name`` and return it."""
    version = new_version(m.spark, shared_dir(m.spark, name, path_key(m.spark, m.data_dir)))
    df.write.parquet(f"{version}/table")
    publish(m.spark, version)
    return m.spark.read.schema(df.schema).parquet(f"{version}/table")


def saved_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The newest ``age_medians`` or ``category_rates`` kept for ``data_dir``, by any application."""
    version = latest_version(spark, shared_dir(spark, name, path_key(spark, data_dir)))
    if version is None:
        raise LookupError(f"no {name} kept for {data_dir}")
    return spark.read.parquet(f"{version}/table")


# --- travel parties ---------------------------------------------------------

def _shared_groups(merged: DataFrame, id_col: str) -> DataFrame:
    """``id`` and ``first``: every passenger who shares a ticket, or surname and fare, and the first who has the same."""
    surname = F.when(F.instr("Name", ",") > 1, F.substring_index("Name", ",", 1))
    fare = F.when((F.col("Fare") > 0) & ~F.isnan("Fare"), F.col("Fare"))
    # Only the ticket has no fare, so a family never meets a ticket.
    shared = F.array(
        F.when(F.col("Ticket").isNotNull(), F.struct(F.col("Ticket").alias("text"), F.lit(0.0).alias("fare"))),
        F.when(surname.isNotNull() & fare.isNotNull(), F.struct(surname.alias("text"), fare.alias("fare"))))
    rows = merged.select(F.col(id_col).alias("id"), F.explode(shared).alias("shared")).where("shared is not null").select("id", "shared.*")
    # Written before it is joined, so that Spark can split a ticket that very many passengers share.
    first = stored(rows.groupBy("text", "fare").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                   .where("first < last").drop("last"), "party-groups")
    return stored(rows.join(first, ["text", "fare"]).select("id", "first"), "party-groups")


def linked_passengers(merged: DataFrame, spec: PipelineSpec) -> DataFrame:
    """``node`` and ``root``: every linked passenger and the lowest passenger number of their party.

    A group is known by its first passenger.  Only passengers in several groups
    connect these, so the graph that is searched has no others.
    """
    groups = _shared_groups(merged, spec.id_col)
    people = stored(groups.groupBy("id").agg(F.min("first").alias("low"), F.max("first").alias("high")), "party-groups")
    links = groups.join(people.where("low < high"), "id").where("first > low").select(F.col("first").alias("a"), F.col("low").alias("b"))
    roots = stored(connected(links, "parties"), "party-roots")
    return people.join(roots, F.col("low") == F.col("node"), "left").select(F.col("id").alias("node"), F.coalesce("root", "low").alias("root"))


def party_members(merged: DataFrame, spec: PipelineSpec) -> DataFrame:
    """One row per passenger with 0 or 1 for whether their fate is ``known`` and they ``survived``.

    ``party_id`` is null for those who travel alone.
    """
    i, label = spec.id_col, F.col(spec.label)
    people = merged.groupBy(i).agg(F.max(label.isNotNull().cast("int")).alias("known"),
                                   F.coalesce(F.max((label == 1).cast("int")), F.lit(0)).alias("survived"))
    return stored(people.join(linked_passengers(merged, spec), F.col(i) == F.col("node"), "left").select(
        i, F.col("root").alias("party_id"), "known", "survived"), "party-members")


def with_party_sums(members: DataFrame, id_col: str, sums: Mapping[str, Column]) -> DataFrame:
    """``members`` with each of ``sums`` added up over their party; only those in company are joined to one."""
    company = members.where("party_id IS NOT NULL")
    parties = stored(company.groupBy("party_id").agg(*[F.sum(c).alias(name) for name, c in sums.items()]), "parties")
    alone = members.where("party_id IS NULL").withColumn("party_id", F.col(id_col)).withColumns(
        {name: c.cast("bigint") for name, c in sums.items()})
    return company.join(parties, "party_id").unionByName(alone)


def find_parties(merged: DataFrame, spec: PipelineSpec) -> DataFrame:
    """One row per passenger with their party and how its other members fared.

    Passengers are linked by a shared ticket, or by surname and fare; a party is
    everyone whom links connect.  It is named after its lowest passenger number.
    """
    members = party_members(merged, spec)
    sums = {"party_size": F.lit(1), "all_known": F.col("known"), "all_survived": F.col("survived")}
    return with_party_sums(members, spec.id_col, sums).select(
        spec.id_col, "party_id", "party_size", (F.col("all_known") - F.col("known")).alias("others_known"),
        (F.col("all_survived") - F.col("survived")).alias("others_survived"))


def companion_rates(merged: DataFrame, spec: PipelineSpec) -> DataFrame:
    """Per passenger ``party_size`` and, for every fold, the survival share of known companions outside that fold.

    The shares are ``others_rate_0`` and so on; null where no such companion is known.
    """
    folds = range(spec.folds)
    members = party_members(merged, spec).withColumn("fold", keyed_fold(spec.id_col, spec.folds, spec.seed))

    def seen(c: str, k: int):
        return F.when(F.col("fold") != k, F.col(c)).otherwise(0)

    sums = {"party_size": F.lit(1)} | {f"{c}_{k}": seen(c, k) for c in ("known", "survived") for k in folds}
    return with_party_sums(members, spec.id_col, sums).select(spec.id_col, "party_size", *[
        F.try_divide(F.col(f"survived_{k}") - seen("survived", k), F.col(f"known_{k}") - seen("known", k)).alias(f"others_rate_{k}")
        for k in folds])


def travel_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who travelled together, and how many of each passenger's known companions survived."""
    m = Manifests(spark, data_dir)
    return find_parties(m.merged, m.spec)


# --- ages -------------------------------------------------------------------

def known_age():
    """``Age`` where it is known and possible."""
    return F.when(~F.isnan("Age") & (F.col("Age") >= 0), F.col("Age"))


def fill_ages(clean: DataFrame, medians: DataFrame) -> DataFrame:
    """Clean rows with ``age_filled`` and its ``source``, from kept medians."""
    return fill_from_levels(clean, known_age(), medians, AGE_LEVELS, "age_filled", "source")


def imputed_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every merged row's age, or the median age of the most similar passengers; the medians are kept."""
    m = Manifests(spark, data_dir)
    medians = _saved(m, "age_medians", level_medians(m.clean, known_age(), AGE_LEVELS))
    return fill_ages(m.clean, medians).select(m.spec.id_col, m.spec.label, "Age", "age_filled", "source")


# --- rates ------------------------------------------------------------------

def out_of_fold_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category of every clean row as the survival rate of other passengers who share it; the rates are kept."""
    m = Manifests(spark, data_dir)
    s = m.spec
    held = F.when(F.col(s.label).isNull(), ALL).otherwise(keyed_fold(s.id_col, s.folds, s.seed))
    rates = _saved(m, "category_rates", value_rates(m.clean, s.categories, s.label, keyed_fold(s.id_col, s.folds, s.seed), s.folds))
    return encode_rates(m.clean, rates, s.categories, held).select(s.id_col, s.label, *[f"{c}_rate" for c in s.categories])
