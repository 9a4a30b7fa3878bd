"""Profiles of a made-up manifest of a few passengers, with the results worked out by hand."""

import datetime

import pytest

from keelson.plans import catalog

UNLABELLED = ("PassengerId bigint, Pclass int, Name string, Sex string, Age double, SibSp int, Parch int, "
              "Ticket string, Fare double, Cabin string, Embarked string")
LABELLED = UNLABELLED.replace("bigint,", "bigint, Survived int,", 1)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("manifest"))
    spark.createDataFrame([
        (1, 1, 1, "Doe, Mrs. Ann", "female", 30.0, 0, 0, "PC 1", 50.0, "C1", "S"),
        (2, 0, 3, "Doe, Mr. Al", "male", None, 0, 0, "77", 8.0, None, "S"),
        (3, 0, 3, "Roe, Mlle. Bea", "female", 20.0, 1, 0, "77", 8.0, "", None),
        (4, 1, 2, "Poe,.Capt. Cy", "male", 50.0, 0, 0, "A/5 2", 13.0, None, "Q"),
    ], LABELLED).write.parquet(f"{path}/manifest_labelled.parquet")
    spark.createDataFrame([
        (5, 3, "No comma", "male", None, 0, 0, "77", 8.0, None, "C"),
        (6, 1, "Moe, Mr. Di", "Male", 40.0, 0, 0, "PC 9", 60.0, "B2", "S"),
    ], UNLABELLED).write.parquet(f"{path}/manifest_unlabelled.parquet")
    at = datetime.datetime(2026, 4, 10, 12, 0)
    late = lambda seconds: at + datetime.timedelta(seconds=seconds)
    feed = [(1, 10, at, late(59)), (1, 10, at, late(59)), (2, 10, at, late(120)), (3, 11, late(1), at), (4, 12, None, late(5))]
    rest = (3, "Zed, Dr. Ed", "male", None, 0, 0, "77", 8.0, None, "X")
    spark.createDataFrame([(*x, *rest) for x in feed], "delivery_id bigint, PassengerId bigint, boarded_at timestamp, "
                          "received_at timestamp, " + UNLABELLED.partition(", ")[2]).write.parquet(f"{path}/boarding_feed.parquet")
    return path


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_counts_of_nulls_titles_and_tickets(spark, folder):
    nulls = {r.column_name: r.n_null for r in catalog.missing_value_profile(spark, folder).collect()}
    assert {c: n for c, n in nulls.items() if n} == {"Survived": 2, "Age": 2, "Cabin": 3, "Embarked": 1}
    assert _rows(catalog.raw_title_counts(spark, folder)) == {
        ("Mrs", "Mrs", 1), ("Mr", "Mr", 2), ("Mlle", "Miss", 1), ("Capt", "Military", 1), (None, None, 1)}
    assert _rows(catalog.ticket_group_sizes(spark, folder)) == {
        ("PC 1", 1, 1, 1), ("77", 3, 2, 0), ("A/5 2", 1, 1, 1), ("PC 9", 1, 0, 0)}
    assert _rows(catalog.top_ticket_codes(spark, folder)) == {(1, "PC", 2), (2, "A", 1)}


def test_rates_and_rule(spark, folder):
    rates = {(r.feature, r.value): (r.n, r.survivors, r.rate) for r in catalog.survival_rate_by_feature(spark, folder).collect()}
    assert rates["Sex", "female"] == (2, 1, 0.5) and rates["Pclass", "3"] == (2, 0, 0.0) and rates["Embarked", None] == (1, 0, 0.0)
    split = {(r.feature, r.value): (r.n_labelled, r.n_unlabelled) for r in catalog.category_frequency_by_split(spark, folder).collect()}
    assert split["Sex", "Male"] == (0, 1) and split["Embarked", "S"] == (2, 1) and split["Deck", None] == (3, 1)
    assert _rows(catalog.gender_baseline_error(spark, folder)) == {(4, 2, 0.5)}


def test_boarding_feed(spark, folder):
    assert _rows(catalog.unseen_categories(spark, folder)) == {("Embarked", "X", 3), ("Title", "Dr", 3)}
    assert _rows(catalog.delivery_lateness(spark, folder)) == {
        (0, 1, 1, 2 / 3), (2, 1, 0, 1.0), (-1, 1, 1, 1 / 3), (None, 1, 1, None)}
    drift = {r.feature: tuple(r)[1:] for r in catalog.boarding_feature_drift(spark, folder).collect()}
    assert len(drift) == 10 and drift["Pclass"] == (4, 3, 0.5) and drift["NumCabins"] == (4, 3, 0.25)


def test_csv_manifests_give_the_same_clean_table(spark, folder, tmp_path):
    from keelson.sources.csv_files import write_csv

    for name in ("manifest_labelled", "manifest_unlabelled"):
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        write_csv(table.select(*reversed(table.columns)), f"{tmp_path}/{name}.csv")
    want = catalog.clean_manifest(spark, folder)
    got = catalog.clean_manifest(spark, str(tmp_path)).select(*want.columns)
    assert _rows(got) == _rows(want) and got.dtypes == want.dtypes
