"""Approximate profiles stay within their stated error of the exact answers."""

import math

from pyspark.sql import functions as F

from keelson.plans import catalog


def test_quantiles_within_rank_tolerance(spark, odd):
    got = catalog.approx_feature_quantiles(spark, odd).collect()
    merged = catalog.merge_manifests(spark, odd)
    for feature in ("Age", "Fare"):
        values = sorted(r[0] for r in merged.select(feature).where(F.col(feature).isNotNull()).collect())
        n = len(values)
        rows = sorted((r for r in got if r.feature == feature), key=lambda r: r.p)
        assert [r.p for r in rows] == [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
        previous = -math.inf
        for r in rows:
            assert r.n == n
            target = math.ceil(r.p * n)
            positions = [i + 1 for i, v in enumerate(values) if v == r.value]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n
            assert r.value >= previous
            previous = r.value


def test_distinct_tickets_within_five_percent(spark, odd):
    exact = catalog.merge_manifests(spark, odd).where(F.col("Ticket").isNotNull()).select("Ticket").distinct().count()
    approx = catalog.approx_distinct_tickets(spark, odd).first().approx_distinct
    assert abs(approx - exact) <= 0.05 * exact


def test_tuned_tree_beats_majority_class_on_held_out_rows(spark, sf0001):
    labelled = spark.read.parquet(f"{sf0001}/manifest_labelled.parquet")
    split = catalog.keyed_split(spark, sf0001).where("split = 'test'").select("PassengerId").distinct()
    test = labelled.join(split, "PassengerId")
    n = test.count()
    majority_error = min(test.where("Survived = 1").count(), test.where("Survived = 0").count()) / n
    assert catalog.holdout_error(spark, sf0001).first().holdout_error < majority_error
