"""Splits, error rates and the exact, distributed AUC."""

import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from keelson.operators.evaluation import auc, error_rate


def test_error_rate_case(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (1, 1)], "y int, p int")
    r = error_rate(df, "y", "p").first()
    assert (r.n, r.n_wrong, r.error_rate) == (4, 1, 0.25)


def test_error_rate_empty_is_null(spark):
    df = spark.createDataFrame([], "y int, p int")
    assert error_rate(df, "y", "p").first().error_rate is None


def test_auc_case_with_ties(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "y int, s double")
    r = auc(df, "y", "s").first()
    assert (r.n_pos, r.n_neg, r.auc) == (2, 2, 0.875)


def test_auc_null_when_one_class_missing(spark):
    df = spark.createDataFrame([(1, 0.1), (1, 0.4)], "y int, s double")
    assert auc(df, "y", "s").first().auc is None


def test_auc_matches_spark_evaluator_across_many_partitions(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 1), float(rng.randint(0, 300)), rng.choice("ab")) for _ in range(5000)]
    df = spark.createDataFrame(rows, "y int, s double, g string").repartition(13)
    got = {r.g: r.auc for r in auc(df, "y", "s", ["g"]).collect()}
    ev = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="y", numBins=0)
    for g in "ab":
        part = df.where(F.col("g") == g).withColumn("y", F.col("y").cast("double"))
        assert abs(got[g] - ev.evaluate(part)) < 1e-12


def test_auc_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 1), float(rng.randint(0, 5))) for _ in range(200)]
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    got = auc(spark.createDataFrame(rows, "y int, s double").repartition(5), "y", "s").first().auc
    assert abs(got - want) < 1e-12


def test_weighted_rows_count_like_equal_ones(spark):
    rows = [(1.0, 0.9, 3), (0.0, 0.9, 2), (1.0, 0.2, 1), (0.0, 0.1, 4)]
    counted = spark.createDataFrame(rows, "label double, score double, n int")
    alone = spark.createDataFrame([r[:2] for r in rows for _ in range(r[2])], "label double, score double")
    assert tuple(auc(counted, "label", "score", weight="n").first()) == tuple(auc(alone, "label", "score").first())
