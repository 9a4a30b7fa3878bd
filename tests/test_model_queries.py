"""Queries over the tuned tree obey their laws (the tree itself has no closed-form statement)."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from keelson.plans import catalog
from keelson.workspace import checkpoint_root, latest_version, new_version, path_key, shared_dir


@pytest.fixture(scope="module")
def data(spark, sf0001):
    report = catalog.train_tuned_tree(spark, sf0001).first()
    return sf0001, report


def test_tuning_report(spark, data):
    data_dir, report = data
    labelled = spark.read.parquet(f"{data_dir}/manifest_labelled.parquet")
    n = labelled.count()
    minority = min(labelled.where("Survived = 1").count(), labelled.where("Survived = 0").count()) / n
    assert report.n_train == n
    assert 0.0 <= report.mean_auc <= 1.0
    assert report.resubstitution_error <= minority + 1e-12
    grid = {r.grid_id for r in spark.read.parquet(f"{data_dir}/tree_grid.parquet").collect()}
    assert report.grid_id in grid
    cv = catalog.cv_grid_results(spark, data_dir)
    best = cv.where("rank = 1").first()
    assert best.grid_id == report.grid_id and abs(best.mean_auc - report.mean_auc) < 1e-12
    assert cv.where(F.col("mean_auc") > report.mean_auc + 1e-12).count() == 0
    tied_earlier = cv.where((F.abs(F.col("mean_auc") - report.mean_auc) < 1e-15) & (F.col("grid_id") < report.grid_id))
    assert tied_earlier.count() == 0


def test_predictions_rules_and_counts_agree(spark, data):
    data_dir, report = data
    pred = catalog.tree_predictions(spark, data_dir).cache()
    merged = catalog.label_balance(spark, data_dir).first()
    assert pred.count() == merged.n_rows
    assert pred.where((F.col("prediction") == 1) != (F.col("count_1") > F.col("count_0"))).count() == 0
    wrong = catalog.misclassified_rows(spark, data_dir).count()
    assert abs(wrong / merged.n_labelled - report.resubstitution_error) < 1e-12
    matrix = {(r.label, r.prediction): r.n for r in catalog.training_confusion_matrix(spark, data_dir).collect()}
    assert len(matrix) == 4 and sum(matrix.values()) == merged.n_labelled
    assert matrix[(0, 1)] + matrix[(1, 0)] == wrong
    rules = catalog.tree_rules(spark, data_dir).collect()
    assert sum(r.n_rows for r in rules) == merged.n_rows
    assert [r.leaf for r in rules] == list(range(len(rules)))
    assert len(rules) <= 2 ** report.max_depth
    t_auc = catalog.training_auc(spark, data_dir).first()
    assert t_auc.n_pos == merged.n_positive and 0.0 <= t_auc.auc <= 1.0


def test_scoring_queries(spark, data):
    data_dir, _ = data
    unlabelled = spark.read.parquet(f"{data_dir}/manifest_unlabelled.parquet").count()
    sub = catalog.score_unlabelled(spark, data_dir)
    assert sub.count() == unlabelled
    assert sub.where(F.col("Survived").isNull() | ~F.col("Survived").isin(0, 1)).count() == 0
    rates = catalog.prediction_rate_by_group(spark, data_dir)
    assert rates.agg(F.sum("n")).first()[0] == unlabelled
    agree = catalog.baseline_agreement(spark, data_dir).first()
    assert agree.n == unlabelled and 0 <= agree.n_agree <= agree.n
    hold = catalog.holdout_error(spark, data_dir).first()
    test_rows = catalog.keyed_split(spark, data_dir).where("split = 'test'").count()
    assert hold.n_test == test_rows and 0.0 <= hold.holdout_error <= 1.0
    fixed = catalog.fit_fixed_tree(spark, data_dir).first()
    assert fixed.depth <= 3 and fixed.n_leaves <= 8
    scored_csv = catalog.score_csv_batches(spark, data_dir)
    assert scored_csv.count() == catalog.ingest_manifest_csv(spark, data_dir).count()


def test_end_to_end_equals_saved_model_scoring_and_reruns_add_a_version(spark, data):
    data_dir, _ = data
    outputs = shared_dir(spark, "end_to_end", path_key(spark, data_dir))
    sub = catalog.score_unlabelled(spark, data_dir)
    seen = set()
    for _ in range(2):
        e2e = catalog.end_to_end_submission(spark, data_dir)
        assert e2e.exceptAll(sub).count() == 0 and sub.exceptAll(e2e).count() == 0
        newest = latest_version(spark, outputs)
        assert all(newest in f for f in e2e.inputFiles()) and newest not in seen
        seen.add(newest)
    # A version that was never finished is not read.
    os.makedirs(new_version(spark, outputs).removeprefix("file://"))
    assert latest_version(spark, outputs) == newest


def test_another_application_scores_with_the_saved_model(spark, data):
    data_dir, _ = data
    script = f"""
from pyspark.sql import SparkSession
from keelson.plans import catalog, stages
stages.train = None  # a second training would fail
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", {checkpoint_root(spark)!r}).getOrCreate())
print("rows", catalog.score_unlabelled(spark, {data_dir!r}).count())
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    # The test session's own gateway must not be handed on.
    env = {k: v for k, v in os.environ.items() if not k.startswith(("PYSPARK_GATEWAY", "_PYSPARK"))}
    run = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, cwd=root, env=env)
    assert f"rows {catalog.score_unlabelled(spark, data_dir).count()}" in run.stdout, run.stderr[-2000:]


def test_folds_leaves_and_features_explain_the_tuned_tree(spark, data):
    data_dir, report = data
    folds = catalog.cv_fold_auc(spark, data_dir).where(F.col("grid_id") == report.grid_id).collect()
    assert sorted(r.fold for r in folds) == [0, 1, 2, 3] and sum(r.n_test for r in folds) == report.n_train
    assert abs(sum(r.auc for r in folds) / 4 - report.mean_auc) < 1e-9
    leaves = catalog.leaf_calibration(spark, data_dir).collect()
    held = catalog.holdout_error(spark, data_dir).first()
    assert sum(r.n_test for r in leaves) == held.n_test
    wrong = sum(r.n_test * (1 - r.test_rate if r.train_rate > 0.5 else r.test_rate) for r in leaves if r.n_test)
    assert round(wrong) == held.n_wrong
    losses = {r.feature: r for r in catalog.feature_ablation(spark, data_dir).collect()}
    assert len(losses) == 11 and losses["none"].auc_loss == 0
    assert abs(losses["none"].mean_auc - report.mean_auc) < 0.01


def test_error_interval_holds_the_measured_errors(spark, data):
    data_dir, _ = data
    rows = {r.measure: r for r in catalog.error_interval(spark, data_dir).collect()}
    held = catalog.holdout_error(spark, data_dir).first()
    assert abs(rows["tree"].value - held.holdout_error) < 1e-12
    assert abs(rows["gain"].value - rows["baseline"].value + rows["tree"].value) < 1e-12
    assert all(r.n_test == held.n_test and r.low <= r.value <= r.high for r in rows.values())


def test_export_report_covers_every_export(spark, data):
    data_dir, _ = data
    report = {r.batch_id: r for r in catalog.export_model_report(spark, data_dir).collect()}
    for r in catalog.csv_batch_report(spark, data_dir).collect():
        assert report[r.batch_id].n_rows == r.n_valid
        assert (report[r.batch_id].error_rate is not None) == (r.has_label and r.n_valid > 0)


def test_submissions_are_headed_csv(spark, data):
    data_dir, _ = data
    for job in (catalog.gender_baseline_submission, catalog.score_unlabelled):
        files = [f for f in job(spark, data_dir).inputFiles() if f.endswith(".csv")]
        assert files
        with open(files[0].removeprefix("file://")) as fh:
            assert fh.readline().rstrip("\r\n") == "PassengerId,Survived"


def test_scoring_dirty_tables(spark, odd):
    unlabelled = spark.read.parquet(f"{odd}/manifest_unlabelled.parquet").count()
    sub = catalog.score_unlabelled(spark, odd)
    assert sub.count() == unlabelled
    assert sub.where(F.col("Survived").isNull() | ~F.col("Survived").isin(0, 1)).count() == 0
    passengers = spark.read.parquet(f"{odd}/boarding_feed.parquet").select("PassengerId").distinct().count()
    streamed = catalog.stream_score_boarding(spark, odd)
    assert streamed.count() == streamed.select("PassengerId").distinct().count() == passengers
    assert streamed.where(F.col("Survived").isNull()).count() == 0


def test_feature_importances(spark, data):
    from keelson.plans.spec import PASSENGERS

    data_dir, _ = data
    rows = catalog.feature_importances(spark, data_dir).collect()
    assert sorted(r.feature for r in rows) == sorted(PASSENGERS.features)
    assert all(r.importance >= 0 for r in rows)
    assert abs(sum(r.importance for r in rows) - 1.0) < 1e-9
    assert [r.importance for r in rows] == sorted((r.importance for r in rows), reverse=True)


def test_holdout_tree_is_fitted_on_rows_prepared_once(spark, data, monkeypatch):
    kept, fit = [], catalog.fit_tree
    monkeypatch.setattr(catalog, "fit_tree", lambda points, *settings: kept.append(points) or kept.append(points.is_cached) or fit(points, *settings))
    row = catalog.holdout_error(spark, data[0]).first()
    assert kept[1] and not kept[0].is_cached and row.n_test > 0
