"""Choosing and releasing models, with a small tuning grid."""

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from keelson.operators.frames import labelled
from keelson.operators.trees import spread
from keelson.plans import catalog, model_choice, stages
from keelson.plans.manifests import Manifests, tuned_model
from keelson.sources.models import load_model, save_model
from keelson.workspace import latest_version, path_key, shared_dir


@pytest.fixture(scope="module")
def folder(spark, sf0001, tmp_path_factory):
    path = tmp_path_factory.mktemp("small-grid")
    for name in ("manifest_labelled", "manifest_unlabelled", "manifest_csv"):
        os.symlink(f"{sf0001}/{name}.parquet", path / f"{name}.parquet")
    spark.read.parquet(f"{sf0001}/tree_grid.parquet").where("max_bins = 8 AND max_depth > 3").write.parquet(str(path / "tree_grid.parquet"))
    return str(path)


def test_best_family_is_saved_and_used(spark, folder):
    rows = model_choice.model_family_choice(spark, folder).collect()
    n = spark.read.parquet(f"{folder}/manifest_labelled.parquet").count()
    assert [r.family for r in rows] == ["tree", "forest", "boosted"] and all(r.n_rows == n for r in rows)
    chosen, = [r for r in rows if r.chosen]
    assert chosen.error_rate == min(r.error_rate for r in rows) < 0.3 and all(0.7 < r.auc < 1 for r in rows)
    version = latest_version(spark, shared_dir(spark, "chosen_model", path_key(spark, folder)))
    clean = Manifests(spark, folder).clean.where("Survived IS NULL")
    wanted = load_model(f"{version}/model").transform(clean).agg(F.count(F.lit(1)), F.sum("prediction")).first()
    sent = spark.read.option("header", True).csv(f"{version}/submission")
    assert sent.columns == ["PassengerId", "Survived"]
    assert tuple(sent.agg(F.count(F.lit(1)), F.sum(F.col("Survived").cast("double"))).first()) == tuple(wanted)


def test_companions_and_rates_are_weighed_without_the_predicted_outcomes(spark, folder):
    rows = {r.feature_set: r for r in model_choice.enriched_feature_gain(spark, folder).collect()}
    tuned = tuned_model(Manifests(spark, folder)).report(spark).first()
    assert set(rows) == {"plain", "ages", "rates", "parties", "all"}
    assert abs(rows["plain"].mean_auc - tuned.mean_auc) < 0.01
    # Passengers are ranked by the number of survivors in their leaf, as in tuning, so small pure leaves rank low.
    assert all(0.55 < r.mean_auc < 1 and r.error_rate < 0.3 for r in rows.values())


def test_better_model_is_released_and_the_tuned_one_stays(spark, folder):
    m = Manifests(spark, folder)
    before = tuned_model(m).folder
    row = model_choice.retrain_with_exports(spark, folder).first()
    exports = catalog.ingest_manifest_csv(spark, folder).where("Survived IN (0, 1)").count()
    assert row.n_added + row.n_test == exports and row.n_test > 0
    assert row.n_manifest == m.labelled.count()
    assert row.released == ("new" if row.new_error < row.old_error else "old")
    assert tuned_model(m).folder == before
    version = latest_version(spark, shared_dir(spark, "released_model", path_key(spark, folder)))
    assert load_model(f"{version}/model").transform(m.clean).where("prediction IS NULL").count() == 0


def test_families_fitted_on_counted_bins_score_plain_rows(spark, folder, monkeypatch, tmp_path):
    monkeypatch.setattr(model_choice, "DIRECT_ROWS", 0)
    m = Manifests(spark, folder)
    features = stages.feature_pipeline(m.indexer, m.spec)
    points = stages.training_points(m.clean, features, m.spec).cache()
    families = {"forest": RandomForestClassifier(numTrees=3, maxBins=8, seed=1), "boosted": GBTClassifier(maxIter=2, maxBins=8, seed=1)}
    tables, before = model_choice._family_tables(points, families, features, m.spec)
    for family, classifier in families.items():
        rows = tables[family]
        assert rows.count() < points.count() == rows.agg(F.sum("n")).first()[0]
        model = model_choice._fit_family(classifier, rows)
        save_model(PipelineModel(stages=[*before[family], model]), str(tmp_path / family))
        plain = load_model(str(tmp_path / family)).transform(labelled(m.clean, m.spec.label))
        survival = F.round(vector_to_array("probability")[1], 9).alias("survival")
        wanted = {r[0]: r[1] for r in model.transform(rows).groupBy(survival).agg(F.sum("n")).collect()}
        assert {r[0]: r[1] for r in plain.groupBy(survival).count().collect()} == wanted


def test_heavy_rows_are_spread(spark):
    rows = spread(spark.createDataFrame([(1, 90.0), (2, 10.0)], "x int, n double"), 10).groupBy("x", "n").count()
    assert sorted(map(tuple, rows.collect())) == [(1, 10.0, 9), (2, 10.0, 1)]
