"""Jobs that weigh the tuned tree against other models and release the better one.

Each takes ``(spark, data_dir)`` as the jobs of :mod:`keelson.plans.catalog` do.
The tuned model itself stays as it is: chosen and released models are saved as new
versions in places of their own.
"""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import keyed_fold, keyed_split_label
from keelson.operators.encoding import numeric_fill, vector_assembler
from keelson.operators.evaluation import auc, error_rate
from keelson.operators.frames import labelled
from keelson.operators.imputation import level_medians
from keelson.operators.target_rates import ALL, encode_rates, value_rates
from keelson.operators.trees import DIRECT_ROWS, bin_stages, binned_points, sampled_cuts, search_tables, spread, tree_classifier
from keelson.plans import stages
from keelson.plans.enrichment import AGE_LEVELS, companion_rates, fill_ages, known_age
from keelson.plans.manifests import CSV_LINES, Manifests, tuned_model
from keelson.plans.spec import PipelineSpec
from keelson.sources import csv_lines
from keelson.sources.models import save_model
from keelson.sources.tables import stored
from keelson.workspace import fresh_dir, new_version, path_key, publish, shared_dir


def _families(m: Manifests) -> dict:
    """Untrained classifiers by family; a single tree with the tuned settings comes first."""
    best, seed = tuned_model(m).report(m.spark).first(), m.spec.seed
    return {
        "tree": tree_classifier(best["impurity"], best["max_bins"], best["max_depth"], seed),
        "forest": RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=50, maxDepth=7, maxBins=32, seed=seed),
        "boosted": GBTClassifier(labelCol="label", featuresCol="features", maxIter=20, maxDepth=3, maxBins=32, seed=seed),
    }


def _family_tables(points: DataFrame, families: dict, features: PipelineModel, s: PipelineSpec) -> tuple[dict, dict]:
    """Per family, the rows it is fitted on, with their weight ``n``, and the pipeline that makes such rows.

    Many rows are counted by their bins first, so that forests and boosted trees
    don't pass over all of them again for every level of every tree.
    """
    if points.count() <= DIRECT_ROWS:
        return dict.fromkeys(families, points.withColumn("n", F.lit(1.0))), dict.fromkeys(families, features.stages)
    bins = {family: classifier.getMaxBins() for family, classifier in families.items()}
    cuts = sampled_cuts(points, list(bins.values()), s.seed)
    counted = binned_points(points, "fold", list(bins.values()), s.seed, cuts)
    filled = [f"{c}__num" for c in s.features]
    return ({family: counted[b].withColumnRenamed("features", "bins") for family, b in bins.items()},
            {family: [*features.stages, *bin_stages(filled, cuts[b], "bins")] for family, b in bins.items()})


def _fit_family(classifier, rows: DataFrame):
    """Fit on weighted rows; a forest draws rows at random for each tree, so none of them may weigh much."""
    if "bins" in rows.columns:
        classifier = classifier.copy().setFeaturesCol("bins")
        rows = spread(rows) if isinstance(classifier, RandomForestClassifier) else rows
    return classifier.setWeightCol("n").fit(rows)


def _unseen_predictions(tables: dict, families: dict, s: PipelineSpec) -> DataFrame:
    """Every training row, predicted once per family by a model fitted on the other folds; ``n`` equal rows are one."""
    def predicted(task):
        family, fold = task
        rows = tables[family]
        model = _fit_family(families[family], rows.where(F.col("fold") != fold))
        return model.transform(rows.where(F.col("fold") == fold)).select(
            F.lit(family).alias("family"), "fold", "label", "n", "prediction", vector_to_array("probability")[1].alias("survival"))

    parts = []
    for family in families:
        # A forest keeps every cached row's draws for all its trees, so its folds take turns.
        with ThreadPool(1 if family == "forest" else max(1, s.parallelism)) as pool:
            parts += pool.map(predicted, [(family, fold) for fold in range(s.folds)])
    return stored(reduce(DataFrame.union, parts), "unseen-predictions")


def _error_share():
    """Share of the rows, each standing for ``n``, whose prediction is wrong."""
    return F.sum(F.when(F.col("prediction") != F.col("label"), F.col("n")).otherwise(0.0)) / F.sum("n")


def model_family_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error and AUC of a tree, a forest and boosted trees on passengers they haven't seen; the best one is put to use.

    The family with the lowest error is fitted on all labelled rows and saved, and
    its predictions for the unlabelled rows are written as a CSV submission.
    """
    m = Manifests(spark, data_dir)
    s, families = m.spec, _families(m)
    features = stages.feature_pipeline(m.indexer, s)
    points = stages.training_points(m.clean, features, s).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables, before = _family_tables(points, families, features, s)
        predicted = _unseen_predictions(tables, families, s)
        errors = predicted.groupBy("family").agg(F.sum("n").cast("bigint").alias("n_rows"), _error_share().alias("error_rate"))
        areas = auc(predicted, "label", "survival", ["family", "fold"], "n").groupBy("family").agg(
            F.when(F.count("auc") == s.folds, F.avg("auc")).alias("auc"))
        found = {r["family"]: r for r in errors.join(areas, "family").collect()}
        best = min(families, key=lambda f: found[f]["error_rate"])
        model = PipelineModel(stages=[*before[best], _fit_family(families[best], tables[best])])
        for table in tables.values():
            table.unpersist()
    finally:
        points.unpersist()
    version = new_version(spark, shared_dir(spark, "chosen_model", path_key(spark, data_dir)))
    save_model(model, f"{version}/model")
    stages.write_submission(stages.score_unlabelled(m.clean, model, s), f"{version}/submission")
    publish(spark, version)
    rows = [(f, found[f]["n_rows"], found[f]["error_rate"], found[f]["auc"], f == best) for f in families]
    return spark.createDataFrame(rows, "family string, n_rows bigint, error_rate double, auc double, chosen boolean")


def _training_rows(m: Manifests) -> DataFrame:
    """Labelled clean rows with filled ages and, for every fold, their companions' fates without that fold's outcomes."""
    s = m.spec
    medians = stored(level_medians(m.clean, known_age(), AGE_LEVELS), "age-medians")
    rows = labelled(m.clean, s.label).withColumns(
        {"label": F.col(s.label).cast("double"), "fold": keyed_fold(s.id_col, s.folds, s.seed)})
    return stored(fill_ages(rows, medians).join(companion_rates(m.merged, s), s.id_col), "training-rows")


def _enriched_rows(m: Manifests, training: DataFrame, fold: int, features: list[str]) -> DataFrame:
    """Training rows with plain and enriched ``features``, made as if ``fold`` had no labels; ``label`` holds them."""
    s = m.spec
    hidden = training.withColumn(s.label, F.when(F.col("fold") != fold, F.col(s.label)))
    rates = stored(value_rates(hidden, s.categories, s.label, F.col("fold"), s.folds), "held-out-rates")
    overall = rates.where((F.col("held") == ALL) & F.col("feature").isNull()).first()
    rows = encode_rates(hidden, rates, s.categories, F.when(F.col("fold") == fold, ALL).otherwise(F.col("fold"))).withColumn(
        "others_rate", F.coalesce(f"others_rate_{fold}", F.lit(overall["rate"] if overall else None).cast("double")))
    return stored(stages.discretize(rows, s, m.indexer)[0].select("label", "fold", *features), "enriched-rows")


def enriched_feature_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error and AUC of the tuned settings with filled ages, survival rates and companions' fates among the features.

    Every fold is predicted by a tree fitted on the others, and none of its
    outcomes reaches any feature.  ``plain`` has the ten features of the tuned tree.
    """
    m = Manifests(spark, data_dir)
    s, best = m.spec, tuned_model(m).report(spark).first()
    rates = {s.index_col(c): f"{c}_rate" for c in s.categories}
    companions = ("party_size", "others_rate")
    sets = {
        "plain": s.features,
        "ages": [{"Age": "age_filled"}.get(c, c) for c in s.features],
        "rates": [rates.get(c, c) for c in s.features],
        "parties": [*s.features, *companions],
        "all": [*[({"Age": "age_filled"} | rates).get(c, c) for c in s.features], *companions],
    }
    every = list(dict.fromkeys(c for features in sets.values() for c in features))
    training, parts = _training_rows(m), []
    for fold in range(s.folds):
        points = PipelineModel(stages=[numeric_fill(every, s.fill), vector_assembler(every)]).transform(
            _enriched_rows(m, training, fold, every)).select("label", "features", "fold")
        # Rows are binned and counted once for all sets of features.
        rows = search_tables(points, "fold", [best["max_bins"]], s.seed)[best["max_bins"]].persist()

        def predicted_fold(name: str) -> DataFrame:
            kept = VectorSlicer(inputCol="features", outputCol="kept", indices=[every.index(c) for c in sets[name]])
            part = kept.transform(rows).select("label", "fold", "n", F.col("kept").alias("features", metadata={}))
            tree = tree_classifier(best["impurity"], best["max_bins"], best["max_depth"], s.seed).setWeightCol("n").fit(
                part.where(F.col("fold") != fold))
            return tree.transform(part.where(F.col("fold") == fold)).select(
                F.lit(name).alias("feature_set"), "fold", "label", "n", "prediction", vector_to_array("rawPrediction")[1].alias("survivors"))

        with ThreadPool(max(1, s.parallelism)) as pool:
            parts.append(stored(reduce(DataFrame.union, pool.map(predicted_fold, sets)), "unseen-predictions"))
        rows.unpersist()
    predicted = reduce(DataFrame.union, parts)
    areas = auc(predicted, "label", "survivors", ["feature_set", "fold"], "n").groupBy("feature_set").agg(
        F.when(F.count("auc") == s.folds, F.avg("auc")).alias("mean_auc"))
    errors = predicted.groupBy("feature_set").agg(_error_share().alias("error_rate"))
    return areas.join(errors, "feature_set")


def retrain_with_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a new tree with the outcomes in the CSV exports as well, and release it if it beats the saved one.

    Part of the exports' passengers is kept from both models and measures them.
    The new model's vocabularies also cover exports without outcomes.
    """
    m = Manifests(spark, data_dir)
    s = m.spec
    exports = csv_lines.valid_rows(csv_lines.store_lines(
        csv_lines.classify_lines(m.table(CSV_LINES)), fresh_dir(spark, "csv_lines"))).select(m.merged.columns)
    known = exports.where(F.col(s.label).isin(0, 1))
    part = keyed_split_label(F.coalesce(F.col(s.id_col).cast("string"), F.lit("")), s.train_fraction, s.seed)
    added, test = known.where(part == "train"), stages.clean(known.where(part == "test"), s)
    manifest = labelled(m.merged, s.label)

    old = tuned_model(m).load()
    vocabularies = stages.fit_vocabularies(stages.clean(m.merged.union(exports), s), s)
    version = new_version(spark, shared_dir(spark, "released_model", path_key(spark, data_dir)))
    new = stages.train(stages.clean(manifest.union(added), s), vocabularies, m.spec_with_grid(), f"{version}/candidate").model

    def error(model: PipelineModel):
        return error_rate(model.transform(test), s.label, "prediction").first()

    before, after = error(old), error(new)
    better = after["n"] > 0 and after["error_rate"] < before["error_rate"]
    save_model(new if better else old, f"{version}/model")
    row = (manifest.count(), added.count(), after["n"], before["error_rate"], after["error_rate"], "new" if better else "old")
    spark.createDataFrame([row], "n_manifest bigint, n_added bigint, n_test bigint, old_error double, new_error double, released string"
                          ).write.parquet(f"{version}/report")
    publish(spark, version)
    return spark.read.parquet(f"{version}/report")
