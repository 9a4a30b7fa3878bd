"""The pipeline's stages as DataFrame transformations and Spark ML stages.

``merge`` -> ``clean`` -> ``discretize`` -> ``train`` -> ``score``; ``run`` chains
them in one application.  Merge and clean are projections and a union (no
shuffle).  Discretize runs one aggregation for all five vocabularies.  Training
fits trees on cached feature vectors.  Scoring is a map-only pass through the
saved ``PipelineModel``.

The saved model holds the fitted vocabularies, the numeric fill, the vector
assembler and the tree, so a separate job scores cleaned rows -- including
values never seen in training -- exactly as the training job would.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions import keyed_fold, keyed_split_label
from keelson.operators.encoding import fit_index, numeric_fill, vector_assembler
from keelson.operators.evaluation import error_rate
from keelson.operators.frames import add_null_column, derive, labelled, to_submission, union_by_name, unlabelled
from keelson.operators.trees import GridSearch, cv_results, fit_tree, fold_results, grid_search
from keelson.plans.spec import PipelineSpec
from keelson.sources.csv_files import write_csv
from keelson.sources.models import load_model, save_model

# Position of the tree in a saved pipeline: indexers, numeric fill, assembler, tree.
TREE_STAGE = 3


def merge(train: DataFrame, test: DataFrame, spec: PipelineSpec) -> DataFrame:
    """Stack labelled and unlabelled rows by column name; unlabelled rows get a null label.

    Every row is kept, repeats included; columns follow the labelled table.
    """
    label_type = train.schema[spec.label].dataType
    if spec.label in test.columns:
        test = test.drop(spec.label)
    merged = union_by_name(train, add_null_column(test, spec.label, label_type))
    return merged.select(*train.columns)


def clean(df: DataFrame, spec: PipelineSpec) -> DataFrame:
    """Add the derived features and drop the raw columns they consume; every row is kept."""
    return derive(df, spec.derived(df), drop=spec.consumed).withColumns(spec.grouped())


def fit_vocabularies(df: DataFrame, spec: PipelineSpec) -> PipelineModel:
    """Frequency-rank vocabularies of the category columns of a clean table."""
    return fit_index(df, spec.categories, spec.index_cols)


def discretize(df: DataFrame, spec: PipelineSpec,
               indexer: PipelineModel | None = None) -> tuple[DataFrame, PipelineModel]:
    """Replace each category column by its index (``<col>_discrete``).

    Fits the vocabularies on ``df`` unless an ``indexer`` is given.  Null and
    unseen values take the vocabulary size.  The index columns carry no nominal
    metadata.
    """
    indexer = indexer or fit_vocabularies(df, spec)
    indexed = indexer.transform(df).drop(*spec.categories)
    # Plain doubles: the indexes are used as ordered numbers, not nominal values.
    plain = {c: F.col(c).alias(c, metadata={}) for c in spec.index_cols}
    return indexed.withColumns(plain), indexer


def feature_pipeline(indexer: PipelineModel, spec: PipelineSpec) -> PipelineModel:
    """Clean rows -> ``features`` vector: indexing, numeric fill and assembly."""
    return PipelineModel(stages=[
        indexer, numeric_fill(spec.features, spec.fill), vector_assembler(spec.features),
    ])


def with_tree(features: PipelineModel, tree) -> PipelineModel:
    return PipelineModel(stages=[*features.stages, tree])


def tree_of(model: PipelineModel):
    return model.stages[TREE_STAGE]


def training_points(clean_df: DataFrame, features: PipelineModel, spec: PipelineSpec, *keep: Column) -> DataFrame:
    """Labelled rows as ``id, label, features, fold`` (fold from a keyed hash of the id), and ``keep``."""
    rows = labelled(clean_df, spec.label)
    binary = {"ml_attr": {"type": "nominal", "num_vals": 2, "name": "label"}}
    return features.transform(rows).select(
        spec.id_col,
        F.col(spec.label).cast("double").alias("label", metadata=binary),
        "features",
        keyed_fold(spec.id_col, spec.folds, spec.seed).alias("fold"), *keep,
    )


def keyed_parts(points: DataFrame, spec: PipelineSpec) -> tuple[DataFrame, DataFrame]:
    """(train, test) parts of labelled points by the keyed hash of the id."""
    part = keyed_split_label(spec.id_col, spec.train_fraction, spec.seed)
    return points.where(part == "train"), points.where(part == "test")


@dataclass
class TrainResult:
    model: PipelineModel
    search: GridSearch
    report: DataFrame


def train(clean_df: DataFrame, indexer: PipelineModel, spec: PipelineSpec, out_dir: str) -> TrainResult:
    """Tune a tree over ``spec.grid`` by keyed-fold cross-validated AUC and refit the winner.

    The report has one row: the winning settings, ``mean_auc``, ``n_train`` and
    ``resubstitution_error`` (the refitted tree's error on its own training rows).
    Writes the whole pipeline to ``model`` below the new folder ``out_dir``, the
    report to ``report``, and the AUC of every grid point to ``grid`` (mean) and
    ``folds`` (each fold).
    """
    spark = clean_df.sparkSession
    features = feature_pipeline(indexer, spec)
    points = training_points(clean_df, features, spec).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        search = grid_search(points, spec.grid, "fold", spec.folds, spec.seed, spec.parallelism,
                             spec.search_rows)
        tree = search.best_tree
        model = with_tree(features, tree)
        err = error_rate(tree.transform(points), "label", "prediction").first()
        best = search.best
        report = spark.createDataFrame(
            [(int(best.grid_id), best.impurity, int(best.max_bins), int(best.max_depth),
              search.mean_auc[search.best_index], int(err["n"]),
              None if err["error_rate"] is None else float(err["error_rate"]))],
            "grid_id int, impurity string, max_bins int, max_depth int, mean_auc double, "
            "n_train bigint, resubstitution_error double",
        )
    finally:
        points.unpersist()
    save_model(model, f"{out_dir}/model")
    report.write.parquet(f"{out_dir}/report")
    cv_results(spark, search).write.parquet(f"{out_dir}/grid")
    fold_results(spark, search).write.parquet(f"{out_dir}/folds")
    return TrainResult(model, search, spark.read.parquet(f"{out_dir}/report"))


def fit_fixed(clean_df: DataFrame, indexer: PipelineModel, spec: PipelineSpec,
              impurity: str, max_bins: int, max_depth: int) -> tuple[PipelineModel, DataFrame]:
    """Fit one tree with fixed settings on all labelled rows; return the pipeline and its points."""
    features = feature_pipeline(indexer, spec)
    points = training_points(clean_df, features, spec)
    tree = fit_tree(points, impurity, max_bins, max_depth, spec.seed)
    return with_tree(features, tree), points


def score(clean_df: DataFrame, model: PipelineModel, spec: PipelineSpec) -> DataFrame:
    """Predicted class per row: ``id`` (own type) and the label column as 0/1."""
    return to_submission(model.transform(clean_df), spec.id_col, spec.label)


def score_unlabelled(clean_df: DataFrame, model: PipelineModel, spec: PipelineSpec) -> DataFrame:
    return score(unlabelled(clean_df, spec.label), model, spec)


def write_submission(df: DataFrame, path: str) -> DataFrame:
    """Write a submission as CSV with a header to the new folder ``path`` and read it back."""
    write_csv(df, path)
    return df.sparkSession.read.option("header", True).schema(df.schema).csv(path)


def run(train_df: DataFrame, test_df: DataFrame, spec: PipelineSpec, out_dir: str) -> DataFrame:
    """Raw labelled and unlabelled tables -> submission, in one application.

    Writes what :func:`train` writes, and ``submission``, below the new folder ``out_dir``.
    """
    cleaned = clean(merge(train_df, test_df, spec), spec)
    train(cleaned, fit_vocabularies(cleaned, spec), spec, out_dir)
    model = load_model(f"{out_dir}/model")
    return write_submission(score_unlabelled(cleaned, model, spec), f"{out_dir}/submission")
