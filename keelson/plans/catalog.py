"""Named jobs over a folder of manifest tables.

Each function takes ``(spark, data_dir)`` -- ``data_dir`` holds the Parquet
tables ``manifest_labelled``, ``manifest_unlabelled``, ``manifest_csv``,
``boarding_feed`` and ``tree_grid`` -- and returns a DataFrame.  Jobs whose
purpose is to produce a table or file write it below the session's checkpoint
folder (see :mod:`keelson.workspace`) and return what they wrote.  The manifests
may also be CSV files with a header, ``manifest_labelled.csv`` and
``manifest_unlabelled.csv``.  Jobs that need the tuned tree load the newest model
that :func:`train_tuned_tree` saved for ``data_dir``, in this or another
application, and train one only if there is none.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import equals_flag, extract_title, keyed_fold, keyed_split_label, recode
from keelson.operators import profiling
from keelson.operators import tree_nodes
from keelson.operators.bootstrap import interval_rows, resampled_shares
from keelson.operators.encoding import category_counts, feature_array, vocabulary
from keelson.operators.evaluation import auc, error_rate
from keelson.operators.frames import labelled, misclassified, unlabelled
from keelson.operators.trees import fit_tree, fold_aucs, leaf_counts, mean_of, search_tables, tree_shape
from keelson.plans import stages
from keelson.plans.manifests import BOARDING, CSV_LINES, Manifests, TunedModel, train_and_save, tuned_model
from keelson.plans.spec import TITLE_GROUPS, GridPoint
from keelson.sources import csv_lines
from keelson.sources.csv_files import read_csv, write_csv
from keelson.sources.tables import table_path
from keelson.streaming import boarding
from keelson.workspace import file_stamp, fresh_dir, new_version, path_key, publish, shared_dir

CSV_NULL = "\\N"
DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))


def _written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder and return the stored table."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.parquet(path)


# --- preparation ------------------------------------------------------------

def merge_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled and unlabelled manifests stacked by column name; unlabelled rows get a null label."""
    return _written(Manifests(spark, data_dir).merged, "merged")


def clean_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged manifest with Title, FamilySize, TicketCode, Deck and NumCabins; raw columns dropped."""
    return _written(Manifests(spark, data_dir).clean, "clean")


def discretize_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean manifest with its five text columns replaced by frequency-rank indexes.

    The fitted vocabularies are saved with the table (``vocabularies`` folder).
    """
    m = Manifests(spark, data_dir)
    out = fresh_dir(spark, "discrete")
    m.indexer.write().save(f"{out}/vocabularies")
    m.discrete.write.mode("error").parquet(f"{out}/table")
    return spark.read.parquet(f"{out}/table")


def manifest_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged manifest exported as CSV files with a header, then read back with its schema.

    Nulls are written as ``\\N`` so that empty strings survive the trip.
    """
    m = Manifests(spark, data_dir)
    merged = m.merged
    path = fresh_dir(spark, "manifest_csv_export")
    write_csv(merged, path, null_value=CSV_NULL)
    return read_csv(spark, path, merged.schema, multi_line=True, null_value=CSV_NULL)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-rank vocabulary of each category column over all merged rows."""
    m = Manifests(spark, data_dir)
    return vocabulary(m.clean, m.spec.categories)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merged passenger's ten features as ``array<double>`` (nulls as 0.0) beside its label."""
    m = Manifests(spark, data_dir)
    return m.discrete.select(
        m.spec.id_col, F.col(m.spec.label).cast("double").alias("label"),
        feature_array(m.spec.features, m.spec.fill).alias("features"),
    )


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled passengers split about 70/30 into train and test by a keyed hash of the id."""
    m = Manifests(spark, data_dir)
    s = m.spec
    return labelled(m.merged, s.label).select(
        s.id_col, keyed_split_label(s.id_col, s.train_fraction, s.seed).alias("split"))


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled passengers assigned to cross-validation folds by a keyed hash of the id."""
    m = Manifests(spark, data_dir)
    s = m.spec
    return labelled(m.merged, s.label).select(
        s.id_col, keyed_fold(s.id_col, s.folds, s.seed).alias("fold"))


# --- profiles ---------------------------------------------------------------

def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged rows, labelled rows, survivors and rows still to score."""
    m = Manifests(spark, data_dir)
    return profiling.label_balance(m.merged, m.spec.label)


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every merged column (empty strings are values, not nulls)."""
    m = Manifests(spark, data_dir)
    return profiling.null_profile(m.merged)


def duplicate_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger numbers on more than one merged row, with how many of those rows differ."""
    m = Manifests(spark, data_dir)
    return profiling.duplicate_keys(m.merged, m.spec.id_col, m.spec.label)


def raw_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged rows per raw title text, with the title group it maps to."""
    m = Manifests(spark, data_dir)
    raw = m.merged.select(extract_title("Name").alias("raw_title"))
    return (raw.groupBy("raw_title").agg(F.count(F.lit(1)).alias("n"))
            .select("raw_title", recode("raw_title", TITLE_GROUPS).alias("title"), "n"))


def ticket_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merged passenger's ticket classified as PC, CA, SC or NA by keywords."""
    m = Manifests(spark, data_dir)
    return m.merged.select(m.spec.id_col, "Ticket", m.spec.ticket_class(F.col("Ticket")).alias("ticket_class"))


def survival_rate_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survivors and survival rate per value of each categorical feature, over labelled rows."""
    m = Manifests(spark, data_dir)
    cols = ("Pclass", "Sex", "Embarked", "Title", "TicketCode", "Deck", "FamilySize", "NumCabins")
    return profiling.rate_by_value(labelled(m.clean, m.spec.label), cols, m.spec.label)


def ticket_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, labelled rows and survivors per ticket: shared bookings and their skew."""
    m = Manifests(spark, data_dir)
    return profiling.group_sizes(m.merged, "Ticket", m.spec.label, out_key="ticket")


def category_frequency_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category value, labelled and unlabelled row counts: values the model never trained on."""
    m = Manifests(spark, data_dir)
    return profiling.frequency_by_split(m.clean, m.spec.categories, m.spec.label)


def top_ticket_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent ticket codes of the merged manifest."""
    m = Manifests(spark, data_dir)
    return profiling.top_values(m.clean, "TicketCode", 10, out="ticket_code")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of Age and Fare, as a split-candidate preview (rank error under 1%)."""
    m = Manifests(spark, data_dir)
    return profiling.approx_quantiles(m.merged, ("Age", "Fare"), DECILES)


def approx_distinct_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct tickets (HyperLogLog++, about 1% error)."""
    m = Manifests(spark, data_dir)
    return profiling.approx_distinct(m.merged, "Ticket", 0.01)


def _feature_values(df: DataFrame, spec, *keep) -> DataFrame:
    """One row per row and feature of a discretized table: ``keep``, ``feature`` and ``value`` (null filled)."""
    pairs = [F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c).cast("double"), F.lit(spec.fill)).alias("value"))
             for c in spec.features]
    return df.select(*keep, F.inline(F.array(*pairs)))


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of each single feature as a survival score over labelled passengers."""
    m = Manifests(spark, data_dir)
    s = m.spec
    rows = _feature_values(labelled(m.discrete, s.label), s, F.col(s.label).alias("label"))
    return auc(rows, "label", "value", ["feature"]).select("feature", "auc")


# --- baseline ---------------------------------------------------------------

def _gender_rule(df: DataFrame, spec) -> DataFrame:
    return df.select(spec.id_col, equals_flag("Sex", "female").alias(spec.label))


def gender_baseline_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival predicted by sex alone for every unlabelled row, written as a CSV submission."""
    m = Manifests(spark, data_dir)
    return stages.write_submission(_gender_rule(m.unlabelled, m.spec), fresh_dir(spark, "gender_submission"))


def gender_baseline_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the sex-only rule on labelled rows: the bar a tree has to beat."""
    m = Manifests(spark, data_dir)
    rows = m.labelled.select(m.spec.label, equals_flag("Sex", "female").alias("__rule"))
    return error_rate(rows, m.spec.label, "__rule").select(
        F.col("n").alias("n_labelled"), "n_wrong", "error_rate")


# --- training ---------------------------------------------------------------

def train_tuned_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune over the grid by keyed four-fold AUC, refit, save the model, and report it."""
    return train_and_save(Manifests(spark, data_dir)).report(spark)


def cv_grid_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of the four-fold AUC of every grid point, with its rank (1 = chosen)."""
    m = Manifests(spark, data_dir)
    return spark.read.parquet(tuned_model(m).grid_path)


def best_grid_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings of the grid point that wins cross-validation (from the saved tuning report)."""
    m = Manifests(spark, data_dir)
    return tuned_model(m).report(spark).select("grid_id", "impurity", "max_bins", "max_depth", "mean_auc")


def cv_fold_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of every grid point on each fold, as the saved tuning found it."""
    return spark.read.parquet(tuned_model(Manifests(spark, data_dir)).folds_path)


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated AUC that the tuned settings lose without each feature; ``none`` keeps all."""
    m = Manifests(spark, data_dir)
    s = m.spec
    best = tuned_model(m).report(spark).first()
    point = GridPoint(best["grid_id"], best["impurity"], best["max_bins"], best["max_depth"])
    points = stages.training_points(m.clean, stages.feature_pipeline(m.indexer, s), s).persist()
    means = {}
    try:
        rows = search_tables(points, "fold", [point.max_bins], s.seed, s.search_rows)[point.max_bins]
        for left_out in ("none", *s.features):
            kept = VectorSlicer(inputCol="features", outputCol="kept",
                                indices=[i for i, c in enumerate(s.features) if c != left_out])
            part = kept.transform(rows).select("label", "fold", "n", F.col("kept").alias("features", metadata={}))
            means[left_out] = mean_of(fold_aucs(part, [point], "fold", s.folds, s.seed, s.parallelism, s.search_rows)[0][0])
        rows.unpersist()
    finally:
        points.unpersist()
    full = means["none"]
    return spark.createDataFrame([(c, x, None if x is None or full is None else full - x) for c, x in means.items()],
                                 "feature string, mean_auc double, auc_loss double")


def fit_fixed_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """One tree with gini impurity, 8 bins and depth 3, without tuning, summarised."""
    m = Manifests(spark, data_dir)
    model, points = stages.fit_fixed(m.clean, m.indexer, m.spec, "gini", 8, 3)
    tree = stages.tree_of(model)
    depth, leaves = tree_shape(tree)
    err = error_rate(tree.transform(points), "label", "prediction")
    return err.select(
        F.col("n").alias("n_train"), F.lit(depth).cast("int").alias("depth"),
        F.lit(leaves).cast("int").alias("n_leaves"), F.col("error_rate").alias("resubstitution_error"))


def _holdout_tree(m: Manifests, *keep):
    """A tree with the tuned settings, fitted on the keyed train part; and both parts, with the columns ``keep``."""
    best = tuned_model(m).report(m.spark).first()
    points = stages.training_points(m.clean, stages.feature_pipeline(m.indexer, m.spec), m.spec, *keep)
    train, test = stages.keyed_parts(points, m.spec)
    # A fit reads its rows several times, so they are prepared once.
    train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return fit_tree(train, best["impurity"], best["max_bins"], best["max_depth"], m.spec.seed), train, test
    finally:
        train.unpersist()


def holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error on the keyed test part of a tree fitted with the tuned settings on the train part."""
    tree, _, test = _holdout_tree(Manifests(spark, data_dir))
    return error_rate(tree.transform(test), "label", "prediction").select(
        F.col("n").alias("n_test"), "n_wrong", F.col("error_rate").alias("holdout_error"))


def error_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the holdout tree and of the sex-only rule on unseen passengers, and how far chance moves them.

    ``gain`` is what the tree gets right beyond the rule; a ``low`` above 0 means
    that chance hardly explains it.
    """
    m = Manifests(spark, data_dir)
    tree, _, test = _holdout_tree(m, equals_flag("Sex", "female").alias("rule"))
    wrong = [F.coalesce(F.col(c) != F.col("label"), F.lit(False)) for c in ("prediction", "rule")]
    n, shares, drawn = resampled_shares(tree.transform(test), m.spec.id_col, wrong)
    values, resampled = {"tree": None, "baseline": None, "gain": None}, {}
    if n:
        values = {"tree": shares[0], "baseline": shares[1], "gain": shares[1] - shares[0]}
        resampled = {"tree": drawn[:, 0], "baseline": drawn[:, 1], "gain": drawn[:, 1] - drawn[:, 0]}
    return spark.createDataFrame(interval_rows(n, values, resampled),
                                 "measure string, n_test bigint, value double, low double, high double")


def leaf_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per leaf of the holdout tree, the survival share among its training rows and among unseen test rows."""
    m = Manifests(spark, data_dir)
    tree, train, test = _holdout_tree(m)
    rows = train.withColumn("train", F.lit(True)).union(test.withColumn("train", F.lit(False)))
    seen, alive = F.col("train"), F.col("label") == 1
    counts = tree.setLeafCol("leaf").transform(rows).groupBy(F.col("leaf").cast("int").alias("leaf")).agg(
        F.count_if(seen).alias("n_train"), F.count_if(~seen).alias("n_test"),
        F.count_if(seen & alive).alias("train_alive"), F.count_if(~seen & alive).alias("test_alive"))
    leaves = spark.createDataFrame([r[:2] for r in tree_nodes.rules(tree_nodes.from_model(tree), m.spec.features)],
                                   "leaf int, rule string")
    return leaves.join(counts, "leaf", "left").fillna(0).select(
        "leaf", "rule", "n_train", F.try_divide("train_alive", "n_train").alias("train_rate"),
        "n_test", F.try_divide("test_alive", "n_test").alias("test_rate"))


# --- the tuned tree applied -------------------------------------------------

def _predictions(m: Manifests, tuned: TunedModel | None = None) -> DataFrame:
    tuned = tuned or tuned_model(m)
    scored = leaf_counts(tuned.load().transform(m.clean))
    return scored.select(
        m.spec.id_col, F.col(m.spec.label).cast("double").alias("label"), "count_0", "count_1",
        (F.col("count_1") / (F.col("count_0") + F.col("count_1"))).alias("probability"),
        F.col("prediction").cast("int").alias("prediction"))


def tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuned tree on every merged row: leaf class counts, probability and class."""
    return _predictions(Manifests(spark, data_dir))


def training_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of the tuned tree on its own training rows, ranked by leaf class-1 count."""
    pred = _predictions(Manifests(spark, data_dir))
    return auc(pred, "label", "count_1").select("n_pos", "n_neg", "auc")


def misclassified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows the tuned tree gets wrong."""
    pred = _predictions(Manifests(spark, data_dir))
    return (misclassified(pred, "label", "prediction")
            .select(pred.columns[0], F.col("label").cast("int").alias("label"), "prediction"))


def training_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows by true and predicted class under the tuned tree, all four cells present."""
    pred = labelled(_predictions(Manifests(spark, data_dir)), "label")
    return profiling.confusion_matrix(pred, "label", "prediction")


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each leaf of the saved tuned tree as a rule, with its class and the merged rows reaching it."""
    m = Manifests(spark, data_dir)
    model = tuned_model(m).load()
    tree = stages.tree_of(model).setLeafCol("leaf")
    leaves = spark.createDataFrame(tree_nodes.rules(tree_nodes.from_model(tree), m.spec.features),
                                   "leaf int, rule string, prediction int")
    reach = model.transform(m.clean).groupBy(F.col("leaf").cast("int").alias("leaf")).agg(F.count(F.lit(1)).alias("n_rows"))
    # The leaf table has one row per leaf of a depth-limited tree: broadcast it.
    return (F.broadcast(leaves).join(reach, "leaf", "left")
            .select("leaf", "rule", "prediction", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")))


def _scored_unlabelled(m: Manifests) -> DataFrame:
    model = tuned_model(m).load()
    return stages.score_unlabelled(m.clean, model, m.spec)


def score_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved tree's 0/1 prediction for every unlabelled row, written as a CSV submission."""
    m = Manifests(spark, data_dir)
    return stages.write_submission(_scored_unlabelled(m), fresh_dir(spark, "submission"))


def prediction_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of unlabelled rows the tuned tree predicts to survive, per class and sex."""
    m = Manifests(spark, data_dir)
    model = tuned_model(m).load()
    scored = model.transform(unlabelled(m.clean, m.spec.label))
    return profiling.rate_by_group(scored, ["Pclass", "Sex"], F.col("prediction").cast("int"))


def baseline_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the tuned tree and the sex-only rule agree on unlabelled rows."""
    m = Manifests(spark, data_dir)
    model = tuned_model(m).load()
    scored = model.transform(unlabelled(m.clean, m.spec.label))
    same = F.col("prediction").cast("int") == equals_flag("Sex", "female")
    return scored.agg(F.count(F.lit(1)).alias("n"), F.count_if(same).alias("n_agree")) \
        .withColumn("agreement", F.try_divide(F.col("n_agree").cast("double"), F.col("n").cast("double")))


def end_to_end_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge, clean, discretize, tune, save and score in one application.

    Model, tuning report, grid results and submission become a new version of the
    data folder's outputs, which readers see once it is complete.
    """
    m = Manifests(spark, data_dir)
    out = new_version(spark, shared_dir(spark, "end_to_end", path_key(spark, data_dir)))
    submission = stages.run(m.labelled, m.unlabelled, m.spec_with_grid(), out)
    publish(spark, out)
    return submission


# --- raw CSV exports --------------------------------------------------------

def _classified(m: Manifests) -> DataFrame:
    return csv_lines.classify_lines(m.table(CSV_LINES))


def _stored_lines(m: Manifests) -> DataFrame:
    return csv_lines.store_lines(_classified(m), fresh_dir(m.spark, "csv_lines"))


def ingest_manifest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every valid CSV data line; rejected lines are quarantined beside them."""
    return csv_lines.valid_rows(_stored_lines(Manifests(spark, data_dir)))


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every CSV data line that is not valid, with the first reason it fails."""
    return csv_lines.rejected_rows(_stored_lines(Manifests(spark, data_dir)))


def csv_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CSV export file: header, label column, line ending and valid/rejected line counts."""
    return csv_lines.batch_report(_classified(Manifests(spark, data_dir)))


def _scored_lines(m: Manifests, lines: DataFrame) -> DataFrame:
    """Stored predictions for every valid line, with its own outcome, its sex and its leaf's class-1 count."""
    scored = leaf_counts(tuned_model(m).load().transform(stages.clean(csv_lines.valid_rows(lines), m.spec)))
    return _written(scored.select(
        "batch_id", "line_no", m.spec.id_col, F.col(m.spec.label).alias("outcome"), "Sex", "count_1",
        F.col("prediction").cast("int").alias("prediction")), "csv_scores")


def score_csv_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the saved tree for every valid CSV line; rejected lines are quarantined."""
    m = Manifests(spark, data_dir)
    return _scored_lines(m, _stored_lines(m)).select(
        "batch_id", "line_no", m.spec.id_col, F.col("prediction").alias(m.spec.label))


def export_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CSV export: predicted survivors, and the saved tree's error and AUC where outcomes are known.

    The error of the sex-only rule stands beside it.  Exports without valid lines keep their row.
    """
    m = Manifests(spark, data_dir)
    lines = _stored_lines(m)
    scored = _scored_lines(m, lines)
    known, rule = F.col("outcome").isNotNull(), equals_flag("Sex", "female")
    counts = scored.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("prediction") == 1).alias("predicted_survivors"),
        F.count_if(known).alias("n_labelled"), F.count_if(F.col("outcome") != F.col("prediction")).alias("n_wrong"),
        F.count_if(F.col("outcome") != rule).alias("n_rule_wrong"))
    areas = auc(scored, "outcome", "count_1", ["batch_id"]).select("batch_id", "auc")
    report = lines.select("batch_id").distinct().join(counts, "batch_id", "left").join(areas, "batch_id", "left").fillna(
        0, ["n_rows", "predicted_survivors", "n_labelled", "n_wrong", "n_rule_wrong"])
    return _written(report.select(
        "batch_id", "n_rows", "predicted_survivors", "n_labelled", "n_wrong",
        F.try_divide("n_wrong", "n_labelled").alias("error_rate"),
        F.try_divide("n_rule_wrong", "n_labelled").alias("baseline_error_rate"), "auc"), "export_report")


# --- boarding feed ----------------------------------------------------------

def _feed(m: Manifests) -> tuple[DataFrame, tuple[str, str]]:
    """The feed as a stream, and the names of the folder where its jobs go on after a stop."""
    path = table_path(m.data_dir, BOARDING)
    return boarding.feed_stream(m.spark, path), (path_key(m.spark, path), file_stamp(m.spark, path))


def stream_ingest_boarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boarding feed read as a stream, one record per passenger kept in a table.

    A later run, also in another application, reads only what has arrived since.
    """
    m = Manifests(spark, data_dir)
    stream, feed = _feed(m)
    return boarding.ingest(stream, shared_dir(spark, "boarding", *feed), m.spec)


def stream_score_boarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers scored with the saved tree as their boarding records arrive.

    A later run scores only what has arrived since; a newly tuned tree scores the whole feed again.
    """
    m = Manifests(spark, data_dir)
    tuned = tuned_model(m)
    stream, feed = _feed(m)
    return boarding.score_stream(stream, tuned.load(), "/".join([tuned.folder, "boarding", *feed]), m.spec)


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries by minutes from boarding to arrival, and how many would be lost without them.

    ``n_first`` counts deliveries that are their passenger's earliest;
    ``share_within`` is the share of deliveries that are at most so late.
    """
    m = Manifests(spark, data_dir)
    feed = m.table(BOARDING)
    late = F.floor((F.unix_micros("received_at") - F.unix_micros("boarded_at")) / 60_000_000).alias("minutes_late")
    deliveries = feed.dropDuplicates(["delivery_id"]).select(late, F.lit(0).alias("first"))
    kept = boarding.kept_records(feed, m.spec).select(late, F.lit(1).alias("first"))
    counts = deliveries.union(kept).groupBy("minutes_late").agg(
        F.count_if(F.col("first") == 0).alias("n"), F.sum("first").alias("n_first"))
    return profiling.cumulative_share(counts, "minutes_late", "n", "share_within")


def boarding_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature, the largest gap between its distributions among training rows and boarded passengers."""
    m = Manifests(spark, data_dir)
    s = m.spec
    boarded = stages.clean(boarding.kept_records(m.table(BOARDING), s), s)
    train = _feature_values(labelled(m.discrete, s.label), s, F.lit(1).alias("train"))
    arrived = _feature_values(stages.discretize(boarded, s, m.indexer)[0], s, F.lit(0).alias("train"))
    gaps = profiling.distribution_gap(train.union(arrived), "feature", "value", F.col("train") == 1)
    # One row per feature, so that features of an empty table appear as well.
    names = spark.createDataFrame([(c,) for c in s.features], "feature string")
    return names.join(gaps, "feature", "left").select(
        "feature", F.coalesce("n_a", F.lit(0)).alias("n_train"), F.coalesce("n_b", F.lit(0)).alias("n_boarded"),
        F.col("gap").alias("drift"))


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category values of kept boarding records that the fitted vocabularies have never seen."""
    m = Manifests(spark, data_dir)
    records = stages.clean(boarding.kept_records(m.table(BOARDING), m.spec), m.spec)
    vocab = category_counts(m.clean, m.spec.categories).select("feature", F.col("category").alias("value"))
    seen = category_counts(records, m.spec.categories).select("feature", F.col("category").alias("value"), "n")
    return seen.join(vocab, ["feature", "value"], "left_anti")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the tuned tree's total impurity decrease credited to each feature, largest first."""
    m = Manifests(spark, data_dir)
    tree = stages.tree_of(tuned_model(m).load())
    weights = tree.featureImportances.toArray()
    rows = [(name, float(w)) for name, w in zip(m.spec.features, weights)]
    # One row per feature of the model: a fixed, small table.
    return spark.createDataFrame(rows, "feature string, importance double").orderBy(F.desc("importance"), "feature")
