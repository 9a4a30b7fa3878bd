"""Decision trees: fitting, grid search by cross-validation, prediction and rules.

Fitting uses Spark ML's ``DecisionTreeClassifier``: split candidates come from a
sample of each feature, and each level of the tree is one distributed pass that
aggregates per-node class histograms.  Only those histograms and the finished
tree (at most ``2^(depth+1)`` nodes) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ShortType, StructField, StructType

from keelson.operators import tree_nodes
from keelson.operators.tree_growth import GrowingTree, grow_trees, unseen_leaf_counts
from keelson.sources.tables import stored
from keelson.workspace import fresh_dir


def tree_classifier(impurity: str, max_bins: int, max_depth: int, seed: int = 42,
                    label: str = "label", features: str = "features") -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        labelCol=label, featuresCol=features, impurity=impurity,
        maxBins=int(max_bins), maxDepth=int(max_depth), seed=int(seed),
    )


def fit_tree(points: DataFrame, impurity: str, max_bins: int, max_depth: int,
             seed: int = 42) -> DecisionTreeClassificationModel:
    """Fit one classification tree on ``label``/``features`` points."""
    return tree_classifier(impurity, max_bins, max_depth, seed).fit(points)


def auc_evaluator(score_col: str = "rawPrediction", label: str = "label") -> BinaryClassificationEvaluator:
    """Exact ROC area: ``numBins=0`` keeps every distinct score as a threshold.

    With a tree's ``rawPrediction`` the score is the leaf's class-1 training count.
    """
    return BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label, metricName="areaUnderROC", numBins=0
    )


@dataclass(frozen=True)
class GridSearch:
    """Outcome of a cross-validated grid search.

    ``fold_auc[i][k]`` is grid point ``i``'s AUC on fold ``k``; ``fold_rows[k]`` is the
    number of rows in fold ``k``.  The best point has the highest mean, ties going to the earliest point in ``grid``.
    """

    grid: tuple
    fold_auc: tuple
    fold_rows: tuple
    best_index: int
    best_tree: DecisionTreeClassificationModel

    @property
    def best(self):
        return self.grid[self.best_index]

    @property
    def mean_auc(self) -> list[float | None]:
        return [mean_of(a) for a in self.fold_auc]

    @property
    def std_auc(self) -> list[float | None]:
        out = []
        for a in self.fold_auc:
            vals = [x for x in a if x is not None]
            if not vals:
                out.append(None)
                continue
            m = sum(vals) / len(vals)
            out.append((sum((x - m) ** 2 for x in vals) / len(vals)) ** 0.5)
        return out


def mean_of(values) -> float | None:
    vals = [x for x in values if x is not None]
    return sum(vals) / len(vals) if vals else None


def _best_index(means: Sequence[float | None]) -> int:
    scored = [(-1.0 if m is None else m, -i) for i, m in enumerate(means)]
    return max(range(len(means)), key=lambda i: scored[i])


def auc_from_counts(per_score: Sequence[tuple[float, int, int]]) -> float | None:
    """Exact AUC from ``(score, positives, negatives)`` rows, ties counting one half."""
    merged: dict[float, list[int]] = {}
    for score, pos, neg in per_score:
        acc = merged.setdefault(score, [0, 0])
        acc[0] += pos
        acc[1] += neg
    wins, neg_below, n_pos, n_neg = 0.0, 0, 0, 0
    for _, (pos, neg) in sorted(merged.items()):
        wins += pos * (neg_below + neg / 2.0)
        neg_below += neg
        n_pos += pos
        n_neg += neg
    return wins / (n_pos * n_neg) if n_pos and n_neg else None


#: Up to so many rows, cross-validation fits trees on the rows themselves; beyond, on counts of rows in the same cells.
DIRECT_ROWS = 1_000_000
_SAMPLED_ROWS = 20_000


def split_points(values: np.ndarray, bins: int) -> np.ndarray:
    """At most ``bins - 1`` thresholds halfway between neighbouring ``values``, about equally many values apart."""
    distinct, counts = np.unique(values[~np.isnan(values)], return_counts=True)
    halfway = (distinct[1:] + distinct[:-1]) / 2
    if len(halfway) < bins:
        return halfway
    step, seen, chosen = counts.sum() / bins, np.cumsum(counts), []
    for i, threshold in enumerate(halfway):
        target = step * (len(chosen) + 1)
        if abs(seen[i] - target) < abs(seen[i + 1] - target):
            chosen.append(threshold)
    return np.array(chosen)


def fine_cells(points: DataFrame, cuts: Sequence[np.ndarray], keys: Sequence[str]) -> DataFrame:
    """How many rows of ``points`` share ``keys`` and, for every feature, the cell between two of its ``cuts``."""
    names = [f"cell_{i}" for i in range(len(cuts))]
    values = points.select(*keys, vector_to_array("features").alias("values"))

    def placed(batches):
        for batch in batches:
            features = batch.column(len(keys)).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), len(names))
            cells = [pa.array(np.searchsorted(cut, features[:, i]).astype(np.int16)) for i, cut in enumerate(cuts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *cells], [*keys, *names])

    schema = StructType([*values.schema.fields[:-1], *[StructField(c, ShortType()) for c in names]])
    return values.mapInArrow(placed, schema).groupBy(*keys, *names).agg(F.count(F.lit(1)).cast("double").alias("n"))


def sampled_cuts(points: DataFrame, bins: Sequence[int], seed: int = 42) -> dict[int, list[np.ndarray]]:
    """Per number of bins, the thresholds of every feature, from a sample of the rows as in Spark ML."""
    share = min(1.0, _SAMPLED_ROWS / max(1, points.count()))
    sample = np.array([r[0] for r in points.select(vector_to_array("features")).sample(share, seed=seed).collect()], dtype=float)
    return {b: [split_points(column, b) for column in sample.T] for b in sorted(set(bins))}


def all_cuts(cuts: dict[int, list[np.ndarray]]) -> list[np.ndarray]:
    """Per feature, the thresholds of all numbers of bins."""
    return [np.unique(np.concatenate(own)) for own in zip(*cuts.values())]


def binned_points(points: DataFrame, fold_col: str, bins: Sequence[int], seed: int = 42,
                  cuts: dict[int, list[np.ndarray]] | None = None) -> dict[int, DataFrame]:
    """Per number of bins, how many rows of ``points`` share a fold, a label and the bins of all features.

    A tree with ``bins`` bins sees no more of a feature than its bin, so a fit on
    these rows, weighted by ``n``, finds what a fit on all rows would.  Their
    ``features`` are numbers of bins.  Thresholds are ``cuts``, or those of
    :func:`sampled_cuts`; every row is counted, once, by the cells between the thresholds
    of all ``bins``, and the cells are then added up to bins.  The tables are
    persisted, as every fit reads its table several times; the caller releases them.
    """
    bins = sorted(set(bins))
    cuts = cuts or sampled_cuts(points, bins, seed)
    every = all_cuts(cuts)
    cells = stored(fine_cells(points, every, [fold_col, "label"]), "binned-cells")

    def bin_of(b: int, i: int):
        # The bin of each cell: how many of the feature's thresholds for b bins lie below it.
        below = [0, *np.searchsorted(cuts[b][i], every[i], side="right").tolist()]
        return F.lit(below)[F.col(f"cell_{i}")].cast("short").alias(f"bin_{i}")

    names = [f"bin_{i}" for i in range(len(every))]
    sets = F.array(*[F.struct(F.lit(b).alias("max_bins"), *[bin_of(b, i) for i in range(len(names))]) for b in bins])
    path = fresh_dir(points.sparkSession, "binned-points")
    (cells.select(fold_col, "label", "n", F.inline(sets)).groupBy(fold_col, "label", "max_bins", *names)
     .agg(F.sum("n").alias("n")).write.partitionBy("max_bins").parquet(path))
    label = F.col("label").alias("label", metadata=points.schema["label"].metadata)
    counted = VectorAssembler(inputCols=names, outputCol="features").transform(points.sparkSession.read.parquet(path))
    return {b: counted.where(F.col("max_bins") == b).select(
        fold_col, label, F.col("features").alias("features", metadata={}), "n").persist() for b in bins}


def bin_stages(cols: Sequence[str], cuts: Sequence[np.ndarray], output: str = "features") -> list:
    """Pipeline stages that turn ``cols`` into the vector of bins that :func:`binned_points` counts for ``cuts``."""
    binned = [f"{c}__bin" for c in cols]
    # A bucket starts at its lower bound, but a value equal to a threshold belongs below it.
    splits = [[-np.inf, *(np.nextafter(cut, np.inf).tolist() or [0.0]), np.inf] for cut in cuts]
    return [Bucketizer(inputCols=list(cols), outputCols=binned, splitsArray=splits, handleInvalid="keep"),
            VectorAssembler(inputCols=binned, outputCol=output)]


def spread(counted: DataFrame, parts: int = 100_000) -> DataFrame:
    """``counted`` rows with none above a ``parts``-th of all weight: heavier ones become several equal rows.

    Learners that draw rows at random for each tree then draw many light rows
    instead of few heavy ones.  The rows are dealt evenly to all cores, as counted
    tables are small files that few tasks would read.
    """
    most = max(1.0, (counted.agg(F.sum("n")).first()[0] or 0.0) / parts)
    pieces = F.ceil(F.col("n") / most).cast("int")
    return counted.withColumn("_pieces", pieces).withColumn("_piece", F.explode(F.sequence(F.lit(1), "_pieces"))).withColumn(
        "n", F.col("n") / F.col("_pieces")).drop("_piece", "_pieces").repartition(counted.sparkSession.sparkContext.defaultParallelism)


def search_tables(points: DataFrame, fold_col: str, bins: Sequence[int], seed: int = 42,
                  search_rows: int | None = None, direct_rows: int = DIRECT_ROWS) -> dict[int, DataFrame]:
    """Per number of bins, the rows that cross-validation fits and scores trees on, with their weight ``n``.

    These are the points themselves, or :func:`binned_points` if there are more
    than ``direct_rows`` and ``search_rows`` doesn't bound the fits.  Points that
    have an ``n`` stay as they are.
    """
    if "n" in points.columns:
        return dict.fromkeys(bins, points)
    if search_rows is None and points.count() > direct_rows:
        return binned_points(points, fold_col, bins, seed)
    return dict.fromkeys(bins, points.withColumn("n", F.lit(1.0)))


def _grown_together(points: DataFrame, fold_col: str, tasks: Sequence[tuple], deepest: dict, seed: int) -> tuple[DataFrame, dict]:
    """Rows of ``points`` counted by the cells of all features, and the tree of every (fold, pair) in ``tasks`` on these cells."""
    cuts = sampled_cuts(points, [bins for _, bins in deepest], seed)
    every = all_cuts(cuts)
    names = [f"cell_{i}" for i in range(len(every))]
    cells = stored(fine_cells(points, every, [fold_col, "label"]), "binned-cells")
    growing = [GrowingTree(k, pair[0], [np.searchsorted(cut, own) for cut, own in zip(every, cuts[pair[1]])], deepest[pair])
               for k, pair in tasks]
    trees = grow_trees(cells, fold_col, names, [len(cut) + 1 for cut in every], growing)
    return cells.select(fold_col, "label", "n", F.array(*names).alias("values")), dict(zip(tasks, trees))


def fold_aucs(
    points: DataFrame,
    grid: Sequence,
    fold_col: str,
    folds: int,
    seed: int = 42,
    parallelism: int = 4,
    search_rows: int | None = None,
    direct_rows: int = DIRECT_ROWS,
) -> tuple[tuple, tuple]:
    """AUC of each grid point on each fold in ``fold_col``, and the rows of each fold.

    Each fold is scored by a tree fitted on the other folds, ranking rows by
    their leaf's class-1 training count.  Per fold, only the deepest tree of
    each (impurity, bins) pair is fitted; shallower grid points are that tree
    cut and pruned (see :mod:`keelson.operators.tree_nodes`).  ``parallelism``
    trees are fitted at a time.  All grid points of a fold are then scored
    together, and only per-leaf class counts reach the driver.  ``search_rows``
    bounds the rows that trees are fitted on, by an even sample; all rows are
    scored.  Without it, more than ``direct_rows`` rows are first counted by the cells
    between all thresholds, and all trees grow together on these counts (see
    :mod:`keelson.operators.tree_growth`).
    """
    grid = tuple(grid)
    pairs = sorted({(g.impurity, int(g.max_bins)) for g in grid}, key=lambda p: (p[1], p[0]))
    deepest = {p: max(int(g.max_depth) for g in grid if (g.impurity, int(g.max_bins)) == p) for p in pairs}
    tasks = [(k, p) for k in range(folds) for p in pairs]

    if search_rows is None and "n" not in points.columns and points.count() > direct_rows:
        values, trees = _grown_together(points, fold_col, tasks, deepest, seed)
    else:
        rows = points if "n" in points.columns else points.withColumn("n", F.lit(1.0))
        drawn = rows if search_rows is None else rows.sample(min(1.0, search_rows / max(1, points.count())), seed=seed)

        def fit(task):
            k, (impurity, bins) = task
            classifier = tree_classifier(impurity, bins, deepest[(impurity, bins)], seed).setWeightCol("n")
            return task, tree_nodes.from_model(classifier.fit(drawn.where(F.col(fold_col) != F.lit(k))))

        with ThreadPool(max(1, parallelism)) as pool:
            trees = dict(pool.map(fit, tasks))
        values = rows.select(fold_col, "label", "n", vector_to_array("features").alias("values"))

    # Score each fold's rows with the deep trees fitted without that fold: the
    # leaf each row reaches.  Shallower grid points are resolved from these
    # counts on the driver; the counts are bounded by folds x pairs x leaves.
    by_tree: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
    for r in unseen_leaf_counts(values, fold_col, [(k, trees[(k, pair)]) for k, pair in tasks]).collect():
        k, pair = divmod(r["tree"], len(pairs))
        by_tree.setdefault((k, pair), []).append((r["leaf"], r["pos"], r["neg"]))
    pair_index = {p: j for j, p in enumerate(pairs)}
    fold_auc = []
    for g in grid:
        j = pair_index[(g.impurity, int(g.max_bins))]
        aucs = []
        for k in range(folds):
            deep = trees[(k, pairs[j])]
            cut = tree_nodes.truncate(deep, int(g.max_depth))
            paths = tree_nodes.leaf_paths(deep)
            aucs.append(auc_from_counts([
                (tree_nodes.reached(cut, paths[leaf]).counts[1], pos, neg)
                for leaf, pos, neg in by_tree.get((k, j), [])
            ]))
        fold_auc.append(tuple(aucs))
    rows_of = tuple(sum(pos + neg for _, pos, neg in by_tree.get((k, 0), [])) for k in range(folds))
    return tuple(fold_auc), rows_of


def grid_search(points: DataFrame, grid: Sequence, fold_col: str, folds: int, seed: int = 42,
                parallelism: int = 4, search_rows: int | None = None) -> GridSearch:
    """Score each grid point by its mean AUC over the folds, and refit the winner on all points.

    See :func:`fold_aucs` for the parameters.
    """
    grid = tuple(grid)
    fold_auc, fold_rows = fold_aucs(points, grid, fold_col, folds, seed, parallelism, search_rows)
    best_index = _best_index([mean_of(a) for a in fold_auc])
    best = grid[best_index]
    best_tree = fit_tree(points, best.impurity, best.max_bins, best.max_depth, seed)
    return GridSearch(grid, fold_auc, fold_rows, best_index, best_tree)


def cross_validate(
    points: DataFrame,
    grid: Sequence,
    fold_col: str,
    folds: int,
    seed: int = 42,
    parallelism: int = 8,
    score_col: str = "rawPrediction",
) -> CrossValidatorModel:
    """The same search with Spark ML's ``CrossValidator``: one fit per grid point and fold.

    Slower than :func:`grid_search` (it refits every depth), but works for any
    estimator settings; its ``avgMetrics`` follow ``grid`` order.
    """
    est = tree_classifier("gini", 32, 5, seed)
    maps = [
        {est.impurity: g.impurity, est.maxBins: int(g.max_bins), est.maxDepth: int(g.max_depth)}
        for g in grid
    ]
    cv = CrossValidator(
        estimator=est, estimatorParamMaps=maps, evaluator=auc_evaluator(score_col),
        numFolds=folds, foldCol=fold_col, seed=seed, parallelism=parallelism,
    )
    return cv.fit(points)


def cv_results(spark: SparkSession, search: GridSearch) -> DataFrame:
    """One row per grid point: settings, ``mean_auc``, ``std_auc`` and ``rank`` (1 = chosen)."""
    avg, std = search.mean_auc, search.std_auc
    order = sorted(range(len(avg)), key=lambda i: (-(avg[i] if avg[i] is not None else -1.0), i))
    rank = {i: r for r, i in enumerate(order, start=1)}
    rows = [
        (int(g.grid_id), g.impurity, int(g.max_bins), int(g.max_depth), avg[i], std[i], rank[i])
        for i, g in enumerate(search.grid)
    ]
    return spark.createDataFrame(
        rows, "grid_id int, impurity string, max_bins int, max_depth int, "
              "mean_auc double, std_auc double, rank int",
    )


def fold_results(spark: SparkSession, search: GridSearch) -> DataFrame:
    """One row per grid point and fold: ``grid_id``, ``fold``, ``n_test`` and ``auc``."""
    rows = [(int(g.grid_id), k, n, search.fold_auc[i][k])
            for i, g in enumerate(search.grid) for k, n in enumerate(search.fold_rows)]
    return spark.createDataFrame(rows, "grid_id int, fold int, n_test bigint, auc double")


def leaf_counts(predictions: DataFrame, raw_col: str = "rawPrediction") -> DataFrame:
    """Add ``count_0`` and ``count_1``: training rows of each class in the row's leaf."""
    arr = vector_to_array(F.col(raw_col))
    return predictions.withColumn("count_0", arr[0]).withColumn("count_1", arr[1])


def tree_shape(model: DecisionTreeClassificationModel) -> tuple[int, int]:
    """(depth, number of leaves) of a fitted binary tree."""
    return int(model.depth), (int(model.numNodes) + 1) // 2
