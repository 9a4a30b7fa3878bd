"""Tree fitting, the nested-depth grid search, rules and saved models."""

from itertools import product

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidatorModel
from pyspark.sql import functions as F

from keelson.operators import tree_nodes
from keelson.operators.tree_growth import GrowingTree, grow_trees, unseen_leaf_counts
from keelson.operators.trees import (
    all_cuts,
    binned_points,
    cross_validate,
    fine_cells,
    fit_tree,
    fold_aucs,
    grid_search,
    sampled_cuts,
    search_tables,
    split_points,
    tree_classifier,
)
from keelson.plans import stages
from keelson.plans.manifests import Manifests
from keelson.plans.spec import PASSENGERS, GridPoint
from keelson.sources.models import load_model, save_model


@pytest.fixture(scope="module")
def points(spark, sf0001):
    m = Manifests(spark, sf0001)
    feats = stages.feature_pipeline(m.indexer, PASSENGERS)
    return stages.training_points(m.clean, feats, PASSENGERS).cache()


def test_depth_one_split_case(spark):
    df = spark.createDataFrame([(1.0, 0.0), (2.0, 0.0), (6.0, 1.0), (7.0, 1.0)], "x double, label double")
    tree = tree_nodes.from_model(fit_tree(VectorAssembler(inputCols=["x"], outputCol="features").transform(df), "gini", 8, 1))
    assert tree.threshold == 4.0 and tree.left.prediction == 0 and tree.right.prediction == 1


@pytest.mark.parametrize("impurity,bins", [("gini", 8), ("entropy", 4), ("gini", 32)])
def test_cut_deep_tree_equals_direct_fit(points, impurity, bins):
    deep = tree_nodes.from_model(fit_tree(points, impurity, bins, 5))
    feats = vector_to_array("features")
    for depth in (2, 3, 4):
        direct = fit_tree(points, impurity, bins, depth)
        cut = tree_nodes.truncate(deep, depth)
        assert tree_nodes.from_model(direct) == cut
        scored = direct.transform(points).select(
            (vector_to_array("rawPrediction")[1] == tree_nodes.leaf_value_expr(cut, feats, lambda n: float(n.counts[1]))).alias("ok"))
        assert scored.where(~F.col("ok")).count() == 0


def test_grid_search_agrees_with_cross_validator(spark, points):
    grid = [GridPoint(1, "entropy", 4, 2), GridPoint(2, "gini", 4, 2), GridPoint(3, "gini", 8, 3),
            GridPoint(4, "entropy", 8, 4)]
    ours = grid_search(points, grid, "fold", 4, 42, 4)
    cv: CrossValidatorModel = cross_validate(points, grid, "fold", 4, 42, 4)
    for a, b in zip(ours.mean_auc, cv.avgMetrics):
        assert abs(a - b) < 1e-9
    assert ours.best_tree.depth <= ours.best.max_depth


def test_leaf_numbering_matches_spark(points):
    model = fit_tree(points, "gini", 16, 4).setLeafCol("leaf")
    root = tree_nodes.from_model(model)
    out = model.transform(points).select(
        (F.col("leaf").cast("int") == tree_nodes.leaf_index_expr(root, vector_to_array("features"))).alias("ok"))
    assert out.where(~F.col("ok")).count() == 0
    rules = tree_nodes.rules(root, PASSENGERS.features)
    assert [r[0] for r in rules] == list(range(len(root.leaves())))


def test_one_node_tree_rule_is_empty():
    leaf = tree_nodes.TreeNode((3.0, 1.0))
    assert tree_nodes.rules(leaf, ["x"]) == [(0, "", 0)]


def test_saved_pipeline_scores_unseen_values_like_the_fitted_one(spark, sf0001, tmp_path):
    m = Manifests(spark, sf0001)
    model, _ = stages.fit_fixed(m.clean, m.indexer, PASSENGERS, "gini", 8, 3)
    save_model(model, str(tmp_path / "model"))
    loaded = load_model(str(tmp_path / "model"))
    # Made-up rows with category values never seen in the manifests.
    odd = m.clean.limit(50).withColumn("Sex", F.lit("unknown-sex")).withColumn("Title", F.lit(None).cast("string"))
    rows = m.clean.unionByName(odd)
    a = stages.score(rows, model, PASSENGERS)
    b = stages.score(rows, loaded, PASSENGERS)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert b.where(F.col("Survived").isNull()).count() == 0


def test_bounded_search_still_scores_every_row(points):
    aucs, rows = fold_aucs(points, [GridPoint(1, "gini", 8, 2)], "fold", 4, search_rows=400)
    assert sum(rows) == points.count() and all(0 <= a <= 1 for a in aucs[0])


def test_counts_of_binned_rows_give_the_same_trees(points):
    grid = [GridPoint(i, impurity, bins, depth) for i, (impurity, bins, depth) in enumerate(
        [("gini", 4, 3), ("entropy", 8, 4), ("gini", 32, 5)])]
    binned = binned_points(points, "fold", [4, 8, 32])
    for bins, table in binned.items():
        assert table.is_cached and table.agg(F.sum("n")).first()[0] == points.count()
        assert table.select(F.max(F.array_max(vector_to_array("features")))).first()[0] < bins
    assert binned[4].count() < binned[32].count() <= points.count()
    for g in grid:
        direct = tree_nodes.from_model(fit_tree(points, g.impurity, g.max_bins, g.max_depth))
        counted = tree_nodes.from_model(tree_classifier(g.impurity, g.max_bins, g.max_depth).setWeightCol("n").fit(binned[g.max_bins]))
        assert [leaf.counts for leaf in counted.leaves()] == [leaf.counts for leaf in direct.leaves()]
    assert fold_aucs(points, grid, "fold", 4, direct_rows=0)[1] == fold_aucs(points, grid, "fold", 4)[1]


def test_split_points_are_those_of_spark(spark, points):
    # A tree of depth one on one feature splits at a threshold among ours, whatever feature it is.
    values = np.array([r[0] for r in points.select(vector_to_array("features")).collect()])
    for i in range(values.shape[1]):
        one = VectorSlicer(inputCol="features", outputCol="one", indices=[i]).transform(points).select(
            "label", F.col("one").alias("features", metadata={}))
        root = tree_nodes.from_model(fit_tree(one, "gini", 8, 5))
        stack, used = [root], set()
        while stack:
            node = stack.pop()
            if not node.is_leaf:
                used.add(node.threshold)
                stack += [node.left, node.right]
        assert used <= set(split_points(values[:, i], 8))


def test_cells_between_all_thresholds_add_up_to_the_bins_of_each_set(points):
    together, alone = binned_points(points, "fold", [4, 7, 32]), binned_points(points, "fold", [7])
    rows = [t[7].select("fold", "label", vector_to_array("features").alias("bins"), "n") for t in (together, alone)]
    assert rows[0].exceptAll(rows[1]).count() == rows[1].exceptAll(rows[0]).count() == 0


def test_counted_points_stand_for_all_their_rows(points):
    counted = binned_points(points, "fold", [8])[8]
    assert search_tables(counted, "fold", [8], direct_rows=0)[8] is counted
    assert sum(fold_aucs(counted, [GridPoint(1, "gini", 8, 2)], "fold", 4)[1]) == points.count()


@pytest.mark.parametrize("impurity,bins,depth", [("gini", 8, 5), ("entropy", 4, 3), ("entropy", 32, 5)])
def test_trees_grown_together_are_those_fitted_one_by_one(points, impurity, bins, depth):
    cuts = sampled_cuts(points, [4, 8, 32])
    every = all_cuts(cuts)
    names = [f"cell_{i}" for i in range(len(every))]
    cells = fine_cells(points, every, ["fold", "label"]).cache()
    splits = [np.searchsorted(cut, own) for cut, own in zip(every, cuts[bins])]
    grown = grow_trees(cells, "fold", names, [len(c) + 1 for c in every], [GrowingTree(k, impurity, splits, depth) for k in range(4)])
    counted = binned_points(points, "fold", [bins], cuts={bins: cuts[bins]})[bins]
    for k, tree in enumerate(grown):
        alone = tree_nodes.from_model(tree_classifier(impurity, bins, depth).setWeightCol("n").fit(counted.where(F.col("fold") != k)))
        assert tree_nodes.leaf_paths(tree) == tree_nodes.leaf_paths(alone)
        assert [leaf.counts for leaf in tree.leaves()] == [leaf.counts for leaf in alone.leaves()]


def test_large_searches_read_the_rows_once_per_level_for_all_trees(spark, points):
    grid = [GridPoint(i, impurity, bins, 3) for i, (impurity, bins) in enumerate(product(["gini", "entropy"], [4, 6, 8, 10, 16, 32]))]
    spark.sparkContext.setJobGroup("search", "trees grown together")
    try:
        aucs, rows = fold_aucs(points, grid, "fold", 4, direct_rows=0)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("search")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # 48 trees fitted one by one take several jobs each.
    assert len(jobs) < 48 and sum(rows) == points.count()
    counted = binned_points(points, "fold", sorted({g.max_bins for g in grid}))
    for bins in (8, 32):
        same = [i for i, g in enumerate(grid) if g.max_bins == bins]
        alone = fold_aucs(counted[bins], [grid[i] for i in same], "fold", 4)[0]
        assert np.allclose([aucs[i] for i in same], alone, atol=1e-9, rtol=0)


def test_unseen_rows_are_counted_in_the_leaves_they_reach(points):
    roots = [(k, tree_nodes.from_model(fit_tree(points.where(F.col("fold") != k), "gini", 16, 4))) for k in (0, 3)]
    rows = points.select("fold", "label", F.lit(2.0).alias("n"), vector_to_array("features").alias("values"))
    found = {(r.tree, r.leaf): (r.pos, r.neg) for r in unseen_leaf_counts(rows, "fold", roots).collect()}
    for tree, (k, root) in enumerate(roots):
        leaf = tree_nodes.leaf_index_expr(root, F.col("values")).alias("leaf")
        wanted = rows.where(F.col("fold") == k).groupBy(leaf).agg(
            F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")).collect()
        assert {leaf: c for (t, leaf), c in found.items() if t == tree} == {r.leaf: (2 * r.pos, 2 * r.neg) for r in wanted}
