"""Many decision trees grown together, one level of all of them per Spark job.

Cross-validation fits dozens of trees on nearly the same rows.  Here tasks count,
for every open node of every tree, the rows of each class in each cell of each
feature; Spark adds these counts up, and the splits are picked from the sums.  So
the rows are read once per level and not once per level and tree, and the sums
that reach the driver depend on the trees and cells, not on the rows.  Splits and
leaves are those that Spark ML's ``DecisionTreeClassifier`` finds with the same thresholds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.operators.tree_nodes import TreeNode, truncate

_PURE = np.finfo(float).eps
#: Sums that a task holds at a time; deeper levels of many trees take several jobs.
_SUMS_AT_ONCE = 8_000_000


@dataclass
class GrowingTree:
    """A tree fitted on all folds but ``held_out``; node ``i`` has the children ``2 * i`` and ``2 * i + 1``, the root is 1.

    ``splits[f]`` are the cells of feature ``f`` after which the tree may split.
    """

    held_out: int
    impurity: str
    splits: Sequence[np.ndarray]
    max_depth: int
    tests: dict[int, tuple[int, int]] = field(default_factory=dict)
    counts: dict[int, np.ndarray] = field(default_factory=dict)
    open: list[int] = field(default_factory=lambda: [1])

    def node(self, i: int = 1) -> TreeNode:
        counts = tuple(self.counts[i].tolist())
        if i not in self.tests:
            return TreeNode(counts)
        feature, cell = self.tests[i]
        return TreeNode(counts, feature, float(cell), self.node(2 * i), self.node(2 * i + 1))


def impurity_of(kind: str, counts: np.ndarray) -> np.ndarray:
    """Gini impurity or entropy of class ``counts``, one column per node."""
    shares = counts / np.maximum(counts.sum(axis=0), 1e-300)
    if kind == "gini":
        return 1.0 - shares[0] * shares[0] - shares[1] * shares[1]
    parts = shares * (np.log(np.where(shares > 0, shares, 1.0)) / np.log(2.0))
    return 0.0 - parts[0] - parts[1]


def _split(tree: GrowingTree, node: int, cells: Sequence[np.ndarray]) -> None:
    """Split ``node`` where impurity falls most, the first such place on ties; ``cells[f]`` has its classes' rows per cell."""
    total = cells[0].sum(axis=1)
    tree.counts[node] = total
    places = [(f, int(c)) for f, after in enumerate(tree.splits) for c in after]
    if not places:
        return
    left = np.concatenate([np.cumsum(c, axis=1)[:, after] for c, after in zip(cells, tree.splits)], axis=1)
    right = total[:, None] - left
    n_left, n_right = left.sum(axis=0), right.sum(axis=0)
    n = np.maximum(n_left + n_right, 1e-300)
    below = [impurity_of(tree.impurity, side) for side in (left, right)]
    gain = impurity_of(tree.impurity, total[:, None]) - n_left / n * below[0] - n_right / n * below[1]
    gain[(n_left == 0) | (n_right == 0)] = -1.0
    best = int(np.argmax(gain))
    if gain[best] <= 0:
        return
    tree.tests[node] = places[best]
    for child, side, impurity in ((2 * node, left, below[0]), (2 * node + 1, right, below[1])):
        tree.counts[child] = side[:, best]
        if child.bit_length() <= tree.max_depth and impurity[best] >= _PURE:
            tree.open.append(child)


def _level_counts(rows: DataFrame, fold_col: str, names: Sequence[str], starts: np.ndarray, width: int,
                  shapes: Sequence[tuple], level: int) -> DataFrame:
    """Rows per tree shape and place, which is a node of ``level``, a class and a cell of a feature."""
    first = 1 << level
    routes = []
    for held_out, tests in shapes:
        feature, cell = np.full(first, -1), np.zeros(first, int)
        for node, (f, c) in tests:
            feature[node], cell[node] = f, c
        routes.append((held_out, feature, cell))

    def counted(batches):
        sums = np.zeros((len(routes), first * 2 * width))
        for batch in batches:
            fold, label, n = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            cells = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3, batch.num_columns)], axis=1).astype(int)
            for total, (held_out, feature, cell) in zip(sums, routes):
                seen = np.flatnonzero(fold != held_out)
                node = np.ones(len(seen), int)
                for _ in range(level):
                    goes_on = feature[node] >= 0
                    seen, node = seen[goes_on], node[goes_on]
                    node = 2 * node + (cells[seen, feature[node]] > cell[node])
                place = ((node - first) * 2 + (label[seen] == 1)) * width
                total += np.bincount((place[:, None] + (cells[seen] + starts)).ravel(),
                                     np.repeat(n[seen], len(starts)), len(total))
        for shape, total in enumerate(sums):
            place = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(place), shape, np.int32)), pa.array(place), pa.array(total[place])], ["shape", "place", "n"])

    return (rows.select(fold_col, "label", "n", *names).mapInArrow(counted, "shape int, place bigint, n double")
            .groupBy("shape", "place").agg(F.sum("n").alias("n")))


def grow_trees(rows: DataFrame, fold_col: str, names: Sequence[str], sizes: Sequence[int],
               trees: Sequence[GrowingTree]) -> list[TreeNode]:
    """Grow ``trees`` on ``rows`` of ``fold_col``, ``label``, weight ``n`` and the cells ``names``, and prune them as Spark ML does.

    ``sizes`` are the numbers of cells.  Thresholds of the nodes are cells: rows up to them go left.
    """
    starts, width = np.cumsum([0, *sizes[:-1]]), int(sum(sizes))
    # Every task sends its own sums, so there are no more tasks than cores.
    rows = rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)
    for level in range(max(t.max_depth for t in trees)):
        growing = {}
        for tree in trees:
            if tree.open:
                # Trees that have split alike so far need the same counts.
                growing.setdefault((tree.held_out, tuple(tree.tests.items())), []).append(tree)
        shapes, at_once = list(growing), max(1, _SUMS_AT_ONCE // (width << level + 1))
        for some in (shapes[i:i + at_once] for i in range(0, len(shapes), at_once)):
            found = _level_counts(rows, fold_col, names, starts, width, some, level).toArrow()
            sums = np.zeros((len(some), 1 << level, 2, width))
            sums.reshape(len(some), -1)[found["shape"].to_numpy(), found["place"].to_numpy()] = found["n"].to_numpy()
            for shape, counts in zip(some, sums):
                for tree in growing[shape]:
                    nodes, tree.open = tree.open, []
                    for node in nodes:
                        _split(tree, node, np.split(counts[node - (1 << level)], starts[1:], axis=1))
    return [truncate(t.node(), t.max_depth) for t in trees]


def unseen_leaf_counts(rows: DataFrame, fold_col: str, trees: Sequence[tuple[int, TreeNode]]) -> DataFrame:
    """Rows of each class in every leaf of ``trees``, each given with the fold that it hasn't seen and is counted on.

    ``rows`` have ``fold_col``, ``label``, a weight ``n`` and the array ``values``.  Returns
    ``tree``, ``leaf`` (from 0, left to right), ``pos`` and ``neg``.
    """
    def flat(root: TreeNode) -> tuple:
        nodes, leaves = [], []

        def add(node: TreeNode) -> int:
            i = len(nodes)
            nodes.append((-1, 0.0, i, i, len(leaves)))
            if node.is_leaf:
                leaves.append(i)
            else:
                nodes[i] = (node.feature, node.threshold, add(node.left), add(node.right), -1)
            return i

        add(root)
        return (root.depth(), *map(np.array, zip(*nodes)))

    routes = [(fold, *flat(root)) for fold, root in trees]

    def counted(batches):
        sums = [np.zeros(2 * len(route[2])) for route in routes]
        for batch in batches:
            fold, label, n = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            values = batch.column(3).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            unseen = {k: np.flatnonzero(fold == k) for k in {route[0] for route in routes}}
            for total, (k, depth, feature, threshold, left, right, _) in zip(sums, routes):
                row, node = unseen[k], np.zeros(len(unseen[k]), int)
                for _ in range(depth):
                    node = np.where(values[row, feature[node]] <= threshold[node], left[node], right[node])
                total += np.bincount(2 * node + (label[row] == 1), n[row], len(total))
        for tree, (total, route) in enumerate(zip(sums, routes)):
            neg, pos = total.reshape(-1, 2).T
            met = np.flatnonzero(neg + pos)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(met), tree, np.int32)), pa.array(route[-1][met].astype(np.int32)), pa.array(pos[met]), pa.array(neg[met])],
                ["tree", "leaf", "pos", "neg"])

    return (rows.select(fold_col, "label", "n", "values").mapInArrow(counted, "tree int, leaf int, pos double, neg double")
            .groupBy("tree", "leaf").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("pos", "neg")]))
