"""A fitted tree as plain nodes, its shallower versions, and tree-as-expression scoring.

Spark ML grows a tree level by level, and its split candidates depend on the
number of bins but not on the depth limit.  So the tree fitted with depth limit
``d`` is the deeper tree cut at depth ``d`` -- cut nodes become leaves holding
their own class counts -- and then pruned the way Spark prunes: two sibling
leaves that predict the same class merge into their parent.  A grid search over
depths therefore needs one fit per (impurity, bins) pair, not one per depth.

Trees are small (at most ``2^(depth+1) - 1`` nodes), so they are handled on the
driver; scoring compiles a tree into a nested ``CASE`` expression that runs in
the executors' generated code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TreeNode:
    counts: tuple[float, ...]
    feature: int = -1
    threshold: float = 0.0
    left: "TreeNode | None" = None
    right: "TreeNode | None" = None

    @property
    def is_leaf(self) -> bool:
        return self.left is None

    @property
    def prediction(self) -> int:
        """Class with the largest count; the first one on ties."""
        best = 0
        for i, c in enumerate(self.counts):
            if c > self.counts[best]:
                best = i
        return best

    def depth(self) -> int:
        return 0 if self.is_leaf else 1 + max(self.left.depth(), self.right.depth())

    def leaves(self) -> list["TreeNode"]:
        return [self] if self.is_leaf else self.left.leaves() + self.right.leaves()


def from_model(model) -> TreeNode:
    """Nodes of a fitted ``DecisionTreeClassificationModel`` (read through its JVM tree)."""

    def walk(node) -> TreeNode:
        counts = tuple(float(x) for x in node.impurityStats().stats())
        if node.getClass().getSimpleName() == "LeafNode":
            return TreeNode(counts)
        split = node.split()
        return TreeNode(counts, int(split.featureIndex()), float(split.threshold()),
                        walk(node.leftChild()), walk(node.rightChild()))

    return walk(model._java_obj.rootNode())


def truncate(node: TreeNode, max_depth: int) -> TreeNode:
    """The tree a depth limit of ``max_depth`` would have grown: cut, then pruned."""
    if node.is_leaf or max_depth == 0:
        return TreeNode(node.counts)
    left = truncate(node.left, max_depth - 1)
    right = truncate(node.right, max_depth - 1)
    if left.is_leaf and right.is_leaf and left.prediction == right.prediction:
        return TreeNode(node.counts)
    return TreeNode(node.counts, node.feature, node.threshold, left, right)


def leaf_paths(node: TreeNode) -> list[str]:
    """Path of each leaf, left to right, as a string of ``L``/``R`` moves."""
    if node.is_leaf:
        return [""]
    return ["L" + p for p in leaf_paths(node.left)] + ["R" + p for p in leaf_paths(node.right)]


def reached(node: TreeNode, path: str) -> TreeNode:
    """The leaf of ``node`` that a row following ``path`` ends in."""
    for move in path:
        if node.is_leaf:
            break
        node = node.left if move == "L" else node.right
    return node


def leaf_value_expr(node: TreeNode, features: Column, value) -> Column:
    """Expression giving ``value(leaf)`` for the leaf a row's ``features`` array reaches.

    Rows at or below a split's threshold go left, as in Spark ML.
    """
    if node.is_leaf:
        return F.lit(value(node))
    return F.when(
        features[node.feature] <= F.lit(node.threshold),
        leaf_value_expr(node.left, features, value),
    ).otherwise(leaf_value_expr(node.right, features, value))


def leaf_index_expr(node: TreeNode, features: Column) -> Column:
    """The row's leaf, numbered from 0 left to right."""
    ids = {id(leaf): i for i, leaf in enumerate(node.leaves())}
    return leaf_value_expr(node, features, lambda n: ids[id(n)]).cast("int")


def rules(node: TreeNode, feature_names) -> list[tuple[int, str, int]]:
    """(leaf, rule, predicted class) per leaf, left to right.

    A rule joins the path's conditions with `` AND ``; a one-node tree has rule ``''``.
    """
    out: list[tuple[int, str, int]] = []

    def walk(n: TreeNode, path: list[str]) -> None:
        if n.is_leaf:
            out.append((len(out), " AND ".join(path), n.prediction))
            return
        name, t = feature_names[n.feature], repr(float(n.threshold))
        walk(n.left, path + [f"{name} <= {t}"])
        walk(n.right, path + [f"{name} > {t}"])

    walk(node, [])
    return out
