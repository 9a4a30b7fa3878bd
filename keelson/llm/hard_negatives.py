"""Hard negatives for embedding training, found with packed R-trees.

For an anchor and each of its best rows of the same label, a hard negative is a
row of another label whose inner product with the anchor lies in a window set by
that of the positive: close enough to teach something, not so close that its
label may be wrong.

Rows are sorted into tiles coordinate by coordinate (sort-tile-recursive): the
first cuts are made by Spark, each block is packed further where it is searched.
The box around a tile bounds every inner product with its rows.  A search takes
boxes in order of the best score they can hold, and leaves out those outside the
window or below the last of the rows found so far.  Every anchor meets every
block once per search, and only the best rows of each block are passed on.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.sources.tables import stored

#: Rows of a block, anchors that are searched together, rows of a leaf, and boxes within a box.
BLOCK, ANCHORS, LEAF, FAN = 16_384, 16_384, 128, 8


def tile_order(x: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """Row numbers of ``x`` such that each run of ``leaf`` rows is a tile."""
    done, todo = [], [(np.arange(len(x)), 0)]
    while todo:
        rows, axis = todo.pop()
        tiles = -(-len(rows) // leaf)
        if tiles <= 1 or axis == x.shape[1]:
            done.append(rows)
            continue
        rows = rows[np.argsort(x[rows, axis], kind="stable")]
        slabs = int(np.ceil(tiles ** (1 / (x.shape[1] - axis))))
        size = -(-tiles // slabs) * leaf
        todo.extend((rows[i:i + size], axis + 1) for i in reversed(range(0, len(rows), size)))
    return np.concatenate(done) if done else np.empty(0, np.int64)


class PackedTree:
    """Boxes over tiles of rows, boxes over those, and so on up to one."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray):
        order = tile_order(x)
        self.ids, self.labels, self.x = ids[order], labels[order], x[order]
        self.levels = []
        low = high = self.x
        step = LEAF
        while len(low) > 1 or not self.levels:
            starts = np.arange(0, len(low), step)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            self.levels.append((low, high))
            step = FAN

    def search(self, anchor: np.ndarray, wanted: Callable[[slice], np.ndarray], count: int, low, high,
               scores: dict[int, np.ndarray]) -> list[tuple]:
        """The ``count`` best rows with a score from ``low`` to ``high`` as (score, id), ties by smaller id.

        ``wanted`` says which of a tile's rows count.  ``scores`` keeps the scores
        of tiles for further searches with the same anchor.
        """
        plus, minus = np.maximum(anchor, 0), np.minimum(anchor, 0)
        best: list[tuple] = []  # a heap whose first entry is the last of the rows found
        queue = [(-high, len(self.levels), 0)]
        while queue:
            most, level, at = heapq.heappop(queue)
            if len(best) == count and -most < best[0][0]:
                break
            if level:
                lows, highs = self.levels[level - 1]
                inner = slice(at * FAN, at * FAN + FAN) if level < len(self.levels) else slice(0, len(lows))
                least = lows[inner] @ plus + highs[inner] @ minus
                upper = np.minimum(highs[inner] @ plus + lows[inner] @ minus, high)
                for i in np.flatnonzero((upper >= low) & (least <= high)).tolist():
                    heapq.heappush(queue, (-upper[i], level - 1, inner.start + i))
                continue
            tile = slice(at * LEAF, at * LEAF + LEAF)
            if at not in scores:
                scores[at] = self.x[tile] @ anchor
            found = scores[at]
            floor = best[0][0] if len(best) == count else low
            for i in np.flatnonzero((found >= floor) & (found <= high) & wanted(tile)).tolist():
                row = (found[i], -int(self.ids[tile.start + i]))
                if len(best) < count:
                    heapq.heappush(best, row)
                elif row > best[0]:
                    heapq.heapreplace(best, row)
        return [(int(score), -i) for score, i in sorted(best, reverse=True)]


def _vectors(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Lists as matrices of one width, shorter ones filled with zeros, in numbers that keep inner products exact."""
    lists = [c.combine_chunks() for c in columns]
    sizes = [np.diff(x.offsets.to_numpy()) for x in lists]
    width = max(1, *(int(s.max(initial=0)) for s in sizes))
    out = []
    for values, size in zip(lists, sizes):
        flat = values.flatten().to_numpy(zero_copy_only=False)
        x = np.zeros((len(size), width))
        x[np.arange(width) < size[:, None]] = flat
        out.append(x)
    if width * np.prod([np.abs(x).max(initial=0) for x in out]) >= 2**53:
        out = [np.array([[int(v) for v in row] for row in x], object).reshape(x.shape) for x in out]
    return out


def _searched(anchors: DataFrame, rows: DataFrame, blocks: int, parts: int, search, schema: str) -> DataFrame:
    """``search(anchors, tree, vectors)`` for every part of the anchors and every block of rows."""
    names = [n.split()[0] for n in schema.split(", ")]

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            x, y = _vectors(left["vector"], right["row_vector"])
            tree = PackedTree(right["row_id"].to_numpy(), right["row_label"].to_numpy(), y)
            found = list(search(left, tree, x))
        return pa.table({n: pa.array([r[i] for r in found], pa.int64()) for i, n in enumerate(names)})

    every = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return every.groupBy("part", "block").cogroup(dealt.groupBy("part", "block")).applyInArrow(run, schema)


def _best(df: DataFrame, keys: list[str], score: str, row: str, count: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), row))
    return df.withColumn("rank", rank).where(F.col("rank") <= count)


def hard_negatives(df: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """Per anchor and positive, the best rows of other labels within ``low`` to ``high`` percent of the positive's score.

    ``df`` has ``id`` and ``label``, whole numbers, and ``vector``, an array of
    doubles without a fractional part; scores are inner products and must fit 64
    bits.  An anchor's positives are its ``positives`` best other rows of the same
    label.  Ties go to smaller ids.  Rows without id, label or vector, or with a
    null or non-finite component, take no part; a shorter vector counts as filled
    with zeros.  Returns ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    broken = F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = df.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~broken).select(
        F.col("id").cast("bigint"), F.col("label").cast("bigint"), "vector", F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    size = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("anchor").alias("anchors")).first()
    parts = -(-size["anchors"] // ANCHORS) or 1
    first = [F.get("vector", F.lit(i)) for i in range(3)]
    tiled = rows.repartitionByRange(-(-size["rows"] // BLOCK) or 1, *first, "id").withColumn("block", F.spark_partition_id())
    tiled = stored(tiled, "vector-tiles")
    blocks = (tiled.agg(F.max("block")).first()[0] or 0) + 1
    anchors = tiled.where("anchor").select("id", "label", "vector", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"))
    tiled = tiled.select("block", *(F.col(c).alias(f"row_{c}") for c in ("id", "label", "vector")))

    def near(left: pa.Table, tree: PackedTree, x: np.ndarray):
        for i, label, anchor in zip(left["id"].to_pylist(), left["label"].to_pylist(), x):
            def other(tile: slice) -> np.ndarray:
                return (tree.labels[tile] == label) & (tree.ids[tile] != i)
            for score, row in tree.search(anchor, other, positives, -np.inf, np.inf, {}):
                yield i, row, score

    found = _searched(anchors, tiled, blocks, parts, near, "anchor_id bigint, positive_id bigint, positive_score bigint")
    best = stored(_best(found, ["anchor_id"], "positive_score", "positive_id", positives), "positives")
    pairs = best.groupBy("anchor_id").agg(F.collect_list("positive_id").alias("positives"), F.collect_list("positive_score").alias("scores"))

    def window(left: pa.Table, tree: PackedTree, x: np.ndarray):
        columns = (left[c].to_pylist() for c in ("id", "label", "positives", "scores"))
        for i, label, ids, goals, anchor in zip(*columns, x):
            def other(tile: slice) -> np.ndarray:
                return tree.labels[tile] != label
            scores: dict[int, np.ndarray] = {}
            for positive, goal in zip(ids, goals):
                for score, row in tree.search(anchor, other, negatives, -(-goal * low // 100), goal * high // 100, scores):
                    yield i, positive, row, goal, score

    asked = anchors.join(pairs, F.col("id") == F.col("anchor_id")).drop("anchor_id")
    found = _searched(asked, tiled, blocks, parts, window,
                      "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint")
    return _best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
