"""Packing tokenised documents into sequences of fixed capacity.

Only the histogram of piece lengths is optimised, and it has at most ``capacity``
rows however many pieces there are.  A configuration is a multiset of lengths
that fits one sequence.  The configuration linear program is solved by
multiplicative weights: a length's price rises while much of it is unplaced, a
knapsack dynamic program finds the best configuration at current prices, and a
whole number of copies is taken at once.  What that leaves goes into the fullest
sequence with room.  No fractional solution is kept, so the packing is near the
fewest sequences but not proven to reach them.  The pieces then look up their
place by length and rank.
"""

from __future__ import annotations

import base64
import json
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.tables import numbered
from keelson.sources.tables import read_table

#: How the byte-level vocabulary splits text before merging.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def encoding(folder: str, name: str = "byte_bpe_50k") -> tiktoken.Encoding:
    """The byte-level vocabulary ``name`` of ``folder``, with the special tokens of its JSON file."""
    with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    with open(os.path.join(folder, f"{name}.json"), encoding="utf-8") as f:
        special = {t["content"]: t["id"] for t in json.load(f)["added_tokens"]}
    return tiktoken.Encoding(name, pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def tokenized_pieces(df: DataFrame, key: str, text: str, tokenizers: str, capacity: int = 2048, end: int = 0) -> DataFrame:
    """Token pieces of every row: ``key``, ``piece``, ``start``, ``length`` and ``ids``.

    A text's tokens are followed by ``end``; null counts as empty and gives that
    token alone.  Texts of more than ``capacity`` tokens are cut so that every
    piece but the first is full.  ``ids`` holds little-endian unsigned 32-bit
    numbers.  ``tokenizers`` is the folder with the vocabulary files, at the same
    path on every executor.
    """
    kind = df.select(key).schema[0].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(tokenizers).encode
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                rows, piece, start, length, ids = [], [], [], [], []
                for row, content in enumerate(part.column(1).to_pylist()):
                    tokens = np.array([*encode(content or "", allowed_special="all"), end], "<u4")
                    first = len(tokens) % capacity or capacity
                    bounds = [0, *range(first, len(tokens) + 1, capacity)]
                    for n, (a, b) in enumerate(zip(bounds, bounds[1:])):
                        rows.append(row)
                        piece.append(n)
                        start.append(a)
                        length.append(b - a)
                        ids.append(tokens[a:b].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                    names=[key, "piece", "start", "length", "ids"])

    return df.select(key, text).mapInArrow(cut, f"`{key}` {kind}, piece int, start long, length long, ids binary")


def _best_configuration(prices: np.ndarray) -> list[int]:
    """Lengths of the multiset of greatest total price that fits: ``prices[i]`` is that of length ``i + 1``."""
    capacity = len(prices)
    value, taken = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        totals = value[room - 1::-1] + prices[:room]
        taken[room] = totals.argmax() + 1
        value[room] = totals[taken[room] - 1]
    lengths, room = [], capacity
    while room:
        if prices[taken[room] - 1] > 0:
            lengths.append(int(taken[room]))
        room -= int(taken[room])
    return lengths


def plan_sequences(counts: dict[int, int], capacity: int, rounds: int = 400) -> list[tuple[Counter, int]]:
    """Configurations (copies of each length) and how many sequences use each.

    Every piece counted in ``counts`` is placed exactly once.  Rounding keeps as
    many of the first configurations as lead to the fewest sequences overall.
    """
    lengths = np.arange(1, capacity + 1)
    total = np.array([counts.get(int(n), 0) for n in lengths], np.int64)
    full = [(Counter({capacity: 1}), int(total[-1]))] if total[-1] else []
    total[-1] = 0
    left, taken = total.copy(), []
    options = [_best_fit(left, capacity)]
    for turn in range(1, rounds + 1):
        if not left.any():
            break
        # Long pieces are worth a little more than their length: they are harder to place late.
        worth = lengths * (1 + 0.1 * lengths / capacity)
        prices = np.where(left > 0, worth * np.exp(0.05 * left / np.maximum(total, 1)), 0.0)
        made = Counter({n: min(k, int(left[n - 1])) for n, k in Counter(_best_configuration(prices)).items()})
        copies = max(1, min(int(left[n - 1]) // k for n, k in made.items()) // 2)
        for n, k in made.items():
            left[n - 1] -= copies * k
        taken.append((made, copies))
        if turn & (turn - 1) == 0 or turn == rounds or not left.any():
            options.append(taken + _best_fit(left, capacity))
    return full + min(options, key=lambda plan: sum(copies for _, copies in plan))


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[Counter, int]]:
    """Place what is left, longest first, into the fullest sequences that still have room."""
    groups: dict[int, list[tuple[Counter, int]]] = {}
    for n in range(capacity, 0, -1):
        need = int(left[n - 1])
        while need:
            room = min((r for r in groups if r >= n), default=capacity)
            made, copies = groups[room].pop() if room in groups else (Counter(), -(-need // (capacity // n)))
            if room in groups and not groups[room]:
                del groups[room]
            each = min(room // n, need)
            used = min(copies, need // each)
            if used < copies and made:
                groups.setdefault(room, []).append((made, copies - used))
            groups.setdefault(room - each * n, []).append((made + Counter({n: each}), used))
            need -= used * each
    return [group for groups_of in groups.values() for group in groups_of]


def pack(pieces: DataFrame, length: str = "length", capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, without gaps, in as few sequences as found.

    Every length must lie between 1 and ``capacity``.  The table is written once,
    so select only the columns that are wanted before.
    """
    ranked = numbered(pieces, [length], "_rank", "pieces")
    counts = {r[0]: r[1] for r in ranked.groupBy(length).count().collect()}  # at most ``capacity`` rows
    used: Counter = Counter()
    keys, places, sequence = [], [], 0
    for made, copies in plan_sequences(counts, capacity):
        offset = 0
        for n, k in made.items():
            keys.append((n << 44) + used[n])
            places.append((used[n], k, sequence, offset, n))
            used[n] += copies * k
            offset += n * k
        sequence += copies
    order = np.argsort(np.array(keys, np.int64))
    keys, places = np.array(keys, np.int64)[order], np.array(places, np.int64).reshape(-1, 5)[order]

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        n, rank = lengths.to_numpy(np.int64), ranks.to_numpy(np.int64)
        first, k, seq, offset, _ = places[np.searchsorted(keys, (n << 44) + rank, "right") - 1].T
        return pd.DataFrame({"sequence_id": seq + (rank - first) // k, "offset": offset + (rank - first) % k * n})

    placed = ranked.withColumn("_place", place(length, "_rank"))
    return placed.withColumns({c: F.col("_place")[c] for c in ("sequence_id", "offset")}).drop("_place", "_rank")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces with their place in sequences of at most 2048 tokens."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenized_pieces(docs, "doc_id", "text", os.environ["TOKENIZER_DIR"])
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
