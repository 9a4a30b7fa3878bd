"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

Fingerprints of 64 bits link when they differ in at most ``radius`` bits.  Each
bit position gets a vector of ``radius + 1`` bits, and each non-zero vector of
that length defines a table that keeps the positions with an odd inner product.
Up to ``radius`` differing positions leave a non-zero vector orthogonal to all
of them, so every linked pair agrees on all kept bits of some table: no linked
pair is missed.  Every candidate is checked bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.components import connected
from keelson.sources.tables import read_table, stored

#: Hashes whose bits are counted at once.
_SLICE = 65_536


def simhash(text: str | None, shingle: int = 4) -> int:
    """Signed 64-bit SimHash of ``text``: a bit is set if over half the shingle hashes have it.

    Letters A-Z are lower-cased and ASCII white space separates words.  A text
    of fewer words than ``shingle`` is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        shingles = [joined]
    else:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        stops = np.cumsum(lengths + 1) - 1
        starts = stops - lengths
        shingles = [joined[a:b] for a, b in zip(starts[: 1 - shingle or None].tolist(), stops[shingle - 1:].tolist())]
    hashed = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), ">u8", len(shingles))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashed), _SLICE):
        bits = np.unpackbits(hashed[i:i + _SLICE].view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashed)).view(">i8")[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """Column of :func:`simhash` fingerprints (bigint)."""
    @F.pandas_udf("bigint")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return hashed(text)


def covering_masks(radius: int) -> list[int]:
    """Signed 64-bit masks such that any ``radius`` positions are all cleared by one of them."""
    top = 2 ** (radius + 1)
    masks = [sum(1 << i for i in range(64) if ((i % (top - 1) + 1) & v).bit_count() % 2) for v in range(1, top)]
    return [m - 2**64 if m >= 2**63 else m for m in masks]


def _stars(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Link each of ``prints`` to the smallest one that it reaches within this bucket."""
    links, left = [], np.unique(prints)
    while len(left) > 1:
        root, queue, left = left[0], [left[0]], left[1:]
        while queue and len(left):
            near = np.bitwise_count((left ^ queue.pop()).view(np.uint64)) <= radius
            found, left = left[near], left[~near]
            queue.extend(found)
            links.extend((int(x), int(root)) for x in found)
    return links


def _bucket_links(radius: int, block: int):
    """Links within each bucket of rows that arrive sorted by bucket.

    A bucket of more than ``block`` fingerprints is passed on in numbered blocks
    instead, for :func:`_block_links` to compare in pairs of blocks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, part = None, np.empty(0, np.int64), 0
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("bucket", pa.int64()), ("part", pa.int32())])

        def rows(links, passed):
            a = np.array([x for x, _ in links] + [f for _, _, fs in passed for f in fs], np.int64)
            b = pa.array([y for _, y in links] + [None] * (len(a) - len(links)), pa.int64())
            k = pa.array([None] * len(links) + [x for x, _, fs in passed for _ in fs], pa.int64())
            p = pa.array([None] * len(links) + [n for _, n, fs in passed for _ in fs], pa.int32())
            return pa.RecordBatch.from_arrays([pa.array(a), b, k, p], schema=schema)

        for batch in batches:
            buckets, prints = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            if not len(buckets):
                continue
            links, passed = [], []
            edges = np.flatnonzero(np.diff(buckets)) + 1
            starts, stops = np.r_[0, edges], np.r_[edges, len(buckets)]
            many = np.flatnonzero(stops - starts > 1).tolist()
            for i in dict.fromkeys([0, *many, len(starts) - 1]):
                a, b = starts[i], stops[i]
                if buckets[a] != key:
                    if part:
                        passed.append((key, part, held))
                    elif len(held) > 1:
                        links += _stars(held, radius)
                    key, held, part = int(buckets[a]), prints[a:b].copy(), 0
                else:
                    held = np.r_[held, prints[a:b]]
                while len(held) > block:
                    passed.append((key, part, held[:block]))
                    held, part = held[block:], part + 1
            yield rows(links, passed)
        if part:
            yield rows([], [(key, part, held)])
        elif len(held) > 1:
            yield rows(_stars(held, radius), [])

    return run


def _block_links(parts: DataFrame, radius: int) -> DataFrame:
    """Links among the fingerprints of oversized buckets, one pair of blocks per task."""
    sizes = parts.groupBy("bucket").agg(F.max("part").alias("last"))
    pairs = parts.join(sizes, "bucket").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("last"))))
    low, high = F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_stars(rows["a"].to_numpy(), radius), columns=["a", "b"], dtype="int64")

    return pairs.select("bucket", low, high, "a").groupBy("bucket", "low", "high").applyInPandas(link, "a long, b long")


def near_links(prints: DataFrame, radius: int = 4, block: int = 200_000) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints ``fp`` within ``radius`` bits into groups.

    Two fingerprints are in one group of the returned links exactly if a chain of
    pairs within ``radius`` bits joins them; the pairs themselves are not all listed.
    """
    masks = F.array(*[F.lit(m).cast("bigint") for m in covering_masks(radius)])
    keyed = prints.select("fp", F.posexplode(masks).alias("t", "mask"))
    keyed = keyed.select(F.xxhash64("t", F.col("fp").bitwiseAND(F.col("mask"))).alias("bucket"), "fp")
    dealt = keyed.repartition("bucket").sortWithinPartitions("bucket")
    found = stored(dealt.mapInArrow(_bucket_links(radius, block), "a long, b long, bucket long, part int"), "simhash-links")
    pairs = found.where("bucket is null").select("a", "b")
    return pairs.union(_block_links(found.where("bucket is not null"), radius))


def near_duplicate_groups(df: DataFrame, text: str = "text", key: str = "doc_id",
                          shingle: int = 4, radius: int = 4) -> DataFrame:
    """``key``, its fingerprint ``fp`` and ``component_id``, the smallest key its chain of links reaches.

    One row per input row, repeated rows included.  Null and empty texts have
    fingerprint 0 and link like any other.  Null keys are never a group's
    smallest key unless the group has no other.
    """
    rows = stored(df.select(key, fingerprint(F.col(text), shingle).alias("fp")), "simhash")
    prints = stored(rows.groupBy("fp").agg(F.min(key).alias("first")), "simhash-distinct")
    roots = connected(near_links(prints, radius), "simhash-groups")
    rooted = stored(prints.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root")), "simhash-groups")
    # Written before they are joined, so that Spark can split a group or fingerprint that has very many rows.
    lowest = stored(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "simhash-groups")
    groups = stored(rooted.join(lowest, "root").select("fp", "component_id"), "simhash-groups")
    return rows.join(groups, "fp").select(key, "fp", "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the smallest doc_id of its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
