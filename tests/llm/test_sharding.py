import math
import struct
import zlib
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from keelson.llm.sharding import assign_shards, document_shards


def test_documents_get_one_slot_each_and_only_the_new_shard_takes_rows(documents, spark):
    texts = [None, "", "é " * 30, "same", "same"]
    folder = documents([(i, texts[i % 5]) for i in range(3000)] + [(None, "no id"), (7, "again")])
    rows = document_shards(spark, folder).collect()
    assert len(rows) == 3002
    slots = Counter((r.shard, r.slot) for r in rows)
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(40)) and max(slots.values()) == 1
    assert all((shard, n - 1) in slots for shard, n in sizes.items())
    assert all(r.grown_shard in (r.shard, 40) for r in rows)
    assert 40 < sum(r.grown_shard == 40 for r in rows) < 110
    by_id = {r.doc_id: r for r in rows if r.doc_id is not None and r.doc_id > 7}
    for i, r in by_id.items():
        data = (texts[i % 5] or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(data) + 16, zlib.crc32(data), "key")


def plain_shard(key, weights):
    start = 42 if key is None else xxhash.xxh64_intdigest(struct.pack("<q", key), 42)
    unit = [((xxhash.xxh64_intdigest(struct.pack("<i", i), start) >> 11) + 0.5) / 2**53 for i in range(len(weights))]
    return min(range(len(weights)), key=lambda i: -math.log(unit[i]) / weights[i])


def test_shards_match_brute_force(spark):
    keys, weights = [None, 0, -1, 2**63 - 1, *range(5, 3000, 7)], [1.0, 0.5, 2.0, 1.0, 3.5]
    df = spark.createDataFrame([(k, "x") for k in keys], "key long, shard string")
    got = assign_shards(df, "key", weights).collect()
    assert [r.shard for r in got] == [plain_shard(r.key, weights) for r in got] and len(got) == len(keys)


def test_weights_scale_the_shares_and_other_columns_stay(spark):
    rows = spark.range(20_000).select(F.col("id").cast("string").alias("key"), F.lit(1).alias("cost"))
    counts = assign_shards(rows, "key", [1.0, 3.0]).groupBy("shard").agg(F.sum("cost").alias("n")).collect()
    share = {r.shard: r.n for r in counts}
    assert 0.73 < share[1] / 20_000 < 0.77


def test_empty_table(documents, spark):
    assert document_shards(spark, documents([])).count() == 0
