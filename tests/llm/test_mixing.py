from collections import Counter

import pytest
from pyspark.sql import functions as F

from keelson.llm.mixing import document_mix, mix, source_targets


def shared_out(sizes, weights, repeats=3):
    """Share the sum of ``sizes`` by weight; fix what exceeds a limit and share again."""
    fixed = {}
    while True:
        free = [i for i in range(len(sizes)) if i not in fixed]
        left = sum(sizes) - sum(fixed.values())
        share = {i: left * weights[i] / sum(weights[j] for j in free) for i in free}
        over = [i for i in free if share[i] > repeats * sizes[i]]
        if not over:
            return [fixed.get(i, share.get(i)) for i in range(len(sizes))]
        fixed |= {i: repeats * sizes[i] for i in over}


@pytest.mark.parametrize("sizes", [[100, 100, 100], [1, 5, 1000, 70], [0, 10, 10], [0, 0], [7], [3, 900, 1, 2, 50, 400]])
def test_targets_stop_at_the_limit_and_the_excess_is_shared(spark, sizes):
    rows = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, size bigint")
    got = [r.target for r in source_targets(rows, (5, 2, 1)).orderBy("number").collect()]
    want = shared_out(sizes, [(5, 2, 1)[i % 3] for i in range(len(sizes))])
    assert got == pytest.approx(want)


def test_every_stretch_of_the_mix_has_nearly_the_shares(spark):
    rows = spark.range(6000).select("id", F.when(F.col("id") % 10 == 0, "b").otherwise("a").alias("source"),
                                    (F.col("id") % 40).alias("size"))
    targets = source_targets(rows, (2, 1))
    want = {r.source: r.target for r in targets.collect()}
    source = {r.id: r.source for r in rows.collect()}
    pieces = sorted(mix(rows, targets, "id", block=100).collect())
    done, total = Counter(), 0
    for r in pieces:
        assert 0 <= r.start and r.start + r.length <= r.key % 40
        done[source[r.key]] += r.length
        total += r.length
        assert abs(done["a"] - total * want["a"] / sum(want.values())) < 600
    assert done == {s: round(t) for s, t in want.items()}


def test_documents_keep_to_their_targets(documents, spark, tmp_path):
    texts = [None, "", " \n", "one", "a b\tc d", "word " * 5000]
    rows = [(i, texts[i % 6], ("y", "x", None, "z")[i % 4], 1) for i in range(120)] + [(None, "no id", "x", 1), (3, "one", "z", 1)] * 2 + [(9, "more words", None, 1)]
    spark.createDataFrame(rows, "doc_id bigint, text string, source string, slot int").write.parquet(
        str(tmp_path / "mixed" / "documents.parquet"))
    first, again = (document_mix(spark, str(tmp_path / "mixed")).collect() for _ in range(2))
    assert Counter(first) == Counter(again) and len(first) == len(rows)
    assert Counter((r.doc_id, r.size) for r in first) == Counter((i, len((t or "").replace(" ", "_").split())) for i, t, _, _ in rows)
    assert all(0 <= r.taken <= 3 * r.size for r in first)
    taken = Counter()
    for r in first:
        taken[r.source_size, r.target] += r.taken
    assert all(abs(n - target) <= 0.5 for (_, target), n in taken.items())
    assert sum(t for _, t in taken) == pytest.approx(sum(r.size for r in first))
    assert document_mix(spark, documents([])).count() == 0
