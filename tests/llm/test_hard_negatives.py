import random
from collections import Counter

from pyspark.sql import functions as F

from keelson.llm import hard_negatives as module
from keelson.llm.hard_negatives import hard_negatives


def every_score(rows, anchors):
    """Score all rows against each anchor and sort them."""
    good = [(i, label, v) for i, label, v in rows
            if None not in (i, label, v) and all(x is not None and abs(x) < float("inf") for x in v)]
    for i, label, v in good:
        if not anchors(i):
            continue
        scored = sorted((-int(sum(a * b for a, b in zip(v, w))), j, other) for j, other, w in good if j != i)
        for goal, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and -30 * goal <= -100 * s[0] <= -90 * goal]
            for rank, (score, j, _) in enumerate(fits[:10], 1):
                yield i, positive, rank, j, -goal, -score


def mined(spark, rows):
    df = spark.createDataFrame(rows, "id bigint, label int, vector array<double>").withColumn("rank", F.lit("a clashing name"))
    return Counter(tuple(r) for r in hard_negatives(df, F.col("id") % 20 == 0).collect())


def test_same_rows_as_scoring_everything(spark, monkeypatch):
    random.seed(7)
    monkeypatch.setattr(module, "BLOCK", 700)
    monkeypatch.setattr(module, "ANCHORS", 40)
    rows = [(i, random.randrange(4), [float(random.randrange(-9, 10)) for _ in range(5)]) for i in range(2000)]
    rows += [(i, i % 3, [3.0, 3.0, 3.0, 3.0, 3.0]) for i in range(2000, 2600)]
    rows += [(3000, None, [1.0]), (3020, 1, None), (3040, 1, [None, 1.0]), (3060, 2, [float("nan")]), (3080, 2, [float("inf")]),
             (None, 1, [9.0] * 5), (3100, 1, [2.0, 5.0]), (3120, 2, []), (3140, 9, [1.0])]
    want = Counter(every_score(rows, lambda i: i % 20 == 0))
    assert mined(spark, rows) == want and len(want) > 3000


def test_large_numbers_stay_exact(spark):
    rows = [(i, i % 2, [2.0**28 + i, 2.0**27 - i]) for i in range(1, 60)]
    assert mined(spark, rows) == Counter(every_score(rows, lambda i: i % 20 == 0))


def test_empty_table(spark):
    assert not mined(spark, [])
