import os
import random
import re
from collections import Counter

from keelson.llm import quality


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_counts_match_brute_force(documents, spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t", "a", "a a a", "a a a a", "  b c", "x y z x y z", "l\nl\n\n\nl \nl", "w " * 30_000, "\ra\r\na\ra"]
    texts += [" ".join(rng.choice(["a", "b#", "é*", "c\n", "d", "e", "f\t"]) for _ in range(rng.randint(1, 120))) for _ in range(150)]
    rows = [*enumerate(texts), (5, texts[20]), (None, "no id")]
    got = quality.document_quality(spark, documents(rows)).collect()
    assert Counter((r.doc_id, *r[1:6]) for r in got) == Counter((i, *plain_counts(t)) for i, t in rows)
    for r in got:
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
        assert r.kept is not None and not (r.kept and r.base_failed)


def test_rejects_what_labels_call_bad_and_keeps_the_rest(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").withColumnRenamed("quality", "label")
    rows = quality.document_quality(spark, folder).where("not base_failed").join(labels, "doc_id").collect()
    bad, good = ([r.kept for r in rows if r.label == x] for x in (0, 1))
    assert sum(good) / len(good) > 0.98 and sum(bad) / len(bad) < 0.1


def test_filter_keeps_columns_and_copes_with_clashing_names(spark):
    good = " ".join(f"word{i}" for i in range(80)) + "."
    rows = [(1, good, "a"), (2, "# * " * 60, "b"), (3, None, None), (4, good, "a")]
    df = spark.createDataFrame(rows, "quality int, text string, signals string")
    kept = quality.filter_quality(df)
    assert kept.columns == df.columns and sorted(r.quality for r in kept.collect()) == [1, 4]
    assert quality.filter_quality(df.limit(0)).count() == 0


def test_abstentions_never_count_as_bad_votes():
    n, vote = len(quality.RULES), lambda rule, x: tuple(x if i == rule else 1 for i in range(len(quality.RULES)))
    for abstained in (10, 1_500, 50_000):
        counts = {(1,) * n: 20_000, (0,) * n: abstained} | {vote(r, 0): abstained for r in range(n)} | {vote(r, -1): 350 for r in range(n)}
        belief = quality.posterior_by_pattern(counts)
        assert all((p < 0.5) == (-1 in votes) for votes, p in belief.items()), (abstained, belief)
