import hashlib
import random
import re

import pytest

from keelson.llm import decontamination as dc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_marks(text, items, size=13):
    words, hit, found = plain_words(text), set(), set()
    for item, content in items:
        ws = plain_words(content)
        n = min(size, len(ws))
        windows = {tuple(ws[i:i + n]) for i in range(len(ws) - n + 1)} if n else set()
        for i in range(len(words) - n + 1 if n else 0):
            if tuple(words[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(item)
    return len(words), sorted(hit), sorted(map(str, found))


@pytest.fixture
def tables(documents, spark):
    rng = random.Random(3)
    vocabulary = ["the", "of", "été", "ab", "cd", "x1"]
    make = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, make(rng.choice([3, 8, 13, 14, 30, 60]))) for i in range(25)]
    items += [(50, None), (51, "..."), (52, items[4][1]), (9, "only these, four words!")]
    docs = [(0, None), (1, ""), (2, "?!"), (3, "Only THESE four-words"), (4, "x " * 40_000)]
    for i in range(10, 120):
        parts = [make(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 2)):
            ws = (rng.choice(items)[1] or "").split()
            a = rng.randint(0, len(ws))
            parts += [rng.choice([".", "\n", " - "]).join(ws[a:a + rng.randint(5, 60)]).upper(), make(rng.randint(0, 90))]
        docs.append((i, " ".join(parts)))
    folder = documents(docs)
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs, items


def test_documents_match_brute_force(tables, spark):
    folder, docs, items = tables
    got = {r.doc_id: r for r in dc.document_contamination(spark, folder).collect()}
    for i, text in docs:
        n, hit, found = plain_marks(text, items)
        digest = hashlib.sha256(",".join(found).encode()).hexdigest()
        assert got[i][1:] == (n, len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= n), i


def test_blocks_of_items_change_nothing(tables, spark):
    folder, _, _ = tables
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    whole, blocks = (dc.mark_contamination(docs, items, block_words=n) for n in (10**6, 150))
    assert {r.doc_id: r for r in whole.collect()} == {r.doc_id: r for r in blocks.collect()}


def test_an_item_longer_than_a_block_keeps_all_its_windows(spark):
    words = [f"w{i}" for i in range(100)]
    items = spark.createDataFrame([(1, "a b"), (2, " ".join(words)), (3, "c")], "item_id bigint, text string").coalesce(1)
    automata = list(dc._automata(items, "item_id", "text", 13, 30))
    assert len(automata) == 4
    for a in range(88):
        assert any(m.matches([w.encode() for w in words[a:a + 13]]) == ([(0, 13)], {2}) for m in automata), a
    assert any(m.matches([b"c"]) == ([(0, 1)], {3}) for m in automata)


def test_a_large_benchmark_takes_one_pass_and_writes_nothing(spark, monkeypatch):
    rng = random.Random(1)
    rows = [(i, " ".join(str(int(rng.paretovariate(0.5))) for _ in range(1000))) for i in range(250)]
    items = spark.createDataFrame(rows, "item_id bigint, text string")
    monkeypatch.setattr(dc, "stored", None)
    marked = dc.mark_contamination(items, items).select("item_id", "items", "spans").collect()
    assert all(r.item_id in r["items"] and r.spans == [0, 1000] for r in marked)


def test_marked_spans_are_cut_and_contaminated_documents_go(spark):
    item = "a b c d e f g h i j k l m n"
    long = "word " * 400
    rows = [(1, f"{long}(A, b c d e f g h i j k l m!) {long}", 5), (2, f"so {item}", 5), (3, "Clean text. ", 5), (4, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_words int")
    items = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    kept = {r.doc_id: r for r in dc.decontaminate(docs, items).collect()}
    assert {i: r.text for i, r in kept.items()} == {1: f"{long}(!) {long}", 3: "Clean text. ", 4: None}
    assert all(r.n_words == 5 for r in kept.values())
    assert dc.decontaminate(docs, items.limit(0)).count() == 4
    assert dc.decontaminate(docs.limit(0), items).count() == 0
