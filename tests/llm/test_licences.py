import random
import re

from keelson.llm import licences

LABELS = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}


def plain_scan(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    places = sorted((i, x) for p, x in LABELS.items() for i in range(len(words)) if tuple(words[i:i + len(p)]) == p)
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_base_phrases_match_brute_force(documents, spark):
    rng = random.Random(6)
    parts = ["MIT", "mit", "Mİt", "License", "license", "licenses", "Apache", "general", "Public", "permit", "é", "x", "2.0"]
    rows = [(0, None), (1, ""), (2, "..."), (3, "mit license " * 300), (4, "word " * 40_000 + "MIT License")]
    rows += [(i, "".join(rng.choice(parts) + rng.choice([" ", "\n", "-", ", "]) for _ in range(rng.randint(1, 60)))) for i in range(5, 250)]
    for r in licences.document_licences(spark, documents(rows)).collect():
        assert r[1:6] == plain_scan(rows[r.doc_id][1]), rows[r.doc_id]
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_every_paragraph_gives_its_label_and_scattered_words_do_not(documents, spark):
    parts = [(label, p) for label, text, keys in licences.TEMPLATES for p in text.split("\n\n")]
    keys = {label: " ".join(phrases) for label, _, phrases in licences.TEMPLATES}
    rng = random.Random(3)
    rows = [(i, f"{'Code follows. ' * i}\n{p.upper()}\nthe software {keys[label]}") for i, (label, p) in enumerate(parts)]
    rows += [(100 + i, " ".join(rng.sample(p.split(), len(p.split())))) for i, (_, p) in enumerate(parts) if len(p.split()) > 12]
    rows += [(200, "a copy of this software was obtained by any person"), (201, "x"), (201, "x"), (202, "software license " * 3000)]
    got = {r.doc_id: r for r in licences.document_licences(spark, documents(rows)).collect()}
    assert len({label for label, _ in parts}) > 10
    for i, (label, _) in enumerate(parts):
        assert label in got[i].labels.split(","), rows[i]
        assert got[i].score > 0.99
    assert all(r.labels == r.base_labels for i, r in got.items() if i >= 100)


def test_edited_notices_and_clashing_columns(spark):
    notice = {label: text.split("\n\n")[0] for label, text, _ in licences.TEMPLATES}
    rows = [(1, notice["bsd"].replace("following ", "")), (2, notice["lgpl"]), (3, notice["isc"]), (4, None)]
    df = spark.createDataFrame(rows, "id int, text string").selectExpr("*", "id AS row", "'own' AS hits", "'own' AS word")
    got = {r.id: r for r in licences.find_licences(df).collect()}
    assert {i: sorted(m.label for m in r.matches) for i, r in got.items()} == {1: ["bsd"], 2: ["lgpl"], 3: ["isc"], 4: []}
    assert all((r.row, r.hits, r.word) == (i, "own", "own") for i, r in got.items())


def test_licence_words_are_looked_up_without_moving_them(spark, tmp_path):
    notice = "unencumbered software released into the public domain".split()
    rows = [(0, None), (1, []), (2, [("software", 0)]), (3, [(w, i) for i, w in enumerate(notice)])]
    path = str(tmp_path / "hits")
    spark.createDataFrame(rows, "row long, hits array<struct<word:string,at:int>>").write.parquet(path)
    found = licences.match_templates(spark.read.parquet(path), dict.fromkeys(licences._vocabulary(), 1.0))
    plan = found._jdf.queryExecution().executedPlan().toString()
    # Only scores move: first to the best of each label, then to one list per row.
    assert plan.count("Exchange hashpartitioning") == 2 and "SortMergeJoin" not in plan
    assert [(r.row, [m.label for m in r.matches]) for r in found.collect()] == [(3, ["unlicense"])]


def test_empty_table(documents, spark):
    assert licences.document_licences(spark, documents([])).count() == 0
