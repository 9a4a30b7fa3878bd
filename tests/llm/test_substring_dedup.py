import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keelson.llm import substring_dedup as sd


def plain_removal(rows, size=20):
    seen, out = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        words, gone = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for a in range(len(words) - size + 1):
            window = tuple(words[a:a + size])
            if window in seen:
                gone.update(range(a, a + size))
            seen.add(window)
        kept = " ".join(w for n, w in enumerate(words) if n not in gone)
        out[i] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def made_documents():
    rng = random.Random(12)
    make = lambda n: [rng.choice(["a", "B", "été", "the", "of"]) + str(rng.randint(0, 60)) for _ in range(n)]
    passages = [make(rng.choice([19, 20, 21, 45, 200])) for _ in range(12)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "x " * 25_000), (4, "x " * 19), (5, "x " * 20), (6, "a b " * 30)]
    for i in range(7, 200):
        words = make(rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            words += rng.choice(passages) + make(rng.randint(0, 30))
        rows.append((i, rng.choice([" ", "\n", "\t "]).join(words)))
    rows += [(i + 1000, rows[i][1]) for i in range(20, 60)]
    rng.shuffle(rows)
    return rows


def test_documents_match_brute_force(documents, spark):
    rows = made_documents()
    got = {r.doc_id: tuple(r[1:]) for r in sd.document_repeats(spark, documents(rows)).collect()}
    want = plain_removal(rows)
    assert {i: (got[i], want[i]) for i in want if got[i] != want[i]} == {} and len(got) == len(want)


def test_many_chunks_and_blocks_change_nothing():
    rows = made_documents()
    sent = pa.Table.from_batches([sd._chunk_rows({(i, 7): t for i, t in rows[a:a + 9]}, 20, 13) for a in range(0, len(rows), 9)])
    spans, texts = {}, {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    for block in range(13):
        found = sd._parse_block(20)(sent.filter(pc.equal(sent["block"], block))).to_pydict()
        for key, _, start, stop, source, _, at in zip(*found.values()):
            spans.setdefault(key, set()).update(range(start, stop))
            assert (source, at) < (key, start) and stop - start >= 20
            assert texts[source][at:at + stop - start] == texts[key][start:stop]
    assert {i: len(spans.get(i, ())) for i, _ in rows} == {i: x[1] for i, x in plain_removal(rows).items()}


def test_repeated_rows_and_keys_keep_a_copy(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(None, text, 1), (None, text, 1), (5, text, 1), (5, "other " + text, 1), (6, None, 1)]
    df = spark.createDataFrame(rows, "doc_id int, text string, spans int")
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed, r.kept) for r in sd.remove_repeated(df).collect())
    assert got == [(0, 40, 0, text), (0, 40, 0, text), (5, 40, 40, ""), (5, 41, 40, "other"), (6, 0, 0, "")]
    assert sd.remove_repeated(df.limit(0)).count() == 0


def test_a_source_that_many_texts_cite_fills_many_rows(spark):
    cited = [(i, 1, 0, 20, 7, 7, i) for i in range(1000)] + [(5000, 1, 3, 23, 8, 8, 1)]
    factors = spark.createDataFrame(cited, "key long, text_hash long, start int, stop int, source_key long, source_hash long, source_start int")
    rows = sd._by_source(factors, 100).collect()
    assert max(len(r["_key"]) for r in rows) == 100 and len(rows) == 11
    assert sorted((k, r["key"], at) for r in rows for k, at in zip(r["_key"], r["_source_start"])) == [(c[0], c[4], c[6]) for c in cited]


def test_passages_around_a_frequent_line_are_not_mixed_up():
    rng = random.Random(3)
    lines = ([f"l{i}w{j}" for j in range(8)] for i in range(20_000))
    line = min(lines, key=lambda x: int(sd._rolling(sd._hashed([w.encode() for w in x]), 8)[0]))
    make = lambda: " ".join([f"{rng.getrandbits(40):x}" for _ in range(12)] + line + [f"{rng.getrandbits(40):x}" for _ in range(12)])
    chunks = [{(i, 7): make() for i in range(a, a + 4000)} for a in range(0, 40_000, 4000)]
    frequent = sd._anchors(sd._hashed(chunks[0][0, 7].encode().split()), 20)[5:6]
    sent = pa.Table.from_batches([sd._chunk_rows(texts, 20, 8) for texts in chunks])
    assert sum(sd._parse_block(20)(sent.filter(pc.equal(sent["block"], b))).num_rows for b in range(8)) == 0
    repeated = [*chunks[:2], {(50_000 + i, 7): chunks[0][i, 7] for i in range(100)}]
    sent = pa.Table.from_batches([sd._chunk_rows(texts, 20, 8, frequent) for texts in repeated])
    sizes = [sum(map(len, sent.filter(pc.equal(sent["block"], b))["windows"].to_pylist())) for b in range(8)]
    assert max(sizes) < 1.2 * np.mean(sizes)
    found = [sd._parse_block(20)(sent.filter(pc.equal(sent["block"], b))).to_pydict() for b in range(8)]
    assert {(k, k - 50_000) for k in range(50_000, 50_100)} == {x for f in found for x in zip(f["key"], f["source_key"])}


def test_words_that_differ_from_their_source_stay(spark, monkeypatch):
    words = [f"w{i}" for i in range(50)]
    df = spark.createDataFrame([(1, " ".join(words)), (2, " ".join([*words[:25], "x", *words[26:40]]))], "doc_id long, text string")
    factors = lambda texts, window: texts.alias("a").join(texts.alias("b"), sd.F.expr("a.key = 2 and b.key = 1")).selectExpr(
        "a.key", "a.text_hash", "0 start", "40 stop", "b.key source_key", "b.text_hash source_hash", "0 source_start")
    monkeypatch.setattr(sd, "repeated_factors", factors)
    assert {r.doc_id: r.kept for r in sd.remove_repeated(df).collect()} == {1: " ".join(words), 2: " ".join(["x", *words[26:40]])}
