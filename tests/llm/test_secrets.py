"""All keys and passwords in these tests are made up."""

import hashlib
import random
import re
import string
import time

from keelson.llm import secrets

KINDS = (("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
         ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24))


def plain_spans(text):
    spans = [(m.start(), i, m.end(), k) for i, (k, p, g, n) in enumerate(KINDS)
             for m in re.finditer(p, text or "", re.ASCII) if len(m.group(g)) >= n]
    return [f"{k}:{a}:{b}" for a, _, b, k in sorted(spans)]


def random_string(rng, n, chars=string.ascii_letters + string.digits):
    return "".join(rng.choice(chars) for _ in range(n))


def test_fixed_patterns_match_brute_force(documents, spark):
    rng = random.Random(8)
    parts = ["password=", "TOKEN: '", "api_key\" = \"", "apikey:", "token=token:abcdefgh", "secret==abcde", "AKIA", "AKIAAKIA",
             "é", "日本", " ", "\n", "deadbeef" * 3, "deadbeef", "ABCDEFGH0123456789", "abc.de-f", "'", "word ", "😀"]
    rows = [(0, None), (1, ""), (2, "password="), (3, "a" * 70_000), (4, "token=abcdef " * 800)]
    rows += [(i, "".join(rng.choice(parts) for _ in range(rng.randint(1, 25)))) for i in range(5, 300)]
    got = {r.doc_id: r for r in secrets.document_secrets(spark, documents(rows)).collect()}
    for i, text in rows:
        want = plain_spans(text)
        assert got[i].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), (text, want, got[i])
        assert [got[i][f"n_{k[0]}"] for k in KINDS] == [sum(w.startswith(k[0]) for w in want) for k in KINDS]
        assert set(want) <= set(got[i].spans.split(",")) or not want


def test_models_tell_random_strings_from_identifiers(spark):
    rng = random.Random(9)
    parts = ["get", "user", "Name", "_", "config", "Default", "load", "Value", "index", "Table", "column", "build", "Request", "-", "page"]
    ordinary = [("".join(rng.choice(parts) for _ in range(7)), False) for _ in range(600)]
    mixed = [(random_string(rng, 32), True) for _ in range(600)]
    ratios = secrets.train_models(spark.createDataFrame(ordinary[:400] + mixed[:400], "found string, random boolean"))
    held = spark.createDataFrame(ordinary[400:] + mixed[400:], "found string, random boolean")
    judged = held.select("random", (secrets.likelihood_ratio(held.found, ratios) >= 0.0).alias("judged")).collect()
    assert sum(r.random == r.judged for r in judged) / len(judged) > 0.97


def test_unpatterned_random_token_is_found_and_redacted(spark):
    rng = random.Random(10)
    prose = " ".join(rng.choice(["configuration_of_the_server", "international", "the", "responsibilities"]) for _ in range(300))
    known = [f"token={random_string(rng, 40)} {prose}" for _ in range(60)]
    hidden = random_string(rng, 40)
    rows = [(i, t, 1) for i, t in enumerate(known)] + [(100, f"é see {hidden}, then go", 1), (101, None, 1), (102, prose, 1), (103, "password=password=abcdefgh", 1)]
    df = spark.createDataFrame(rows, "doc_id int, text string, spans int")
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(df).collect()}
    assert clean[100] == "é see [secret], then go" and clean[101] is None and clean[102] == prose and clean[103] == "[secret]"
    assert clean[0] == f"[secret] {prose}"
    assert secrets.redact_secrets(df.limit(0)).count() == 0


def test_text_with_many_secrets(documents, spark):
    rng = random.Random(11)
    text = " ".join(f"token={random_string(rng, 9)} {random_string(rng, 30)} x" for _ in range(20_000))
    folder = documents([(1, text)])
    started = time.monotonic()
    found = secrets.document_secrets(spark, folder).first()
    want = plain_spans(text)
    assert found.n_assign == 20_000 and found.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
    clean = secrets.redact_secrets(spark.read.parquet(f"{folder}/documents.parquet")).first().text
    assert clean.count("[secret]") == found.spans.count(",") + 1 and clean.startswith("[secret] ")
    assert time.monotonic() - started < 60
