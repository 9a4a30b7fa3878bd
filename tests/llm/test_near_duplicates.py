import itertools
import random

import numpy as np
import pytest
import xxhash

from keelson.llm import near_duplicates as nd
from keelson.operators.components import connected


def plain_simhash(text, size=4):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "")
             .translate({c: " " for c in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in itertools.combinations(nodes, 2):
        if linked(a, b):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {n: find(n) for n in nodes}


def test_every_pair_within_the_radius_shares_a_table():
    masks = nd.covering_masks(4)
    for places in itertools.combinations(range(64), 4):
        difference = sum(1 << p for p in places)
        assert any(m & difference == 0 for m in masks)


def test_documents_match_brute_force(documents, spark):
    rng = random.Random(5)
    words = ["of", "THE", "ÉTÉ", "a b", "x", "y"] + [f"w{i}" for i in range(40)]
    rows = [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "one"), (1004, "ONE"), (1005, "a b c d"), (1006, "z " * 9000)]
    for i in range(60):
        text = [rng.choice(words) for _ in range(rng.randint(3, 200))]
        rows.append((i, " ".join(text)))
        for copy in range(rng.randint(0, 4)):
            text[rng.randrange(len(text))] = "new"
            rows.append((i + 100 * (copy + 1), "\n".join(text)))
    rows.append(rows[20])
    got = nd.document_near_duplicates(spark, documents(rows)).collect()
    assert len(got) == len(rows)
    prints = {i: plain_simhash(t) for i, t in rows}
    want = groups_of(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{p:016x}", want[i]) for i, p in prints.items()}
    assert len(set(want.values())) < len(want) - 20


@pytest.mark.parametrize("block", [3, 1000])
def test_oversized_buckets_keep_every_group(spark, block):
    rng = random.Random(1)
    start = [rng.getrandbits(63) for _ in range(4)]
    prints = sorted({s ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 4))) for s in start for _ in range(40)})
    links = nd.near_links(spark.createDataFrame([(p,) for p in prints], "fp bigint"), 4, block)
    found = {r.node: r.root for r in connected(links, "test").collect()}
    want = groups_of(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    assert {p: found.get(p, p) for p in prints} == want


def test_long_chains_and_no_links(spark):
    order = np.random.default_rng(0).permutation(300).tolist()
    chain = spark.createDataFrame(list(zip(order, order[1:])), "a bigint, b bigint")
    assert {(r.node, r.root) for r in connected(chain, "test").collect()} == {(n, 0) for n in range(300)}
    assert connected(chain.limit(0), "test").count() == 0


def test_empty_table(documents, spark):
    assert nd.document_near_duplicates(spark, documents([])).count() == 0
