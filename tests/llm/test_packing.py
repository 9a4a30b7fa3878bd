import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from keelson.llm import packing


def test_pieces_and_places(documents, spark):
    rng = random.Random(2)
    texts = [None, "", "a", "été 東京 ​!!", "<|endoftext|> is text", " \n\n\t x" * 50, "word " * 9000, "x" * 3000]
    texts += [" ".join(rng.choice(["of", "thing", "Été", "x1,"]) for _ in range(rng.randint(1, 1500))) for _ in range(150)]
    rows = list(enumerate(texts)) + [(3, texts[9])]
    got = packing.packed_documents(spark, documents(rows)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want, total = Counter(), 0
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        total += len(ids)
        cuts = sorted({0, *range(len(ids), 0, -2048)})
        for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
            want[i, n, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(sequences) <= 1.03 * total / 2048 + 1


def test_plan_places_every_piece_near_the_lower_bound():
    rng = np.random.default_rng(1)
    for lengths in (rng.integers(1, 2049, 20_000), np.full(1001, 700), rng.lognormal(6, 1, 50_000).clip(1, 2048).astype(int),
                    np.array([1]), np.array([], int)):
        counts = Counter(lengths.tolist())
        plan = packing.plan_sequences(counts, 2048)
        placed = Counter()
        for made, copies in plan:
            assert sum(n * k for n, k in made.items()) <= 2048 and copies > 0
            for n, k in made.items():
                placed[n] += k * copies
        assert placed == counts
        best = max(lengths.sum() / 2048, (lengths > 1024).sum(), 501 if (lengths == 700).all() and len(lengths) else 0)
        assert sum(copies for _, copies in plan) <= 1.01 * best + 1


def test_empty_table(documents, spark):
    assert packing.packed_documents(spark, documents([])).count() == 0
