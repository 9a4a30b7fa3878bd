"""Removing repeated passages by relative Lempel-Ziv parsing against an indexed reference.

The reference is the whole document table, indexed in blocks.  An anchor is the
smallest hash among the short word groups of a window; equal windows have equal
anchors, so an anchor's block holds every place where the window can stand, and
each run of windows around an anchor is parsed against that block alone.  The
windows of very frequent anchors are dealt to blocks by their own hashes.  A
factor copies words from the first place where they stand and goes on as long as
the words go on alike there; it is at least one window long.  The next factor is
sought from the very next window, so a passage that starts in one factor and
ends in another is found as well.  Factors are found by hashes, so their words are
compared with those of their source.  Words in factors are removed; the first
place of every passage stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.sources.tables import read_table, stored

#: Words in a group whose hash may become an anchor.
_GROUP = 8
#: Odd multiplier of the rolling hash; its inverse modulo 2**64 undoes a shift by one word.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
#: Bytes of text whose windows are compared at once in a task, and bytes of text to a reference block.
_CHUNK_BYTES, _BLOCK_BYTES = 8_000_000, 16_000_000
#: One in so many texts is searched for frequent anchors, which have more windows than this in all texts.
_SAMPLED, _FREQUENT = 64, 300_000
#: Stands for a null key, before all others.
_NULL_KEY = -2**63

#: A document, and a run of neighbouring windows in the same block: document number, first window, count.
_DOC = np.dtype([("key", "<i8"), ("text_hash", "<i8")])
_RUN = np.dtype([("doc", "<u4"), ("at", "<u4"), ("n", "<u4")])
_SENT = pa.schema([("block", pa.int32()), ("docs", pa.binary()), ("runs", pa.binary()), ("windows", pa.binary()),
                   ("key", pa.int64()), ("text_hash", pa.int64()), ("start", pa.int32()), ("stop", pa.int32()),
                   ("source_key", pa.int64()), ("source_hash", pa.int64()), ("source_start", pa.int32())])
_FACTORS_DDL = "key long, text_hash long, start int, stop int, source_key long, source_hash long, source_start int"
_SENT_DDL = f"block int, docs binary, runs binary, windows binary, {_FACTORS_DDL}"


def _split(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def _hashed(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _rolling(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive words."""
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers(_BASE, len(words)), out=sums[1:])
    mixed = (sums[size:] - sums[:-size]) * _powers(_INVERSE, len(words) - size + 1)
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(_BASE)


def _smallest(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of every ``size`` consecutive values."""
    span = 1
    while span * 2 <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (size - span)], values[size - span:]) if size > span else values


def _anchors(words: np.ndarray, window: int) -> np.ndarray:
    """The anchor of every window of at least ``window`` hashed words."""
    return _smallest(_rolling(words, _GROUP), window - _GROUP + 1)


def _alike(words: list[bytes], others: list[bytes], window: int) -> list[tuple[int, int]]:
    """Spans of at least ``window`` places where both lists have the same words."""
    if words == others:
        return [(0, len(words))]
    differ = [-1, *(i for i, (a, b) in enumerate(zip(words, others)) if a != b), min(len(words), len(others))]
    return [(a + 1, b) for a, b in zip(differ, differ[1:]) if b - a > window]


def _factors(docs: np.ndarray, place: np.ndarray, source: np.ndarray, window: int) -> dict[str, np.ndarray]:
    """Factors of the windows at ``place``, in order, whose words also stand at ``source``.

    Places are a document number in the upper and a word number in the lower 32 bits.
    """
    ends = np.flatnonzero((np.diff(place) != 1) | (np.diff(source) != 1)) + 1
    first, last = np.r_[0, ends][:len(place)], np.r_[ends, len(place)][:len(place)] - 1
    owner, copied, low = docs[place[first] >> 32], docs[source[first] >> 32], 2**32 - 1
    return {"key": owner["key"], "text_hash": owner["text_hash"],
            "start": (place[first] & low).astype(np.int32), "stop": ((place[last] & low) + window).astype(np.int32),
            "source_key": copied["key"], "source_hash": copied["text_hash"], "source_start": (source[first] & low).astype(np.int32)}


def _chunk_rows(texts: dict[tuple[int, int], str], window: int, blocks: int, frequent: np.ndarray | None = None) -> pa.RecordBatch:
    """The reference entries of some documents by block, and the passages that repeat among them.

    The words of these passages have been compared; they have no ``source_hash``.
    """
    keys = sorted(texts)
    docs = np.array(keys, _DOC)
    hashed = [_hashed(_split(texts[k])) for k in keys]
    sizes = np.array([len(h) for h in hashed])
    words = np.concatenate(hashed)
    del hashed
    rows = {name: [] for name in _SENT.names}

    def add(**values):
        for name in rows:
            rows[name].append(values.get(name))

    if len(words) >= window:
        owner = np.repeat(np.arange(len(docs), dtype=np.uint32), sizes)
        begins = np.cumsum(sizes) - sizes
        places = np.flatnonzero(owner[window - 1:] == owner[:len(owner) - window + 1])
        hashes = _rolling(words, window)[places]
        anchors = _anchors(words, window)[places]
        order = np.argsort(hashes, kind="stable")
        new = np.r_[True, np.diff(hashes[order]) != 0][:len(order)]
        source = np.empty(len(order), np.int64)
        source[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        again = source != np.arange(len(order))
        doc = owner[places]
        at = (places - begins[doc]).astype(np.uint32)
        place = (doc.astype(np.int64) << 32) + at
        found = _factors(docs, place[again], place[source[again]], window)
        split = lru_cache(maxsize=256)(lambda *doc: _split(texts[doc]))
        for i, (key, text_hash, start, stop, source_key, source_hash, source_start) in enumerate(zip(*(x.tolist() for x in found.values()))):
            copied = split(source_key, source_hash)[source_start:source_start + stop - start]
            for a, b in _alike(split(key, text_hash)[start:stop], copied, window):
                add(block=i % blocks, key=key, text_hash=text_hash, start=start + a, stop=start + b,
                    source_key=source_key, source_start=source_start + a)
        places, doc, at, hashes, anchors = (x[~again] for x in (places, doc, at, hashes, anchors))
    else:
        places = np.empty(0, np.int64)
    if len(places):
        dealt = anchors if frequent is None else np.where(np.isin(anchors, frequent), hashes, anchors)
        of_window = (dealt % np.uint64(blocks)).astype(np.int64)
        new = np.r_[0, np.flatnonzero((np.diff(places) > 1) | (np.diff(of_window) != 0) | (np.diff(doc) != 0)) + 1]
        runs, block = np.empty(len(new), _RUN), of_window[new]
        runs["doc"], runs["at"], runs["n"] = doc[new], at[new], np.diff(np.r_[new, len(places)])
        hashes = hashes.astype("<u8")[np.argsort(of_window, kind="stable")]
        order = np.argsort(block, kind="stable")
        runs, block = runs[order], block[order]
        ends = np.cumsum(runs["n"], dtype=np.int64)
        cuts = np.r_[0, np.flatnonzero(np.diff(block)) + 1, len(block)]
        for a, b in zip(cuts, cuts[1:]):
            part = runs[a:b].copy()
            used, part["doc"] = np.unique(part["doc"], return_inverse=True)
            add(block=int(block[a]), docs=docs[used].tobytes(), runs=part.tobytes(),
                windows=hashes[ends[a] - runs["n"][a]:ends[b - 1]].tobytes())
    return pa.RecordBatch.from_pydict(rows, schema=_SENT)


def _parse_block(window: int):
    """Parse all runs of a reference block against the block; gives the factors."""
    schema = pa.schema([f for f in _SENT if f.name not in ("block", "docs", "runs", "windows")])

    def parse(rows: pa.Table) -> pa.Table:
        out = [rows.filter(pc.is_valid(rows["start"])).select(schema.names).cast(schema)]
        sent = {c: rows[c].drop_null().to_pylist() for c in ("docs", "runs", "windows")}
        if sent["runs"]:
            docs = [np.frombuffer(x, _DOC) for x in sent["docs"]]
            ranked, rank = np.unique(np.concatenate(docs), return_inverse=True)
            shift = np.repeat(np.cumsum([0, *map(len, docs[:-1])]), [len(x) // _RUN.itemsize for x in sent["runs"]])
            runs = np.frombuffer(b"".join(sent["runs"]), _RUN)
            whole = np.frombuffer(b"".join(sent["windows"]), "<u8")
            n = runs["n"].astype(np.int64)
            inner = np.arange(len(whole)) - np.repeat(np.cumsum(n) - n, n)
            place = np.repeat((rank[runs["doc"] + shift].astype(np.int64) << 32) + runs["at"], n) + inner
            del inner
            order = np.argsort(whole)
            whole, place = whole[order], place[order]
            starts = np.r_[0, np.flatnonzero(np.diff(whole)) + 1]
            source = np.repeat(np.minimum.reduceat(place, starts), np.diff(np.r_[starts, len(place)]))
            again = place > source
            place, source = place[again], source[again]
            order = np.argsort(place)
            out.append(pa.Table.from_pydict(_factors(ranked, place[order], source[order], window), schema))
        return pa.concat_tables(out)

    return parse


def _frequent_anchors(df: DataFrame, window: int) -> np.ndarray:
    """Anchors of so many windows that one block should not hold them all, estimated from some of the texts.

    The estimate decides only how windows are dealt to blocks, not what is found.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashed = [_hashed(_split(t.as_py())) for t in batch.column(0)]
            found = [_anchors(words, window) for words in hashed if len(words) >= window]
            if found:
                anchors, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(n, pa.int64())], names=["anchor", "n"])

    some = df.where(F.pmod("text_hash", F.lit(_SAMPLED)) == 0).select("text").mapInArrow(count, "anchor long, n long")
    rows = some.groupBy("anchor").agg(F.sum("n").alias("n")).where(F.col("n") * _SAMPLED > _FREQUENT).collect()
    return np.array([r.anchor for r in rows], np.int64).view(np.uint64)


def repeated_factors(df: DataFrame, window: int = 20) -> DataFrame:
    """Factors: word spans ``start`` to ``stop`` (exclusive), by ``key`` and ``text_hash``, that stand earlier.

    ``df`` has the columns key, text_hash and text.  The words of a factor also
    stand from word ``source_start`` of the text with key ``source_key``.  Factors
    of a text may overlap.  Where ``source_hash``, the source's text_hash, is
    given, only hashes of the words have been compared.
    """
    if window < _GROUP:
        raise ValueError(f"a window needs at least {_GROUP} words")
    size = df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // _BLOCK_BYTES + 1
    frequent = _frequent_anchors(df, window) if blocks > 1 else None

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, held = {}, 0
        for batch in batches:
            for key, text_hash, text in zip(*(batch.column(i) for i in range(3))):
                text = text.as_py()
                texts[key.as_py(), text_hash.as_py()] = text
                held += len(text or "")
                if held > _CHUNK_BYTES:
                    yield _chunk_rows(texts, window, blocks, frequent)
                    texts, held = {}, 0
        if texts:
            yield _chunk_rows(texts, window, blocks, frequent)

    sent = df.select("key", "text_hash", "text").mapInArrow(index, _SENT_DDL)
    return sent.groupBy("block").applyInArrow(_parse_block(window), _FACTORS_DDL)


def _by_source(factors: DataFrame, most: int = 50_000) -> DataFrame:
    """Factors gathered by source, ``most`` to a row, so that no row grows with the number of texts that cite a source."""
    cited = ["key", "text_hash", "start", "stop", "source_start"]
    named = factors.select(F.col("source_key").alias("key"), F.col("source_hash").alias("text_hash"),
                           *[F.col(c).alias(f"_{c}") for c in cited])
    place = F.row_number().over(Window.partitionBy("key", "text_hash").orderBy("_source_start"))
    return named.withColumn("_slice", F.floor((place - 1) / most)).groupBy("key", "text_hash", "_slice").agg(
        *[F.collect_list(f"_{c}").alias(f"_{c}") for c in cited]).drop("_slice")


def _with_source_words(factors: DataFrame, texts: DataFrame) -> DataFrame:
    """``factors`` with ``words``, those of their source; empty where they have been compared already."""
    source = ["key", "text_hash"]
    wanted = _by_source(factors.where("source_hash is not null"))
    sources = texts.join(wanted.select(*source), source, "left_semi").dropDuplicates(source).join(wanted, source)

    def cite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "text_hash", "start", "stop", "words"]
        # A source's rows mostly follow each other.
        split = lru_cache(maxsize=1)(_split)
        for batch in batches:
            for i in range(batch.num_rows):
                text, *lists = (batch.column(c)[i].as_py() for c in range(6))
                words = split(text)
                for a in range(0, len(lists[0]), 1000):
                    key, text_hash, start, stop, at = (x[a:a + 1000] for x in lists)
                    cited = [b" ".join(words[p:p + y - x]).decode() for x, y, p in zip(start, stop, at)]
                    yield pa.RecordBatch.from_arrays([pa.array(key, pa.int64()), pa.array(text_hash, pa.int64()), pa.array(start, pa.int32()),
                                                      pa.array(stop, pa.int32()), pa.array(cited, pa.string())], names=names)

    cited = sources.select("text", "_key", "_text_hash", "_start", "_stop", "_source_start").mapInArrow(
        cite, "key long, text_hash long, start int, stop int, words string")
    return cited.union(factors.where("source_hash is null").select("key", "text_hash", "start", "stop", F.lit("")))


def remove_repeated(df: DataFrame, key: str = "doc_id", text: str = "text", window: int = 20) -> DataFrame:
    """``df`` with ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by single spaces.

    A word goes if any ``window`` consecutive words of its text that cover it also
    start earlier: in a text with a smaller key, or further up in the same one.
    Texts that share a key are ordered by a hash; rows equal in key and text count
    as one text and are treated alike.  Null keys come first.  Null texts have no
    words and give an empty ``kept``.  Columns of ``df`` with the names of the new ones are replaced.
    """
    inner = df.withColumns({"_key": F.coalesce(F.col(key).cast("bigint"), F.lit(_NULL_KEY)), "_hash": F.xxhash64(text)})
    texts = inner.select(F.col("_key").alias("key"), F.col("_hash").alias("text_hash"), F.col(text).alias("text"))
    spans = _with_source_words(stored(repeated_factors(texts, window), "factors"), texts)
    spans = spans.groupBy(F.col("key").alias("_key"), F.col("text_hash").alias("_hash")).agg(
        F.collect_list("start").alias("_starts"), F.collect_list("stop").alias("_stops"), F.collect_list("words").alias("_words"))

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(texts: pd.Series, starts: pd.Series, stops: pd.Series, sources: pd.Series) -> pd.DataFrame:
        rows = []
        for t, first, last, cited in zip(texts, starts, stops, sources):
            words, n = _split(t), 0
            total = len(words)
            if first is not None and len(first):
                gone = np.zeros(total + 1, np.int64)
                for a, b, source in zip(first.tolist(), last.tolist(), cited):
                    for x, y in _alike(words[a:b], _split(source), window) if source else [(0, b - a)]:
                        gone[a + x] += 1
                        gone[a + y] -= 1
                gone = np.cumsum(gone[:-1]) > 0
                n = int(gone.sum())
                words = [w for w, g in zip(words, gone.tolist()) if not g]
            rows.append((total, n, b" ".join(words).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    joined = inner.join(spans, ["_key", "_hash"], "left").withColumn("_cut", cut(text, "_starts", "_stops", "_words"))
    return joined.withColumns({c: F.col("_cut")[c] for c in ("n_words", "n_removed", "kept")}).drop("_key", "_hash", "_starts", "_stops", "_words", "_cut")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words, how many repeat earlier passages of 20 words, and a digest of the rest."""
    cut = remove_repeated(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
