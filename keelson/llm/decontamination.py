"""Benchmark decontamination with a generalised suffix automaton of the test items.

The automaton holds every word sequence of the items.  Streaming a document's
words through it gives, at each word, the longest sequence ending there that
some item contains.  Where that length reaches the window, the words belong to
an occurrence of an item's window and are marked.  Marked spans are cut out, and
documents with too large a marked share are removed whole.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sources.tables import read_table, stored

#: Lower-cases A-Z and turns every ASCII character that is neither letter nor digit into a space.
_FOLD = bytes(ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() and b < 128 else 32 for b in range(128)) + bytes(range(128, 256))
#: The same words in the text as it stands, for cutting them out.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[bytes]:
    """Words of ``text``: runs of ASCII letters and digits and of all other characters; null has none."""
    return (text or "").encode().translate(_FOLD).split()


class ItemAutomaton:
    """Suffix automaton over several word sequences, with the items that own each window.

    Most states have one successor, so states lie in flat arrays, and only those
    with several successors have a dictionary for the others.  Add the items, then
    call :meth:`finish` once.
    """

    def __init__(self, window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        #: By state: word and state of the first successor, the longest proper suffix, and the length.
        self.word, self.target, self.link, self.length = array("i", [-1]), array("i", [0]), array("i", [-1]), array("i", [0])
        self.others: dict[int, dict[int, int]] = {}
        self.items: list[int | None] = []
        self.codes, self.ends = array("i"), [0]

    def add(self, item: int | None, words: list[bytes]) -> None:
        """Take in the words of one item; none are ignored."""
        if not words:
            return
        last, known = 0, self.vocabulary
        for w in words:
            c = known.setdefault(w, len(known))
            self.codes.append(c)
            last = self._extend(last, c)
        self.items.append(item)
        self.ends.append(len(self.codes))

    def finish(self) -> ItemAutomaton:
        """Find the states where windows end."""
        sizes = np.minimum(np.diff(self.ends), self.window)
        self.shortest = int(min([self.window, *sizes.tolist()]))
        owners = array("i")
        for start, end, size in zip(self.ends, self.ends[1:], sizes.tolist()):
            state = 0
            for at in range(start, end):
                state = self._after(state, self.codes[at])
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                if at - start + 1 >= size:
                    owners.append(state)
        item = np.repeat(np.arange(len(sizes)), np.diff(self.ends) - sizes + 1)
        state, item = np.divmod(np.unique(np.array(owners, np.int64) * len(sizes) + item), len(sizes))
        #: By item the size of its windows; the items of all windows, ordered by state; by state where its windows begin.
        self.sizes = array("i", sizes.astype(np.int32).tobytes())
        self.owners = array("i", item.astype(np.int32).tobytes())
        begins = np.searchsorted(state, np.arange(len(self.link) + 1))
        self.begins = array("i", begins.astype(np.int32).tobytes())
        #: By state: the nearest state with windows among itself and its suffixes; 0 if none.
        owned = np.where(np.diff(begins) > 0, np.arange(len(self.link)), np.maximum(self.link, 0))
        while (further := owned[owned]).tobytes() != owned.tobytes():
            owned = further
        self.owned = array("i", owned.astype(np.int32).tobytes())
        self.codes, self.ends = array("i"), [0]
        return self

    def _after(self, state: int, c: int) -> int:
        """The state that word ``c`` leads to; 0 if none."""
        if self.word[state] == c:
            return self.target[state]
        others = self.others.get(state)
        return others.get(c, 0) if others else 0

    def _lead(self, state: int, c: int, to: int) -> None:
        if self.word[state] in (-1, c):
            self.word[state], self.target[state] = c, to
        else:
            self.others.setdefault(state, {})[c] = to

    def _extend(self, last: int, c: int) -> int:
        """Append ``c`` after state ``last``; sequences of earlier items are reused."""
        old = self._after(last, c)
        if old:
            return old if self.length[old] == self.length[last] + 1 else self._split(last, c, old)
        new = self._state(-1, 0, self.length[last] + 1, 0)
        while last >= 0 and not self._after(last, c):
            self._lead(last, c, new)
            last = self.link[last]
        if last >= 0:
            old = self._after(last, c)
            self.link[new] = old if self.length[old] == self.length[last] + 1 else self._split(last, c, old)
        return new

    def _state(self, word: int, target: int, length: int, link: int) -> int:
        self.word.append(word)
        self.target.append(target)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, last: int, c: int, old: int) -> int:
        new = self._state(self.word[old], self.target[old], self.length[last] + 1, self.link[old])
        if old in self.others:
            self.others[new] = dict(self.others[old])
        self.link[old] = new
        while last >= 0 and self._after(last, c) == old:
            self._lead(last, c, new)
            last = self.link[last]
        return new

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Marked spans (word numbers, end exclusive, disjoint, in order) and the items found."""
        codes = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))
        stops = np.r_[np.flatnonzero(codes < 0), len(codes)]
        starts = np.r_[0, stops[:-1] + 1]
        spans, owners = [], set()
        for i in np.flatnonzero(stops - starts >= self.shortest).tolist():
            self._follow(codes[starts[i]:stops[i]].tolist(), int(starts[i]), spans, owners)
        return spans, {self.items[i] for i in owners}

    def _follow(self, codes: list[int], first: int, spans: list, found: set) -> None:
        word, target, others, link, length = self.word, self.target, self.others, self.link, self.length
        owned, begins, sizes, owners, shortest, none = self.owned, self.begins, self.sizes, self.owners, self.shortest, {}
        state, size = 0, 0
        for at, c in enumerate(codes, first + 1):
            while True:
                after = target[state] if word[state] == c else others.get(state, none).get(c, 0)
                if after or not state:
                    break
                state = link[state]
                size = length[state]
            state = after
            size = size + 1 if state else 0
            if size < shortest:
                continue
            longest, owner = 0, owned[state]
            while owner:
                for item in owners[begins[owner]:begins[owner + 1]]:
                    if sizes[item] <= size:
                        found.add(item)
                        longest = max(longest, sizes[item])
                owner = owned[link[owner]]
            if longest:
                start = at - longest
                while spans and start <= spans[-1][1]:
                    start = min(start, spans.pop()[0])
                spans.append((start, at))


def _merged(spans: list[tuple[int, int]]) -> list[int]:
    flat: list[int] = []
    for a, b in sorted(spans):
        if flat and a <= flat[-1]:
            flat[-1] = max(flat[-1], b)
        else:
            flat += [a, b]
    return flat


def _automata(items: DataFrame, key: str, text: str, window: int, block_words: int) -> Iterator[ItemAutomaton]:
    """Automata over ``block_words`` words each, or a little more; items are fetched one partition at a time.

    An item that is longer than the room left continues in the next automaton,
    with as many words repeated as keep every window whole.
    """
    automaton = ItemAutomaton(window)
    for item, content in items.select(key, text).toLocalIterator():
        words, start = words_of(content), 0
        while start == 0 or start + window <= len(words):
            room = max(block_words - len(automaton.codes), 1)
            automaton.add(item, words[start:start + room + window - 1])
            start += room
            if len(automaton.codes) >= block_words:
                yield automaton.finish()
                automaton = ItemAutomaton(window)
    if automaton.items:
        yield automaton.finish()


def mark_contamination(df: DataFrame, items: DataFrame, text: str = "text", window: int = 13,
                       item_key: str = "item_id", item_text: str = "text", block_words: int = 4_000_000) -> DataFrame:
    """``df`` with ``n_words``, ``spans`` and ``items``.

    ``spans`` lists word numbers, start and end (exclusive) by turns, of the parts
    covered by any ``window`` consecutive words of an item; an item of fewer words
    is one window.  ``items`` lists the keys of the items with such windows.  Null
    and empty texts have no words and no spans, and items without words match
    nothing.  Columns of ``df`` with these three names are replaced.

    Test items of up to ``block_words`` words cost one pass over ``df``, which is
    not written.  Larger sets are split into blocks of so many words with one pass
    each, and ``df`` is written between passes; this bounds the automaton in memory.
    """
    marked = df.withColumns({
        "n_words": F.lit(0).cast("bigint"),
        "spans": F.array().cast("array<int>"), "items": F.array().cast("array<bigint>")})
    blocks = 0
    for automaton in _automata(items, item_key, item_text, window, block_words):
        if blocks:
            marked = stored(marked, "contamination")
        blocks += 1
        marked = _marked(marked, text, df.sparkSession.sparkContext.broadcast(automaton))
    return marked if blocks else _marked(marked, text, None)


def _marked(df: DataFrame, text: str, automaton) -> DataFrame:
    @F.pandas_udf("n_words bigint, spans array<int>, items array<bigint>")
    def scan(texts: pd.Series, spans: pd.Series, items: pd.Series) -> pd.DataFrame:
        rows = []
        for t, old, known in zip(texts, spans, items):
            words = words_of(t)
            new, found = automaton.value.matches(words) if automaton else ([], set())
            pairs = [*zip(old[::2], old[1::2]), *new] if len(old) else new
            rows.append((len(words), _merged(pairs), sorted({*known, *(x for x in found if x is not None)})))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    found = df.withColumn("_found", scan(text, "spans", "items"))
    return found.withColumns({c: F.col("_found")[c] for c in ("n_words", "spans", "items")}).drop("_found")


def n_marked(spans: Column) -> Column:
    """Number of words in ``spans``."""
    signed = F.transform(spans, lambda x, i: F.when(i % 2 == 0, -x).otherwise(x).cast("bigint"))
    return F.aggregate(signed, F.lit(0).cast("bigint"), lambda total, x: total + x)


def is_contaminated(n_hit: Column, n_words: Column, percent: int = 5) -> Column:
    """Whether marked words make up at least ``percent`` of a hundred."""
    return (n_hit > 0) & (n_hit * 100 >= n_words * percent)


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without the marked words and what stands between them; white space around a cut stays."""
    @F.pandas_udf("string")
    def cut(texts: pd.Series, marks: pd.Series) -> pd.Series:
        def one(t, flat):
            if t is None or not len(flat):
                return t
            places, kept, at = [m.span() for m in _WORD.finditer(t)], [], 0
            for a, b in zip(flat[::2], flat[1::2]):
                kept.append(t[at:places[a][0]])
                at = places[b - 1][1]
            return "".join([*kept, t[at:]])

        return pd.Series([one(t, m) for t, m in zip(texts, marks)], dtype=object)

    return cut(text, spans)


def decontaminate(df: DataFrame, items: DataFrame, text: str = "text", window: int = 13, percent: int = 5) -> DataFrame:
    """``df`` without contaminated rows, and without the marked spans of the others."""
    columns = df.columns
    inner = df.withColumnsRenamed({c: f"_in_{c}" for c in columns})
    marked = mark_contamination(inner, items, f"_in_{text}", window)
    kept = marked.where(~is_contaminated(n_marked(F.col("spans")), F.col("n_words"), percent))
    kept = kept.withColumn(f"_in_{text}", without_spans(F.col(f"_in_{text}"), F.col("spans")))
    return kept.select(*[F.col(f"_in_{c}").alias(c) for c in columns])


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those in benchmark windows, and a digest of the items they come from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = mark_contamination(docs, read_table(spark, data_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return marked.withColumn("n_hit", n_marked(F.col("spans"))).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))
