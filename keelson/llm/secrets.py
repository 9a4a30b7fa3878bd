"""Secret scanning with fixed patterns and two character Markov models.

Fixed patterns find assigned passwords and keys, cloud access keys and long
hexadecimal strings.  For all other long tokens, one Markov model of random
strings and one of ordinary identifiers give the likelihood of each character
after the one before; a token is a secret if the log-likelihood ratio per
character favours the random model clearly.  Both models are trained from
labelled strings.  Everything runs in native column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.tables import bound
from keelson.sources.tables import read_table

#: Kind, pattern, group that is measured, and its least length.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]{24,}", 0, 24),
)
#: A whole token of at least 20 characters: what the models judge.
_TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
_WORD = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{8,}+"
#: Classes of characters in the models: a-z, A-Z, 0-9, and all others as one.
_CLASSES = 63
_CLASS_OF = [c - 97 if 97 <= c <= 122 else c - 39 if 65 <= c <= 90 else c + 4 if 48 <= c <= 57 else 62 for c in range(128)]
#: Array items that are combined one by one; longer arrays are combined in slices.
_SLICE = 250


def _slices(values: Column) -> Column:
    """``values`` in arrays of up to 250; none gives one empty array."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_SLICE)), lambda i: F.slice(values, i, _SLICE))


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """What ``combine`` makes of all ``values`` before each one, from 0, and of all of them at the end.

    Spark copies an array whenever it grows.  So that the time does not grow with
    the square of the length, short slices are combined first, and then their totals.
    """
    def within(part: Column) -> Column:
        return F.aggregate(part, F.array(F.lit(0)), lambda seen, x: F.concat(seen, F.array(combine(F.element_at(seen, -1), x))))

    def joined(parts: Column) -> Column:
        def shifted(starts: Column) -> Column:
            return F.concat(F.flatten(F.transform(parts, lambda part, i: F.transform(
                F.slice(part, 1, F.size(part) - 1), lambda x: combine(F.get(starts, i), x)))), F.slice(starts, -1, 1))

        return bound(within(F.transform(parts, lambda part: F.element_at(part, -1))), shifted)

    return bound(F.transform(_slices(values), within), joined)


def _places(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans (start, end, kind, found) of the leftmost matches without overlap; short ones are dropped."""
    def spans(matches: Column) -> Column:
        def placed(starts: Column) -> Column:
            def span(match: Column, i: Column) -> Column:
                start = F.get(starts, i) + F.length(match["before"])
                return F.struct(start.alias("start"), (start + F.length(match["whole"])).alias("end"),
                                F.lit(kind).alias("kind"), match["measured"].alias("found"))

            return F.filter(F.transform(matches, span), lambda s: F.length(s["found"]) >= least)

        return bound(_running(F.transform(matches, lambda m: F.length(m["before"]) + F.length(m["whole"])), lambda x, y: x + y), placed)

    whole, measured = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    before = bound(F.split(text, pattern, -1), lambda parts: F.slice(parts, 1, F.size(parts) - 1))
    matches = F.arrays_zip(before.alias("before"), whole.alias("whole"), measured.alias("measured"))
    none = F.array().cast("array<struct<start:int,end:int,kind:string,found:string>>")
    return F.when(text.rlike(pattern), bound(matches, spans)).otherwise(none)


def _apart(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``."""
    # A span comes after all others that start before its end; it is free if they all end before its start.
    keyed = F.array_sort(F.concat(
        F.transform(spans, lambda s: F.struct(s["end"].alias("at"), F.lit(0).alias("reach"), s.alias("span"))),
        F.transform(others, lambda s: F.struct(s["start"].alias("at"), s["end"].alias("reach"), s.alias("span")))))

    def free(sorted_spans: Column) -> Column:
        reaches = _running(F.transform(sorted_spans, lambda x: x["reach"]), F.greatest)
        kept = bound(reaches, lambda reach: F.filter(sorted_spans, lambda x, i: (x["reach"] == 0) & (F.get(reach, i) <= x["span"]["start"])))
        return F.transform(kept, lambda x: x["span"])

    return F.when(F.size(others) == 0, spans).otherwise(bound(keyed, free))


def character_pairs(strings: DataFrame, text: str, label: str) -> DataFrame:
    """How often each class of character follows another in the strings of each label."""
    codes = F.split(F.lit(",".join(map(str, _CLASS_OF))), ",").cast("array<int>")
    chars = F.transform(F.split(F.col(text), ""), lambda c: F.coalesce(F.get(codes, F.ascii(c)), F.lit(_CLASSES - 1)))
    pairs = bound(chars, lambda x: F.transform(F.slice(x, 2, F.greatest(F.size(x) - 1, F.lit(0))),
                                               lambda c, i: F.get(x, i) * _CLASSES + c))
    return strings.where(F.length(text) > 1).select(label, F.explode(pairs).alias("pair")).groupBy(label, "pair").count()


def train_models(strings: DataFrame, text: str = "found", label: str = "random", smoothing: float = 3.0) -> list[float]:
    """Log-likelihood ratio of each pair of character classes, random against ordinary.

    ``strings`` holds labelled strings.  ``smoothing`` counts of every pair are
    added, so a few wrong labels carry no weight, and without examples a model is
    uniform.  At most 2 x 63 x 63 counts reach the driver.
    """
    counts = {(bool(r[0]), r[1]): r[2] for r in character_pairs(strings, text, label).collect()}
    ratios = []
    for first in range(_CLASSES):
        sums = {k: sum(counts.get((k, first * _CLASSES + c), 0) for c in range(_CLASSES)) for k in (True, False)}
        for second in range(_CLASSES):
            chance = {k: (counts.get((k, first * _CLASSES + second), 0) + smoothing) / (sums[k] + smoothing * _CLASSES) for k in sums}
            ratios.append(math.log(chance[True] / chance[False]))
    return ratios


def likelihood_ratio(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio per character pair of ``token``: above 0 looks random."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")
    codes = F.split(F.lit(",".join(map(str, _CLASS_OF))), ",").cast("array<int>")
    chars = F.transform(F.split(token, ""), lambda c: F.coalesce(F.get(codes, F.ascii(c)), F.lit(_CLASSES - 1)))
    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))
    total = F.aggregate(chars, start, lambda s, c: F.struct(c.alias("last"), (s["sum"] + F.when(
        s["last"] < 0, 0.0).otherwise(F.get(table, s["last"] * _CLASSES + c))).alias("sum")))["sum"]
    return total / F.greatest(F.length(token) - 1, F.lit(1))


def labelled_strings(df: DataFrame, text: str, sample_rows: int) -> DataFrame:
    """Strings of about ``sample_rows`` texts: what the fixed patterns catch is random, other long words are ordinary.

    The texts are drawn evenly from the whole table, in place, without a shuffle.
    """
    share = min(1.0, sample_rows / max(1, df.count()))
    content = F.coalesce(F.col(text), F.lit(""))
    sample = (df if share == 1.0 else df.sample(share, seed=0)).select(
        content.alias("_t"), F.concat(*[_places(content, *p) for p in PATTERNS]).alias("_s"))
    caught = F.transform("_s", lambda s: F.struct(s["found"].alias("found"), F.lit(True).alias("random")))
    rest = F.regexp_replace("_t", "|".join(p for _, p, _, _ in reversed(PATTERNS)), " ")
    words = F.transform(F.regexp_extract_all(rest, F.lit(_WORD), F.lit(0)), lambda w: F.struct(w.alias("found"), F.lit(False).alias("random")))
    return sample.select(F.inline(F.concat(caught, words)))


def find_secrets(df: DataFrame, text: str = "text", sample_rows: int = 5000, least_ratio: float = 0.0) -> DataFrame:
    """``df`` with ``spans``: start, end (code points, end exclusive) and kind of every secret, by start.

    Null texts have none.  Spans of the fixed patterns may overlap each other;
    the models add ``random`` spans only where no pattern matched.  The models
    are trained on about ``sample_rows`` texts; every text is scanned whole.
    """
    ratios = train_models(labelled_strings(df.select(text), text, sample_rows))
    content = F.coalesce(F.col(text), F.lit(""))

    def all_spans(base: Column) -> Column:
        tokens = F.filter(_apart(_places(content, "random", _TOKEN, 0, 20), base),
                          lambda t: likelihood_ratio(t["found"], ratios) >= least_ratio)
        rank = F.create_map(*[F.lit(x) for i, k in enumerate([*[p[0] for p in PATTERNS], "random"]) for x in (k, i)])
        keyed = F.transform(F.concat(base, tokens), lambda s: F.struct(
            s["start"].alias("start"), rank[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
        return F.transform(F.array_sort(keyed), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))

    return df.withColumn("spans", bound(F.concat(*[_places(content, *p) for p in PATTERNS]), all_spans))


def redact_secrets(df: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``df`` with every secret in ``text`` replaced by ``mark``; overlapping spans become one mark."""
    columns = df.columns
    inner = df.withColumnsRenamed({c: f"_in_{c}" for c in columns})
    t = F.col(f"_in_{text}")

    def parts(reach: Column) -> Column:
        """Start and end of what stays: before each span that begins after the earlier ones, and after the last."""
        gaps = F.transform("spans", lambda s, i: F.struct(F.get(reach, i).alias("start"), s["start"].alias("end")))
        tail = F.struct(F.element_at(reach, -1).alias("start"), F.length(t).alias("end"))
        return F.filter(F.concat(gaps, F.array(tail)), lambda g: g["end"] >= g["start"])

    def section(gaps: Column) -> Column:
        """The text of neighbouring gaps; they are cut from their own stretch of the text, not counted from its start."""
        first = F.get(gaps, F.lit(0))["start"]
        stretch = F.substring(t, first + 1, F.element_at(gaps, -1)["end"] - first)
        return F.array_join(bound(stretch, lambda x: F.transform(gaps, lambda g: F.substring(
            x, g["start"] - first + 1, g["end"] - g["start"]))), mark)

    clean = bound(_running(F.transform("spans", lambda s: s["end"]), F.greatest),
                  lambda reach: F.array_join(F.transform(_slices(parts(reach)), section), mark))
    found = find_secrets(inner, f"_in_{text}")
    found = found.withColumn(f"_in_{text}", F.when(F.size("spans") > 0, clean).otherwise(t))
    return found.select(*[F.col(f"_in_{c}").alias(c) for c in columns])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of secrets by kind, all their places, and a digest of those that fixed patterns find."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *[count(p[0]) for p in PATTERNS], F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
