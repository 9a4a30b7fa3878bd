"""Weakly supervised quality filtering.

Each rule looks at one signal of a text and votes good, votes bad or abstains.
Expectation-maximisation over the counts of vote patterns estimates how often
each rule votes which way on good and on bad texts, without labels.  A text is
kept if its posterior probability of being good reaches the threshold, so one
unusual signal need not reject it as it would where every rule must pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.tables import SPACE, bound
from keelson.sources.tables import read_table, stored

#: Signal, then the limits up to which a rule votes good and from which it votes bad; between them it abstains.
RULES = (
    ("symbol_share", 0.02, 0.05),
    ("capital_share", 0.20, 0.50),
    ("exclamation_share", 0.02, 0.20),
    ("repeated_word_share", 0.15, 0.35),
    ("duplicate_line_share", 0.35, 0.60),
    ("same_neighbour_share", 0.02, 0.10),
)


def _repeated_words(words: Column) -> Column:
    """Words that lie in three-word windows found twice or more."""
    n = F.size(words)
    windows = F.when(n >= 3, F.transform(F.slice(words, 1, n - 2), lambda w, i: F.xxhash64(
        w, F.get(words, i + 1), F.get(words, i + 2)))).otherwise(F.array().cast("array<bigint>"))

    def covered(sorted_windows: Column) -> Column:
        again = F.filter(sorted_windows, lambda w, i: (
            F.get(sorted_windows, i - 1)["hash"].eqNullSafe(w["hash"]) | F.get(sorted_windows, i + 1)["hash"].eqNullSafe(w["hash"])))
        places = F.array_sort(F.transform(again, lambda w: w["at"]))
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(places, start, lambda seen, at: F.struct(
            at.alias("last"), (seen["n"] + F.least(F.lit(3), at - seen["last"])).alias("n")))["n"]

    def count(hashes: Column) -> Column:
        numbered = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            bound(F.sort_array(numbered), covered))

    return bound(windows, count)


def with_signals(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with a struct ``signals`` of counts for the whole text; null counts as empty."""
    content = F.coalesce(F.col(text), F.lit(""))

    def counts(t: Column) -> Column:
        def of_words(words: Column) -> Column:
            lines = F.filter(F.split(t, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
            return F.struct(
                F.size(words).cast("bigint").alias("n_words"),
                F.length(F.regexp_replace(t, f"[{SPACE}]+", "")).cast("bigint").alias("word_chars"),
                F.regexp_count(t, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
                bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
                _repeated_words(words).cast("bigint").alias("n_repeat_words"),
                F.size(F.filter(words, lambda w, i: F.get(words, i - 1).eqNullSafe(w))).alias("n_same"),
                F.regexp_count(t, F.lit("[A-Z]")).alias("n_capitals"),
                F.regexp_count(t, F.lit("!")).alias("n_exclamations"),
                bound(lines, F.size).alias("n_lines"))

        return bound(F.regexp_extract_all(t, F.lit(f"[^{SPACE}]+"), F.lit(0)), of_words)

    return df.withColumn("signals", bound(content, counts))


def _votes() -> list[Column]:
    """1 for good, -1 for bad and 0 to abstain, by rule; texts without words abstain throughout."""
    s = F.col("signals")
    shares = {
        "symbol_share": s["n_symbols"] / s["word_chars"],
        "capital_share": s["n_capitals"] / s["word_chars"],
        "exclamation_share": s["n_exclamations"] / s["n_words"],
        "repeated_word_share": s["n_repeat_words"] / s["n_words"],
        "duplicate_line_share": s["n_dup_lines"] / s["n_lines"],
        "same_neighbour_share": s["n_same"] / s["n_words"],
    }
    return [F.when(s["n_words"] == 0, 0).when(shares[name] <= good, 1).when(shares[name] >= bad, -1).otherwise(0)
            for name, good, bad in RULES]


def posterior_by_pattern(counts: dict[tuple[int, ...], int], rounds: int = 100) -> dict[tuple[int, ...], float]:
    """Probability of being good for each vote pattern, from how often the patterns occur.

    A text is good, or bad in one of several ways, one for each rule, so that texts
    with a single kind of fault are not outvoted by the rules that look at other
    faults.  A text can only be bad in the way of a rule that votes bad, and a rule
    that abstains says nothing: without a bad vote a text is good.  Each round
    estimates how the rules vote on each kind of text, then how likely each pattern
    comes from each kind.  Rules count as independent given the kind, and as many
    good votes on good texts as there are texts are assumed beforehand: the votes
    alone can't tell a faulty text from a good one that a rule is often wrong about.
    """
    n_rules, total = len(next(iter(counts), ())), sum(counts.values())
    belief = {v: [float(-1 not in v), *(float(x == -1) / max(1, v.count(-1)) for x in v)] for v in counts}
    for _ in range(rounds):
        size = [sum(belief[v][k] * n for v, n in counts.items()) for k in range(n_rules + 1)]
        chance = {}
        for k in range(n_rules + 1):
            for rule in range(n_rules):
                bad, good = (sum(belief[v][k] * n for v, n in counts.items() if v[rule] == vote) + 0.1 for vote in (-1, 1))
                good += total if k == 0 else 0
                chance[k, rule] = {-1: bad / (bad + good), 0: 1.0, 1: good / (bad + good)}
                if k == rule + 1:
                    chance[k, rule] = {-1: 1.0, 0: 0.0, 1: 0.0}
        for v in counts:
            shares = [(size[k] + 0.1) / (total + 1) * math.prod(chance[k, r][x] for r, x in enumerate(v)) for k in range(n_rules + 1)]
            belief[v] = [x / sum(shares) for x in shares]
    return {v: b[0] for v, b in belief.items()}


def with_quality(df: DataFrame) -> DataFrame:
    """``df``, which has ``signals``, with ``quality``: the posterior probability of being good.

    Only the counts of vote patterns, at most three to the power of the number of
    rules, reach the driver.  ``df`` is read twice: write it before.
    """
    voted = df.withColumn("_votes", F.concat_ws(",", *[v.cast("string") for v in _votes()]))
    counts = {tuple(map(int, r[0].split(","))): r[1] for r in voted.groupBy("_votes").count().collect()}
    belief = posterior_by_pattern(counts)
    table = df.sparkSession.createDataFrame(
        [(",".join(map(str, v)), p) for v, p in belief.items()], "_votes string, quality double")
    return voted.join(F.broadcast(table), "_votes", "left").drop("_votes")


def fails_base_rules() -> Column:
    """Fewer than 50 words, or over half the words in repeated three-word windows."""
    s = F.col("signals")
    return (s["n_words"] < 50) | (s["n_repeat_words"] * 100 > s["n_words"] * 50)


def filter_quality(df: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """Rows of ``df`` that pass the base rules and are good with at least probability ``threshold``."""
    columns: Sequence[str] = df.columns
    inner = df.withColumnsRenamed({c: f"_in_{c}" for c in columns})
    scored = with_quality(stored(with_signals(inner, f"_in_{text}"), "quality"))
    return scored.where(~fails_base_rules() & (F.col("quality") >= threshold)).select(
        *[F.col(f"_in_{c}").alias(c) for c in columns])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts, whether it fails the base rules, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = with_quality(stored(with_signals(docs).drop("text"), "quality"))
    return scored.select(
        "doc_id", *[F.col("signals")[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        fails_base_rules().alias("base_failed"), (~fails_base_rules() & (F.col("quality") >= 0.5)).alias("kept"), "quality")
