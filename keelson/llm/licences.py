"""Licence scanning with a positional index of rare licence words.

Every paragraph of the licence templates is indexed by its words and their places.
A file's own rarest licence words, by how few of all files hold them, are looked
up in that index and lead to the paragraphs that may stand there.  Each word that
a file shares with such a paragraph gives the place where the paragraph would have
to start.  Where enough of them agree on one start, and one of the licence's
mandatory key phrases stands in the file, the licence's label is given.
"""

from __future__ import annotations

import json
import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.tables import bound
from keelson.sources.tables import read_table, stored

#: A word before A-Z is lower-cased, and what may stand between words.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

#: Phrases that always give their label.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

#: Label, paragraphs of the licence or of its notice, and key phrases of which one must stand in the text.
TEMPLATES = (
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use,
copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE
FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY""", ("hereby granted", "authors or copyright holders")),
    ("apache", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND""", ("apache license",)),
    ("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details""", ("gnu general public license",)),
    ("lgpl", """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General
Public License as published by the Free Software Foundation""", ("gnu lesser general public license",)),
    ("agpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General
Public License as published by the Free Software Foundation""", ("gnu affero general public license",)),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met

Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer

Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in
the documentation and/or other materials provided with the distribution

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED""",
     ("binary forms", "binary form", "copyright holders and contributors")),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies""", ("without fee is hereby granted",)),
    ("zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software

The origin of this software must not be misrepresented; you must not claim that you wrote the original software""",
     ("authors be held liable", "must not be misrepresented")),
    ("boost", """Distributed under the Boost Software License, Version 1.0""", ("boost software license",)),
    ("mpl", """This Source Code Form is subject to the terms of the Mozilla Public License""", ("mozilla public license",)),
    ("epl", """This program and the accompanying materials are made available under the terms of the Eclipse Public License""",
     ("eclipse public license",)),
    ("unlicense", """This is free and unencumbered software released into the public domain""", ("unencumbered software",)),
    ("cc0", """To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work""",
     ("neighboring rights",)),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", ("cc by nc",)),
    ("cc-by-sa", "This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License",
     ("attribution sharealike",)),
    ("cc-by", "This work is licensed under the Creative Commons Attribution 4.0 International License", ("creative commons attribution 4",)),
)


def _words(text: str) -> list[str]:
    return [w.lower() for w in re.findall(_WORD + "+", text)]


def _phrase(words: str) -> str:
    """Pattern of a phrase's words in a row, in either case, as whole words."""
    return f"(?i)(?<!{_WORD})" + f"{_GAP}+".join(words.split()) + f"(?!{_WORD})"


def _fold(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _vocabulary() -> list[str]:
    """Licence words that can tell a template: those of at least five letters, and those of key phrases."""
    keys = {w for _, _, phrases in TEMPLATES for w in _words(" ".join(phrases))}
    return sorted(keys | {w for _, text, _ in TEMPLATES for w in _words(text) if len(w) > 4})


def licence_words(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with ``n_words``, the ``base`` phrases and ``hits``, the licence words with their word numbers.

    ``base`` has the number of phrase places, the first and last word number where
    one starts, and the labels.  Null counts as empty.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    known = _vocabulary()
    any_phrase = "|".join(_phrase(p) for p, _ in PHRASES)

    def n_words(t: Column) -> Column:
        return F.regexp_count(t, F.lit(_WORD + "+")).cast("bigint")

    def base(t: Column) -> Column:
        labels = F.filter(F.array(*[F.when(t.rlike(_phrase(p)), F.lit(x)) for p, x in PHRASES]), lambda x: x.isNotNull())
        found = F.regexp_extract_all(t, F.lit(any_phrase), F.lit(0))
        parts = F.split(t, any_phrase, -1)
        last = n_words(t) - n_words(F.element_at(parts, -1)) - n_words(F.try_element_at(found, F.lit(-1)))
        return F.struct(F.size(found).cast("bigint").alias("n"), n_words(F.get(parts, F.lit(0))).alias("first"),
                        last.alias("last"), labels.alias("labels"))

    words = F.regexp_extract_all(_fold(content), F.lit(_WORD + "+"), F.lit(0))
    placed = F.transform(words, lambda w, i: F.when(w.isin(known), F.struct(w.alias("word"), i.alias("at"))))
    return df.withColumns({
        "n_words": n_words(content),
        "base": F.when(content.rlike(any_phrase), bound(content, base)),
        "hits": F.filter(placed, lambda h: h.isNotNull()),
    })


def word_weights(df: DataFrame) -> dict[str, float]:
    """Inverse document frequency of every licence word over all of ``df``, which has ``hits``.

    At most one row per word of the templates reaches the driver.
    """
    held = df.select(F.explode(F.array_distinct(F.transform("hits", lambda h: h["word"]))).alias("word"))
    counts = {r[0]: r[1] for r in held.groupBy("word").count().collect()}
    total = df.count()
    return {w: math.log((total + 1) / (counts.get(w, 0) + 1)) + 1 for w in _vocabulary()}


def _template_paragraphs() -> list[dict]:
    """Paragraphs of the templates: ``paragraph``, ``label``, ``keys`` and the licence ``words`` with their places."""
    known, rows = set(_vocabulary()), []
    for label, text, keys in TEMPLATES:
        for paragraph in text.split("\n\n"):
            words = [{"word": w, "at": i} for i, w in enumerate(_words(paragraph)) if w in known]
            rows.append({"paragraph": len(rows), "label": label, "keys": [_words(k) for k in keys], "words": words})
    return rows


def _paragraphs(spark: SparkSession) -> DataFrame:
    """One row per paragraph of the templates."""
    kind = "array<struct<paragraph:int,label:string,keys:array<array<string>>,words:array<struct<word:string,at:int>>>>"
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(_template_paragraphs())), kind)))


def _postings() -> Column:
    """Map from every licence word to the paragraphs that have it."""
    held = {w: [] for w in _vocabulary()}
    for row in _template_paragraphs():
        for word in {w["word"] for w in row["words"]}:
            held[word].append(row["paragraph"])
    return F.from_json(F.lit(json.dumps(held)), "map<string,array<int>>")


def match_templates(df: DataFrame, weights: dict[str, float], rare: int = 32, least: float = 0.6) -> DataFrame:
    """``row`` and ``matches`` of each row of ``df`` with a licence: labels with their scores (0 to 1).

    ``df`` has ``row`` and ``hits``.  The ``rare`` licence words with the greatest
    weight of a row are looked up; a paragraph with two of them is compared.  Its
    score is the share of its licence words that agree on one start, and counts
    from ``least``; a licence has the score of its best paragraph.
    """
    by_weight = F.split(F.lit(" ".join(sorted(weights, key=lambda w: (-weights[w], w)))), " ")
    held = F.array_intersect(by_weight, F.transform("hits", lambda h: h["word"]))
    asked = df.where(F.size("hits") > 1).select("row", "hits", held.alias("held"))
    # The postings and the table of paragraphs grow with the templates only, not with the data.
    postings = _postings()
    looked_up = F.flatten(F.transform(F.slice("held", 1, rare), lambda w: postings[w]))
    found = asked.withColumn("found", F.sort_array(looked_up))
    twice = F.array_distinct(F.filter("found", lambda p, i: p == F.get("found", i + 1)))
    pairs = found.select("row", "hits", "held", F.explode(twice).alias("paragraph"))
    pairs = pairs.join(F.broadcast(_paragraphs(df.sparkSession)), "paragraph")
    shared = F.filter("words", lambda w: F.array_contains("held", w["word"]))
    pairs = pairs.where(F.size(shared) >= F.size("words") * least)

    def phrase(key: Column) -> Column:
        """Whether the key's words follow each other; licence words in a row are neighbours in ``hits``."""
        n = F.size(key)
        return F.size(F.filter("hits", lambda h, i: (h["word"] == F.get(key, F.lit(0))) & (
            F.transform(F.slice("hits", i + 1, n), lambda x: x["word"]) == key) & (F.get("hits", i + n - 1)["at"] == h["at"] + n - 1))) > 0

    starts = F.array_sort(F.flatten(F.transform("hits", lambda h: F.transform(
        F.filter("words", lambda w: w["word"] == h["word"]), lambda w: h["at"] - w["at"]))))
    none = F.struct(F.lit(None).cast("int").alias("start"), F.lit(0).alias("n"), F.lit(0).alias("most"))

    def count(seen: Column, start: Column) -> Column:
        n = F.when(seen["start"] == start, seen["n"]).otherwise(0) + 1
        return F.struct(start.alias("start"), n.alias("n"), F.greatest(seen["most"], n).alias("most"))

    scored = pairs.where(F.exists("keys", phrase)).select(
        "row", "label", (F.aggregate(starts, none, count)["most"] / F.size("words")).alias("score"))
    best = scored.where(F.col("score") >= least).groupBy("row", "label").agg(F.max("score").alias("score"))
    return best.groupBy("row").agg(F.collect_list(F.struct("label", "score")).alias("matches"))


def find_licences(df: DataFrame, text: str = "text") -> DataFrame:
    """Every row's other columns with ``n_words``, ``base`` and ``matches``; ``text`` is left out.

    The scanned table is written once, because word weights need all of it.
    """
    inner = df.withColumnsRenamed({c: f"_in_{c}" for c in df.columns})
    scanned = licence_words(inner, f"_in_{text}").drop(f"_in_{text}").withColumn("row", F.monotonically_increasing_id())
    scanned = stored(scanned, "licences")
    matches = match_templates(scanned.select("row", "hits"), word_weights(scanned))
    none = F.array().cast("array<struct<label:string,score:double>>")
    kept = [F.col(f"_in_{c}").alias(c) for c in df.columns if c not in (text, "n_words", "base", "matches")]
    return scanned.drop("hits").join(matches, "row", "left").select(*kept, "n_words", "base", F.coalesce("matches", none).alias("matches"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's licence phrases, labels and best score; texts without a licence score 0."""
    found = find_licences(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.coalesce(F.col("base")["labels"], F.array().cast("array<string>"))
    labels = F.array_union(base, F.transform("matches", lambda m: m["label"]))
    best = F.least(F.lit(1.0), F.coalesce(F.array_max(F.transform("matches", lambda m: m["score"])), F.lit(0.0)))
    return found.select(
        "doc_id", "n_words", F.coalesce(F.col("base")["n"], F.lit(0)).alias("n_base"), F.col("base")["first"].alias("first_word"),
        F.col("base")["last"].alias("last_word"), F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"), F.when(F.size(base) > 0, 1.0).otherwise(best).alias("score"))
