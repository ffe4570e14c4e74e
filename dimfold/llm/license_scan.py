"""Licences named or quoted in texts, found by a positional index of their rarest words.

Known passages of licences are indexed by their words of highest IDF in the corpus, each with its
position in the passage.  Such a word in a text points to the place where the passage would begin; words
that point to the same place support each other, and the passage counts if its key phrases stand there
word for word.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Label and text of every passage; key phrases, which must stand word for word, are in brackets.
PASSAGES = (
    ("mit", "[mit license]"),
    ("apache", "[apache license]"),
    ("gpl", "[general public license]"),
    ("mit", "[permission is hereby granted free of charge to any person obtaining a copy] of this software and associated documentation files "
            "the software to deal in the software without restriction"),
    ("apache", "[you may not use this file except in compliance with the license] you may obtain a copy of the license at"),
    ("bsd", "[redistribution and use in source and binary forms] with or without modification [are permitted provided that the following conditions are met]"),
    ("bsd", "[bsd license]"),
    ("bsd", "[clause bsd]"),
    ("isc", "[permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted]"),
    ("gpl", "[this program is free software] you can redistribute it and or modify it [under the terms of the gnu general public license]"),
    ("lgpl", "[gnu lesser general public license]"),
    ("agpl", "[gnu affero general public license]"),
    ("mpl", "[mozilla public license]"),
    ("unlicense", "[this is free and unencumbered software released into the public domain]"),
    ("cc0", "[cc0 1 0]"),
    ("cc-by", "[cc by 4 0]"),
    ("cc-by", "[creative commons attribution 4 0]"),
    ("cc-by-sa", "[cc by sa]"),
    ("cc-by-sa", "[creative commons attribution sharealike]"),
    ("cc-by-nc", "[cc by nc]"),
    ("cc-by-nc", "[creative commons attribution noncommercial]"),
    ("cc-by-nd", "[cc by nd]"),
    ("all-rights-reserved", "[all rights reserved]"),
)
#: The first passages only name a licence; their places are counted.
NAMES = 3
#: Words of each passage in the index.
RAREST = 4
#: Share of a passage's indexed weight that must point to one place.
SUPPORT = 0.5
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Lower-case words: runs of digits, letters a-z and characters beyond ASCII.

    The Kelvin sign is the one character beyond ASCII whose lower case is an ASCII letter, so another
    letter takes its place.
    """
    plain = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\u0138")))
    return F.array_remove(F.split(plain, _BETWEEN), "")


@dataclass(frozen=True)
class Passage:
    """``phrases``: where each key phrase begins in ``words``, and its own words."""

    label: str
    words: list[str]
    phrases: list[tuple[int, list[str]]]


def parsed(label: str, text: str) -> Passage:
    phrases = [(len(text[:m.start()].split()), m.group(1).split()) for m in re.finditer(r"\[(.*?)\]", text)]
    return Passage(label, re.sub(r"[\[\]]", "", text).split(), phrases)


def rare_words(docs: DataFrame, passages: list[Passage]) -> dict[str, list[tuple[int, int, float]]]:
    """The index: for each of the ``RAREST`` words of highest IDF over all ``docs`` in each passage, the
    passage's number, the word's position in it and the word's share of these words' IDF."""
    vocabulary = F.array(*[F.lit(w) for w in sorted({w for p in passages for w in p.words})])
    found = docs.select(F.explode(F.array_intersect(words(F.col("text")), vocabulary)).alias("word"))
    # At most one row for each word of the passages.
    frequent = {r.word: r["count"] for r in found.groupBy("word").count().collect()}
    total, index = docs.count(), {}
    for number, passage in enumerate(passages):
        idf = {w: math.log1p((1 + total) / (1 + frequent.get(w, 0))) for w in passage.words}
        rarest = sorted(idf, key=lambda w: (-idf[w], passage.words.index(w)))[:RAREST]
        for w in rarest:
            index.setdefault(w, []).append((number, passage.words.index(w), idf[w] / sum(idf[r] for r in rarest)))
    return index


def licenses(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``n_words``, ``names`` and ``quotes``.

    ``names`` has every place where a licence is named: ``start`` (words before it) and ``label``, in
    order.  ``quotes`` has the ``label`` of every other passage found, with ``score``, the highest share
    of the passage's indexed words that stand at one place.  A null text counts as empty; both lists are
    empty where nothing is found.  Rows that repeat a doc_id are judged each for itself.
    """
    passages = [parsed(*p) for p in PASSAGES]
    index = rare_words(docs, passages)

    def posting(number: int, at: int, weight: float) -> Column:
        phrases = [F.struct(F.lit(begin - at).alias("offset"), F.array(*map(F.lit, phrase)).alias("words")) for begin, phrase in passages[number].phrases]
        return F.struct(F.lit(number).alias("passage"), F.lit(at).alias("at"), F.lit(weight).alias("weight"), F.array(*phrases).alias("phrases"))

    postings = F.create_map(*[c for w, found in index.items() for c in (F.lit(w), F.array(*[posting(*p) for p in found]))])

    def stands(at: Column, p: Column) -> Column:
        """Whether all key phrases stand around the word ``at``, as they do in the passage."""
        return F.forall(p["phrases"], lambda k: F.when(at + k["offset"] >= 0, F.slice("words", at + k["offset"] + 1, F.size(k["words"])) == k["words"]).otherwise(False))

    def places(at: Column) -> Column:
        found = F.filter(F.element_at(postings, F.get("words", at)), lambda p: stands(at, p))
        return F.transform(found, lambda p: F.struct(p["passage"].alias("passage"), (at - p["at"]).alias("start"), p["weight"].alias("weight")))

    # A text's words stay in its own row; only places where a passage stands are shuffled.
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), words(F.col("text")).alias("words"))
    rare = F.filter(F.transform("words", lambda w, i: F.when(w.isin(*index), i)), lambda i: i.isNotNull())
    texts = texts.select("row", "doc_id", "words", rare.alias("rare"))
    hits = texts.select("row", "doc_id", F.size("words").cast("long").alias("n_words"), F.inline_outer(F.flatten(F.transform("rare", places))))
    scored = hits.groupBy("row", "doc_id", "n_words", "passage", "start").agg(F.sum("weight").alias("score"))
    label = F.element_at(F.array(*[F.lit(p.label) for p in passages]), F.col("passage") + 1)
    strong, name = F.col("score") >= SUPPORT, F.col("passage") < NAMES
    named = F.when(strong & name, F.struct(F.col("start").cast("long").alias("start"), label.alias("label")))
    quoted = F.when(strong & ~name, F.struct(label.alias("label"), F.least("score", F.lit(1.0)).alias("score")))
    gathered = scored.groupBy("row", "doc_id", "n_words").agg(F.array_sort(F.collect_list(named)).alias("names"), F.array_sort(F.collect_set(quoted)).alias("quotes"))
    return gathered.drop("row")
