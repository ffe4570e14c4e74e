"""Personal data in texts: fixed formats, and identifiers found by bootstrapping from them.

E-mail addresses, IP addresses, card and phone numbers follow fixed formats.  These seeds then teach
where identifiers stand: the two words before them, the one before and the one after are lexical
patterns, and every token with digits beside such words is an instance.  Patterns and instances form a bipartite graph.  Scores go
back and forth over it (a pattern is as good as its instances, an instance as its patterns), and the
instances of patterns that end with high confidence are reported as further identifiers.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimfold.llm.tables import bound_batches, materialize

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[^0-9]")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
KINDS = ("email", "ip", "card", "phone")

#: Identifiers without a fixed format: a token with four digits or more, without brackets, quotes and
#: punctuation around it, and at least ``SHORTEST`` characters long.
_TOKEN = re.compile(r"(?<!\S)[(\[{<\"']*+((?:[A-Za-z_#:=./-]*+[0-9]){4}(?:[\w#:=./-]*\w)?)")
SHORTEST = 6
#: Characters beside an identifier in which words count as its context.
BESIDE = 40
_WORDS = re.compile(r"[^\W\d_]+")
#: A pattern needs this many distinct instances and this confidence to report new identifiers.
SUPPORT, CONFIDENCE, ROUNDS = 5, 0.6, 3


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def fixed_formats(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every match, by kind and start; matches that fail a check are dropped."""
    spans, end = [], 0
    at = text.find("@")
    while at >= 0:
        begin = at
        while begin > end and not _NOT_LOCAL.match(text, begin - 1, begin):
            begin -= 1
        match = _DOMAIN.match(text, at) if begin < at else None
        if match:
            end = match.end()
            spans.append(("email", begin, end))
        at = text.find("@", max(at + 1, end))
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split("."))]
    for kind, pattern, least, most in (("card", _CARD, 16, 19), ("phone", _PHONE, 8, 15)):
        for m in pattern.finditer(text):
            digits = _DIGITS.sub("", m.group()) if m.end() - m.start() >= least else ""
            if least <= len(digits) <= most and (kind == "phone" or _luhn(digits)):
                spans.append((kind, *m.span()))
    return spans


def contexts(text: str, seeds: list[tuple[str, int, int]]) -> Iterator[tuple[str, str, int, int, bool]]:
    """``(pattern, instance, start, end, known)`` of seeds and of other tokens with digits."""
    taken = sorted((a, b) for _, a, b in seeds)
    starts, ends = [a for a, _ in taken], list(accumulate((b for _, b in taken), max))
    free = []
    for m in _TOKEN.finditer(text):
        a, b = m.span(1)
        earlier = bisect_left(starts, b)  # seeds that begin before the token ends
        if b - a >= SHORTEST and not (earlier and ends[earlier - 1] > a):
            free.append((a, b))
    for known, spans in ((True, taken), (False, free)):
        for a, b in spans:
            before = [w.lower() for w in _WORDS.findall(text, max(0, a - BESIDE), a)[-2:]]
            after = _WORDS.search(text, b, b + BESIDE)
            patterns = [" ".join(before[-n:]) + " _" for n in range(1, len(before) + 1)] + ([f"_ {after.group().lower()}"] if after else [])
            for pattern in patterns:
                yield pattern, text[a:b], a, b, known


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    item = pa.struct([("pattern", pa.string()), ("instance", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("known", pa.bool_())])
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    for batch in batches:
        spans, around = [], []
        for text in batch.column("text").to_pylist():
            seeds = fixed_formats(text or "")
            spans.append([dict(zip(("kind", "start", "end"), s)) for s in seeds])
            around.append([dict(zip(("pattern", "instance", "start", "end", "known"), c)) for c in contexts(text or "", seeds)])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row"), pa.array(spans, pa.list_(span)), pa.array(around, pa.list_(item))],
                                         ["doc_id", "row", "spans", "contexts"])


def confident_patterns(pairs: DataFrame) -> DataFrame:
    """``pattern`` and ``confidence`` of patterns that mostly introduce identifiers.

    ``pairs`` has ``pattern``, ``instance`` and ``known`` (1 for seeds).  Seeds keep the score 1;
    other instances start at 0 and get the mean of their patterns' scores each round.
    """
    edges = materialize(pairs.groupBy("pattern", "instance").agg(F.max(F.col("known").cast("int")).alias("known")), "pattern-edges")
    scored = edges.withColumn("score", F.col("known").cast("double"))
    for _ in range(ROUNDS):
        patterns = scored.groupBy("pattern").agg(F.avg("score").alias("confidence"), F.count("*").alias("support"))
        instances = edges.join(patterns, "pattern").groupBy("instance").agg(F.avg("confidence").alias("next"))
        scored = edges.join(instances, "instance").withColumn("score", F.when(F.col("known") == 1, 1.0).otherwise(F.col("next"))).drop("next")
    return patterns.filter((F.col("support") >= SUPPORT) & (F.col("confidence") >= CONFIDENCE)).select("pattern", "confidence")


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` for each row of ``docs``: kind, start and end (code points, end
    exclusive), by kind (fixed formats first, then ``other``) and start.

    Whole texts are read; a null text counts as empty and has no spans.  Rows that repeat a doc_id
    are judged each for itself.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"), "text")
    found = materialize(texts.mapInArrow(
        _scan, "doc_id long, row long, spans array<struct<kind:string,start:long,end:long>>, "
               "contexts array<struct<pattern:string,instance:string,start:long,end:long,known:boolean>>"), "personal-data")
    around = found.select("row", F.inline("contexts"))
    good = confident_patterns(around.select("pattern", "instance", "known"))
    more = around.filter("not known").join(good, "pattern").groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct(F.lit("other").alias("kind"), "start", "end"))).alias("more"))
    joined = found.select("doc_id", "row", "spans").join(more, "row", "left")
    return joined.select("doc_id", F.when(F.col("more").isNull(), F.col("spans")).otherwise(F.concat("spans", "more")).alias("spans"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
