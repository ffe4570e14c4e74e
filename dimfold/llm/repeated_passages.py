"""Remove passages that an earlier document has too, by refining buckets of equal substrings.

A string of ``LENGTH`` bytes goes if it also starts in a document with a smaller doc_id.

1. Every such string has an anchor: the ``GRAM`` bytes in it with the least hash.  Equal strings
   have equal anchors, so only strings whose anchor occurs in two documents can repeat.
2. The text around those anchors, and no other, is brought together by anchor.
3. There, positions start in buckets of equal 8-grams.  Sorting positions by their bucket and the
   bucket of a later offset gives the buckets of strings twice as long, and each refinement builds on
   the last, until buckets hold equal strings of full length.  The smallest doc_id in a string's
   bucket decides.

A passage that a large share of the documents has would bring all of them to one task.  Such common
anchors are found in a sample beforehand.  Around them, each part of the texts first settles what
repeats within it; the strings of the earliest document left are then spread one by one.

Hashes and positions travel as packed arrays, in as many parts as the size of the texts asks for.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimfold.llm.tables import bound_batches
from dimfold.llm.words import mix, portions, utf8

LENGTH = 50
#: Hashes of single bytes are combined at these distances, one after the other, into hashes of ``GRAM`` bytes.
DISTANCES = (1, 2, 4, 8, 8)
GRAM = 1 + sum(DISTANCES)
#: Bytes of text that one part of the work stands for, and that are hashed or compared at once (small
#: enough for a processor's cache).
PART, STRETCH = 12 << 20, 1 << 17
#: Anchors in about ``COMMON`` documents or more are spread, going by every ``SAMPLE``-th document.  Which
#: ones are found changes the load of tasks, never the result.  At most ``MOST_COMMON`` can be.
COMMON, SAMPLE, MOST_COMMON = 1 << 13, 64, 1 << 22
_INDEX = np.uint64((1 << 26) - 1)


def anchored(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor, in texts that begin at ``at``: text, first and last string's
    start, and the anchor's hash."""
    none = (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    if len(data) < LENGTH:
        return none
    grams = data.astype(np.uint64)
    for step in DISTANCES:
        grams = grams[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * step) + mix(grams[step:])
    hashes = mix(grams)
    least = (hashes & ~_INDEX) | np.arange(len(hashes), dtype=np.uint64)  # ties: the first
    width, reach = 1, LENGTH - GRAM + 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - (reach - width)], least[reach - width:])
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))[:len(least)]
    starts = np.flatnonzero(np.arange(len(least)) + LENGTH <= at[1:][text])
    if not len(starts):
        return none
    anchors, text = (least[starts] & _INDEX).astype(np.int64), text[starts]
    new = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])]))
    last = np.append(new[1:], len(starts)) - 1
    return text[new], starts[new], starts[last], hashes[anchors[new]]


def anchored_texts(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """``anchored`` for texts of any number and length; starts count from the beginning of ``data``."""
    found = [anchored(data[:0], at[:1])]
    for i, j in portions(at, STRETCH):
        for begin in range(at[i], max(at[i] + 1, at[j] - LENGTH + 1), STRETCH):  # a long text in overlapping stretches
            end = min(at[j], begin + STRETCH + LENGTH - 1)
            text, low, high, hashes = anchored(data[begin:end], np.clip(at[i:j + 1], begin, end) - begin)
            found.append((text + i, low + begin, high + begin, hashes))
    return tuple(np.concatenate(column) for column in zip(*found))


def _each_from(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from every ``begins`` on, as many as ``lengths`` says, in one array."""
    return np.repeat(begins - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


def _pack(part: np.ndarray, parts: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each part, with its share of every column as bytes."""
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    used = np.flatnonzero(np.diff(bounds))
    packed = {"part": pa.array(used, pa.int64())}
    for name, values in columns.items():
        values = values[order]
        packed[name] = pa.array([values[bounds[p]:bounds[p + 1]].tobytes() for p in used], pa.binary())
    return pa.RecordBatch.from_pydict(packed)


def _joined(table: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).drop_null().to_pylist()), kind)


def _place(key: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """One number for an anchor in a text; if two ever agree, a text is looked at in vain."""
    return mix(key.astype(np.uint64)) + anchor


def _shared_anchors(table: pa.Table, parts: int) -> pa.RecordBatch:
    """Of one part's anchors, those in two documents or more, by the part of their texts."""
    counts = _joined(table, "count", "<u4")
    doc, key = (np.repeat(_joined(table, c, "<i8"), counts) for c in ("doc_id", "key"))
    anchor = _joined(table, "anchor", "<u4")
    order = np.argsort(anchor, kind="stable")
    new = np.flatnonzero(np.concatenate([[True], np.diff(anchor[order]) != 0]))
    many = np.minimum.reduceat(doc[order], new) < np.maximum.reduceat(doc[order], new)
    shared = order[np.repeat(many, np.diff(np.append(new, len(order))))]
    return _pack(key[shared] % parts, parts, {"key": key[shared], "anchor": anchor[shared]})


def _runs(position: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of consecutive positions of one owner begin and end."""
    new = np.concatenate([[True], (np.diff(position) != 1) | (np.diff(owner) != 0)])[:len(position)]
    return np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True)[:len(position)])


def _in_no_earlier(data: bytes, begin: np.ndarray, end: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether no document before its own has the same piece of ``data``, for every piece."""
    copies: dict[bytes, int] = {}
    kind = np.array([copies.setdefault(data[a:b], len(copies)) for a, b in zip(begin.tolist(), end.tolist())], np.int64)
    first = np.full(len(copies), np.iinfo(np.int64).max)
    np.minimum.at(first, kind, doc)
    return doc == first[kind]


def _string_hashes(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """A hash of the ``LENGTH`` bytes from every ``start`` on."""
    hashes = np.zeros(len(start), np.uint64)
    for k in range(LENGTH):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + data[start + k]
    return mix(hashes)


def spread(data: np.ndarray, doc: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """Settle repeats among runs of strings in one part of the texts, and take apart what is left.

    Returns runs to remove (which run they belong to, first and last string), then the strings that no
    earlier document here has (which run, start).
    """
    whole = data.tobytes()
    stays = _in_no_earlier(whole, low, high + LENGTH, doc)
    gone, left = np.flatnonzero(~stays), np.flatnonzero(stays)
    strings = high[left] - low[left] + 1
    start, run = _each_from(low[left], strings), np.repeat(left, strings)
    stays = _in_no_earlier(whole, start, start + LENGTH, doc[run])
    first, last = _runs(start[~stays], run[~stays])
    return (np.append(gone, run[~stays][first]), np.append(low[gone], start[~stays][first]),
            np.append(high[gone], start[~stays][last]), run[stays], start[stays])


def common_anchors(texts: DataFrame, size: int) -> np.ndarray:
    """Sorted hashes of the anchors in a large number of documents, by a sample of ``texts``."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, _, _, hashes = anchored_texts(*utf8(batch.column("text")))
            order = np.lexsort((hashes, text))
            text, hashes = text[order], hashes[order]
            once = np.concatenate([[True], (np.diff(text) != 0) | (hashes[1:] != hashes[:-1])])[:len(text)]
            found, documents = np.unique(hashes[once], return_counts=True)
            yield pa.RecordBatch.from_pydict({"anchor": found.view(np.int64), "documents": documents.astype(np.int64)})

    least = max(COMMON, size // MOST_COMMON) // SAMPLE
    counts = (texts.filter(F.col("key") % SAMPLE == 0).select("text").mapInArrow(anchors, "anchor long, documents long")
              .groupBy("anchor").agg(F.sum("documents").alias("documents")).filter(F.col("documents") >= least))
    return np.sort(counts.select("anchor").toArrow().column("anchor").to_numpy().view(np.uint64))


def refine(data: np.ndarray) -> np.ndarray:
    """For every position of ``data``, a bucket number that only equal ``LENGTH``-byte strings share."""
    grams = np.zeros(len(data) - 7, np.uint64)
    for k in range(8):
        grams = (grams << np.uint64(8)) | data[k:len(data) - 7 + k]
    buckets = np.unique(grams, return_inverse=True)[1]
    for later in (8, 16, LENGTH - 32):
        pairs = (buckets[:-later].astype(np.uint64) << np.uint64(32)) | buckets[later:].astype(np.uint64)
        buckets = np.unique(pairs, return_inverse=True)[1]
    return buckets


def _earlier(doc: np.ndarray, strings: np.ndarray, around: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of strings that an earlier document has too: which of ``around``, first and last string."""
    # Equal surroundings need one look; the earliest document stands for them.
    copies: dict[bytes, int] = {}
    kind = np.array([copies.setdefault(text, len(copies)) for text in around])
    first = np.full(len(copies), np.iinfo(np.int64).max)
    np.minimum.at(first, kind, doc)
    sizes = np.array([len(c) for c in copies])
    counts = sizes - LENGTH + 1
    bucket = refine(np.frombuffer(b"".join(copies), np.uint8))[_each_from(np.cumsum(sizes) - sizes, counts)]
    earliest = np.full(bucket.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(earliest, bucket, np.repeat(first, counts))
    # Back to every occurrence.
    least = earliest[bucket][_each_from((np.cumsum(counts) - counts)[kind], strings)]
    owner = np.repeat(np.arange(len(doc)), strings)
    gone = np.flatnonzero(least < doc[owner])
    first, last = _runs(gone, owner[gone])
    begin, end = gone[first], gone[last]
    before = (np.cumsum(strings) - strings)[owner[begin]]
    return owner[begin], begin - before, end - before


def _repeats(table: pa.Table, parts: int) -> pa.RecordBatch:
    """Byte ranges to remove: those settled before, and those from the texts around one part's anchors."""
    doc, key, start, anchor = (_joined(table, c, k) for c, k in (("doc_id", "<i8"), ("key", "<i8"), ("start", "<i4"), ("anchor", "<u4")))
    strings = _joined(table, "strings", "u1").astype(np.int64)
    data = b"".join(pa.input_stream(pa.py_buffer(piece), compression="zstd").read() for piece in table.column("around").drop_null().to_pylist())
    sizes = strings + LENGTH - 1
    begins = np.cumsum(sizes) - sizes
    # Equal strings have equal anchors, so blocks of whole anchors are compared one after the other.
    order = np.argsort(anchor, kind="stable")
    new = np.flatnonzero(np.concatenate([[True], np.diff(anchor[order]) != 0]))
    new = new[:len(order)]
    block = (np.cumsum(sizes[order]) - sizes[order])[new] // STRETCH
    bounds = np.append(new[np.concatenate([[True], np.diff(block) != 0])[:len(new)]], len(order))
    found = [tuple(_joined(table, c, k) for c, k in (("settled", "<i8"), ("from", "<i4"), ("to", "<i4")))]
    for a, b in zip(bounds[:-1], bounds[1:]):
        mine = order[a:b]
        around = [data[x:y] for x, y in zip(begins[mine].tolist(), (begins + sizes)[mine].tolist())]
        run, low, high = _earlier(doc[mine], strings[mine], around)
        run = mine[run]
        found.append((key[run], start[run] + low, start[run] + high + LENGTH))
    keys, low, high = (np.concatenate(column) for column in zip(*found))
    return _pack(keys % parts, parts, {"key": keys, "from": low.astype("<i4"), "to": high.astype("<i4")})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept`` (the remaining bytes).

    Texts count as UTF-8 bytes, null as empty, and strings never cross documents.  Texts under
    ``LENGTH`` bytes stay whole, as do those without a doc_id.  Rows that repeat a doc_id count as one
    document, so they remove nothing from each other.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size, rows = docs.agg(F.sum(F.octet_length(text)), F.count("*")).first()
    parts = int(size or 0) // PART + 1
    doc = F.col("doc_id").cast("long")
    texts = docs.select(doc.alias("doc_id"), F.pmod(F.xxhash64(doc, text), F.lit((1 << 62) - 1)).alias("key"), text.alias("text"))
    common = common_anchors(texts.filter("doc_id is not null"), size) if rows >= COMMON else np.zeros(0, np.uint64)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = utf8(batch.column("text"))
            ids, keys = (batch.column(c).to_numpy() for c in ("doc_id", "key"))
            for i, j in portions(at, 8 << 20):
                owner, _, _, hashes = anchored_texts(data[at[i]:at[j]], at[i:j + 1] - at[i])
                rare = ~np.isin(hashes, common)
                owner, hashes = owner[rare] + i, hashes[rare]
                part, anchor = (hashes >> np.uint64(32)).astype(np.int64) % parts, hashes.astype(np.uint32)
                # By part and document, each anchor once; documents are listed with their counts.
                order = np.lexsort((anchor, owner, part))
                part, owner, anchor = part[order], owner[order], anchor[order]
                once = np.concatenate([[True], (np.diff(part) != 0) | (np.diff(owner) != 0) | (anchor[1:] != anchor[:-1])])[:len(order)]
                part, owner, anchor = part[once], owner[once], anchor[once]
                new = np.flatnonzero(np.concatenate([[True], (np.diff(part) != 0) | (np.diff(owner) != 0)])[:len(part)])
                runs = _pack(part[new], parts, {"doc_id": ids[owner[new]], "key": keys[owner[new]], "count": np.diff(np.append(new, len(part))).astype("<u4")})
                yield runs.append_column("anchor", _pack(part, parts, {"anchor": anchor}).column("anchor"))

    def around(bucket: pa.Table, shared: pa.Table) -> pa.Table:
        data, at = utf8(bucket.column("text").cast(pa.large_string()).combine_chunks())
        ids, keys = bucket.column("doc_id").fill_null(0).to_numpy(), bucket.column("key").to_numpy()
        wanted = _place(_joined(shared, "key", "<i8"), _joined(shared, "anchor", "<u4"))
        text, low, high, hashes = anchored_texts(data, at)
        often = np.isin(hashes, common) & bucket.column("doc_id").is_valid().to_numpy()[text]
        hit = np.isin(_place(keys[text], hashes.astype(np.uint32)), wanted) & ~np.isin(hashes, common)
        settled = {"settled": np.zeros(0, np.int64), "from": np.zeros(0, np.int64), "to": np.zeros(0, np.int64)}
        if often.any():
            own, begin, end = text[often], low[often], high[often]
            run, first, last, left, start = spread(data, ids[own], begin, end)
            settled = {"settled": keys[own[run]], "from": first - at[own[run]], "to": last + LENGTH - at[own[run]]}
            text, low, high = (np.append(a, b) for a, b in ((text, own[left]), (low, start), (high, start)))
            hashes = np.append(hashes, _string_hashes(data, start))
            hit = np.append(hit, np.ones(len(start), bool))
        # By anchor, so that equal surroundings lie side by side and compress well.
        hit = np.flatnonzero(hit)[np.argsort(hashes[hit].astype(np.uint32), kind="stable")]
        text, low, high, hashes = text[hit], low[hit], high[hit], hashes[hit]
        part, strings = (hashes >> np.uint64(32)).astype(np.int64) % parts, high - low + 1
        packed = _pack(part, parts, {
            "doc_id": ids[text], "key": keys[text], "start": (low - at[text]).astype("<i4"), "strings": strings.astype("u1"),
            "anchor": hashes.astype("<u4")})
        order = np.argsort(part, kind="stable")
        bounds = np.searchsorted(part[order], np.append(packed.column("part").to_numpy(), parts))
        pieces = [pa.compress(data[_each_from(low[mine], strings[mine] + LENGTH - 1)].tobytes(), "zstd", asbytes=True)
                  for mine in (order[a:b] for a, b in zip(bounds[:-1], bounds[1:]))]
        found = pa.Table.from_batches([packed.append_column("around", pa.array(pieces, pa.binary()))])
        # What is settled passes by the comparison, with the number of its own part.
        passing = _pack(settled["settled"] % parts, parts, {
            "settled": settled["settled"], "from": settled["from"].astype("<i4"), "to": settled["to"].astype("<i4")})
        both = pa.concat_tables([found, pa.Table.from_batches([passing])], promote_options="default")
        return both.select(["part", "doc_id", "key", "start", "strings", "anchor", "around", "settled", "from", "to"])

    def cut(bucket: pa.Table, ranges: pa.Table) -> pa.Table:
        key, begin, end = ((_joined(ranges, c, k) if ranges.num_rows else np.zeros(0, k)) for c, k in (("key", "<i8"), ("from", "<i4"), ("to", "<i4")))
        order = np.argsort(key, kind="stable")
        key, begin, end = key[order], begin[order], end[order]
        rows = []
        for doc_id, k, value in zip(*(bucket.column(c).to_pylist() for c in ("doc_id", "key", "text"))):
            own = np.frombuffer(value.encode(), np.uint8)
            edges = np.zeros(len(own) + 1, np.int64)
            mine = slice(*np.searchsorted(key, [k, k + 1]))
            np.add.at(edges, begin[mine], 1)
            np.add.at(edges, end[mine], -1)
            gone = np.cumsum(edges)[:-1] > 0
            rows.append((doc_id, len(own), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)), own[~gone].tobytes()))
        return pa.table({c: pa.array([r[i] for r in rows], t) for i, (c, t) in enumerate(
            (("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())))})

    def each(step):
        def run(table: pa.Table) -> pa.Table:
            return pa.Table.from_batches([step(table, parts)])
        return run

    places = texts.filter("doc_id is not null").mapInArrow(anchors, "part long, doc_id binary, key binary, count binary, anchor binary")
    shared = places.groupBy("part").applyInArrow(each(_shared_anchors), "part long, key binary, anchor binary")
    buckets = texts.withColumn("part", F.col("key") % parts)
    # Both uses of ``buckets`` read the same shuffle, so texts travel once.
    contexts = buckets.groupBy("part").cogroup(shared.groupBy("part")).applyInArrow(
        around, "part long, doc_id binary, key binary, start binary, strings binary, anchor binary, around binary, "
        "settled binary, from binary, to binary")
    ranges = contexts.groupBy("part").applyInArrow(each(_repeats), "part long, key binary, from binary, to binary")
    return buckets.groupBy("part").cogroup(ranges.groupBy("part")).applyInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
