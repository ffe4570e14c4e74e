"""Which tokens of two tokenizers stand for the same bytes, and how often over a whole corpus.

Both tokenizers cut a text's bytes; where both cut, a group of tokens ends.  The groups come from
merging the two sorted lists of token ends.  Binary searches along diagonals of the merge path cut the
merge into pieces of equal work, whatever the lengths of the texts and however unevenly the tokenizers
cut them.  A piece finds for every end the other side's token that it falls into, and numbers the groups
that close inside it; the numbers then continue from piece to piece, which stitches groups that cross a
border.

Counting is done per block of documents: a block knows its distinct id pairs, the corpus-wide counts
are one aggregate over all blocks' pairs, and every block gets back the counts of its own pairs only.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimfold.llm.encoding import PartEncoder, Rows, flat
from dimfold.llm.tables import bound_batches, materialize
from dimfold.llm.words import portions, utf8

#: Ends, of both sides together, that one piece of a merge takes.
PIECE = 1 << 15
#: Bytes of text that are aligned and counted together.
BLOCK = 2 << 20
_SPACE = 0x20
#: Bytes that are white space, or begin white space beyond ASCII.
_GAPS = np.zeros(256, bool)
_GAPS[[0x20, *range(0x09, 0x0E), *range(0x1C, 0x20), 0xC2, 0xE1, 0xE2, 0xE3]] = True


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves, the others take the characters from U+0100 on in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class TokenPair:
    """Token ids and token ends of text parts under a byte-level and a sentence-piece tokenizer."""

    def __init__(self, byte_level: str, pieces: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=pieces)
        self.guard = len(self.b.encode("\n"))
        values, vocabulary = byte_values(), {i: token for token, i in self.a.get_vocab(with_added_tokens=False).items()}
        known = [bytes(values.get(c, 0) for c in vocabulary.get(i, "")) for i in range(max(vocabulary) + 1)]
        self.bytes_a, self.bytes_b = Rows(np.uint8), Rows(np.uint8)
        self.apart = np.ones((256, 256), bool)
        for table, tokens in ((self.bytes_a, known), (self.bytes_b, [self._piece(i) for i in range(self.b.get_piece_size())])):
            table.extend(np.frombuffer(b"".join(tokens), np.uint8), np.array([len(t) for t in tokens]))
            for token in tokens:
                inside = np.frombuffer(token, np.uint8)
                self.apart[inside[:-1], inside[1:]] = False
        # Splitting rules look beyond one character at white space, apostrophes and other alphabets.
        plain = np.zeros(256, bool)
        plain[0x21:0x7F] = True
        plain[ord("'")] = False
        self.apart &= plain[:, None] & plain
        self.parts = PartEncoder(self.encode, outputs=4)

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, parts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and byte lengths of each part's tokens; none where the tokens do not give back the part."""
        texts = [p.decode() for p in parts]
        a = flat([e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)])
        # B puts a space before every text.  Before parts without one, a line feed keeps it away.
        spaced = [t[0] == " " for t in texts]
        b = self.b.encode([t[1:] if s else "\n" + t for t, s in zip(texts, spaced)], num_threads=1)
        b = flat([ids if s else ids[self.guard:] for ids, s in zip(b, spaced)])
        joined, sizes = np.frombuffer(b"".join(parts), np.uint8), np.fromiter(map(len, parts), np.int64, len(parts))
        lengths = []
        whole = np.ones(len(parts), bool)
        for (ids, n), table in ((a, self.bytes_a), (b, self.bytes_b)):
            made, length = table.take(ids)
            lengths.append(length)
            back = np.bincount(np.repeat(np.arange(len(parts)), n), length, len(parts)).astype(np.int64)
            same = back == sizes
            differ = made[np.repeat(same, back)] != joined[np.repeat(same, sizes)]
            same[np.repeat(np.flatnonzero(same), sizes[same])[differ]] = False
            whole &= same
        out = []
        for (ids, n), length in zip((a, b), lengths):
            keep = np.repeat(whole, n)
            out += [(ids[keep], n * whole), (length[keep].astype(np.uint32), n * whole)]
        return out


@lru_cache(maxsize=1)
def _tokenizers(byte_level: str, pieces: str) -> TokenPair:
    return TokenPair(byte_level, pieces)


def _spaced(data: np.ndarray, at: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts with a space before each, where they begin and end, and where their parts begin.

    A part begins with a single space between other characters, or between two characters that are
    ``apart``, side by side in no token: neither tokenizer merges across these.
    """
    n = len(at) - 1
    out = np.full(len(data) + n, _SPACE, np.uint8)
    out[np.arange(len(data)) + np.arange(1, n + 1).repeat(np.diff(at))] = data
    bounds = at + np.arange(n + 1)
    single = np.zeros(len(out) + 1, bool)
    single[1:-2] = (out[1:-1] == _SPACE) & ~_GAPS[out[2:]] & ~_GAPS[out[:-2]]
    single[1:-1] |= apart[out[:-1], out[1:]]
    single[bounds] = True
    return out, bounds, np.flatnonzero(single)


def merge_pieces(a: np.ndarray, b: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """Cuts of the sorted ``a`` and ``b`` into pieces that merge ``work`` values each, ``a`` first where equal."""
    diagonal = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        take = a[middle] <= b[diagonal[open_] - middle - 1]
        low[open_[take]], high[open_[~take]] = middle[take] + 1, middle[~take]
    return low, diagonal - low


def groups(a: np.ndarray, b: np.ndarray, work: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """The group, from 0, of every token that ends at ``a`` and of every token that ends at ``b``."""
    of_a, of_b = np.empty(len(a), np.int64), np.empty(len(b), np.int64)
    cut_a, cut_b = merge_pieces(a, b, work)
    closed = 0
    for i, k, j, m in zip(cut_a[:-1], cut_a[1:], cut_b[:-1], cut_b[1:]):
        ends_a, ends_b = a[i:k], b[j:m]
        into = j + np.searchsorted(ends_b, ends_a)  # the other side's token that each end falls into
        both = b[np.minimum(into, len(b) - 1)] == ends_a if len(b) else np.zeros(0, bool)
        before = np.concatenate([[0], np.cumsum(both)])
        of_a[i:k] = closed + before[:-1]
        of_b[j:m] = closed + before[np.searchsorted(ends_a, ends_b)]
        if i and m > j and a[i - 1] == b[j]:  # the last piece closed this token's group already
            of_b[j] -= 1
        closed += int(before[-1])
    return of_a, of_b


def _digits(ids: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decimal ``ids``, each followed by its character of ``after`` (0: none), and where each ends."""
    width = len(str(int(ids.max(initial=0)))) + 1
    text = np.empty((len(ids), width), np.uint8)
    text[:, -1] = after
    used = np.ones((len(ids), width), bool)
    used[:, -1] = after > 0
    rest = ids.astype(np.int64)
    for place in range(width - 2, -1, -1):
        text[:, place] = 48 + rest % 10
        used[:, place] = (rest > 0) | (place == width - 2)
        rest //= 10
    return text[used], np.cumsum(used.sum(axis=1))


def _written(ids_a: np.ndarray, ids_b: np.ndarray, of_a: np.ndarray, of_b: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``a1,a2|b1;a3|b2,b3`` for all groups, and where the text of each group in ``last`` ends."""
    n_a, n_b = np.bincount(of_a), np.bincount(of_b)
    ends = np.cumsum(n_a + n_b)
    ids, after = np.empty(len(ids_a) + len(ids_b), np.int64), np.full(len(ids_a) + len(ids_b), ord(","), np.uint8)
    ids[np.arange(len(ids_a)) + (np.cumsum(n_b) - n_b)[of_a]] = ids_a
    ids[np.arange(len(ids_b)) + np.cumsum(n_a)[of_b]] = ids_b
    after[ends - n_b - 1] = ord("|")
    after[ends - 1] = ord(";")
    after[ends[last] - 1] = 0
    text, at = _digits(ids, after)
    return text, at[ends[last] - 1]


def _counted(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of every group, and how often each stands in it."""
    keys, counts = np.unique(group << 32 | ids, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, counts


def _links(ids_a: np.ndarray, ids_b: np.ndarray, of_a: np.ndarray, of_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, id pair (A's in the upper half) and number of token pairs, for every pair of ids in a group."""
    group, a, times_a = _counted(of_a, ids_a)
    others, b, times_b = _counted(of_b, ids_b)
    sizes = np.bincount(others)
    each = sizes[group]
    before = np.cumsum(each) - each
    left = np.repeat(np.arange(len(a)), each)
    right = np.arange(len(left)) + np.repeat((np.cumsum(sizes) - sizes)[group] - before, each)
    return group[left], a[left] << 32 | b[right], times_a[left] * times_b[right]


_DELTAS = pa.Codec("zstd", 1)


def _pack(values: np.ndarray) -> bytes:
    return _DELTAS.compress(values.astype("<u4").tobytes(), asbytes=True)


def _unpack(packed: bytes, n: int) -> np.ndarray:
    return np.frombuffer(_DELTAS.decompress(packed, 4 * n, asbytes=True), "<u4").astype(np.int64)


_SCHEMA = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, block long, "
           "pairs array<struct<slot:int,a:int,b:int,documents:int>>, n_slots int, slots binary, times binary")
_NAMES = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "block", "pairs", "n_slots", "slots", "times"]


def _align_block(pair: TokenPair, data: np.ndarray, at: np.ndarray, block: int) -> list[pa.Array]:
    """One row per text; the first has the block's distinct id pairs, all have their own pairs' places among them."""
    n = len(at) - 1
    texts, bounds, cuts = _spaced(data, at, pair.apart)
    (ids_a, n_a), (long_a, _), (ids_b, n_b), (long_b, _) = pair.parts(texts, cuts)
    owner = np.searchsorted(bounds, cuts[:-1], "right") - 1
    broken = np.bincount(owner, n_a == 0, n).astype(bool) | (at[1:] == at[:-1])
    tokens = []
    for ids, lengths, of_part in ((ids_a, long_a, n_a), (ids_b, long_b, n_b)):
        text = owner.repeat(of_part)
        keep = ~broken[text]
        tokens.append((ids[keep].astype(np.int64), np.cumsum(lengths[keep], dtype=np.int64), text[keep]))
    (ids_a, ends_a, text_a), (ids_b, ends_b, text_b) = tokens
    of_a, of_b = groups(ends_a, ends_b)
    whole = np.flatnonzero(~broken)
    counts = {name: np.bincount(text, minlength=n) for name, text in (("n_a", text_a), ("n_b", text_b))}
    last = of_a[np.cumsum(counts["n_a"])[whole] - 1]  # every whole text ends with a group
    written, stops = _written(ids_a, ids_b, of_a, of_b, last)
    text_ends = np.zeros(n, np.int64)
    text_ends[whole] = stops
    counts["n_groups"] = np.zeros(n, np.int64)
    counts["n_groups"][whole] = np.diff(last, prepend=-1)

    group, codes, times = _links(ids_a, ids_b, of_a, of_b)
    distinct, slot = np.unique(codes, return_inverse=True)
    text = whole[np.searchsorted(last, group)]
    keys, where = np.unique(text * max(1, len(distinct)) + slot, return_inverse=True)
    times = np.bincount(where, times, len(keys)).astype(np.int64)
    text, slot = np.divmod(keys, max(1, len(distinct)))
    counts["n_links"] = np.bincount(text, times, n).astype(np.int64)
    documents = np.bincount(slot, minlength=len(distinct))
    item = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (np.arange(len(distinct)), distinct >> 32, distinct & 0xFFFFFFFF, documents)],
                                      ["slot", "a", "b", "documents"])
    pairs = pa.ListArray.from_arrays(pa.array([0] + [len(distinct)] * n, pa.int32()), item)
    at_pair = np.searchsorted(text, np.arange(n + 1))
    slots, often = [], []
    for i, j in zip(at_pair[:-1].tolist(), at_pair[1:].tolist()):
        slots.append(_pack(np.diff(slot[i:j], prepend=0)))
        often.append(_pack(times[i:j]))
    offsets = np.concatenate([[0], np.maximum.accumulate(text_ends)])
    strings = pa.Array.from_buffers(pa.large_string(), n, [None, pa.py_buffer(offsets), pa.py_buffer(written)]).cast(pa.string())
    columns = [pa.array(counts[c].astype(np.int64)) for c in ("n_a", "n_b", "n_groups", "n_links")]
    return [*columns, strings, pa.array(np.full(n, block)), pairs, pa.array(np.diff(at_pair).astype(np.int32)), pa.array(slots, pa.binary()),
            pa.array(often, pa.binary())]


def align(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``
    (pairs of an A and a B token in one group), and ``groups``, the ids of every group's tokens as
    ``a1,a2|b1;a3|b2,b3``.  The columns after these are for ``rate_links``.

    ``byte_level`` and ``pieces`` are paths of tokenizer files that every executor can read.  Texts are
    encoded with a space before them and without special tokens.  A null or empty text, and one whose
    tokens do not give back its bytes under both tokenizers, has no tokens: zeros and an empty string.
    Rows that repeat a doc_id are aligned each for itself.
    """
    bound_batches(docs.sparkSession)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, number = _tokenizers(byte_level, pieces), TaskContext.get().partitionId() << 40
        for batch in batches:
            data, at = utf8(batch.column("text"))
            for i, j in portions(at, BLOCK):
                found = _align_block(pair, data[at[i]:at[j]], at[i:j + 1] - at[i], number)
                number += 1
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(i, j - i), *found], _NAMES)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(blocks, _SCHEMA)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``documents``: how many documents hold the two ids linked; ``best``: no other
    ``b`` has more documents with this ``a``."""
    pairs = aligned.select(F.inline("pairs")).groupBy("a", "b").agg(F.sum("documents").alias("documents"))
    # Grouped by an A id there is a row for each linked B id, at most the size of B's vocabulary.
    return pairs.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))


def rate_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` rows with ``n_best``, the links whose pair is the most frequent of its A id in all
    documents (ties included), and ``count_sum``, the sum of their pairs' documents over all links.

    Other columns of ``aligned`` stay, but for those that only serve this step; drop long ones before.
    """
    private = ["block", "pairs", "n_slots", "slots", "times"]
    aligned = materialize(aligned, "aligned")
    asked = aligned.select("block", F.inline("pairs")).drop("documents")
    answers = asked.join(link_counts(aligned), ["a", "b"]).select(F.col("block").alias("asked_by"), "slot", "documents", "best")
    shown = [f for f in aligned.schema if f.name not in private]

    def rate(rows: pa.Table, counts: pa.Table) -> pa.Table:
        documents = np.zeros(len(counts) + 1, np.int64)
        best = np.zeros(len(counts) + 1, bool)
        slots = counts.column("slot").to_numpy()
        documents[slots], best[slots] = counts.column("documents").to_numpy(), counts.column("best").to_numpy()
        n_best, count_sum = [], []
        for n, packed, often in zip(*(rows.column(c).to_pylist() for c in ("n_slots", "slots", "times"))):
            own, times = np.cumsum(_unpack(packed, n)), _unpack(often, n)
            n_best.append(int(times[best[own]].sum()))
            count_sum.append(int((times * documents[own]).sum()))
        return rows.select([f.name for f in shown]).append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))

    schema = T.StructType([*shown, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])
    rows = aligned.drop("pairs")
    return rows.groupBy("block").cogroup(answers.groupBy("asked_by")).applyInArrow(rate, schema)
