"""Packing of tokenized documents by power-of-two decomposition.

Each document's tokens are cut into pieces whose lengths are powers of two, largest first.  Every
piece is a sequence of its own, so no sequence crosses documents and none needs padding.  Pieces of
equal length stand together in every partition, so training reads batches of one length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimfold.llm.encoding import PartEncoder, flat
from dimfold.llm.tables import bound_batches
from dimfold.llm.words import portions, utf8

LONGEST = 2048
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True


class WordTokenizer:
    """Token ids of texts, from a tokenizer that ignores white space and never merges across it.

    Texts are cut into words, and also between printable ASCII characters that the tokenizer's own
    splitting rule keeps apart.  Apostrophes are left out of that, since rules look beyond them.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        if self.tokenizer.encode("a b", add_special_tokens=False).ids != self.tokenizer.encode(" a  \n b ", add_special_tokens=False).ids:
            raise ValueError(f"{path} does not ignore white space")
        lower = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        self.apart = np.zeros((256, 256), bool)
        plain = [chr(c) for c in range(0x21, 0x7F) if c != ord("'")]
        for x in plain:
            for y in plain:
                self.apart[ord(x), ord(y)] = len(self.tokenizer.pre_tokenizer.pre_tokenize_str(lower(x + y))) == 2
        for token in self.tokenizer.get_added_tokens_decoder().values():
            inside = np.frombuffer(token.content.encode(), np.uint8)
            self.apart[inside[:-1], inside[1:]] = False
        self.parts = PartEncoder(self._encode)

    def _encode(self, parts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        return [flat([e.ids for e in self.tokenizer.encode_batch_fast([p.decode() for p in parts], add_special_tokens=False)])]

    def __call__(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts ``data[at[i]:at[i + 1]]`` one after the other, and how many each text has."""
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (_SPACES[data[:-1]] & ~_SPACES[data[1:]]) | self.apart[data[:-1], data[1:]]
        cut[at] = True
        cuts = np.flatnonzero(cut)
        [(ids, sizes)] = self.parts(data, cuts)
        before = np.concatenate([[0], np.cumsum(sizes)])
        return ids, np.diff(before[np.searchsorted(cuts, at)])


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def piece_lengths(tokens: int, longest: int = LONGEST) -> list[int]:
    """Powers of two, at most ``longest`` and largest first, that sum to ``tokens``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1, longest: int = LONGEST) -> DataFrame:
    """One row per piece: ``doc_id``, ``start`` (the document's tokens before it), ``length``,
    ``ids`` (its token ids as little-endian unsigned 32-bit integers), ``doc_tokens`` (tokens of
    the document), ``sequence_id`` and ``offset`` (0: a piece fills its sequence).

    ``tokenizer`` is the path of a tokenizer file that every executor can read; see ``WordTokenizer`` for
    what it must keep to.  Pieces are in order of length within each partition.  A document's
    tokens end with ``end_id``; a null or empty text is that token alone.  ``longest`` is a power
    of two.  Rows that repeat a doc_id are packed each for itself.
    """
    bound_batches(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(tokenizer)
        for batch in batches:
            data, at = utf8(batch.column("text"))
            for i, j in portions(at, 4 << 20):
                ids, sizes = encode(data[at[i]:at[j]], at[i:j + 1] - at[i])
                ids, sizes = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4"), sizes + 1
                lengths = [piece_lengths(n, longest) for n in sizes.tolist()]
                each = np.fromiter(map(len, lengths), np.int64, len(lengths))
                length = np.fromiter(chain.from_iterable(lengths), np.int64, int(each.sum()))
                ends = np.cumsum(length)
                starts = ends - length - np.repeat(np.cumsum(sizes) - sizes, each)
                pieces = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(np.concatenate([[0], 4 * ends]).astype(np.int32)), pa.py_buffer(ids)])
                docs_of = batch.column("doc_id").slice(i, j - i).take(pa.array(np.repeat(np.arange(j - i), each)))
                yield pa.RecordBatch.from_arrays([docs_of, pa.array(starts), pa.array(length), pieces, pa.array(np.repeat(sizes, each))],
                                                 ["doc_id", "start", "length", "ids", "doc_tokens"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = texts.mapInArrow(cut, "doc_id long, start long, length long, ids binary, doc_tokens long").sortWithinPartitions("length", "doc_id", "start")
    return pieces.select("*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
