"""Token ids of many texts at once, with every distinct part of them encoded only once.

Texts are cut where a tokenizer never merges, so the parts' tokens are the text's.  Arrow numbers the
parts of a batch, only new ones are encoded, and numpy puts the ids together.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa


class Rows:
    """Rows of numbers, of any length each, in one array that grows."""

    def __init__(self, kind: type = np.uint32) -> None:
        self.values, self.starts = np.zeros(1 << 16, kind), np.zeros(1 << 12, np.int64)
        self.n = 0

    def extend(self, values: np.ndarray, sizes: np.ndarray) -> None:
        """Add rows of ``sizes`` numbers each, which stand one after the other in ``values``."""
        begin = int(self.starts[self.n])
        for name, need in (("values", begin + len(values)), ("starts", self.n + len(sizes) + 1)):
            held = getattr(self, name)
            if need > len(held):
                grown = np.zeros(max(need, 2 * len(held)), held.dtype)
                grown[:len(held)] = held
                setattr(self, name, grown)
        self.values[begin:begin + len(values)] = values
        self.starts[self.n + 1:self.n + 1 + len(sizes)] = begin + np.cumsum(sizes)
        self.n += len(sizes)

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of ``rows`` one after the other, and the length of each row."""
        begins = self.starts[rows]
        sizes = self.starts[rows + 1] - begins
        before = np.cumsum(sizes) - sizes
        return self.values[np.repeat(begins - before, sizes) + np.arange(int(sizes.sum()))], sizes


def flat(rows: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of ``rows`` one after the other, and the length of each row."""
    sizes = np.fromiter(map(len, rows), np.int64, len(rows))
    return np.fromiter(chain.from_iterable(rows), np.uint32, int(sizes.sum())), sizes


class PartEncoder:
    """Remembers what ``encode`` returns for every distinct part.

    ``encode`` takes new parts (bytes) and returns ``outputs`` pairs: the numbers of all parts one after
    the other, and how many each part has.
    """

    #: Bytes of parts remembered; beyond it the memory starts anew.
    MOST_BYTES = 8 << 20

    def __init__(self, encode: Callable[[list[bytes]], Sequence[tuple[np.ndarray, np.ndarray]]], outputs: int = 1) -> None:
        self.encode, self.outputs = encode, outputs
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.rows = [Rows() for _ in range(self.outputs)]
        self.held = 0

    def __call__(self, data: np.ndarray, cuts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each output, the numbers of all parts ``data[cuts[i]:cuts[i + 1]]`` and how many each has."""
        if self.held > self.MOST_BYTES:
            self._forget()
        parts = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)]).dictionary_encode()
        distinct = parts.dictionary.to_pylist()
        new = [p for p in distinct if p not in self.numbers]
        if new:
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
            self.held += sum(map(len, new))
            for rows, found in zip(self.rows, self.encode(new)):
                rows.extend(*found)
        numbers = np.fromiter((self.numbers[p] for p in distinct), np.int64, len(distinct))
        at = numbers[parts.indices.to_numpy(zero_copy_only=False)] if len(distinct) else np.zeros(0, np.int64)
        return [rows.take(at) for rows in self.rows]
