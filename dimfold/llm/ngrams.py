"""Character n-grams of whole texts, hashed into a fixed number of buckets with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from dimfold.llm.words import mix, portions, utf8

#: What each byte counts as: letters (A-Z as a-z, every byte of a non-ASCII character), else a gap.
_CLASSES = np.zeros(256, np.uint64)
_CLASSES[0x80:] = np.arange(0x80, 0x100)
_CLASSES[ord("a"):ord("z") + 1] = _CLASSES[ord("A"):ord("Z") + 1] = np.arange(1, 27)


def subwords(column: pa.Array, sizes: tuple[int, ...], buckets: int) -> Iterator[np.ndarray]:
    """For each text, the bucket of every n-gram (``sizes`` bytes each) that lies in one word.

    An n-gram may begin or end with the gap beside its word, which tells prefixes and endings from
    inner parts.  Null and empty texts, and texts without letters, give none.
    """
    data, at = utf8(column)
    for i, j in portions(at):
        # A gap before, after and between texts keeps n-grams inside one text.
        own = np.arange(j - i).repeat(np.diff(at[i:j + 1]))
        codes = np.zeros(int(at[j] - at[i]) + j - i + max(sizes) + 1, np.uint64)
        codes[np.arange(len(own)) + own + 1] = _CLASSES[data[at[i]:at[j]]]
        bounds = at[i:j + 1] - at[i] + np.arange(j - i + 1)
        gap = codes == 0
        found, places = [], []
        rolled = codes[:-1] * np.uint64(256) + codes[1:]
        broken = np.zeros(len(rolled), bool)  # a gap lies inside
        for n in range(3, max(sizes) + 1):
            size = len(codes) - n + 1
            broken = broken[:size] | gap[n - 2:n - 2 + size]
            rolled = rolled[:size] * np.uint64(0x100000001B3) + codes[n - 1:]
            if n in sizes:
                where = np.flatnonzero(~broken)
                found.append((mix(rolled[where] + np.uint64(n)) % np.uint64(buckets)).astype(np.int32))
                places.append(np.searchsorted(where, bounds))
        for k in range(j - i):
            yield np.concatenate([f[p[k]:p[k + 1]] for f, p in zip(found, places)])
