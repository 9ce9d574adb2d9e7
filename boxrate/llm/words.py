"""Words of Arrow text columns as 64-bit hashes, computed for whole batches with numpy.

A word is a longest run of word bytes. UTF-8 marks every byte of a non-ASCII
character with its high bit, so classes of ASCII characters can be tested per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
PIECE = 1 << 21
SLICE_BYTES = 4 << 20

#: Bytes of words that end at ASCII white space.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Each byte as it is, and with A-Z in lower case.
SAME = np.arange(256, dtype=np.uint8)
LOWER = SAME.copy()
LOWER[ord("A"):ord("Z") + 1] += 32


class Words(NamedTuple):
    """Words of a batch: word ``i`` spans ``starts[i]:ends[i]`` of ``data``; text ``t`` has words ``first[t]:first[t + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Index of the text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of a few megabytes of ``column``; a longer text stands alone."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(sizes):
            before = sizes[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, "right")))
            yield batch.slice(at, to - at)
            at = to


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2^64."""
    def of(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.cumprod(out)

    return of(BASE), of(pow(BASE, -1, 2**64))


def split(texts: pa.Array, word_bytes: np.ndarray = SPACED, letters: np.ndarray = SAME) -> Words:
    """Words of every text; null has none."""
    nothing, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    closed = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), nothing), nothing, space)
    offsets = np.frombuffer(closed.buffers()[1], np.int64)[closed.offset:closed.offset + len(closed) + 1]
    raw = closed.buffers()[2]
    data = letters[np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]]] if len(closed) else np.empty(0, np.uint8)
    edges = np.flatnonzero(np.diff(word_bytes[data].view(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + PIECE - 1, "right")))
        part = data[starts[at]:ends[to - 1]]
        power, inverse = _powers(max(PIECE, 1 << len(part).bit_length()))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part + np.uint64(1)) * power[:len(part)], out=sums[1:])
        lo, hi = starts[at:to] - starts[at], ends[at:to] - starts[at]
        hashes[at:to] = (sums[hi] - sums[lo]) * inverse[lo]
        at = to
    return Words(mixed(hashes), starts, ends, np.searchsorted(starts, offsets - offsets[0]), data)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, by the place of its first word."""
    if len(hashes) < size:
        return hashes[:0]
    out, width, block, reach = None, 0, hashes, 1
    while size:
        if size & 1:
            out = block if out is None else _joined(out, block, width)
            width += reach
        size >>= 1
        if size:
            block, reach = _joined(block, block, reach), 2 * reach
    return out


def _joined(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    """Hashes of runs made of a run in ``left``, ``width`` words long, and the run in ``right`` after it."""
    tail = right[width:]
    return mixed(left[:len(tail)] * np.uint64(BASE) + tail)
