"""Hashes of words and of runs of bytes or words, for a whole Arrow column at a time.

A run's hash is the difference of two prefix sums of a polynomial, so any run costs the same.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
TEXTS_AT_ONCE = 256


def portions(batches: Iterable[pa.RecordBatch | pa.Array]) -> Iterator[pa.RecordBatch | pa.Array]:
    """The batches' rows, a few hundred at a time: as Python objects, the texts of a whole batch take several times its size."""
    for batch in batches:
        for low in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.slice(low, TEXTS_AT_ONCE)


def text_bytes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array, and where each text starts (one more for the end); null is empty."""
    texts = pa.concat_arrays([chunk.cast(pa.large_binary()) for chunk in column.chunks] or [pa.array([], pa.large_binary())])
    texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Runs:
    """Hashes of runs of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.powers(BASE, len(values)), out=self.sums[1:])

    @staticmethod
    def powers(base: int, count: int) -> np.ndarray:
        powers = np.full(count, base, np.uint64)
        powers[:1] = 1
        return np.cumprod(powers, out=powers)

    def every(self, length: int) -> np.ndarray:
        """The hash of each run of ``length`` values, by its start; empty if there are fewer."""
        count = max(0, len(self.sums) - length)
        return mixed((self.sums[length:length + count] - self.sums[:count]) * self.powers(INVERSE, count))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.powers(INVERSE, len(self.sums))[starts])


class Words:
    """The words of many texts: runs of bytes other than the six ASCII white-space characters."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        inside = ~WHITE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        self.starts = np.flatnonzero(inside & (~before | edge[:-1]))
        self.ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)
        values = BYTE_VALUES[LOWER] if lower else BYTE_VALUES
        self.hashes = Runs(values[data]).between(self.starts, self.ends)
        self.runs = Runs(self.hashes)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``length`` words from each word on, and whether they all lie in one text."""
        hashes = np.zeros(len(self.starts), np.uint64)
        found = self.runs.every(length)
        hashes[:len(found)] = found
        left = np.repeat(self.first[1:], self.counts) - np.arange(len(self.starts))
        return hashes, left >= length


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in one of the ranges."""
    change = np.bincount(starts, minlength=size + 1).astype(np.int64) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change[:size]) > 0
