"""Words of many texts at once, as NumPy arrays over the UTF-8 bytes of an Arrow column.

A word is a run of bytes other than space, tab and line ends. Each word and each run of
words has a 64-bit hash, so tasks compare passages without building strings. Two given
different passages share a hash once in 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at a time; a longer document is handled alone.
SLICE_BYTES = 1 << 22

_random = np.random.default_rng(20240304)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[[32, 9, 10, 11, 12, 13]] = 0
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15 | 1
_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of some texts: where each starts and ends in ``data``, its hash, and
    ``first``: the index of each text's first word, with the number of all words at the end."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def runs(self, n: int, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``n`` words from each word on, and whether they lie in one text."""
        h = self.hash if hashes is None else hashes
        total = np.zeros(len(h), np.uint64)
        for k in range(n):
            total *= np.uint64(_BASE)
            total[: len(h) - k] += h[k:]
        left = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(h))
        return mix(total), left >= n


def split(texts: pa.Array, fold: bool = False) -> Words:
    """Find and hash the words of a string array; ``fold`` hashes A-Z as a-z. Null has no words."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]] if buffer else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = _BYTE[data] != 0
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = offsets[offsets < len(data)]
    opens[edges] = inside[edges]  # a text may start right behind a word of the one before
    start = np.flatnonzero(opens)
    closes = np.zeros(len(data) + 1, bool)
    closes[1:] = inside[:-1] & (~inside[1:] | opens[1:])
    end = np.flatnonzero(closes)
    up, down = powers(len(data) + 1)
    sums = np.add.reduceat((_FOLDED if fold else _BYTE)[data] * up[: len(data)], start) if len(start) else np.zeros(0, np.uint64)
    return Words(data, start, end, mix(sums * down[start]), np.searchsorted(start, offsets))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``most`` bytes of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).cumsum()
        at = 0
        while at < batch.num_rows:
            done = sizes[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(sizes, done + most, side="right")))
            yield batch.slice(at, stop - at)
            at = stop
