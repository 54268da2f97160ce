"""A count-min table of hashes over a whole corpus, small enough to send to every task.

Each task counts the hashes of its own texts by slot, and the counts of all tasks are
added up slot range by slot range. The finished table keeps two bits per slot: whether
its hashes came up once at most, fewer than 16 times, fewer than 256 times, or more.
Hashes that share a slot add up, so a count may be too high but never too low. The table
has a fixed size whatever the size of the corpus; a larger corpus only makes more of its
counts too high.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tickwork.llm import words

#: Slots as a power of two: 2**27 slots make a table of 32 MB.
SLOT_BITS = 27
#: Slot ranges, each added up by one task.
RANGE_BITS = 6
#: Hashes a task holds before it hands on their counts.
HELD = 1 << 22


class Levels:
    """Looks up how often hashes came up: 0 (once at most), 1 (under 16), 2 (under 256) or 3."""

    def __init__(self, table: np.ndarray, bits: int):
        self.table, self.bits = table, bits

    def of(self, hashes: np.ndarray) -> np.ndarray:
        slot = hashes >> np.uint64(64 - self.bits)
        return self.table[slot >> np.uint64(2)] >> (2 * (slot & np.uint64(3))).astype(np.uint8) & np.uint8(3)


def slots_for(hashes: int) -> int:
    """The power of two that gives each of ``hashes`` four slots or more, as far as tables go."""
    return min(SLOT_BITS + 1, max(16, (4 * hashes).bit_length()))


def count(texts: DataFrame, hashes_of: Callable[[pa.Array], np.ndarray], bits: int = SLOT_BITS, column: str = "text") -> Broadcast:
    """Count the hashes that ``hashes_of`` finds in ``column``; returns a broadcast :class:`Levels`."""
    low = bits - RANGE_BITS
    long_texts = texts.schema[column].dataType.typeName() == "string"

    def partial(batches):
        def rows(held):
            slots = np.sort(np.concatenate(held) >> np.uint64(64 - bits))
            cuts = np.searchsorted(slots, np.arange((1 << RANGE_BITS) + 1, dtype=np.uint64) << np.uint64(low))
            found = [(k, slots[a:b]) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
            steps = [zlib.compress(np.diff(part, prepend=np.uint64(k << low)).astype(np.uint32).tobytes(), 1) for k, part in found]
            return pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.int32()), pa.array(steps, pa.binary())], ["range", "steps"])

        held, size = [], 0
        for batch in words.slices(batches) if long_texts else batches:
            held.append(hashes_of(batch.column(column)))
            size += len(held[-1])
            if size >= HELD:
                yield rows(held)
                held, size = [], 0
        if size:
            yield rows(held)

    def total(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << low, np.int64)
        for batch in batches:
            for steps in batch.column("steps"):
                counts += np.bincount(np.frombuffer(zlib.decompress(steps.as_py()), np.uint32).cumsum(), minlength=1 << low)
        level = sum((counts >= least).astype(np.uint8) for least in (2, 16, 256)).reshape(-1, 4)
        packed = level[:, 0] | level[:, 1] << 2 | level[:, 2] << 4 | level[:, 3] << 6
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([packed.tobytes()], pa.binary())], ["range", "levels"])

    parts = texts.select(column).mapInArrow(partial, "range int, steps binary")
    table = np.zeros(1 << (bits - 2), np.uint8)
    for row in parts.groupBy("range").applyInArrow(total, "range int, levels binary").collect():
        table[row["range"] << (low - 2) : (row["range"] + 1) << (low - 2)] = np.frombuffer(row["levels"], np.uint8)
    return texts.sparkSession.sparkContext.broadcast(Levels(table, bits))
