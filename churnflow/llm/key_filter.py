"""A filter of bounded size that lets tasks leave out keys nobody asks for.

The filter marks two bits for each 64-bit key.  It never denies a marked key
and passes few others; the exact answer comes from a join of what it lets
through.  Its size follows the number of keys up to ``MOST_BITS``.  Beyond
that it passes more, and the join after it has more to do.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: At least 1 MB and at most 128 MB, with 64 bits a key in between.
LEAST_BITS, MOST_BITS, BITS_PER_KEY = 1 << 23, 1 << 30, 64
#: Bits gathered by one group.
CHUNK_BITS = 1 << 19


class KeyFilter:
    def __init__(self, bits: np.ndarray):
        self.bits, self.last = bits, np.uint64(8 * len(bits) - 1)

    def _marked(self, place: np.ndarray) -> np.ndarray:
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Places of the ``keys`` (unsigned 64-bit) that may be marked."""
        found = np.flatnonzero(self._marked(keys & self.last))
        return found[self._marked((keys[found] >> np.uint64(32)) & self.last)]


def _gather(table: pa.Table) -> pa.Table:
    marks = np.zeros(CHUNK_BITS, bool)
    place = table.column("place").to_numpy()
    marks[place % CHUNK_BITS] = True
    bits = np.packbits(marks, bitorder="little").tobytes()
    return pa.table({"chunk": pa.array([int(place[0]) // CHUNK_BITS], pa.int64()), "bits": pa.array([bits], pa.binary())})


def key_filter(keys: DataFrame) -> KeyFilter:
    """A filter of the 64-bit integers in the column ``key``; ``keys`` is read twice."""
    size = LEAST_BITS
    wanted = BITS_PER_KEY * keys.count()
    while size < min(wanted, MOST_BITS):
        size *= 2
    bits = np.zeros(size // 8, np.uint8)
    places = keys.select(
        F.explode(F.array(*[k.bitwiseAND(F.lit(size - 1)) for k in (F.col("key"), F.shiftrightunsigned("key", 32))])).alias("place")
    ).distinct()
    chunks = places.groupBy(F.floor(F.col("place") / CHUNK_BITS)).applyInArrow(_gather, "chunk long, bits binary")
    for row in chunks.collect():
        low = row.chunk * CHUNK_BITS // 8
        bits[low : low + CHUNK_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return KeyFilter(bits)
