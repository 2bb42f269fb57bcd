"""A set of 64-bit hashes as a bitmap of bounded size, small enough to send to every worker."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the largest bitmap: 32 MB.
MOST_BITS = 1 << 28
_BLOCK_BITS = 1 << 16
#: Places that each member marks, taken from different bits of its hash.
_PROBES = 4


class HashFilter:
    """Tells whether a hash may be in the set: every member is found, and others are found now and then.

    The bitmap has 16 bits or more for each member until it reaches its largest size, so that at most one other hash in
    400 passes. Beyond that size more do, so what passes must be checked again by other means.
    """

    def __init__(self, hashes: DataFrame):
        """`hashes` has one column of longs; equal ones count once."""
        members = hashes.count()
        self.bits = min(MOST_BITS, max(_BLOCK_BITS, 1 << (16 * members).bit_length()))
        name, bits = hashes.columns[0], self.bits

        def mark(table: pa.Table) -> pa.Table:
            block = np.zeros(_BLOCK_BITS, dtype=bool)
            place = table["place"].to_numpy()
            block[place % _BLOCK_BITS] = True
            return pa.table({"block": [place[0] // _BLOCK_BITS], "marks": pa.array([np.packbits(block).tobytes()], pa.binary())})

        probes = F.array(*[F.expr(f"shiftright(`{name}`, {shift}) & {bits - 1}L") for shift in self._shifts()])
        places = hashes.select(F.explode(probes).alias("place")).distinct()
        blocks = places.groupBy(F.expr(f"place div {_BLOCK_BITS}")).applyInArrow(mark, "block long, marks binary").collect()
        self.marks = np.zeros(bits // 8, dtype=np.uint8)
        for block, marks in blocks:
            at = block * _BLOCK_BITS // 8
            self.marks[at : at + len(marks)] = np.frombuffer(marks, dtype=np.uint8)

    def _shifts(self) -> list[int]:
        return [i * (64 - self.bits.bit_length() + 1) // (_PROBES - 1) for i in range(_PROBES)]

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), dtype=bool)
        for shift in self._shifts():
            place = hashes >> np.uint64(shift) & np.uint64(self.bits - 1)
            found &= self.marks[place >> np.uint64(3)] << (place & np.uint64(7)).astype(np.uint8) & 0x80 != 0
        return found
