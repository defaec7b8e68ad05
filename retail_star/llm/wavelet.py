"""A wavelet matrix over token ids: bit-planes with rank directories.

Plane by plane from the highest bit, the ids are split stably into those
with a 0 and those with a 1. The planes alone give back any id, count a token
in any prefix and find its k-th occurrence, without the ids themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Bits between two entries of a plane's rank directory.
BLOCK = 512


@dataclass
class WaveletMatrix:
    length: int
    zeros: list[int]
    planes: list[bytes]
    ranks: list[bytes]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        """``bits``: enough for the largest id."""
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        zeros, planes, ranks = [], [], []
        for level in range(bits - 1, -1, -1):
            ones = (ids >> level & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            per_block = np.add.reduceat(np.bitwise_count(packed), np.arange(0, len(packed), BLOCK // 8),
                                        dtype=np.uint32) if len(packed) else np.zeros(0, np.uint32)
            low = ids[~ones]
            zeros.append(len(low))
            planes.append(packed.tobytes())
            ranks.append(np.concatenate([[0], np.cumsum(per_block)]).astype("<u4").tobytes())
            ids = np.concatenate([low, ids[ones]])
        return cls(int(len(ids)), zeros, planes, ranks)

    def ids(self) -> np.ndarray:
        """All ids, from the lowest plane up."""
        found = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level, (zeros, plane) in enumerate(zip(reversed(self.zeros), reversed(self.planes))):
            ones = np.unpackbits(np.frombuffer(plane, np.uint8), count=self.length,
                                 bitorder="little").astype(bool)
            above = np.empty_like(found)
            above[~ones] = found[:zeros]
            above[ones] = found[zeros:] | found.dtype.type(1 << level)
            found = above
        return found.astype("<u4")

    def _ones(self, level: int, end: int) -> int:
        """Set bits of a plane before position ``end``."""
        block = end // BLOCK
        rank = int(np.frombuffer(self.ranks[level], "<u4")[block])
        rest = np.frombuffer(self.planes[level], np.uint8)[block * BLOCK // 8:(end + 7) // 8]
        return rank + int(np.unpackbits(rest, count=end - block * BLOCK, bitorder="little").sum())

    def access(self, at: int) -> int:
        """The id at position ``at``."""
        found = 0
        for level, zeros in enumerate(self.zeros):
            one = self.planes[level][at // 8] >> at % 8 & 1
            ones = self._ones(level, at)
            at = zeros + ones if one else at - ones
            found = found << 1 | one
        return found

    def _range(self, token: int, end: int) -> tuple[int, int]:
        start = 0
        for level, zeros in enumerate(self.zeros):
            low, high = self._ones(level, start), self._ones(level, end)
            one = token >> (len(self.zeros) - 1 - level) & 1
            start, end = (zeros + low, zeros + high) if one else (start - low, end - high)
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before position ``end`` (all by default)."""
        if token >> len(self.zeros):
            return 0
        start, stop = self._range(token, self.length if end is None else end)
        return stop - start

    def find(self, token: int, k: int) -> int:
        """Position of occurrence ``k`` (from 0) of ``token``."""
        if not 0 <= k < self.count(token):
            raise IndexError(f"token {token} has no occurrence {k}")
        at = self._range(token, self.length)[0] + k
        for level in range(len(self.zeros) - 1, -1, -1):
            one = at >= self.zeros[level]
            nth = at - self.zeros[level] if one else at
            low, high = 0, self.length
            while low < high:  # the smallest prefix with more than nth such bits
                middle = (low + high) // 2
                ones = self._ones(level, middle + 1)
                if (ones if one else middle + 1 - ones) > nth:
                    high = middle
                else:
                    low = middle + 1
            at = low
        return at
