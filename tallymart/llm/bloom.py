"""A size-bounded Bloom filter for dropping rows that cannot match before a join."""

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS_PER_KEY = 256
_MAX_BITS = 1 << 28
# Each of the three probes reads the hash at a different bit offset.
_SHIFTS = (0, 18, 36)


@dataclass(frozen=True)
class BloomFilter:
    """A broadcast Bloom filter, capped at 32 MB regardless of the number of keys.

    Beyond a few million keys the false positive rate rises, but there are never false negatives.
    """

    bits: Broadcast

    @classmethod
    def of(cls, hashes: DataFrame) -> "BloomFilter":
        """Build and broadcast a filter from a single column of well-mixed 64-bit hashes."""
        n_bits = min(
            1 << ((hashes.count() + 1) * _BITS_PER_KEY).bit_length(), _MAX_BITS
        )
        probes = [
            F.shiftrightunsigned(hashes[0], shift).bitwiseAND(n_bits - 1)
            for shift in _SHIFTS
        ]
        bits_df = hashes.select(F.explode(F.array(*probes)).alias("place"))
        words = (
            bits_df.groupBy(F.expr("place DIV 64"))
            .agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))"))
            .toArrow()
        )
        bits = np.zeros(n_bits // 64, np.int64)
        bits[words[0].to_numpy()] = words[1].to_numpy()
        return cls(hashes.sparkSession.sparkContext.broadcast(bits))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned hashes that the filter might contain."""
        bits = self.bits.value
        indices = np.arange(len(hashes))
        for shift in _SHIFTS:
            positions = (hashes >> shift).view(np.int64) & (64 * len(bits) - 1)
            matches = np.flatnonzero(bits[positions >> 6] >> (positions & 63) & 1)
            indices = indices[matches]
            hashes = hashes[matches]
        return indices
