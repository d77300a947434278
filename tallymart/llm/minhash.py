"""MinHash signatures and Bayesian pruning of candidate pairs (BayesLSH).

Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search", VLDB 2012. Two
texts match on each MinHash value with a probability equal to their Jaccard similarity. A signature is a list of
*bands* of a few values each, and texts that match on an entire band form a candidate pair.
"""

import math
from dataclasses import dataclass

import numpy as np

from tallymart.llm.arrays import GOLDEN_GAMMA, mix64

# Each band is packed into a 64-bit integer. Truncating values can only add matches, so it causes no false negatives.
_BAND_VALUES = 5
_VALUE_BITS = 12
# Check the posterior after every 30 values.
_BANDS_PER_CHECK = 6


def prob_similarity_at_least(threshold: float, matches: int, n_compared: int) -> float:
    """Return the posterior probability, under a uniform prior, that the similarity is at least ``threshold``.

    The posterior is Beta(matches + 1, n_compared - matches + 1), whose tail is a binomial sum.
    """
    trials = n_compared + 1
    return sum(
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(matches + 1)
    )


@dataclass(frozen=True)
class MinHashScheme:
    """LSH parameters: the number of bands per signature and the minimum match count at each pruning check."""

    n_bands: int
    needed_matches: tuple[int, ...]

    @classmethod
    def for_threshold(cls, threshold: float, tolerance: float) -> "MinHashScheme":
        """Choose enough bands that a pair at the threshold shares none with probability at most ``tolerance``."""
        if not 0.6 <= threshold <= 1 or not 1e-7 <= tolerance < 1:
            raise ValueError(
                "the threshold must be between 0.6 and 1, and the tolerance between 1e-7 and 1"
            )
        n_bands = 1
        while (1 - threshold**_BAND_VALUES) ** n_bands > tolerance:
            n_bands += 1
        n_checks = math.ceil(n_bands / _BANDS_PER_CHECK)
        min_matches, matches = [], 0
        for check in range(1, n_checks + 1):
            while (
                prob_similarity_at_least(
                    threshold, matches, check * _BANDS_PER_CHECK * _BAND_VALUES
                )
                < tolerance
            ):
                matches += 1
            min_matches.append(matches)
        return cls(n_checks * _BANDS_PER_CHECK, tuple(min_matches))

    def signatures(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute a signature (one row of bands) for each non-empty group of shingle hashes."""
        truncated = (shingles >> 32).astype(np.uint32)
        permuted = np.empty(len(shingles), np.uint32)
        multipliers = (
            mix64(
                np.arange(1, self.n_bands * _BAND_VALUES + 1, dtype=np.uint64)
            ).astype(np.uint32)
            | 1
        )
        min_hashes = [
            np.minimum.reduceat(np.multiply(truncated, m, out=permuted), bounds[:-1])
            for m in multipliers
        ]
        values = np.column_stack(min_hashes) * GOLDEN_GAMMA >> (64 - _VALUE_BITS)
        shifts = np.arange(_BAND_VALUES, dtype=np.uint64) * _VALUE_BITS
        return (
            (values.reshape(-1, self.n_bands, _BAND_VALUES) << shifts)
            .sum(axis=2)
            .view(np.int64)
        )

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare signatures incrementally and drop candidate pairs that are unlikely to reach the threshold."""
        matches = np.zeros(len(left), np.int64)
        for check, min_matches in enumerate(self.needed_matches):
            for band in signatures.T[
                check * _BANDS_PER_CHECK : (check + 1) * _BANDS_PER_CHECK
            ]:
                diff_bits = band[left] ^ band[right]
                for value_index in range(_BAND_VALUES):
                    matches += (
                        diff_bits
                        & ((1 << _VALUE_BITS) - 1 << value_index * _VALUE_BITS)
                        == 0
                    )
            candidates = np.flatnonzero(matches >= min_matches)
            left = left[candidates]
            right = right[candidates]
            matches = matches[candidates]
        return left, right
