"""Prefilter joins with a Bloom filter, to avoid shuffling a wide table when only a few rows match."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.operators.joins import semi_join, anti_join
from tallymart.operators.lineage import materialize

# A filter has at most 2 ** 20 words of 64 bits. With five million keys, the false positive rate is about 1%.
_ADDRESS_BITS = 20
_BITS_PER_KEY = 4


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter over a key column, stored as a table of bounded size. It never gives false negatives.

    DataFrames probed against the filter must have a key column with the same name and type.
    """

    key: str
    words: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> KeyBloomFilter:
        """Build a filter from the key's non-null values."""
        grouped = rows.filter(F.isnotnull(key)).groupBy(_address(key).alias("_address"))
        return cls(
            key, materialize(grouped.agg(F.bit_or(_bloom_bit_mask(key)).alias("_word")))
        )

    def flag(self, rows: DataFrame, flag_col: str) -> DataFrame:
        """Add ``flag_col``, false where the key is definitely not in the filter. Does not shuffle ``rows``."""
        mask = _bloom_bit_mask(self.key)
        may_match = F.isnotnull(self.key) & F.col("_word").bitwiseAND(mask).eqNullSafe(
            mask
        )
        joined = rows.join(
            F.broadcast(self.words), _address(self.key) == F.col("_address"), "left"
        )
        return joined.select(*rows.columns, may_match.alias(flag_col))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches."""
        flagged = self.flag(rows, "_may_match")
        return flagged.filter("_may_match").drop("_may_match"), flagged.filter(
            "NOT _may_match"
        ).drop("_may_match")


def possible_matches(rows: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is null or occurs in ``few``, plus some false positives. Does not shuffle ``rows``."""
    flagged = KeyBloomFilter.of(few, key).flag(rows, "_may_match")
    return flagged.filter(F.col("_may_match") | F.isnull(key)).drop("_may_match")


def split_by_match(
    rows: DataFrame, few: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows exactly into those whose key occurs in ``few`` and the rest, shuffling only possible matches."""
    candidates, unmatched = KeyBloomFilter.of(few, key).split(rows)
    return semi_join(candidates, few, key), unmatched.union(
        anti_join(candidates, few, key)
    )


def _address(key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - _ADDRESS_BITS)


def _bloom_bit_mask(key: str) -> Column:
    bit_positions = (
        f"int(shiftright(xxhash64({key}), {6 * n}) & 63)" for n in range(_BITS_PER_KEY)
    )
    return F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
