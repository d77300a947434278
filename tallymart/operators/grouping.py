"""Shuffle optimisations for grouping and joining on long IDs. They affect the query plan, never the results."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.operators.frames import add_optimizer_barrier
from tallymart.operators.key_filter import KeyBloomFilter

# A key is considered hot if it has at least this many rows in the sample.
_SAMPLED_ROWS = 50
# At this fingerprint length, about 0.1% of a billion keys collide.
_FINGERPRINT_BITS = 40


def cluster_within_partitions(df: DataFrame, key: str) -> DataFrame:
    """Sort each partition by the key, so that repeated keys are adjacent and compress well."""
    # Without the barrier, Spark eliminates a sort that is followed by a shuffle.
    return add_optimizer_barrier(df.sortWithinPartitions(key))


def apply_per_key(
    df: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame],
    hot_key_threshold: int = 100_000,
    sized_by: DataFrame | None = None,
    sort: bool = False,
    ranged_by: str | None = None,
) -> DataFrame:
    """Apply ``transform``, which must process each key independently, with one shuffle for all its steps.

    Keys with more than about ``hot_key_threshold`` rows bypass that shuffle. For them, each step shuffles as
    usual, after partial aggregation. Detecting them takes one scan of ``df``, or of ``sized_by``, which can be
    given when ``df`` is expensive to compute. With ``sort``, :func:`cluster_within_partitions` is applied before
    the shuffle. If the transform also groups by another column, pass it as ``ranged_by`` to range-partition each
    of its values into as few tasks as possible.
    """
    sampled = (
        (sized_by or df)
        .select(key)
        .sample(min(_SAMPLED_ROWS / hot_key_threshold, 1.0), seed=0)
    )
    key_counts = sampled.groupBy(F.xxhash64(key).alias("_key_hash")).count()
    hot_keys = KeyBloomFilter.of(
        key_counts.filter(F.col("count") >= _SAMPLED_ROWS), "_key_hash"
    )

    def repartition_by_key(subset: DataFrame) -> DataFrame:
        shuffle_input = cluster_within_partitions(subset, key) if sort else subset
        return (
            shuffle_input.repartitionByRange(ranged_by, key)
            if ranged_by
            else shuffle_input.repartition(key)
        )

    if hot_keys.words.isEmpty():
        return transform(repartition_by_key(df))
    hot_df, regular_df = (
        subset.drop("_key_hash")
        for subset in hot_keys.split(df.withColumn("_key_hash", F.xxhash64(key)))
    )
    return transform(repartition_by_key(regular_df)).union(transform(hot_df))


def split_duplicate_candidates(
    df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible duplicates and rows whose key is definitely unique. Nulls compare as equal.

    Only key fingerprints are shuffled. In exchange, the input is scanned once eagerly and again for each
    output, so it must be deterministic.
    """
    fingerprinted = df.withColumn(
        "_fingerprint", F.shiftrightunsigned(F.xxhash64(*key), 64 - _FINGERPRINT_BITS)
    )
    duplicate_fingerprints = (
        fingerprinted.groupBy("_fingerprint").count().filter(F.col("count") > 1)
    )
    candidates, unique_rows = KeyBloomFilter.of(
        duplicate_fingerprints, "_fingerprint"
    ).split(fingerprinted)
    return candidates.drop("_fingerprint"), unique_rows.drop("_fingerprint")


def hash_key_if_unique(df: DataFrame, key: str) -> Column:
    """Return the key's 64-bit hash as a surrogate key, or the key itself if any hashes collide in ``df``."""
    key_hash = F.when(F.isnotnull(key), F.xxhash64(key))
    duplicate_hashes = (
        df.select(key_hash.alias("_hash"))
        .dropna()
        .groupBy("_hash")
        .count()
        .filter(F.col("count") > 1)
    )
    candidates, _ = KeyBloomFilter.of(duplicate_hashes, "_hash").split(
        df.select(key, key_hash.alias("_hash"))
    )
    collisions = (
        candidates.distinct().groupBy("_hash").count().filter(F.col("count") > 1)
    )
    return key_hash if collisions.isEmpty() else F.col(key)
