"""Joins for potentially skewed keys.

None of them forces a broadcast. Spark broadcasts a side when its estimated or measured size is under
the session's threshold, and shuffles it otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# For each key type, a cheap one-to-one SQL function that is opaque to the optimiser.
_KEY_ENCODINGS = {
    "string": "binary",
    "long": "~",
    "integer": "~",
    "date": "unix_date",
    "timestamp": "unix_micros",
}


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of a key."""
    return df.select(key).filter(F.isnotnull(key)).distinct()


def skew_join(
    left: DataFrame, right: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions across tasks.

    Spark splits a skewed partition only if both sides are shuffled for the join itself and no later
    step relies on the join's partitioning. An aggregation by the same key just before or after the
    join silently prevents that. Joining on encoded keys gives the join its own partitioning.
    When both sides have one row per key, a plain join is cheaper and equally safe.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    key_aliases = {
        name: f"_other_{name}" for name in ([key] if isinstance(key, str) else key)
    }
    conditions = []
    for name, right_name in key_aliases.items():
        encoding = _KEY_ENCODINGS[left.schema[name].dataType.typeName()]
        conditions.append(F.expr(f"{encoding}({name}) = {encoding}({right_name})"))
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def semi_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``left`` whose key occurs in ``right``."""
    return skew_join(left, distinct_keys(right, key), key, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``left`` whose key is null or does not occur in ``right``."""
    return skew_join(left, distinct_keys(right, key), key, "left_anti")


def flag_unmatched(
    df: DataFrame, keys_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true where the key is null or missing from ``keys_df``, whose keys must be distinct."""
    return skew_join(
        df, keys_df.withColumn(flag_col, F.lit(False)), key, "left"
    ).fillna({flag_col: True})
