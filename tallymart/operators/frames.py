"""Helpers for reshaping and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def sum_by(df: DataFrame, *key: str) -> DataFrame:
    """Group by the key and sum every other column, preserving column names."""
    return df.groupBy(*key).agg(
        *[F.sum(name).alias(name) for name in df.columns if name not in key]
    )


def add_optimizer_barrier(df: DataFrame) -> DataFrame:
    """Block predicate pushdown and column pruning, so all uses of ``df`` in a query can reuse one shuffle."""
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def apply_mapping(df: DataFrame, mapping: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Rename and cast by ``(source, target, type)``. Unlisted columns are dropped; failed casts yield null."""
    return df.select(
        *[
            df[source].try_cast(data_type).alias(target)
            for source, target, data_type in mapping
        ]
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals. Unlike ``createDataFrame``, reading it starts no Python workers."""
    structs = F.array(
        *[F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(structs.cast(f"array<struct<{schema}>>"))
    )


def row_counts(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return one row per DataFrame, including empty ones, with its name in ``label_col`` and its ``row_count``."""
    return union_all(
        df.agg(F.lit(name).alias(label_col), F.count("*").alias("row_count"))
        for name, df in dfs.items()
    )
