"""Deterministic deduplication."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.operators.grouping import split_duplicate_candidates

Dedupe = Callable[[DataFrame, Sequence[str]], DataFrame]


def sortable_struct(columns: Sequence[str], *leading_exprs: str) -> Column:
    """Build a struct that sorts by the SQL in ``leading_exprs``, then by each column with nulls last."""
    fields = [f"{name} IS NULL AS {name}_is_null, {name}" for name in columns]
    return F.expr(f"struct({', '.join([*leading_exprs, *fields])})")


def keep_least(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts first. Null keys form one group.

    ``dropDuplicates`` would keep an arbitrary row. Both use an aggregation, so a hot key is
    reduced to one row per task before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in key]
    if not value_cols:
        return rows.distinct()
    min_rows = rows.groupBy(*key).agg(F.min(sortable_struct(value_cols)).alias("least"))
    return min_rows.selectExpr(
        *[name if name in key else f"least.{name}" for name in rows.columns]
    )


def keep_least_in_place(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate like :func:`keep_least`, optimised for wide rows with few duplicate keys.

    Scans the input three times, but shuffles only the possible duplicates.
    """
    candidates, unique_rows = split_duplicate_candidates(rows, key)
    return unique_rows.union(keep_least(candidates, key))


def flag_first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column], flag_col: str
) -> DataFrame:
    """Return all rows, with ``flag_col`` true for exactly one per key: the first by ``order_by``.

    A window over the key alone would send all rows of a hot key to one task. Instead, each input partition
    picks its own first row, and only those are ranked together; the other rows stay distributed.
    """
    local_window = Window.partitionBy(*key, "_part").orderBy(*order_by)
    final_window = Window.partitionBy(
        *key, F.when(~F.col(flag_col), F.col("_part"))
    ).orderBy(*order_by)
    return (
        rows.withColumn("_part", F.spark_partition_id())
        .withColumn(flag_col, F.row_number().over(local_window) == 1)
        .withColumn(
            flag_col, F.col(flag_col) & (F.row_number().over(final_window) == 1)
        )
        .drop("_part")
    )
