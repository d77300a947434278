"""Referential integrity checks across all tables, with suggested corrections for case and whitespace errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.operators.frames import union_all
from tallymart.operators.joins import distinct_keys, skew_join


def broken_references(
    orders: DataFrame,
    accounts: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
) -> DataFrame:
    """Return one row per foreign key column and null or unmatched value, with its row count and a ``suggested_id``.

    Unlike the daily run's checks, this also covers ``orders.customer_id`` and ``order_items.seller_id``.
    """
    foreign_keys = [
        ("orders", orders, "customer_id", accounts),
        ("order_items", items, "order_id", orders),
        ("order_items", items, "product_id", products),
        ("order_items", items, "seller_id", sellers),
        ("payments", payments, "order_id", orders),
    ]
    return union_all(
        find_unmatched_keys(child_df, parent_df, key).select(
            F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), "*"
        )
        for table, child_df, key, parent_df in foreign_keys
    )


def find_unmatched_keys(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return the ``key`` values in ``child_df`` missing from ``parent_df``, as ``key_value`` with their ``row_count``.

    ``suggested_id`` is the parent key that differs only in case and surrounding spaces, if there is exactly one.
    """
    parent_keys = distinct_keys(parent_df, key)
    normalized_key = F.lower(F.trim(key))
    suggestions = parent_keys.groupBy(normalized_key.alias("plain")).agg(
        F.when(F.count("*") == 1, F.min(key)).alias("suggested_id")
    )
    unmatched_keys = (
        child_df.groupBy(key)
        .agg(F.count("*").alias("row_count"))
        .join(parent_keys, key, "left_anti")
    )
    with_suggestions = skew_join(
        unmatched_keys.withColumn("plain", normalized_key), suggestions, "plain", "left"
    )
    return with_suggestions.select(
        F.col(key).alias("key_value"), "row_count", "suggested_id"
    )
