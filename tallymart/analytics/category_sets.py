"""Frequent itemsets of product categories, as candidates for bundles and promotions."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.cleaning.cleaners import product_categories
from tallymart.operators.joins import skew_join
from tallymart.operators.lineage import materialize


def frequent_category_sets(
    items: DataFrame,
    products: DataFrame,
    min_orders: int = 5,
    min_support: Fraction = Fraction(2, 1000),
) -> DataFrame:
    """Return every category set that occurs in at least ``min_orders`` orders and meets ``min_support``.

    Basket size is bounded by the number of categories, and FP-growth never enumerates a basket's subsets.
    """
    baskets = materialize(
        skew_join(
            items.filter(F.isnotnull("order_id")),
            product_categories(products),
            "product_id",
        )
        .groupBy("order_id")
        .agg(F.collect_set("category").alias("items"))
        .select("items")
    )
    n_baskets = baskets.count()
    min_count = max(min_orders, math.ceil(min_support * n_baskets))
    # Subtract half an order so floating-point rounding cannot drop an itemset exactly at the threshold.
    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / max(n_baskets, min_count))
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.filter(F.col("freq") >= min_count).select(
        F.array_join(F.array_sort("items"), ",").alias("categories"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("order_count"),
        (F.col("freq") / n_baskets).alias("support"),
    )
