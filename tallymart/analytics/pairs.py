"""Pairs of products that are bought together.

The number of pairs in an order is quadratic in its size, so one bulk order could dominate the job. Prefix
filtering avoids that and stays exact. If a pair needs ``n`` shared baskets, each product can exclude its
``n - 1`` largest: two products that meet the threshold still share a basket that neither excluded. Candidates
are generated from the remaining (prefix) baskets, and excluded baskets are only used to verify them.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.analytics.baskets import Baskets, is_large_basket, join_basket_partners
from tallymart.operators.joins import skew_join
from tallymart.operators.lineage import materialize


def bought_together(items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return the product pairs that share at least ``min_orders`` orders, with their lift."""
    baskets = Baskets.of(items)
    frequent_products = materialize(_frequent_products(baskets, min_orders))
    pairs = _with_shared_orders(
        _candidates(baskets.members, frequent_products, min_orders), baskets.members
    )
    lift = (
        F.col("orders_both")
        / F.col("a.orders")
        * baskets.orders.count()
        / F.col("b.orders")
    )
    return pairs.filter(F.col("orders_both") >= min_orders).select(
        F.col("a.product_id").alias("product_a"),
        F.col("b.product_id").alias("product_b"),
        "orders_both",
        F.col("a.orders").alias("orders_a"),
        F.col("b.orders").alias("orders_b"),
        lift.alias("lift"),
    )


def _frequent_products(baskets: Baskets, min_orders: int) -> DataFrame:
    """Return products with at least ``min_orders`` orders, with their excluded large baskets in ``aside``."""
    # Spark applies the limit within each task before the shuffle, so a best seller's baskets cannot skew a partition.
    size_window = Window.partitionBy("product").orderBy(F.desc("size"), "basket")
    excluded_baskets = (
        baskets.members.filter(is_large_basket())
        .withColumn("place", F.row_number().over(size_window))
        .filter(F.col("place") < min_orders)
        .groupBy("product")
        .agg(F.collect_list("basket").alias("aside"))
    )
    return (
        baskets.products.filter(F.col("orders") >= min_orders)
        .join(excluded_baskets, "product", "left")
        .withColumn("aside", F.coalesce("aside", F.array()))
    )


def _candidates(
    members: DataFrame, frequent_products: DataFrame, min_orders: int
) -> DataFrame:
    """Return pairs that could reach ``min_orders``, with ``product`` details in ``a`` and ``partner`` details in ``b``.

    ``seen`` counts the shared baskets that neither product excluded; ``unseen`` lists the baskets that either excluded.
    """
    joined = skew_join(members, frequent_products, "product")
    prefix_members = materialize(
        joined.filter(~F.array_contains("aside", F.col("basket"))).select(
            *members.columns
        )
    )
    pairs = (
        join_basket_partners(prefix_members, prefix_members)
        .filter(F.col("product") < F.col("partner"))
        .groupBy("product", "partner")
        .agg(F.count("*").alias("seen"))
    )
    details = frequent_products.select(
        "product", F.struct("product_id", "orders", "aside")
    )
    pairs = skew_join(pairs, details.toDF("product", "a"), "product")
    pairs = skew_join(pairs, details.toDF("partner", "b"), "partner")
    # A product with no excluded baskets is in no large basket, so it cannot be in any that the other product excluded.
    excluded = F.when(
        (F.size("a.aside") > 0) & (F.size("b.aside") > 0),
        F.array_union("a.aside", "b.aside"),
    )
    upper_bound = F.col("seen") + F.zeroifnull(F.array_size("unseen"))
    return pairs.withColumn("unseen", excluded).filter(upper_bound >= min_orders)


def _with_shared_orders(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Compute ``orders_both``. Each ``unseen`` basket contains one of the two products, so look up only the other."""
    lookup_key = F.when(
        F.array_contains("a.aside", F.col("basket")), F.col("partner")
    ).otherwise(F.col("product"))
    lookups = candidates.withColumn("basket", F.explode_outer("unseen")).withColumn(
        "member", lookup_key
    )
    large = members.filter(is_large_basket()).select(
        "basket", F.col("product").alias("member"), F.lit(1).alias("found")
    )
    return (
        skew_join(lookups, large, ["basket", "member"], "left")
        .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .agg((F.max("seen") + F.count("found")).alias("orders_both"))
    )
