"""Checks for non-positive and outlier item prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.cleaning.cleaners import items_with_products, with_total_price
from tallymart.functions.money import amount, cents
from tallymart.operators.joins import skew_join
from tallymart.operators.sliced_window import SlicedWindow


def nonpositive_price_items(raw_items: DataFrame, products: DataFrame) -> DataFrame:
    """Return items of known products with a zero or negative price."""
    # Unlike the filter on the rounded price, this predicate is pushed down, so the scan can skip most of the data.
    candidates = raw_items.filter(F.col("price") < 0.01)
    items = with_total_price(
        items_with_products(candidates, products).filter(F.col("price") <= 0)
    )
    return items.select(
        *raw_items.columns, "total_price", "product_category_name_english"
    )


def price_outliers(items: DataFrame, factor: int = 5, min_units: int = 5) -> DataFrame:
    """Return items priced more than ``factor`` times above or below their product's exact median price.

    Items without a positive price are excluded, as are products with fewer than ``min_units`` priced units.
    """
    price = F.col("price_cents")
    median = F.col("median_cents")
    priced_items = items.filter(
        F.isnotnull("product_id") & (F.col("price") > 0)
    ).withColumn("price_cents", cents("price"))
    return (
        skew_join(
            priced_items, _compute_median_prices(priced_items, min_units), "product_id"
        )
        .filter((price > median * factor) | (price * factor < median))
        .select(
            "order_id",
            "order_item_id",
            "product_id",
            "seller_id",
            "price",
            amount(median).alias("median_price"),
        )
    )


def _compute_median_prices(priced_items: DataFrame, min_units: int) -> DataFrame:
    """Compute each product's median from a price histogram, so no task has to hold all its prices in memory."""
    histogram = priced_items.groupBy("product_id", "price_cents").agg(
        F.count("*").alias("units")
    )
    price_window = SlicedWindow(["product_id"], ["price_cents"])
    running_units = F.col("running_units")
    total_units = F.col("total_units")
    # Matches the bucket containing the midpoint, or both adjacent buckets if it falls exactly on their boundary.
    is_median_bucket = (2 * (running_units - F.col("units")) <= total_units) & (
        2 * running_units >= total_units
    )
    return (
        price_window.with_sums(price_window.slice(histogram), units=F.col("units"))
        .filter(is_median_bucket & (total_units >= min_units))
        .groupBy("product_id")
        .agg(F.avg("price_cents").alias("median_cents"))
    )
