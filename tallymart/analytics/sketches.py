"""Approximate aggregations using mergeable sketches whose size does not grow with the row count."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.config import INACTIVE_AFTER_DAYS
from tallymart.functions.times import days_until, utc_date
from tallymart.operators.joins import skew_join


def _distinct_sketch(col_name: str, precision: int) -> Column:
    """Aggregate into a HyperLogLog sketch of 2**precision registers, hashing first so empty strings are counted."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(col_name), F.xxhash64(col_name)), precision
    )


def product_reach(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Count exact units and approximate distinct orders and customers (1.6% standard error) per product."""
    return (
        skew_join(items.filter(F.isnotnull("product_id")), orders, "order_id")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("units"),
            F.hll_sketch_estimate(_distinct_sketch("order_id", 12)).alias(
                "approx_orders"
            ),
            F.hll_sketch_estimate(_distinct_sketch("customer_id", 12)).alias(
                "approx_customers"
            ),
        )
    )


def order_value_quantiles(
    facts: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the paid total per state and overall (``all``), with at most 0.05% rank error."""
    quantiles = F.percentile_approx(
        "order_paid_total", [pct / 100 for pct in percentiles], accuracy=2_000
    )
    return (
        facts.rollup("customer_state")
        .agg(
            F.count("*").alias("order_count"),
            quantiles.alias("paid_value"),
            F.lit(list(percentiles)).alias("pct"),
        )
        .select(
            "customer_state", "order_count", F.inline(F.arrays_zip("pct", "paid_value"))
        )
        .select(
            F.coalesce("customer_state", F.lit("all")).alias("customer_state"),
            "pct",
            "order_count",
            "paid_value",
        )
    )


def best_sellers(
    items: DataFrame, min_share: float = 0.002, fan_in: int = 256
) -> DataFrame:
    """Return all products and sellers with at least ``min_share`` of units sold, and none with under half of that.

    Each task builds a frequent-items sketch with an error below a fifth of ``min_share``. The sketches are merged
    in ``fan_in`` groups first, so the final aggregation does not have to read one from every task.
    """
    max_tracked = round(20 / min_share)
    top_k = round(2 / min_share)
    keys = items.selectExpr(
        "stack(2, 'product', product_id, 'seller', seller_id) AS (kind, key_value)"
    ).dropna()
    merged = (
        keys.withColumn("shard", F.spark_partition_id() % fan_in)
        .groupBy("kind", "shard")
        .agg(
            F.count("*").alias("units"),
            F.expr(f"approx_top_k_accumulate(key_value, {max_tracked})").alias(
                "sketch"
            ),
        )
        .groupBy("kind")
        .agg(
            F.sum("units").alias("units"),
            F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        )
    )
    return (
        merged.select(
            "kind", "units", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
        )
        .filter(F.col("count") >= 0.75 * min_share * F.col("units"))
        .select(
            "kind",
            F.col("item").alias("key_value"),
            F.col("count").alias("approx_units"),
        )
    )


def active_customers(
    orders: DataFrame, end_date: date, lookback_days: int = INACTIVE_AFTER_DAYS
) -> DataFrame:
    """Compute rolling order and distinct customer counts for each day before ``end_date``.

    Each window covers that day and the preceding ``lookback_days``. Order counts are exact; customer counts have a
    standard error of 0.8%. Orders are scanned once into daily sketches, which are then merged for each window.
    """
    daily_sketches = (
        orders.withColumn("day", utc_date("order_purchase_timestamp"))
        .filter(F.isnotnull("customer_id") & (F.col("day") < end_date))
        .groupBy("day")
        .agg(
            F.count("*").alias("orders"),
            _distinct_sketch("customer_id", 14).alias("customers"),
        )
    )
    as_of_dates = days_until(
        "day", F.least(F.date_add("day", lookback_days + 1), F.lit(end_date))
    )
    rolling_counts = (
        daily_sketches.withColumn("as_of_date", F.explode(as_of_dates))
        .groupBy("as_of_date")
        .agg(
            F.sum("orders").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
    )
    calendar = daily_sketches.agg(
        F.explode(days_until(F.min("day"), F.lit(end_date))).alias("as_of_date")
    )
    return calendar.join(rolling_counts, "as_of_date", "left").fillna(0)
