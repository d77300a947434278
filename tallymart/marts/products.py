"""The product marts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.cleaning.cleaners import product_categories
from tallymart.functions.money import amount, cents
from tallymart.marts.totals import compute_order_balances
from tallymart.operators.grouping import (
    cluster_within_partitions,
    apply_per_key,
    split_duplicate_candidates,
)
from tallymart.operators.joins import skew_join

_GROUP_COLUMNS = (
    "product_id",
    "product_category_name_english",
    "order_calculated_total",
    "order_paid_total",
)


def product_performance(line_facts: DataFrame, has_repeats: bool = True) -> DataFrame:
    """Aggregate order counts, customer counts and revenue by product, category and order totals.

    A product has one row per distinct pair of calculated and paid order totals, and revenue covers the
    whole order. Use :func:`product_performance_strict` for metrics that are additive across products.
    Set ``has_repeats=False`` to skip deduplication if lines are unique by order, product and English category.
    """
    # Deduplicating by order first leaves only one distinct count. Two would make Spark triple the rows.
    sales = line_facts.select(
        *_GROUP_COLUMNS, "order_id", "customer_id", "order_purchase_timestamp"
    )
    sales = sales.distinct() if has_repeats else sales
    return _add_revenue_metrics(
        sales.groupBy(*_GROUP_COLUMNS).agg(
            F.count("*").alias("number_of_orders"), *_customer_and_date_aggregates()
        )
    )


def product_performance_from_stored_lines(line_facts: DataFrame) -> DataFrame:
    """Compute :func:`product_performance` from stored line facts, skipping the shuffle for single-row groups."""
    duplicate_candidates, unique_lines = split_duplicate_candidates(
        line_facts, _GROUP_COLUMNS
    )
    grouped = cluster_within_partitions(
        apply_per_key(
            duplicate_candidates, "product_id", product_performance, sort=True
        ),
        "product_id",
    )
    single_row_metrics = unique_lines.select(
        *_GROUP_COLUMNS,
        F.lit(1).cast("bigint").alias("number_of_orders"),
        F.isnotnull("customer_id").cast("bigint").alias("number_of_customers"),
        F.col("order_purchase_timestamp").alias("first_sale_date"),
        F.col("order_purchase_timestamp").alias("last_sale_date"),
    )
    return grouped.unionByName(_add_revenue_metrics(single_row_metrics))


def _add_revenue_metrics(df: DataFrame) -> DataFrame:
    expected = F.col("order_calculated_total")
    actual = F.col("order_paid_total")
    order_count = F.col("number_of_orders")
    revenue_columns = {
        "total_revenue_expected": expected,
        "total_actual_revenue": actual,
        "expected_revenue_per_product": expected / order_count,
        "actual_revenue_per_product": actual / order_count,
    }
    return df.withColumns(revenue_columns).drop(expected, actual)


def product_performance_strict(
    orders: DataFrame, items: DataFrame, payments: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per product with its item revenue and its pro rata share of order payments."""
    lines = items.groupBy("order_id", "product_id").agg(
        F.count("*").alias("units"), F.sum(cents("total_price")).alias("line_cents")
    )
    order_paid_ratios = orders.join(
        compute_order_balances(items, payments), "order_id"
    ).select(
        "order_id",
        "customer_id",
        "order_purchase_timestamp",
        F.try_divide("paid_cents", "owed_cents").alias("share"),
    )
    sales = (
        skew_join(lines, order_paid_ratios, "order_id")
        .groupBy("product_id")
        .agg(
            F.sum("units").alias("units"),
            F.count("*").alias("number_of_orders"),
            *_customer_and_date_aggregates(),
            amount(F.zeroifnull(F.sum("line_cents"))).alias("expected_revenue"),
            amount(F.zeroifnull(F.sum(F.col("line_cents") * F.col("share")))).alias(
                "actual_revenue"
            ),
        )
    )
    categories = product_categories(products).withColumnRenamed(
        "category", "product_category_name_english"
    )
    return categories.join(sales, "product_id")


def _customer_and_date_aggregates() -> list[Column]:
    return [
        F.count_distinct("customer_id").alias("number_of_customers"),
        F.min("order_purchase_timestamp").alias("first_sale_date"),
        F.max("order_purchase_timestamp").alias("last_sale_date"),
    ]
