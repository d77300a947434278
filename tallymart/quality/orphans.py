"""Find orphaned records and explain why the records they reference are missing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.money import amount, total
from tallymart.marts.totals import sum_paid_by_order
from tallymart.operators.frames import union_all
from tallymart.operators.joins import distinct_keys, skew_join, anti_join


def orphan_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return orders with no items."""
    return orders.join(distinct_keys(items, "order_id"), "order_id", "left_anti")


def orphan_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return items whose order id is null or unknown."""
    return anti_join(items, orders, "order_id")


def orphan_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Return payments with no matching order."""
    return anti_join(payments, orders, "order_id")


def invalid_product_refs(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return items whose product id is null or unknown, including products dropped during cleaning."""
    return anti_join(items, products, "product_id")


def invalid_product_causes(
    items: DataFrame, products: DataFrame, raw_products: DataFrame
) -> DataFrame:
    """Return the cause and affected sales for each product id reported by :func:`invalid_product_refs`."""
    affected_sales = (
        invalid_product_refs(items, products)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("item_count"),
            F.count_distinct("order_id").alias("order_count"),
            total("total_price").alias("sales_total"),
        )
    )
    raw_product_counts = raw_products.groupBy("product_id").agg(
        F.count("product_category_name").alias("categorised_rows")
    )
    cause = (
        F.when(F.isnull("product_id"), "null_id")
        .when(F.isnull("categorised_rows"), "unknown_product")
        .when(F.col("categorised_rows") == 0, "no_category")
        .otherwise("untranslated")
    )
    return affected_sales.join(raw_product_counts, "product_id", "left").select(
        "product_id", cause.alias("cause"), "item_count", "order_count", "sales_total"
    )


def order_mart_exclusions(
    orders: DataFrame,
    customers: DataFrame,
    raw_customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """Return orders excluded from the order mart, with the first applicable reason and the total paid."""
    customer_id_dfs = [
        raw_customers.select("customer_id", F.lit(False).alias("is_clean")),
        customers.select("customer_id", F.lit(True).alias("is_clean")),
    ]
    accounts = (
        union_all(customer_id_dfs)
        .groupBy("customer_id")
        .agg(F.bool_or("is_clean").alias("is_clean"))
    )
    orders_with_items = distinct_keys(items, "order_id").withColumn(
        "has_items", F.lit(True)
    )
    enriched_orders = orders.join(orders_with_items, "order_id", "left").join(
        sum_paid_by_order(payments), "order_id", "left"
    )
    reason = (
        F.when(F.isnull("customer_id"), "null_customer")
        .when(F.isnull("is_clean"), "unknown_customer")
        .when(~F.col("is_clean"), "customer_cleaned_away")
        .when(F.isnull("has_items"), "no_items")
        .when(F.isnull("paid_cents"), "no_payments")
    )
    classified_orders = skew_join(
        enriched_orders, accounts, "customer_id", "left"
    ).select(
        "order_id",
        "customer_id",
        reason.alias("reason"),
        amount(F.zeroifnull("paid_cents")).alias("paid_total"),
    )
    return classified_orders.filter(F.isnotnull("reason"))
