"""Order and line item marts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.money import amount, cents
from tallymart.functions.statuses import payment_status
from tallymart.functions.times import utc_date
from tallymart.marts.totals import sum_owed_by_order, sum_paid_by_order
from tallymart.operators.frames import sum_by, union_all
from tallymart.operators.grouping import apply_per_key
from tallymart.operators.joins import distinct_keys, skew_join

_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_unique_id",
    "customer_city",
    "customer_state",
    "order_status",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
)
_PRODUCT_COLUMNS = (
    "product_id",
    "product_category_name",
    "product_category_name_english",
)


def aggregate_order_items(items: DataFrame) -> DataFrame:
    """Compute ``owed_cents``, ``item_rows`` and ``distinct_products`` for each order."""
    product_count = F.count_distinct("product_id")
    return sum_owed_by_order(
        items, F.count("*").alias("item_rows"), product_count.alias("distinct_products")
    )


def order_facts(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    run_date: date,
) -> DataFrame:
    """Return orders that have a customer, items and payments, with one row per order and account holder.

    ``year`` and ``month`` come from ``run_date``, so each partition of the stored mart is a full snapshot.
    Read a single partition and never aggregate across partitions.
    """
    complete_orders = orders.join(sum_paid_by_order(payments), "order_id").join(
        aggregate_order_items(items), "order_id"
    )
    return order_facts_from_totals(complete_orders, customers, run_date)


def order_facts_from_totals(
    orders: DataFrame, customers: DataFrame, run_date: date, *extra_cols: str
) -> DataFrame:
    """Build :func:`order_facts` from orders with precomputed ``paid_cents`` and :func:`aggregate_order_items` totals."""
    return _select_fact_columns(
        skew_join(orders, customers, "customer_id"), F.lit(run_date), *extra_cols
    )


def order_facts_strict(
    orders: DataFrame, accounts: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return exactly one row per order, even without payments or items, with the purchase ``year`` and ``month``."""
    orders_with_totals = orders.join(
        aggregate_order_items(items), "order_id", "left"
    ).join(sum_paid_by_order(payments), "order_id", "left")
    return _select_fact_columns(
        skew_join(orders_with_totals, accounts, "customer_id", "left"),
        utc_date("order_purchase_timestamp"),
    )


def days_to_delivery() -> Column:
    """Return the number of calendar days from purchase to delivery."""
    return F.datediff(
        utc_date("order_delivered_customer_date"), utc_date("order_purchase_timestamp")
    )


def is_late() -> Column:
    """Return whether an order was delivered after its estimated delivery date, or null if either date is null."""
    return utc_date("order_delivered_customer_date") > utc_date(
        "order_estimated_delivery_date"
    )


def _select_fact_columns(
    joined: DataFrame, partition_date: Column, *extra_cols: str
) -> DataFrame:
    return joined.select(
        *_ORDER_COLUMNS,
        amount("owed_cents").alias("order_calculated_total"),
        amount("paid_cents").alias("order_paid_total"),
        payment_status("owed_cents", "paid_cents").alias("payment_status"),
        F.zeroifnull("item_rows").alias("total_items_count"),
        F.zeroifnull("distinct_products").alias("unique_products_count"),
        days_to_delivery().alias("days_to_delivery"),
        F.year(partition_date).alias("year"),
        F.month(partition_date).alias("month"),
        *extra_cols,
    )


def aggregate_order_lines(items: DataFrame) -> DataFrame:
    """Aggregate items by order id and product id, keeping null keys.

    Summing the result by order gives the :func:`aggregate_order_items` totals.
    """
    return items.groupBy("order_id", "product_id").agg(
        F.sum(cents("total_price")).alias("owed_cents"),
        F.count("*").alias("item_rows"),
        F.isnotnull("product_id").cast("int").alias("distinct_products"),
    )


def get_complete_orders(
    orders: DataFrame, lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return orders that have :func:`aggregate_order_lines` rows and payments, summing both in a single shuffle."""
    payment_amounts = payments.select(
        "order_id",
        cents("payment_value").alias("paid_cents"),
        F.lit(1).alias("payment_rows"),
    )
    totals = sum_by(union_all([lines.drop("product_id"), payment_amounts]), "order_id")
    return orders.join(totals.dropna(subset=["item_rows", "payment_rows"]), "order_id")


def line_item_facts(
    facts: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    order_key: Column | None = None,
    has_repeats: bool = False,
) -> DataFrame:
    """Build the line item mart, with one row per order mart row, matched product and product category.

    ``lines`` is the output of :func:`aggregate_order_lines`. With ``has_repeats``, it may be the unaggregated
    items, which are deduplicated during the product join. If given, ``order_key`` replaces the order id as the
    join key and must map one-to-one to it.

    Totals are order-level. The narrow inputs have no duplicates, so the wide result is distinct without an
    extra shuffle.
    """
    order_key = (F.col("order_id") if order_key is None else order_key).alias(
        "order_key"
    )
    keyed_lines = lines.select(order_key, "product_id")
    product_dim = products.select(*_PRODUCT_COLUMNS).distinct()
    if has_repeats:
        matched_lines = apply_per_key(
            keyed_lines,
            "product_id",
            lambda df: df.distinct().join(product_dim, "product_id"),
            sort=True,
        )
    else:
        matched_lines = skew_join(keyed_lines, product_dim, "product_id")
    return skew_join(matched_lines, facts.select("*", order_key), "order_key").select(
        *_ORDER_COLUMNS,
        *_PRODUCT_COLUMNS,
        "order_calculated_total",
        "order_paid_total",
        "year",
        "month",
    )


def product_sales(
    orders: DataFrame, customers: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Build the product mart's input directly from :func:`get_complete_orders`, bypassing the line item mart.

    Accounts and English categories are deduplicated first, giving one row per order, product and category.
    """
    categories = products.select(
        "product_id", "product_category_name_english"
    ).distinct()
    matched_lines = skew_join(
        lines.select("order_id", "product_id"), categories, "product_id"
    )
    totals = {
        "order_calculated_total": amount("owed_cents"),
        "order_paid_total": amount("paid_cents"),
    }
    orders_with_customer = skew_join(
        orders, distinct_keys(customers, "customer_id"), "customer_id"
    )
    return skew_join(
        matched_lines, orders_with_customer.withColumns(totals), "order_id"
    )
