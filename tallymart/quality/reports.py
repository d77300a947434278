"""Data quality reports for a run: a single-row summary and an issues log with one row per issue type.

Both are built from a metrics DataFrame: a single row with one count column per metric.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.statuses import payment_status
from tallymart.operators.frames import sum_by, union_all
from tallymart.operators.joins import distinct_keys
from tallymart.quality.ledger import (
    issue_counts,
    is_complete,
    item_entries,
    build_ledger,
    payment_entries,
)

# Maps each summary column to its source metric.
SUMMARY_COLUMNS = {
    "total_orders_processed": "order_rows",
    "total_order_items_processed": "item_rows",
    "total_payments_processed": "payment_rows",
    "orphaned_orders_count": "orphan_orders",
    "orphaned_order_items_count": "orphan_order_items",
    "invalid_product_references_count": "invalid_product_refs",
    "orphaned_payments_count": "orphan_payments",
    "payment_mismatch_count": "payment_mismatch",
    "unpaid_orders_count": "unpaid",
    "overpaid_orders_count": "overpaid",
    "underpaid_orders_count": "underpaid",
    "delivered_but_unpaid_count": "delivered_unpaid",
    "cancelled_but_paid_count": "cancelled_paid",
}

# Maps each metric to its issue type and description in the issues log.
ISSUES = {
    "orphan_orders": (
        "orphaned_orders",
        "Orders exist without corresponding order items",
    ),
    "orphan_payments": (
        "orphaned_payments",
        "Payments reference orders that don't exist",
    ),
    "orphan_order_items": (
        "orphaned_order_items",
        "Order items reference orders that don't exist",
    ),
    "invalid_product_refs": (
        "invalid_product_references",
        "Order items reference products that don't exist",
    ),
    "payment_mismatch": (
        "payment_mismatches",
        "Calculated order total differs from paid amount",
    ),
    "delivered_unpaid": ("delivered_but_unpaid", "Delivered orders with no payments"),
    "cancelled_paid": ("cancelled_but_paid", "Cancelled orders with payments"),
}

_UNSETTLED_STATUSES = ("unpaid", "overpaid", "underpaid")


def quality_summary(metrics: DataFrame, run_time: Column) -> DataFrame:
    """Return the row counts of the cleaned tables and the count of each issue as a single row."""
    counts = [F.col(metric).alias(name) for name, metric in SUMMARY_COLUMNS.items()]
    return metrics.select(*counts, run_time.alias("job_run_timestamp"))


def issues_log(metrics: DataFrame, run_time: Column) -> DataFrame:
    """Return one row per issue type with its description and count, including zero counts."""
    issue_structs = [
        F.struct(
            F.lit(issue).alias("issue_type"),
            F.lit(description).alias("issue_description"),
            F.col(metric).alias("count"),
        )
        for metric, (issue, description) in ISSUES.items()
    ]
    return metrics.select(
        F.inline(F.array(*issue_structs)), run_time.alias("job_run_timestamp")
    )


def compute_metrics_from_tables(
    tables: Mapping[str, DataFrame], facts: DataFrame
) -> DataFrame:
    """Compute metrics from stored results: each metric table's row count and the order mart's payment status counts."""
    row_flags = [
        table.select(F.lit(1).alias(metric)) for metric, table in tables.items()
    ]
    return _sum_metrics(
        [*row_flags, facts.select(*_status_flags(F.col("payment_status")))]
    )


def compute_issue_metrics(
    orders: DataFrame, items: DataFrame, payments: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the issues log metrics directly from the cleaned tables."""
    ledger = build_ledger(orders, item_entries(items), payment_entries(payments))
    order_metrics = ledger.select(
        *[count.alias(name) for name, count in issue_counts().items()]
    )
    return _sum_metrics([order_metrics, invalid_product_counts(items, products)])


def compute_summary_metrics(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Compute the summary metrics directly from the cleaned tables, without building the order mart."""
    row_count_columns = ("order_rows", "item_rows", "payment_rows")
    status = F.when(is_complete(), payment_status("owed_cents", "paid_cents"))
    # Only unsettled orders need a customer_id; partial aggregation collapses the rest into one row before the shuffle.
    order_metrics = build_ledger(
        orders, item_entries(items), payment_entries(payments)
    ).select(
        F.when(status.isin(*_UNSETTLED_STATUSES), F.col("customer_id")).alias(
            "customer_id"
        ),
        *row_count_columns,
        *[count.alias(name) for name, count in issue_counts().items()],
        *_status_flags(status),
    )
    by_customer = sum_by(order_metrics, "customer_id")
    # Match the order mart's join fan-out: it has one row per customer record with the order's customer_id.
    holder_counts = customers.groupBy("customer_id").agg(F.count("*").alias("holders"))
    weighted = by_customer.join(holder_counts, "customer_id", "left").withColumns(
        {name: F.col(name) * F.col("holders") for name in _UNSETTLED_STATUSES}
    )
    return _sum_metrics(
        [
            weighted.drop("customer_id", "holders"),
            invalid_product_counts(items, products),
        ]
    )


def invalid_product_counts(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return the item count for each null or unknown product ID as ``invalid_product_refs``."""
    item_counts = items.groupBy("product_id").agg(
        F.count("*").alias("invalid_product_refs")
    )
    return item_counts.join(
        distinct_keys(products, "product_id"), "product_id", "left_anti"
    ).drop("product_id")


def _status_flags(status: Column) -> list[Column]:
    return [F.when(status == name, 1).alias(name) for name in _UNSETTLED_STATUSES]


def _sum_metrics(metric_dfs: Iterable[DataFrame]) -> DataFrame:
    combined = union_all(metric_dfs)
    return combined.agg(
        *[F.zeroifnull(F.sum(metric)).alias(metric) for metric in combined.columns]
    )
