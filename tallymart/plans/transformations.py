"""Second pipeline stage: build seven issue tables, four marts and two reports from five clean tables."""

from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.cleaning.cleaners import PAYMENT_COLUMNS
from tallymart.functions.times import as_utc
from tallymart.marts.customers import customer_summary
from tallymart.marts.orders import (
    order_facts_from_totals,
    line_item_facts,
    aggregate_order_lines,
)
from tallymart.marts.products import product_performance_from_stored_lines
from tallymart.marts.snapshots import write_snapshot
from tallymart.operators.concurrent import run_concurrently
from tallymart.operators.frames import sum_by
from tallymart.operators.grouping import apply_per_key, hash_key_if_unique
from tallymart.operators.joins import distinct_keys
from tallymart.operators.key_filter import possible_matches
from tallymart.operators.lineage import (
    cached,
    materialize,
    short_lived_shuffles,
    working_tables,
)
from tallymart.quality import reports
from tallymart.quality.ledger import (
    has_issues,
    is_complete,
    build_ledger,
    offending_rows,
    payment_entries,
)
from tallymart.quality.orphans import invalid_product_refs
from tallymart.sources import layout
from tallymart.sources.warehouse import Warehouse

INPUT_TABLES = (
    layout.ORDERS,
    layout.CUSTOMERS,
    layout.ORDER_ITEMS,
    layout.PRODUCTS,
    layout.PAYMENTS,
)

# Maps each data quality check to its output table.
ISSUE_TABLES = {
    "orphan_orders": layout.ORPHAN_ORDERS,
    "orphan_order_items": layout.ORPHAN_ITEMS,
    "invalid_product_refs": layout.INVALID_PRODUCT_REFS,
    "orphan_payments": layout.ORPHAN_PAYMENTS,
    "payment_mismatch": layout.PAYMENT_MISMATCHES,
    "delivered_unpaid": layout.DELIVERED_UNPAID,
    "cancelled_paid": layout.CANCELLED_PAID,
}
MART_TABLES = (
    layout.ORDER_FACTS,
    layout.LINE_ITEM_FACTS,
    layout.CUSTOMER_SUMMARY,
    layout.PRODUCT_PERFORMANCE,
)
OUTPUT_TABLES = (
    *MART_TABLES,
    *ISSUE_TABLES.values(),
    layout.QUALITY_SUMMARY,
    layout.ISSUES_LOG,
)


def run_transformations(warehouse: Warehouse, run_time: datetime) -> None:
    """Read ``INPUT_TABLES`` from the catalog, then write and register ``OUTPUT_TABLES``.

    To avoid recomputation, orders, items and payments are joined once into the ledger, which feeds both the
    checks and the order mart. Downstream marts read their upstream marts from storage, and the reports count
    rows in the written tables.

    The two fact tables keep one snapshot per month and the reports one partition per run time. A rerun
    overwrites only its own partitions. If any input is a sample, the outputs are marked as samples too.
    """
    run_time = as_utc(run_time)
    warehouse = replace(
        warehouse,
        is_sample=any(
            warehouse.version(table).get("is_sample") for table in INPUT_TABLES
        ),
    )
    orders, items, payments = map(
        warehouse.read, (layout.ORDERS, layout.ORDER_ITEMS, layout.PAYMENTS)
    )
    with short_lived_shuffles(warehouse.spark), working_tables(
        warehouse.spark, "zstd"
    ) as write_temp_table:
        sold_product_ids = write_temp_table(distinct_keys(items, "product_id"))
        payment_totals = sum_by(payment_entries(payments), "order_id")
        with cached(
            build_ledger(
                orders,
                _aggregate_item_totals(
                    items, hash_key_if_unique(sold_product_ids, "product_id")
                ),
                payment_totals,
            )
        ) as ledger:
            # Few orders have issues, so filtering the ledger once keeps the input to each check small.
            flagged = materialize(ledger.filter(has_issues()))
            order_facts, _ = run_concurrently(
                warehouse.spark,
                partial(_write_marts, warehouse, ledger, items, run_time.date()),
                partial(_write_issue_tables, warehouse, flagged, sold_product_ids),
            )
    _write_reports(warehouse, order_facts, run_time)


def _aggregate_item_totals(items: DataFrame, product: Column) -> DataFrame:
    """Sum line items per order, partitioned for the ledger join. ``product`` is only used for counting."""
    projected = items.select("order_id", product.alias("product_id"), "total_price")
    return apply_per_key(
        projected,
        "order_id",
        lambda df: sum_by(aggregate_order_lines(df).drop("product_id"), "order_id"),
        sort=True,
    )


def _write_issue_tables(
    warehouse: Warehouse, flagged: DataFrame, sold: DataFrame
) -> None:
    items, products, payments = map(
        warehouse.read, (layout.ORDER_ITEMS, layout.PRODUCTS, layout.PAYMENTS)
    )
    # Prefilter items and payments so the checks only join rows that may have an unmatched foreign key.
    unknown_orders = flagged.filter(F.isnull("order_rows"))
    prefilter = partial(possible_matches, few=unknown_orders, key="order_id")
    issues = offending_rows(
        flagged, prefilter(items), prefilter(payments.select(*PAYMENT_COLUMNS))
    )
    unknown_products = sold.join(products, "product_id", "left_anti")
    issues["invalid_product_refs"] = invalid_product_refs(
        possible_matches(items, unknown_products, "product_id"), products
    )
    writes = [
        partial(warehouse.replace, table, issues[check])
        for check, table in ISSUE_TABLES.items()
    ]
    run_concurrently(warehouse.spark, *writes)


def _write_marts(
    warehouse: Warehouse, book: DataFrame, items: DataFrame, run_date: date
) -> DataFrame:
    """Write the four marts and return this run's snapshot of the order mart."""
    customers, products = map(warehouse.read, (layout.CUSTOMERS, layout.PRODUCTS))
    order_facts = write_snapshot(
        warehouse,
        order_facts_from_totals(book.filter(is_complete()), customers, run_date),
        run_date,
    )

    def write_line_item_and_product_marts() -> None:
        order_key = hash_key_if_unique(book, "order_id")
        customer_key = hash_key_if_unique(customers, "customer_id")
        line_facts = line_item_facts(
            order_facts, items, products, order_key, has_repeats=True
        )
        stored_lines = warehouse.replace_partition(
            layout.LINE_ITEM_FACTS, line_facts, run_date.year, run_date.month
        )
        warehouse.replace(
            layout.PRODUCT_PERFORMANCE,
            _build_product_mart(stored_lines, order_key, customer_key),
        )

    def write_customer_mart() -> None:
        # A single shuffle both co-locates each customer's orders and range-partitions the output files by state.
        summary = apply_per_key(
            order_facts,
            "customer_id",
            partial(customer_summary, run_date=run_date),
            ranged_by="customer_state",
        )
        warehouse.replace(layout.CUSTOMER_SUMMARY, summary, rebalance=False)

    run_concurrently(
        warehouse.spark, write_line_item_and_product_marts, write_customer_mart
    )
    return order_facts


def _build_product_mart(
    line_facts: DataFrame, order_key: Column, customer_key: Column
) -> DataFrame:
    """Build the product mart. Orders and customers are only counted, so hashed keys can replace their ids."""
    sales = line_facts.select(
        "product_id",
        "product_category_name_english",
        "order_calculated_total",
        "order_paid_total",
        "order_purchase_timestamp",
        order_key.alias("order_id"),
        customer_key.alias("customer_id"),
    )
    return product_performance_from_stored_lines(sales)


def _write_reports(
    warehouse: Warehouse, order_facts: DataFrame, run_time: datetime
) -> None:
    row_count_tables = {
        "order_rows": layout.ORDERS,
        "item_rows": layout.ORDER_ITEMS,
        "payment_rows": layout.PAYMENTS,
    }
    dfs_by_metric = {
        metric: warehouse.read(table)
        for metric, table in (row_count_tables | ISSUE_TABLES).items()
    }
    metrics = materialize(
        reports.compute_metrics_from_tables(dfs_by_metric, order_facts)
    )
    summary = reports.quality_summary(metrics, F.lit(run_time))
    log_df = reports.issues_log(metrics, F.lit(run_time))
    run_concurrently(
        warehouse.spark,
        partial(warehouse.replace_partition, layout.QUALITY_SUMMARY, summary, run_time),
        partial(warehouse.replace_partition, layout.ISSUES_LOG, log_df, run_time),
    )
