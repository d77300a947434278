"""Data quality checks that run on a directory of raw Parquet tables. Output tables go to a new scratch warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.cleaning.export import CleanExport
from tallymart.cleaning.jobs import CLEANING_JOBS
from tallymart.config import EXPORT_TIME
from tallymart.functions.times import as_utc
from tallymart.marts.export import MartExport
from tallymart.operators.frames import row_counts
from tallymart.quality import (
    business_rules,
    orphans,
    prices,
    profile,
    reconciliation,
    references,
    reports,
    trends,
)
from tallymart.quality.mismatch_causes import mismatch_causes
from tallymart.sources import layout, schemas
from tallymart.sources.raw import RawExport
from tallymart.sources.warehouse import Warehouse


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return orders with no items."""
    clean = CleanExport.from_parquet(spark, data_dir)
    return Warehouse.scratch(spark).replace(
        layout.ORPHAN_ORDERS, orphans.orphan_orders(clean.orders, clean.items)
    )


def orphan_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return items with no matching order."""
    clean = CleanExport.from_parquet(spark, data_dir)
    return Warehouse.scratch(spark).replace(
        layout.ORPHAN_ITEMS, orphans.orphan_items(clean.items, clean.orders)
    )


def invalid_product_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return items with no match in the clean products table."""
    clean = CleanExport.from_parquet(spark, data_dir)
    issues = orphans.invalid_product_refs(clean.items, clean.products)
    return Warehouse.scratch(spark).replace(layout.INVALID_PRODUCT_REFS, issues)


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return payments with no matching order."""
    clean = CleanExport.from_parquet(spark, data_dir)
    issues = orphans.orphan_payments(clean.payments, clean.orders)
    return Warehouse.scratch(spark).replace(layout.ORPHAN_PAYMENTS, issues)


def invalid_product_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cause and affected sales for each invalid product id."""
    clean = CleanExport.from_parquet(spark, data_dir)
    return orphans.invalid_product_causes(
        clean.items, clean.products, clean.raw.read(schemas.PRODUCTS)
    )


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null or unmatched foreign keys across all tables, with suggested corrections."""
    clean = CleanExport.from_parquet(spark, data_dir)
    return references.broken_references(
        clean.order_statuses,
        clean.accounts,
        clean.items,
        clean.payments,
        clean.products,
        clean.sellers,
    )


def order_facts_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders excluded from the order mart, with the reason and the total paid."""
    clean = CleanExport.from_parquet(spark, data_dir)
    raw_customers = clean.raw.read(schemas.CUSTOMERS)
    return orphans.order_mart_exclusions(
        clean.order_statuses,
        clean.customers,
        raw_customers,
        clean.items,
        clean.payments,
    )


def payment_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return orders whose payment and item totals differ by more than a cent."""
    clean = CleanExport.from_parquet(spark, data_dir)
    issues = reconciliation.payment_mismatches(clean.items, clean.payments)
    return Warehouse.scratch(spark).replace(layout.PAYMENT_MISMATCHES, issues)


def payment_mismatch_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches as in :func:`payment_mismatch`, including orders with no payments or no items."""
    clean = CleanExport.from_parquet(spark, data_dir)
    return reconciliation.payment_mismatches(clean.items, clean.payments, strict=True)


def payment_mismatch_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return orders whose raw payment total differs from their item total by any amount."""
    clean = CleanExport.from_parquet(spark, data_dir)
    issues = reconciliation.exact_payment_mismatches(
        clean.items, clean.raw.read(schemas.PAYMENTS)
    )
    return Warehouse.scratch(spark).replace(layout.EXACT_PAYMENT_MISMATCHES, issues)


def payment_mismatch_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment mismatch with the data error that most likely caused it."""
    raw = RawExport.from_parquet(spark, data_dir)
    return mismatch_causes(raw.read(schemas.ORDER_ITEMS), raw.read(schemas.PAYMENTS))


def payment_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with missing payments, duplicate payment sequence numbers or double charges."""
    return reconciliation.payment_sequence_audit(
        CleanExport.from_parquet(spark, data_dir).payments
    )


def repeat_underpayers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with more than one underpaid order."""
    return reconciliation.repeat_underpayers(
        MartExport.from_parquet(spark, data_dir).order_facts_strict()
    )


def delivered_unpaid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return delivered orders whose payment values are all null; empty as long as payments are cleaned."""
    clean = CleanExport.from_parquet(spark, data_dir)
    issues = business_rules.delivered_unpaid(clean.orders, clean.payments)
    return Warehouse.scratch(spark).replace(layout.DELIVERED_UNPAID, issues)


def delivered_unpaid_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return delivered orders with no payments."""
    clean = CleanExport.from_parquet(spark, data_dir)
    issues = business_rules.delivered_unpaid_strict(clean.orders, clean.payments)
    return Warehouse.scratch(spark).replace(layout.DELIVERED_UNPAID_STRICT, issues)


def cancelled_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return cancelled orders that have a payment."""
    clean = CleanExport.from_parquet(spark, data_dir)
    issues = business_rules.cancelled_paid(clean.orders, clean.payments)
    return Warehouse.scratch(spark).replace(layout.CANCELLED_PAID, issues)


def order_timeline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lifecycle steps whose timestamps are out of sequence."""
    return business_rules.timeline_violations(
        CleanExport.from_parquet(spark, data_dir).orders
    )


def nonpositive_price_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items of known products with a zero or negative price."""
    clean = CleanExport.from_parquet(spark, data_dir)
    return prices.nonpositive_price_items(
        clean.raw.read(schemas.ORDER_ITEMS), clean.products
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items priced far from their product's median, e.g. because of a misplaced decimal point."""
    return prices.price_outliers(CleanExport.from_parquet(spark, data_dir).items)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, blank and distinct counts and the maximum length for every raw column."""
    return profile.column_profile(RawExport.from_parquet(spark, data_dir))


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in the raw tables and the columns in which their rows differ."""
    return profile.duplicate_key_conflicts(RawExport.from_parquet(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each clean table."""
    clean = CleanExport.from_parquet(spark, data_dir)
    return row_counts(
        {job.table.name: job.rows(clean) for job in CLEANING_JOBS}, "table_name"
    )


def weekly_issue_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly share of orders failing each check, with spikes flagged."""
    clean = CleanExport.from_parquet(spark, data_dir)
    return trends.weekly_issue_rates(clean.purchases, clean.items, clean.payments)


def dq_summary(
    spark: SparkSession, data_dir: str, run_time: datetime = EXPORT_TIME
) -> DataFrame:
    """Write and return the data quality summary row for this run."""
    clean = CleanExport.from_parquet(spark, data_dir)
    metrics = reports.compute_summary_metrics(
        clean.order_statuses,
        clean.customers,
        clean.items,
        clean.payments,
        clean.products,
    )
    summary = reports.quality_summary(metrics, F.lit(as_utc(run_time)))
    return Warehouse.scratch(spark).replace_partition(
        layout.QUALITY_SUMMARY, summary, run_time
    )


def issues_log(
    spark: SparkSession, data_dir: str, run_time: datetime = EXPORT_TIME
) -> DataFrame:
    """Write and return the issues log rows for this run."""
    clean = CleanExport.from_parquet(spark, data_dir)
    metrics = reports.compute_issue_metrics(
        clean.order_statuses, clean.items, clean.payments, clean.products
    )
    log_df = reports.issues_log(metrics, F.lit(as_utc(run_time)))
    return Warehouse.scratch(spark).replace_partition(
        layout.ISSUES_LOG, log_df, run_time
    )
