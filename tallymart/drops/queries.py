"""Predefined queries that run the incremental jobs on raw Parquet tables, writing to new scratch folders."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallymart.cleaning.export import CleanExport
from tallymart.config import EXPORT_DATE, EXPORT_TIME
from tallymart.drops import issues
from tallymart.drops.audit import audit_drops
from tallymart.drops.order_mart import order_mart_changes, refresh_order_mart
from tallymart.drops.orders import status_history, upsert_order_drops
from tallymart.drops.payments import merge_payment_drops
from tallymart.drops.schedule import drop_days
from tallymart.operators.lineage import scratch_folder
from tallymart.sources import layout, schemas
from tallymart.sources.warehouse import Warehouse


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order after upserting all drops."""
    clean_export = CleanExport.from_parquet(spark, data_dir)
    path = scratch_folder(spark, "orders")
    days = drop_days(clean_export.order_updates)
    return upsert_order_drops(
        path, clean_export.orders, clean_export.order_updates, days
    ).read()


def payments_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct payment and its first drop date after merging all drops."""
    clean_export = CleanExport.from_parquet(spark, data_dir)
    path = scratch_folder(spark, "payments")
    days = drop_days(clean_export.raw.read(schemas.PAYMENT_LINES))
    return merge_payment_drops(
        path, clean_export.payments, clean_export.payment_updates, days
    ).read()


def drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted, updated, superseded, duplicate and rejected rows in each drop."""
    return audit_drops(CleanExport.from_parquet(spark, data_dir))


def order_facts_refresh(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Return the order mart after applying all drops."""
    clean_export = CleanExport.from_parquet(spark, data_dir)
    return refresh_order_mart(
        scratch_folder(spark, "order-mart"),
        clean_export,
        drop_days(clean_export.drop_dates),
        run_date,
    ).read()


def order_facts_changes(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Return the order mart rows that the drops insert, update or delete, along with the changed columns."""
    return order_mart_changes(CleanExport.from_parquet(spark, data_dir), run_date)


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's status history, with one row per status period."""
    clean_export = CleanExport.from_parquet(spark, data_dir)
    history = status_history(clean_export.order_statuses, clean_export.order_updates)
    return Warehouse.scratch(spark).replace(layout.ORDER_STATUS_HISTORY, history)


def catalog_schema_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean orders to a catalog table and append their updates, adding two columns by schema evolution."""
    clean_export = CleanExport.from_parquet(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(layout.ORDER_VERSIONS, clean_export.orders)
    return warehouse.append(layout.ORDER_VERSIONS, clean_export.order_updates)


def issues_log_history(
    spark: SparkSession, data_dir: str, export_time: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the issues log for the export and each subsequent day, with count changes between runs."""
    log = issues.extend_issues_log(
        CleanExport.from_parquet(spark, data_dir), Warehouse.scratch(spark), export_time
    )
    return issues.with_count_change(log)


def issue_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order's issues as resolved, open or new after the drops."""
    return issues.issue_resolution(CleanExport.from_parquet(spark, data_dir))
