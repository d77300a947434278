"""Cleaning audit: every raw row is either in a clean table or quarantined with a rejection reason."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.cleaning import cleaners
from tallymart.operators.concurrent import run_concurrently
from tallymart.operators.frames import union_all
from tallymart.sources import schemas
from tallymart.sources.layout import INCONSISTENCIES, Table
from tallymart.sources.raw import RawExport
from tallymart.sources.schemas import RawTable
from tallymart.sources.warehouse import Warehouse

_RULES = {
    schemas.ORDERS: cleaners.ORDER_RULES,
    schemas.CUSTOMERS: cleaners.CUSTOMER_RULES,
    schemas.ORDER_ITEMS: cleaners.ITEM_RULES,
    schemas.PRODUCTS: cleaners.PRODUCT_RULES,
    schemas.PAYMENTS: cleaners.PAYMENT_RULES,
    schemas.SELLERS: cleaners.SELLER_RULES,
}


def quarantine_table(source: RawTable) -> Table:
    """Return the quarantine table for a raw table's rejected rows."""
    return Table(INCONSISTENCIES, f"rejected_{source.folder}")


def rejected_rows(raw: RawExport, source: RawTable) -> DataFrame:
    """Return the rows rejected by cleaning, with their raw values and the reason in ``outcome``."""
    df = raw.read(source)
    if source == schemas.PRODUCTS:
        df = cleaners.with_translation(df, raw.read(schemas.CATEGORY_TRANSLATION))
    return _RULES[source].rejected(df).select(*source.types, "outcome")


def audit_cleaning(raw: RawExport, warehouse: Warehouse) -> DataFrame:
    """Write the quarantine tables and count each source's rows by outcome, including ``kept``."""
    deltas = run_concurrently(
        warehouse.spark,
        *[partial(_quarantine_and_count, raw, source, warehouse) for source in _RULES],
    )
    counts = (
        union_all(deltas)
        .groupBy("table_name", "outcome")
        .agg(F.sum("rows").alias("row_count"))
    )
    return counts.filter(F.col("row_count") > 0)


def _quarantine_and_count(
    raw: RawExport, source: RawTable, warehouse: Warehouse
) -> DataFrame:
    """Write a source's quarantine table and return row count deltas by outcome.

    Each raw row adds 1 to ``kept``. Each quarantined row subtracts 1 from ``kept`` and adds 1 to its own outcome.
    """
    quarantined = warehouse.replace(
        quarantine_table(source), rejected_rows(raw, source)
    )
    raw_counts = raw.read(source).selectExpr("'kept' AS outcome", "1 AS rows")
    adjustments = quarantined.selectExpr(
        "stack(2, 'kept', -1, outcome, 1) AS (outcome, rows)"
    )
    return raw_counts.union(adjustments).withColumn("table_name", F.lit(source.name))
