"""Entry points for cleaning a directory of raw Parquet tables. Output goes to a new scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.cleaning import cleaners, jobs
from tallymart.cleaning.audit import audit_cleaning
from tallymart.cleaning.cities import standard_spellings
from tallymart.cleaning.export import CleanExport
from tallymart.cleaning.payment_files import ingest_payment_lines
from tallymart.cleaning.sampling import write_sample
from tallymart.sources import schemas
from tallymart.sources.raw import RawExport
from tallymart.sources.warehouse import Warehouse


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per order."""
    return jobs.ORDERS.run(
        RawExport.from_parquet(spark, data_dir), Warehouse.scratch(spark)
    )


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one standardised row per unique customer with a valid state code."""
    return jobs.CUSTOMERS.run(
        RawExport.from_parquet(spark, data_dir), Warehouse.scratch(spark)
    )


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed items with a valid price, adding ``total_price``."""
    return jobs.ORDER_ITEMS.run(
        RawExport.from_parquet(spark, data_dir), Warehouse.scratch(spark)
    )


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with their English category name and volume."""
    return jobs.PRODUCTS.run(
        RawExport.from_parquet(spark, data_dir), Warehouse.scratch(spark)
    )


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct payments with a non-null order ID and a positive value."""
    return jobs.PAYMENTS.run(
        RawExport.from_parquet(spark, data_dir), Warehouse.scratch(spark)
    )


def clean_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one standardised row per seller with a valid state code."""
    return jobs.SELLERS.run(
        RawExport.from_parquet(spark, data_dir), Warehouse.scratch(spark)
    )


def clean_customers_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one standardised row per customer account rather than per unique customer."""
    return CleanExport.from_parquet(spark, data_dir).accounts


def items_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join items, regardless of price, to their product attributes."""
    clean = CleanExport.from_parquet(spark, data_dir)
    return cleaners.items_with_products(
        clean.raw.read(schemas.ORDER_ITEMS), clean.products
    )


def ingest_payment_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the daily payment files, parsing well-formed records and quarantining the rest."""
    lines = RawExport.from_parquet(spark, data_dir).read(schemas.PAYMENT_LINES)
    return ingest_payment_lines(lines, Warehouse.scratch(spark))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw table's kept rows, and its quarantined rows by rejection reason."""
    return audit_cleaning(
        RawExport.from_parquet(spark, data_dir), Warehouse.scratch(spark)
    )


def sample_consistent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts by table and key for a deterministic 10% sample of orders and their related rows."""
    return write_sample(
        CleanExport.from_parquet(spark, data_dir), Warehouse.scratch(spark)
    )


def city_spelling_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard spelling of each city name in each zip prefix."""
    return standard_spellings(CleanExport.from_parquet(spark, data_dir).accounts)
