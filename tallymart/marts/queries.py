"""Entry points that build the marts from raw Parquet tables. Persisted marts are written to a new scratch warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.cleaning.export import CleanExport
from tallymart.config import EXPORT_DATE
from tallymart.functions.money import amount
from tallymart.marts import customers, products, sellers, totals
from tallymart.marts.export import MartExport
from tallymart.marts.snapshots import write_snapshot
from tallymart.marts.star import publish_star_schema
from tallymart.sources import layout
from tallymart.sources.warehouse import Warehouse


def order_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item total for each order, including freight."""
    owed = totals.sum_owed_by_order(CleanExport.from_parquet(spark, data_dir).items)
    return owed.select("order_id", amount("owed_cents").alias("calculated_total_oi"))


def payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment total for each order."""
    paid = totals.sum_paid_by_order(CleanExport.from_parquet(spark, data_dir).payments)
    return paid.select(
        "order_id", amount("paid_cents").alias("calculated_total_payments")
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amounts owed and paid for each order id."""
    clean = CleanExport.from_parquet(spark, data_dir)
    return totals.order_totals(clean.items, clean.payments)


def order_facts(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Build the order mart: customer, totals, payment status, item counts and delivery time."""
    facts = MartExport.from_parquet(spark, data_dir).order_facts(run_date)
    return write_snapshot(Warehouse.scratch(spark), facts, run_date)


def payment_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order mart rows by payment status."""
    facts = MartExport.from_parquet(spark, data_dir).order_facts(EXPORT_DATE)
    return facts.groupBy("payment_status").agg(F.count("*").alias("order_count"))


def order_line_item_facts(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Build the line item mart: the products in each order, with the customer and order totals."""
    lines = MartExport.from_parquet(spark, data_dir).line_item_facts(run_date)
    return Warehouse.scratch(spark).replace_partition(
        layout.LINE_ITEM_FACTS, lines, run_date.year, run_date.month
    )


def customer_summary(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Build the customer mart: lifetime value, order frequency and status."""
    summary = MartExport.from_parquet(spark, data_dir).customer_summary(run_date)
    return Warehouse.scratch(spark).replace(layout.CUSTOMER_SUMMARY, summary)


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product mart: order and customer counts and order-level revenue by product and order totals."""
    performance = MartExport.from_parquet(spark, data_dir).product_performance()
    return Warehouse.scratch(spark).replace(layout.PRODUCT_PERFORMANCE, performance)


def order_facts_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order mart with all orders included, partitioned by purchase month."""
    facts = MartExport.from_parquet(spark, data_dir).order_facts_strict()
    return Warehouse.scratch(spark).replace(layout.ORDER_FACTS_STRICT, facts)


def customer_summary_strict(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Build the customer mart per unique customer, across accounts and including unpaid orders."""
    facts = MartExport.from_parquet(spark, data_dir).order_facts_strict()
    summary = customers.customer_summary_strict(facts, run_date)
    return Warehouse.scratch(spark).replace(layout.CUSTOMER_SUMMARY_STRICT, summary)


def product_performance_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's item revenue and its pro rata share of order payments."""
    clean = CleanExport.from_parquet(spark, data_dir)
    return products.product_performance_strict(
        clean.orders, clean.items, clean.payments, clean.products
    )


def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's sales totals, order and product counts, and late shipment rate."""
    clean = CleanExport.from_parquet(spark, data_dir)
    return sellers.seller_performance(clean.sellers, clean.orders, clean.items)


def sales_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales fact table and its four dimensions, and return the fact table."""
    return publish_star_schema(
        CleanExport.from_parquet(spark, data_dir), Warehouse.scratch(spark)
    )
