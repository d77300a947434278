"""Entry points that run each analysis on a directory of raw Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymart.analytics import (
    category_sets,
    centrality,
    cohorts,
    identity,
    logistics,
    pairs,
    products,
    revenue,
    rfm,
    settlement,
    sketches,
)
from tallymart.cleaning.export import CleanExport
from tallymart.config import EXPORT_DATE
from tallymart.marts.export import MartExport
from tallymart.sources import schemas
from tallymart.sources.raw import RawExport


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts, person counts and amounts by month, state and payment status, with all subtotals."""
    return revenue.revenue_cube(
        MartExport.from_parquet(spark, data_dir).order_facts_strict()
    )


def daily_revenue_trend(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Return paid revenue per state and day, with seven-day rolling and cumulative totals."""
    return revenue.daily_revenue_trend(
        MartExport.from_parquet(spark, data_dir).order_facts_strict(), run_date
    )


def installment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instalment amounts due in each month."""
    clean = CleanExport.from_parquet(spark, data_dir)
    return revenue.installment_schedule(clean.purchases, clean.payments)


def seller_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's monthly share of payments for delivered orders, exact to the cent."""
    clean = CleanExport.from_parquet(spark, data_dir)
    return settlement.seller_settlements(clean.purchases, clean.items, clean.payments)


def aged_balances(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Return outstanding customer receivables and refunds due, by order age."""
    clean = CleanExport.from_parquet(spark, data_dir)
    return settlement.aged_balances(
        clean.purchases, clean.items, clean.payments, run_date
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per category and month."""
    clean = CleanExport.from_parquet(spark, data_dir)
    return products.top_products_per_category(
        clean.purchases, clean.items, clean.products
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by sales and assign ABC classes by cumulative share."""
    return products.abc_classes(CleanExport.from_parquet(spark, data_dir).items)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product pairs that share at least three orders, with their lift."""
    return pairs.bought_together(CleanExport.from_parquet(spark, data_dir).items)


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's PageRank in the co-purchase graph."""
    return centrality.copurchase_rank(CleanExport.from_parquet(spark, data_dir).items)


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets of categories that are frequently ordered together."""
    clean = CleanExport.from_parquet(spark, data_dir)
    return category_sets.frequent_category_sets(clean.items, clean.products)


def delivery_times_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery time statistics and late order counts by seller state and customer state."""
    clean = CleanExport.from_parquet(spark, data_dir)
    return logistics.delivery_times_by_route(
        clean.orders, clean.accounts, clean.items, clean.sellers
    )


def open_order_backlog(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Return the daily count, value and overdue count of orders awaiting delivery."""
    clean = CleanExport.from_parquet(spark, data_dir)
    return logistics.open_order_backlog(clean.orders, clean.items, run_date)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for each first-purchase cohort."""
    clean = CleanExport.from_parquet(spark, data_dir)
    return cohorts.cohort_retention(clean.purchases, clean.accounts)


def customer_status_by_month(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Count monthly customer transitions between the new, regular and inactive statuses."""
    return cohorts.status_moves_by_month(
        MartExport.from_parquet(spark, data_dir).order_facts(run_date), run_date
    )


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Return each customer's recency, frequency and monetary (RFM) quintile scores."""
    return rfm.rfm_scores(
        MartExport.from_parquet(spark, data_dir).customer_summary(run_date), run_date
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the accounts that belong to the same buyer."""
    return identity.identity_groups(
        RawExport.from_parquet(spark, data_dir).read(schemas.CUSTOMERS)
    )


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of orders and customers per product."""
    clean = CleanExport.from_parquet(spark, data_dir)
    return sketches.product_reach(clean.order_statuses, clean.items)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of paid order value, per state and overall."""
    return sketches.order_value_quantiles(
        MartExport.from_parquet(spark, data_dir).order_facts(EXPORT_DATE)
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent products and sellers (heavy hitters) in the order items, with estimated units."""
    return sketches.best_sellers(CleanExport.from_parquet(spark, data_dir).items)


def approx_active_customers(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Estimate, for each day, the number of customers who ordered in the trailing 90 days."""
    return sketches.active_customers(
        CleanExport.from_parquet(spark, data_dir).purchases, run_date
    )
