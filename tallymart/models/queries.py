"""Entry points that run the models on a directory of raw Parquet tables.

The default cutoff dates are several weeks before the export date, so predictions can be backtested against actuals.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymart.cleaning.export import CleanExport
from tallymart.config import EXPORT_DATE
from tallymart.marts.export import MartExport
from tallymart.models.categories import suggest_categories
from tallymart.models.customers import cluster_customers, predict_inactivity
from tallymart.models.delivery import predict_late_deliveries
from tallymart.models.demand import forecast_demand
from tallymart.models.freight import estimate_freight
from tallymart.models.payments import score_payment_anomalies
from tallymart.models.recommendations import recommend_products
from tallymart.sources import schemas


def late_delivery_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 6, 1)
) -> DataFrame:
    """Predict the probability that each recent order arrives after its estimated delivery date."""
    clean = CleanExport.from_parquet(spark, data_dir)
    return predict_late_deliveries(
        clean.orders, clean.accounts, clean.items, clean.sellers, cutoff
    )


def freight_estimate_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 7, 1)
) -> DataFrame:
    """Estimate freight for items where it is missing and for a holdout set of recent items."""
    clean = CleanExport.from_parquet(spark, data_dir)
    return estimate_freight(
        clean.items,
        clean.products,
        clean.sellers,
        clean.order_statuses,
        clean.accounts,
        cutoff,
    )


def product_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for uncategorised products and for a holdout set of categorised ones."""
    clean = CleanExport.from_parquet(spark, data_dir)
    return suggest_categories(clean.raw.read(schemas.PRODUCTS), clean.products)


def customer_inactivity_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 7, 3)
) -> DataFrame:
    """Predict the probability that each customer places no order in the next 90 days."""
    return predict_inactivity(
        CleanExport.from_parquet(spark, data_dir).purchases, cutoff
    )


def customer_clusters(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Cluster customers into five segments by recency, order count and lifetime value."""
    return cluster_customers(
        MartExport.from_parquet(spark, data_dir).customer_summary(run_date), run_date
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 7, 1)
) -> DataFrame:
    """Recommend the top ten products that each customer has not yet purchased, ranked best first."""
    clean = CleanExport.from_parquet(spark, data_dir)
    return recommend_products(clean.purchases, clean.items, cutoff)


def category_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2025, 8, 4)
) -> DataFrame:
    """Return eight weeks of forecast and actual units for each category."""
    clean = CleanExport.from_parquet(spark, data_dir)
    return forecast_demand(clean.purchases, clean.items, clean.products, start)


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's payment anomaly score and top contributing feature."""
    clean = CleanExport.from_parquet(spark, data_dir)
    return score_payment_anomalies(
        clean.order_statuses, clean.items, clean.raw.read(schemas.PAYMENTS)
    )
