"""A sales star schema for dashboards: a fact table with customer, product, seller and date dimensions.

Every dimension has an unknown member with key 0, so items with unmatched foreign keys are still counted and inner
joins drop no sales.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.cleaning.export import CleanExport
from tallymart.functions.money import total
from tallymart.functions.times import utc_date
from tallymart.operators.concurrent import run_concurrently
from tallymart.operators.dedupe import keep_least
from tallymart.operators.frames import create_literal_df, union_all
from tallymart.operators.joins import skew_join
from tallymart.operators.sliced_window import SlicedWindow
from tallymart.sources import layout
from tallymart.sources.layout import Table
from tallymart.sources.warehouse import Warehouse

UNKNOWN_KEY = 0


def publish_star_schema(clean: CleanExport, warehouse: Warehouse) -> DataFrame:
    """Write and register the five tables, and return the facts: one row per order, product key and seller key.

    Surrogate keys are assigned in natural key order, so they are deterministic for a given export.
    """
    customers, products, sellers = run_concurrently(
        warehouse.spark,
        partial(
            _publish_dimension,
            warehouse,
            layout.CUSTOMER_DIMENSION,
            "customer",
            clean.accounts,
        ),
        partial(
            _publish_dimension,
            warehouse,
            layout.PRODUCT_DIMENSION,
            "product",
            _deduplicate_products(clean.products),
        ),
        partial(
            _publish_dimension,
            warehouse,
            layout.SELLER_DIMENSION,
            "seller",
            clean.sellers,
        ),
    )
    items = skew_join(
        skew_join(clean.items, products, "product_id", "left"),
        sellers,
        "seller_id",
        "left",
    )
    sales = (
        items.fillna(UNKNOWN_KEY, ["product_key", "seller_key"])
        .groupBy("order_id", "product_key", "seller_key")
        .agg(
            F.count("*").alias("units"),
            total("price").alias("sales_total"),
            total("freight_value").alias("freight_total"),
        )
    )
    orders = skew_join(clean.purchases, customers, "customer_id", "left").select(
        "order_id",
        "customer_key",
        _date_key(utc_date("order_purchase_timestamp")).alias("date_key"),
    )
    facts = skew_join(sales, orders, "order_id", "left").fillna(
        UNKNOWN_KEY, ["customer_key", "date_key"]
    )
    keys = ["order_id", "product_key", "seller_key", "customer_key", "date_key"]
    stored_facts = warehouse.replace(
        layout.SALES_FACTS, facts.select(*keys, "units", "sales_total", "freight_total")
    )
    warehouse.replace(layout.DATE_DIMENSION, _build_date_dimension(stored_facts))
    return stored_facts


def _deduplicate_products(products: DataFrame) -> DataFrame:
    """Keep the row whose English category sorts first for each product, consistent with the other marts."""
    category_col = "product_category_name_english"
    return keep_least(
        products.select(category_col, *products.drop(category_col).columns),
        ["product_id"],
    )


def _publish_dimension(
    warehouse: Warehouse, table: Table, subject: str, members: DataFrame
) -> DataFrame:
    """Write a dimension and return its natural and surrogate keys.

    Surrogate keys start at 1 and are assigned without moving all rows to a single partition.
    """
    natural_key = f"{subject}_id"
    surrogate_key = f"{subject}_key"
    window = SlicedWindow([], [natural_key])
    numbered = window.with_sums(window.slice(members), members=F.lit(1))
    known_members = numbered.select(
        F.col("running_members").alias(surrogate_key),
        natural_key,
        *members.drop(natural_key).columns,
    )
    unknown_member = create_literal_df(
        warehouse.spark, [(UNKNOWN_KEY,)], f"{surrogate_key} bigint"
    )
    return warehouse.replace(table, union_all([known_members, unknown_member])).select(
        natural_key, surrogate_key
    )


def _date_key(day: Column) -> Column:
    return F.year(day) * 10_000 + F.month(day) * 100 + F.day(day)


def _build_date_dimension(facts: DataFrame) -> DataFrame:
    """Build one row per day for the full years spanning all sales, since dashboards compare complete periods."""
    year = F.expr("int(date_key DIV 10000)")
    day = F.col("calendar_date")
    year_range = facts.filter(F.col("date_key") != UNKNOWN_KEY).agg(
        F.min(year).alias("first"), F.max(year).alias("last")
    )
    days = year_range.selectExpr(
        "explode(sequence(make_date(first, 1, 1), make_date(last, 12, 31))) AS calendar_date"
    )
    known_dates = days.select(
        _date_key(day).alias("date_key"),
        day,
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.trunc(day, "week").alias("week_start"),
        (F.weekday(day) + 1).alias("day_of_week"),
    )
    return union_all(
        [
            known_dates,
            create_literal_df(facts.sparkSession, [(UNKNOWN_KEY,)], "date_key int"),
        ]
    )
