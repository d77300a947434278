"""Product sales rankings and ABC classification."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.cleaning.cleaners import product_categories
from tallymart.functions.money import amount, cents, total
from tallymart.functions.times import utc_month
from tallymart.operators.joins import skew_join
from tallymart.operators.sliced_window import SlicedWindow


def top_products_per_category(
    orders: DataFrame, items: DataFrame, products: DataFrame, top: int = 5
) -> DataFrame:
    """Return the ``top`` products per month and category by sales excluding freight, breaking ties by lowest id."""
    order_months = orders.select(
        "order_id", utc_month("order_purchase_timestamp").alias("purchase_month")
    ).dropna()
    sales = (
        skew_join(items, order_months, "order_id")
        .groupBy("product_id", "purchase_month")
        .agg(F.count("*").alias("units"), total("price").alias("sales_total"))
    )
    # Spark applies the limit within each task before the shuffle, so a large category is never sorted in full.
    rank_window = Window.partitionBy("purchase_month", "category").orderBy(
        F.desc("sales_total"), "product_id"
    )
    return (
        sales.join(product_categories(products), "product_id")
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top)
        .select(
            "purchase_month",
            "category",
            "position",
            "product_id",
            "units",
            "sales_total",
        )
    )


def abc_classes(
    items: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive sales and classify each by the cumulative sales share of higher-ranked products."""
    sales = (
        items.filter(F.isnotnull("product_id"))
        .groupBy("product_id")
        .agg(F.sum(cents("price")).alias("sales"))
        .filter(F.col("sales") > 0)
    )
    rank_window = SlicedWindow([], [F.desc("sales"), "product_id"])
    ranked = rank_window.with_sums(
        rank_window.slice(sales), sales=F.col("sales"), products=F.lit(1)
    )
    total_sales = F.col("total_sales").cast("decimal(20, 0)")
    preceding = (F.col("running_sales") - F.col("sales")).cast("decimal(20, 0)") * 100
    abc_class = (
        F.when(preceding < total_sales * a_percent, "A")
        .when(preceding < total_sales * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        amount("sales").alias("sales_total"),
        F.col("running_products").alias("position"),
        (F.col("running_sales") / F.col("total_sales")).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )
