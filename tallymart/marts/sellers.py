"""The seller mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.money import total
from tallymart.operators.joins import skew_join


def seller_performance(
    sellers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Aggregate sales metrics for every seller, excluding items with no matching order.

    ``late_share`` is the fraction of items handed to the carrier after their shipping deadline, among
    those where both timestamps are non-null.
    """
    is_late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    metrics = {
        "units": F.count("*"),
        "order_count": F.count_distinct("order_id"),
        "product_count": F.count_distinct("product_id"),
        "sales_total": total("price"),
        "freight_total": total("freight_value"),
    }
    sales = (
        skew_join(items, orders, "order_id")
        .groupBy("seller_id")
        .agg(
            *[metric.alias(name) for name, metric in metrics.items()],
            F.avg(is_late.cast("int")).alias("late_share")
        )
    )
    return (
        sellers.select("seller_id", "seller_state")
        .join(sales, "seller_id", "left")
        .fillna(0, list(metrics))
    )
