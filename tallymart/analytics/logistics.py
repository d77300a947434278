"""Delivery times and open order backlog."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.config import ABANDONED
from tallymart.functions.money import amount
from tallymart.functions.times import days_until, utc_date
from tallymart.marts.orders import days_to_delivery, is_late
from tallymart.marts.totals import sum_owed_by_order
from tallymart.operators.joins import skew_join


def delivery_times_by_route(
    orders: DataFrame, accounts: DataFrame, items: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Compute mean, median and 90th percentile delivery days and the late order count per state-to-state route.

    An order counts once for each state it ships from. The percentiles are exact, computed from a
    histogram with one row per route and number of days.
    """
    route_keys = ("seller_state", "customer_state")
    delivered = orders.filter(
        F.col("order_delivered_customer_date") >= F.col("order_purchase_timestamp")
    ).select(
        "order_id",
        "customer_id",
        days_to_delivery().alias("days"),
        is_late().alias("is_late"),
    )
    origins = (
        skew_join(items, sellers, "seller_id")
        .select("order_id", "seller_state")
        .distinct()
    )
    histogram = (
        skew_join(delivered, accounts, "customer_id")
        .join(origins, "order_id")
        .groupBy(*route_keys, "days")
        .agg(F.count("*").alias("orders"), F.count_if("is_late").alias("late"))
        .withColumn(
            "as_fast",
            F.sum("orders").over(Window.partitionBy(*route_keys).orderBy("days")),
        )
        .withColumn("all_orders", F.sum("orders").over(Window.partitionBy(*route_keys)))
    )
    percentiles = [
        F.min(
            F.when(
                F.col("as_fast") * 100 >= F.col("all_orders") * percent, F.col("days")
            )
        ).alias(name)
        for name, percent in (("median_days", 50), ("p90_days", 90))
    ]
    return histogram.groupBy(*route_keys).agg(
        F.sum("orders").alias("order_count"),
        (F.sum(F.col("days") * F.col("orders")) / F.sum("orders")).alias("avg_days"),
        *percentiles,
        F.sum("late").alias("late_orders"),
    )


def open_order_backlog(
    orders: DataFrame, items: DataFrame, end_date: date
) -> DataFrame:
    """Return the count, value and overdue count of undelivered orders for each day before ``end_date``.

    An order changes the backlog on at most three days, so the backlog is a running sum of those
    deltas, which avoids exploding every order into one row per day.
    """
    opened_date = utc_date("order_purchase_timestamp")
    closed_date = F.greatest(
        opened_date,
        F.coalesce(utc_date("order_delivered_customer_date"), F.lit(end_date)),
    )
    overdue_date = F.date_add(utc_date("order_estimated_delivery_date"), 1)
    intervals = (
        orders.filter(
            opened_date.isNotNull()
            & ~F.coalesce(F.col("order_status").isin(*ABANDONED), F.lit(False))
        )
        .join(sum_owed_by_order(items), "order_id", "left")
        .select(
            opened_date.alias("opened"),
            F.greatest(opened_date, F.least(overdue_date, closed_date)).alias(
                "overdue"
            ),
            closed_date.alias("closed"),
            F.zeroifnull("owed_cents").alias("cents"),
        )
    )
    deltas = intervals.selectExpr(
        "stack(3, opened, 1, cents, 0, overdue, 0, 0L, 1, closed, -1, -cents, -1) AS (day, orders, cents, overdue)"
    )
    # The window is unpartitioned, but runs over only one row per day.
    day_window = Window.orderBy("day")
    running_totals = (
        deltas.filter(F.col("day") < end_date)
        .groupBy("day")
        .agg(
            F.coalesce(F.lead("day").over(day_window), F.lit(end_date)).alias(
                "next_change"
            ),
            F.sum(F.sum("orders")).over(day_window).alias("open_orders"),
            amount(F.sum(F.sum("cents")).over(day_window)).alias("open_value"),
            F.sum(F.sum("overdue")).over(day_window).alias("overdue_orders"),
        )
    )
    backlog_date = F.explode(days_until("day", "next_change")).alias("backlog_date")
    return running_totals.select(
        backlog_date, "open_orders", "open_value", "overdue_orders"
    )
