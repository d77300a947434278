"""Customer marts: lifetime value, order frequency and status."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.money import total
from tallymart.functions.statuses import customer_status
from tallymart.functions.times import utc_date


def customer_summary(facts: DataFrame, run_date: date) -> DataFrame:
    """Aggregate the order mart to one row per customer, including all order statuses and undated orders."""
    history = facts.groupBy(
        "customer_id", "customer_unique_id", "customer_city", "customer_state"
    ).agg(*_order_history_aggregates())
    return _add_customer_metrics(history, run_date)


def customer_summary_strict(strict_facts: DataFrame, run_date: date) -> DataFrame:
    """Aggregate accounts to one row per ``customer_unique_id``, taking ``customer_state`` from the latest order."""
    purchased_at = F.col("order_purchase_timestamp")
    latest_first = F.struct(
        purchased_at.isNull(),
        -F.unix_micros(purchased_at),
        "order_id",
        "customer_state",
    )
    history = (
        strict_facts.filter(F.isnotnull("customer_unique_id"))
        .groupBy("customer_unique_id")
        .agg(
            F.min(latest_first)["customer_state"].alias("customer_state"),
            F.count_distinct("customer_id").alias("account_count"),
            *_order_history_aggregates(),
        )
    )
    return _add_customer_metrics(history, run_date)


def _order_history_aggregates() -> list[Column]:
    return [
        F.min("order_purchase_timestamp").alias("first_order_date"),
        F.max("order_purchase_timestamp").alias("last_order_date"),
        F.count("*").alias("total_orders"),
        total("order_paid_total").alias("total_lifetime_value"),
    ]


def _add_customer_metrics(history: DataFrame, run_date: date) -> DataFrame:
    total_orders = F.col("total_orders")
    last_order_date = utc_date("last_order_date")
    tenure_days = F.datediff(last_order_date, utc_date("first_order_date"))
    return history.withColumns(
        {
            "avg_order_value": F.col("total_lifetime_value") / total_orders,
            "days_as_customer": tenure_days,
            "avg_days_between_orders": F.try_divide(tenure_days, total_orders - 1),
            "customer_status": customer_status(
                total_orders, last_order_date, F.lit(run_date)
            ),
        }
    )
