"""Revenue aggregates for dashboards and expected cash flow from instalments."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.money import amount, cents, total
from tallymart.functions.times import days_until, utc_date, utc_month
from tallymart.operators.joins import skew_join

# Instalment counts above this are treated as data entry errors.
MAX_INSTALLMENTS = 120


def revenue_cube(strict_facts: DataFrame) -> DataFrame:
    """Aggregate orders, distinct persons and amounts over every combination of month, state and payment status.

    Rolled-up dimensions are labelled ``all``, and null values ``unknown``.
    """
    dimensions = ("purchase_month", "customer_state", "payment_status")
    month = F.substring(
        utc_date("order_purchase_timestamp").cast("string"), 1, len("yyyy-MM")
    )
    return (
        strict_facts.withColumn("purchase_month", month)
        .fillna("unknown", dimensions)
        .cube(*dimensions)
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("customer_unique_id").alias("person_count"),
            total("order_calculated_total").alias("owed_total"),
            total("order_paid_total").alias("paid_total"),
        )
        .fillna("all", dimensions)
    )


def daily_revenue_trend(strict_facts: DataFrame, end_date: date) -> DataFrame:
    """Return each state's daily, rolling and cumulative paid revenue from its first purchase until ``end_date``.

    Orders are first aggregated to one row per state and day, so window size is bounded by the number of days.
    """
    day_window = Window.partitionBy("customer_state").orderBy("sale_date")
    sales = (
        strict_facts.withColumn("sale_date", utc_date("order_purchase_timestamp"))
        .filter(F.isnotnull("customer_state") & (F.col("sale_date") < end_date))
        .groupBy("customer_state", "sale_date")
        .agg(
            F.count("*").alias("orders"), F.sum(cents("order_paid_total")).alias("paid")
        )
        .withColumn(
            "next_sale",
            F.coalesce(F.lead("sale_date").over(day_window), F.lit(end_date)),
        )
    )
    # Fill date gaps: each day with sales also generates rows for the following days without sales.
    gap_filled = sales.select(
        "customer_state",
        "orders",
        "paid",
        F.posexplode(days_until("sale_date", "next_sale")).alias("gap", "sale_date"),
    )
    orders, paid = (
        F.zeroifnull(F.when(F.col("gap") == 0, F.col(name)))
        for name in ("orders", "paid")
    )
    return gap_filled.select(
        "customer_state",
        "sale_date",
        orders.alias("order_count"),
        amount(paid).alias("revenue"),
        amount(F.sum(paid).over(day_window.rowsBetween(-6, 0))).alias("revenue_7d"),
        amount(F.sum(paid).over(day_window)).alias("revenue_to_date"),
    )


def installment_schedule(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the instalments due in each month by payment type, starting in the month of purchase.

    Instalments are whole cents, with the remainder added to the first. Payments are aggregated by month,
    type and term before being exploded into due months, which avoids a fan-out per payment.
    """
    raw_term = F.col("payment_installments")
    term = (
        F.when(raw_term.between(1, MAX_INSTALLMENTS), raw_term).otherwise(1).cast("int")
    )
    order_months = orders.select(
        "order_id", utc_month("order_purchase_timestamp").alias("month")
    ).dropna()
    plans = (
        skew_join(payments, order_months, "order_id")
        .withColumns({"term": term, "cents": cents("payment_value")})
        .groupBy("month", "payment_type", "term")
        .agg(
            F.count("*").alias("payments"),
            F.sum(F.expr("cents div term")).alias("monthly"),
            F.sum(F.col("cents") % F.col("term")).alias("remainder"),
        )
    )
    due_cents = F.col("monthly") + F.when(
        F.col("offset") == 0, F.col("remainder")
    ).otherwise(0)
    return (
        plans.withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("term") - 1)))
        .groupBy(F.add_months("month", "offset").alias("due_month"), "payment_type")
        .agg(
            F.sum("payments").alias("installment_count"),
            amount(F.sum(due_cents)).alias("amount_due"),
        )
    )
