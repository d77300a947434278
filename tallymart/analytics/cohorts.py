"""Monthly cohort retention and customer status transitions."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.statuses import customer_status
from tallymart.functions.times import utc_date, utc_month
from tallymart.operators.joins import skew_join


def cohort_retention(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute monthly active persons and retention for each first-purchase cohort.

    Both windows run over one row per month, regardless of a person's or cohort's order volume.
    """
    purchases = orders.select(
        "customer_id", utc_month("order_purchase_timestamp").alias("month")
    )
    active = (
        skew_join(purchases, accounts, "customer_id")
        .select("customer_unique_id", "month")
        .dropna()
        .distinct()
    )
    counts = (
        active.withColumn(
            "cohort_month",
            F.min("month").over(Window.partitionBy("customer_unique_id")),
        )
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("active_persons"))
    )
    # Everyone is active in their first month, so the largest count is the cohort size.
    cohort_size = F.max("active_persons").over(Window.partitionBy("cohort_month"))
    return counts.withColumns(
        {"cohort_size": cohort_size, "retention": F.col("active_persons") / cohort_size}
    )


def status_moves_by_month(facts: DataFrame, end_date: date) -> DataFrame:
    """Count customers by current and previous month's status, as of the first of each month through ``end_date``.

    Between purchase months, a customer's status depends only on the last purchase date and on
    whether there was exactly one order. Customers with the same values are aggregated before
    the intervals are exploded into months.
    """
    intervals = _purchase_intervals(facts, end_date.replace(day=1))
    offsets = F.sequence(
        F.lit(0), F.months_between("last_month", "first_month").cast("int")
    )
    as_of = F.add_months("first_month", F.col("offset"))
    previous_status = customer_status("orders", "last_day", F.add_months(as_of, -1))
    return (
        intervals.groupBy(*intervals.columns)
        .count()
        .withColumn("offset", F.explode(offsets))
        .groupBy(
            as_of.alias("as_of_date"),
            F.when(F.col("offset") == 0, F.col("status_before"))
            .otherwise(previous_status)
            .alias("previous_status"),
            customer_status("orders", "last_day", as_of).alias("customer_status"),
        )
        .agg(F.sum("count").alias("customer_count"))
    )


def _purchase_intervals(facts: DataFrame, final_month: date) -> DataFrame:
    """Return each customer's intervals from one purchase month to the next, with the inputs to their status.

    ``orders`` is capped at 2, since status only distinguishes one order from several. The window has one row per month.
    """
    customer_keys = ("customer_id", "customer_unique_id")
    customer_window = Window.partitionBy(*customer_keys).orderBy("month")
    prior_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    orders_before = F.sum("orders").over(prior_window)
    status_before = customer_status(
        orders_before, F.max("last_day").over(prior_window), "month"
    )
    return (
        facts.withColumn("day", utc_date("order_purchase_timestamp"))
        .filter(F.col("day") < final_month)
        .groupBy(*customer_keys, F.trunc("day", "month").alias("month"))
        .agg(F.count("*").alias("orders"), F.max("day").alias("last_day"))
        .select(
            "last_day",
            F.add_months("month", 1).alias("first_month"),
            F.coalesce(F.lead("month").over(customer_window), F.lit(final_month)).alias(
                "last_month"
            ),
            F.least(F.sum("orders").over(customer_window), F.lit(2)).alias("orders"),
            F.when(orders_before.isNull(), "none")
            .otherwise(status_before)
            .alias("status_before"),
        )
    )
