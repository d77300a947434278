"""Financial reconciliation: check that each order was paid in full, without duplicate charges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.cleaning.cleaners import PAYMENT_RULES
from tallymart.functions.money import amount, cents
from tallymart.functions.statuses import is_mismatch
from tallymart.marts.totals import compute_order_balances, report_total_columns
from tallymart.operators.joins import skew_join
from tallymart.operators.lineage import materialize
from tallymart.operators.sliced_window import SlicedWindow


def payment_mismatches(
    items: DataFrame, payments: DataFrame, strict: bool = False
) -> DataFrame:
    """Return orders whose payment and item totals differ by more than the tolerance.

    Orders missing either total are skipped unless ``strict`` is set, which treats the missing total as 0.
    """
    balances = compute_order_balances(items, payments)
    return filter_mismatches(balances.fillna(0) if strict else balances)


def filter_mismatches(totals: DataFrame) -> DataFrame:
    """Return orders whose ``owed_cents`` and ``paid_cents`` differ by more than the tolerance."""
    difference = amount(F.abs(F.col("owed_cents") - F.col("paid_cents")))
    mismatches = totals.filter(is_mismatch("owed_cents", "paid_cents"))
    return mismatches.select(
        "order_id", *report_total_columns(), difference.alias("difference")
    )


def exact_payment_mismatches(items: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Return orders whose totals differ by any amount, using all raw payments including duplicates and refunds."""
    return (
        compute_order_balances(items, PAYMENT_RULES.typed(raw_payments))
        .filter(F.col("owed_cents") != F.col("paid_cents"))
        .select(
            "order_id",
            amount("owed_cents").alias("items_total"),
            amount("paid_cents").alias("payments_total"),
        )
    )


def payment_sequence_audit(payments: DataFrame) -> DataFrame:
    """Return orders with gaps or duplicates in their payment sequence numbers, or with double charges.

    A gap suggests a missing payment. A double charge has the same type and value as a payment with a lower
    sequence number. Payments without a positive sequence number count only towards ``payment_count``.
    """
    sequence_number = F.col("number")
    row_count = F.col("rows")
    sequenced = payments.withColumn(
        "number", F.when(F.col("payment_sequential") >= 1, F.col("payment_sequential"))
    )
    sequence_stats = (
        sequenced.groupBy("order_id", "number")
        .agg(F.count("*").alias("rows"))
        .groupBy("order_id")
        .agg(
            F.sum(row_count).alias("payment_count"),
            F.zeroifnull(F.max(sequence_number) - F.count(sequence_number)).alias(
                "missing_numbers"
            ),
            F.count_if(sequence_number.isNotNull() & (row_count > 1)).alias(
                "reused_numbers"
            ),
        )
    )
    charge_key = ("order_id", "payment_type", "payment_value")
    double_charges = (
        sequenced.filter(sequence_number.isNotNull())
        .groupBy(*charge_key, "number")
        .agg(F.count("*").alias("rows"))
        .groupBy(*charge_key)
        .agg(
            (F.sum(row_count) - F.min_by(row_count, sequence_number)).alias(
                "later_rows"
            )
        )
        .filter(F.col("later_rows") > 0)
        .groupBy("order_id")
        .agg(F.sum("later_rows").alias("double_charges"))
    )
    audit_df = sequence_stats.join(double_charges, "order_id", "left").fillna(
        0, "double_charges"
    )
    return audit_df.filter(
        F.greatest("missing_numbers", "reused_numbers", "double_charges") > 0
    )


def repeat_underpayers(strict_facts: DataFrame, min_orders: int = 2) -> DataFrame:
    """Return customers with at least ``min_orders`` underpaid orders, with their total shortfall and longest streak."""
    is_underpaid = F.col("payment_status").eqNullSafe("underpaid")
    orders = strict_facts.filter(F.isnotnull("customer_unique_id")).select(
        "customer_unique_id",
        "order_purchase_timestamp",
        "order_id",
        F.when(
            is_underpaid, cents("order_calculated_total") - cents("order_paid_total")
        ).alias("short_cents"),
    )
    orders = materialize(orders)
    # Few customers qualify, so filter to their orders before sorting.
    underpaid_counts = (
        orders.dropna(subset="short_cents").groupBy("customer_unique_id").count()
    )
    orders = skew_join(
        orders,
        underpaid_counts.filter(F.col("count") >= min_orders),
        "customer_unique_id",
        "left_semi",
    )
    customer_window = SlicedWindow(
        ["customer_unique_id"],
        [F.asc_nulls_last("order_purchase_timestamp"), "order_id"],
    )
    # Gaps and islands: consecutive underpaid orders share the same running count of non-underpaid orders.
    streaks = (
        customer_window.with_sums(
            customer_window.slice(orders), breaks=F.isnull("short_cents").cast("int")
        )
        .groupBy("customer_unique_id", "running_breaks")
        .agg(
            F.count("*").alias("orders"),
            F.count("short_cents").alias("length"),
            F.sum("short_cents").alias("short"),
        )
    )
    return streaks.groupBy("customer_unique_id").agg(
        F.sum("orders").alias("order_count"),
        F.sum("length").alias("underpaid_orders"),
        amount(F.sum("short")).alias("shortfall"),
        F.max("length").alias("longest_streak"),
    )
