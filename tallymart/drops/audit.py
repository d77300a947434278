"""Audit every row of the daily drops by merge outcome or rejection reason."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.cleaning.cleaners import ORDER_RULES, PAYMENT_RULES
from tallymart.cleaning.export import CleanExport
from tallymart.cleaning.payment_files import parse_payment_lines
from tallymart.drops.orders import latest_version
from tallymart.drops.payments import deduplicate_payments
from tallymart.operators.frames import sum_by, union_all
from tallymart.operators.joins import semi_join
from tallymart.sources import schemas


def audit_drops(clean_export: CleanExport) -> DataFrame:
    """Count rows by source, drop and ``outcome``, to help identify drops of mostly invalid or stale data.

    An order version is ``inserted``, ``updated``, or ``superseded`` if it changes nothing or another version in
    the same drop takes precedence. A payment is ``inserted`` or ``sent_again``. Other rows are ``malformed`` or
    labelled with the cleaning check they failed. Headers and empty lines in payment files are not counted.
    """
    outcome_counts = union_all(
        [
            _count_order_outcomes(clean_export).withColumn(
                "table_name", F.lit(schemas.ORDER_UPDATES.name)
            ),
            _count_payment_outcomes(clean_export).withColumn(
                "table_name", F.lit(schemas.PAYMENT_LINES.name)
            ),
        ]
    )
    return sum_by(outcome_counts, "table_name", "drop_date", "outcome").filter(
        F.col("row_count") > 0
    )


def _count_order_outcomes(clean_export: CleanExport) -> DataFrame:
    """Count order updates by drop and outcome.

    Only an order's latest version in a drop can take effect. Each window partition has one row per drop.
    """
    typed = ORDER_RULES.typed(clean_export.raw.read(schemas.ORDER_UPDATES), "drop_date")
    rejected = typed.select(
        "drop_date",
        ORDER_RULES.failed_check().alias("outcome"),
        F.lit(1).alias("row_count"),
    )

    prior_window = (
        Window.partitionBy("order_id")
        .orderBy("drop_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stored = F.min("newest").over(prior_window)
    outcome = (
        F.when(stored.isNull(), "inserted")
        .when(F.col("newest") < stored, "updated")
        .otherwise("superseded")
    )
    existing_ids = semi_join(
        clean_export.orders.select("order_id"), clean_export.order_updates, "order_id"
    )
    merge_counts = (
        union_all([existing_ids, clean_export.order_updates])
        .groupBy("order_id", "drop_date")
        .agg(latest_version().alias("newest"), F.count("*").alias("versions"))
        .withColumn("effect", outcome)
        .selectExpr(
            "drop_date",
            "stack(2, effect, 1L, 'superseded', versions - 1) AS (outcome, row_count)",
        )
    )
    return union_all(
        [rejected.dropna(subset="outcome"), merge_counts.dropna(subset="drop_date")]
    )


def _count_payment_outcomes(clean_export: CleanExport) -> DataFrame:
    """Count every valid line as ``sent_again``, then reclassify each new payment's first occurrence as ``inserted``."""
    parsed = parse_payment_lines(clean_export.raw.read(schemas.PAYMENT_LINES))
    outcome = F.coalesce(
        F.when(~F.col("is_valid"), "malformed"),
        PAYMENT_RULES.failed_check(),
        F.lit("sent_again"),
    )
    initial_counts = PAYMENT_RULES.typed(parsed, "drop_date", "is_valid").select(
        "drop_date", outcome.alias("outcome"), F.lit(1).alias("row_count")
    )
    existing_payments = semi_join(
        clean_export.payments, clean_export.payment_updates, "order_id"
    )
    adjustments = (
        deduplicate_payments(existing_payments, clean_export.payment_updates)
        .dropna(subset="first_drop_date")
        .selectExpr(
            "first_drop_date AS drop_date",
            "stack(2, 'sent_again', -1, 'inserted', 1) AS (outcome, row_count)",
        )
    )
    return union_all([initial_counts, adjustments])
