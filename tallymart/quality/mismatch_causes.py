"""Root cause analysis for payment mismatches: separate data errors in the export from real discrepancies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.cleaning.cleaners import (
    ITEM_RULES,
    PAYMENT_RULES,
    clean_order_items,
    clean_payments,
)
from tallymart.operators.joins import semi_join
from tallymart.operators.lineage import materialize
from tallymart.quality.reconciliation import payment_mismatches, payment_sequence_audit


def mismatch_causes(raw_items: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Label each payment mismatch with a ``likely_cause``: the first data error consistent with its direction.

    An apparent overpayment is attributed to ``double_charge``, ``unpriced_item``, ``missing_freight`` or
    ``missing_item``, and an apparent underpayment to ``repeated_item``, ``rejected_payment`` or
    ``missing_payment``. The rest are ``unexplained`` and need manual review.
    """
    mismatches = materialize(
        payment_mismatches(clean_order_items(raw_items), clean_payments(raw_payments))
    )
    affected_items = semi_join(raw_items, mismatches, "order_id")
    affected_payments = materialize(semi_join(raw_payments, mismatches, "order_id"))
    diagnostics = (
        mismatches.join(_detect_item_errors(affected_items), "order_id")
        .join(_detect_payment_errors(affected_payments), "order_id")
        .join(
            payment_sequence_audit(clean_payments(affected_payments)),
            "order_id",
            "left",
        )
    )
    is_overpaid = F.col("calculated_total_payments") > F.col("calculated_total_oi")
    cause = (
        F.when(is_overpaid & (F.col("double_charges") > 0), "double_charge")
        .when(is_overpaid & F.col("has_unpriced_item"), "unpriced_item")
        .when(is_overpaid & F.col("lacks_freight"), "missing_freight")
        .when(is_overpaid & F.col("lacks_item"), "missing_item")
        .when(~is_overpaid & F.col("has_repeated_item"), "repeated_item")
        .when(~is_overpaid & F.col("has_rejected_payment"), "rejected_payment")
        .when(~is_overpaid & (F.col("missing_numbers") > 0), "missing_payment")
        .otherwise("unexplained")
    )
    return diagnostics.select(*mismatches.columns, cause.alias("likely_cause"))


def _detect_item_errors(raw_items: DataFrame) -> DataFrame:
    """Flag item errors per order. Items are numbered from 1, so a repeat means a duplicate and a gap a missing row."""
    item_number = F.col("order_item_id").cast("bigint")
    error_flags = {
        "has_unpriced_item": F.bool_or(ITEM_RULES.failed_check().isNotNull()),
        "lacks_freight": F.bool_or(F.isnull("freight_value")),
        "lacks_item": F.max(item_number) > F.count_distinct(item_number),
        "has_repeated_item": F.count("*") > F.count_distinct(item_number),
    }
    return (
        ITEM_RULES.typed(raw_items)
        .groupBy("order_id")
        .agg(*[flag.alias(name) for name, flag in error_flags.items()])
    )


def _detect_payment_errors(raw_payments: DataFrame) -> DataFrame:
    is_rejected = PAYMENT_RULES.failed_check().isNotNull()
    by_order = PAYMENT_RULES.typed(raw_payments).groupBy("order_id")
    return by_order.agg(F.bool_or(is_rejected).alias("has_rejected_payment"))
