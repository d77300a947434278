"""Streaming jobs that clean payments and reconcile them with order items."""

from pyspark.sql import DataFrame

from tallymart.cleaning.cleaners import PAYMENT_RULES, clean_order_items
from tallymart.functions.statuses import payment_status
from tallymart.marts.totals import compute_order_balances, report_total_columns
from tallymart.streaming.runner import StreamJob, start_table_sink


def clean_payment_stream(
    raw_payments: DataFrame,
    folder: str,
    every: str | None = None,
    name: str | None = None,
) -> StreamJob:
    """Append cleaned payments to ``<folder>/table``, dropping duplicates no matter how late they arrive."""
    return start_table_sink(
        _clean_and_deduplicate(raw_payments), [], folder, every, name
    )


def reconcile_streams(
    raw_items: DataFrame,
    raw_payments: DataFrame,
    folder: str,
    every: str | None = None,
    name: str | None = None,
) -> StreamJob:
    """Maintain each order's totals and payment status, whether its items or its payments arrive first.

    The streams are aggregated together rather than joined, so the state per order is just two totals.
    """
    statuses = compute_order_balances(
        clean_order_items(raw_items), _clean_and_deduplicate(raw_payments)
    ).select(
        "order_id",
        *report_total_columns(),
        payment_status("owed_cents", "paid_cents").alias("payment_status")
    )
    return start_table_sink(statuses, ["order_id"], folder, every, name)


def _clean_and_deduplicate(raw_payments: DataFrame) -> DataFrame:
    """Clean and deduplicate a stream of payments.

    Streaming ``dropDuplicates`` shuffles every row, so a heavily duplicated payment would skew a single
    task. Deduplicating within each Arrow batch first reduces the duplicates before the shuffle.
    """

    # Nested so that it is serialized by value and executors do not need this package installed.
    def deduplicate_batches(batches):
        import pyarrow as pa

        for batch in batches:
            distinct = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.to_batches()

    payments = PAYMENT_RULES.checked(raw_payments)
    return payments.mapInArrow(deduplicate_batches, payments.schema).dropDuplicates()
