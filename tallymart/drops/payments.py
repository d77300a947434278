"""Merge and deduplicate payments from the daily files, so resent payments are never double-counted."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.cleaning.cleaners import PAYMENT_COLUMNS
from tallymart.drops.schedule import register_drops, commit_drops
from tallymart.operators.frames import union_all
from tallymart.operators.joins import semi_join
from tallymart.sources.batch_table import BatchTable


def deduplicate_payments(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each distinct payment with its ``first_drop_date``, which is null for payments in ``existing``."""
    return get_first_drop_dates(union_all([existing.select(*PAYMENT_COLUMNS), updates]))


def get_first_drop_dates(payments: DataFrame) -> DataFrame:
    """Return each distinct payment with its earliest ``drop_date`` as ``first_drop_date``.

    A null date represents the full export and counts as the earliest.
    """
    first_drop_date = F.when(F.count("drop_date") == F.count("*"), F.min("drop_date"))
    return payments.groupBy(*PAYMENT_COLUMNS).agg(
        first_drop_date.alias("first_drop_date")
    )


def merge_payment_drops(
    path: str,
    payments: DataFrame,
    updates: DataFrame,
    days: Sequence[date],
    table_name: str | None = None,
) -> BatchTable:
    """Insert new payments from the drops for ``days`` into the table at ``path``; nothing is updated or deleted.

    A new table is initialised from the clean ``payments``. Previously merged drops are skipped, or raise an error
    if they have changed. If ``table_name`` is given, the table is registered in the catalog.
    """
    table = BatchTable.open(
        path,
        payments.withColumn("first_drop_date", F.lit(None).cast("date")),
        name=table_name,
    )
    if pending := register_drops(table, updates, days):
        incoming = updates.filter(F.col("drop_date").isin(pending))
        inserts = deduplicate_payments(
            semi_join(table.read(), incoming, "order_id"), incoming
        ).dropna(subset="first_drop_date")
        commit_drops(
            table, inserts.withColumn("drop_date", F.col("first_drop_date")), pending
        )
    return table
