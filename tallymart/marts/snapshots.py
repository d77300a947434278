"""Order mart snapshots, stored as one full snapshot per run month."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.money import total
from tallymart.sources import layout
from tallymart.sources.warehouse import Warehouse


def write_snapshot(warehouse: Warehouse, facts: DataFrame, run_date: date) -> DataFrame:
    """Overwrite only the run month's partition with ``facts`` and return the stored snapshot."""
    return warehouse.replace_partition(
        layout.ORDER_FACTS, facts, run_date.year, run_date.month
    )


def snapshot_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and total paid for each stored snapshot, by payment status."""
    by_status = warehouse.read(layout.ORDER_FACTS).groupBy(
        "year", "month", "payment_status"
    )
    return by_status.agg(
        F.count("*").alias("row_count"), total("order_paid_total").alias("paid_total")
    )
