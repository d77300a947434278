"""Refresh the order mart incrementally from the daily drops, without a full rebuild."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.cleaning.export import CleanExport
from tallymart.drops.orders import (
    get_latest_orders,
    ranked_version,
    upsert_order_drops,
    version_columns,
)
from tallymart.drops.payments import deduplicate_payments, merge_payment_drops
from tallymart.drops.schedule import commit_drops, pending_days
from tallymart.functions.money import cents
from tallymart.marts.orders import order_facts_from_totals, aggregate_order_items
from tallymart.marts.totals import sum_paid_by_order
from tallymart.operators.concurrent import run_concurrently
from tallymart.operators.diff import diff_rows
from tallymart.operators.frames import union_all
from tallymart.operators.joins import distinct_keys, semi_join
from tallymart.operators.lineage import materialize
from tallymart.sources.batch_table import CLEARED, BatchTable


def refresh_order_mart(
    root: str,
    clean_export: CleanExport,
    days: Sequence[date],
    run_date: date,
    database: str | None = None,
) -> BatchTable:
    """Apply the drops for ``days`` to the mart at ``<root>/order_facts``, creating it first if needed.

    Each drop replaces only the rows of the affected orders, so rows can be inserted, updated or deleted.
    The mart's source tables are stored alongside it and updated first. Each table tracks its own
    committed drops, so an interrupted refresh resumes from each table's last commit.
    If ``database`` is given, the current rows are exposed there as ``orders``, ``payments`` and ``order_facts``.
    """
    names = {
        table: database and f"{database}.{table}"
        for table in ("orders", "payments", "order_facts")
    }
    orders, payments, customers, item_totals = run_concurrently(
        clean_export.orders.sparkSession,
        lambda: upsert_order_drops(
            f"{root}/orders",
            clean_export.orders,
            clean_export.order_updates,
            days,
            names["orders"],
        ),
        lambda: merge_payment_drops(
            f"{root}/payments",
            clean_export.payments,
            clean_export.payment_updates,
            days,
            names["payments"],
        ),
        lambda: BatchTable.open(f"{root}/customers", clean_export.customers).read(),
        lambda: BatchTable.open(
            f"{root}/order_contents", aggregate_order_items(clean_export.items)
        ).read(),
    )

    def build_mart_rows(paid_orders: DataFrame, *extra_columns: str) -> DataFrame:
        return order_facts_from_totals(
            paid_orders.join(item_totals, "order_id"),
            customers,
            run_date,
            *extra_columns,
        )

    initial_orders = orders.read_initial().join(
        sum_paid_by_order(payments.read_initial()), "order_id"
    )
    mart = BatchTable.open(
        f"{root}/order_facts",
        build_mart_rows(initial_orders),
        ["order_id"],
        names["order_facts"],
    )
    if pending := pending_days(mart, days):
        new_versions = _changes_by_drop(orders, pending)
        new_payments = _changes_by_drop(payments, pending)
        affected_keys = union_all([new_versions, new_payments]).select(
            "order_id", "drop_date"
        )
        paid_orders = _roll_forward(
            union_all(
                [
                    semi_join(orders.read(without=pending), affected_keys, "order_id"),
                    new_versions,
                ]
            ),
            union_all(
                [
                    semi_join(
                        payments.read(without=pending), affected_keys, "order_id"
                    ),
                    new_payments,
                ]
            ),
        )
        tombstones = affected_keys.distinct().withColumn(CLEARED, F.lit(True))
        commit_drops(
            mart,
            union_all([build_mart_rows(paid_orders, "drop_date"), tombstones]),
            pending,
        )
    return mart


def order_mart_changes(clean_export: CleanExport, run_date: date) -> DataFrame:
    """Return the changes the drops would make to the full export's order mart, without applying them.

    Both versions of the mart are computed for the affected orders only.
    """
    affected_keys = materialize(
        distinct_keys(
            union_all([clean_export.order_updates, clean_export.payment_updates]),
            "order_id",
        )
    )
    orders, payments, item_totals = run_concurrently(
        affected_keys.sparkSession,
        lambda: materialize(
            clean_export.orders.join(affected_keys, "order_id", "left_semi")
        ),
        lambda: materialize(
            semi_join(clean_export.payments, affected_keys, "order_id")
        ),
        lambda: materialize(
            aggregate_order_items(
                semi_join(clean_export.items, affected_keys, "order_id")
            )
        ),
    )

    def build_mart_rows(orders: DataFrame, payments: DataFrame) -> DataFrame:
        order_totals = orders.join(sum_paid_by_order(payments), "order_id").join(
            item_totals, "order_id"
        )
        return order_facts_from_totals(order_totals, clean_export.customers, run_date)

    before = build_mart_rows(orders, payments)
    after = build_mart_rows(
        get_latest_orders(orders, clean_export.order_updates),
        deduplicate_payments(payments, clean_export.payment_updates),
    )
    return diff_rows(before, after, ["order_id", "customer_unique_id"])


def _changes_by_drop(table: BatchTable, days: Sequence[date]) -> DataFrame:
    return (
        table.read_changes(days)
        .withColumn("drop_date", F.to_date("label"))
        .drop("label")
    )


def _roll_forward(versions: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each order's latest version and cumulative ``paid_cents`` after each drop affecting it.

    An order is included only once it has both a version and a payment. Input rows with a null ``drop_date``
    are the state before the first drop. Each window partition has at most one row per drop.
    """
    events = union_all(
        [
            versions.select("order_id", "drop_date", ranked_version().alias("version")),
            payments.select(
                "order_id", "drop_date", cents("payment_value").alias("paid")
            ),
        ]
    )
    running_window = Window.partitionBy("order_id").orderBy("drop_date")
    snapshots = events.groupBy("order_id", "drop_date").agg(
        F.min(F.min("version")).over(running_window).alias("version"),
        F.sum(F.sum("paid")).over(running_window).alias("paid_cents"),
    )
    return snapshots.dropna().select(
        "order_id", "drop_date", *version_columns("version"), "paid_cents"
    )
