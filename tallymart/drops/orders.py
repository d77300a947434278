"""Process order updates to derive each order's latest version and status history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.cleaning.cleaners import ORDER_COLUMNS
from tallymart.drops.schedule import register_drops, commit_drops
from tallymart.operators.dedupe import sortable_struct
from tallymart.operators.frames import union_all
from tallymart.operators.joins import distinct_keys
from tallymart.operators.sliced_window import SlicedWindow
from tallymart.sources.batch_table import BatchTable

VERSION_COLUMNS = (*ORDER_COLUMNS[1:], "exported_at")


def ranked_version() -> Column:
    """Return an order version as a struct that sorts latest first, breaking ties by ascending column values.

    Rows from the full export have no ``exported_at`` and sort after all updates.
    """
    return sortable_struct(
        VERSION_COLUMNS,
        "exported_at IS NULL AS is_initial",
        "-unix_micros(exported_at) AS age",
    )


def latest_version() -> Column:
    """Return an aggregate expression that selects the latest version as a struct."""
    return F.min(ranked_version())


def version_columns(struct_name: str) -> list[str]:
    """Return the paths of the order fields in a struct built by :func:`ranked_version`."""
    return [f"{struct_name}.{name}" for name in VERSION_COLUMNS]


def get_latest_orders(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest version of each order across the full export and the updates."""
    latest = (
        union_all([orders, updates])
        .groupBy("order_id")
        .agg(latest_version().alias("newest"))
    )
    return latest.select("order_id", *version_columns("newest"))


def get_latest_by_drop(versions: DataFrame) -> DataFrame:
    """Return each order's latest version as of each ``drop_date`` in which it appears.

    Versions are first aggregated to one per drop, so window partitions stay small even for frequently updated orders.
    """
    latest = F.min(latest_version()).over(
        Window.partitionBy("order_id").orderBy("drop_date")
    )
    latest_by_drop = versions.groupBy("order_id", "drop_date").agg(
        latest.alias("newest")
    )
    return latest_by_drop.select("order_id", *version_columns("newest"), "drop_date")


def upsert_order_drops(
    path: str,
    orders: DataFrame,
    updates: DataFrame,
    days: Sequence[date],
    table_name: str | None = None,
) -> BatchTable:
    """Upsert the drops for ``days`` into the table at ``path``, ignoring versions older than the stored one.

    A new table is initialised from the clean ``orders``, with a null ``exported_at``. Previously merged drops are
    skipped, or raise an error if they have changed. If ``table_name`` is given, the table is registered in the catalog.
    """
    table = BatchTable.open(
        path,
        orders.withColumn("exported_at", F.lit(None).cast("timestamp")),
        ["order_id"],
        table_name,
    )
    if pending := register_drops(table, updates, days):
        incoming = updates.filter(F.col("drop_date").isin(pending))
        # Any update supersedes a row from the full export, so only previously updated rows need comparing.
        previously_updated = table.read().filter(F.isnotnull("exported_at"))
        matched = previously_updated.join(
            distinct_keys(incoming, "order_id"), "order_id", "left_semi"
        )
        commit_drops(
            table,
            get_latest_by_drop(union_all([matched, incoming])).dropna(
                subset="drop_date"
            ),
            pending,
        )
    return table


def status_history(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per order and status period. A recurring status starts a new period.

    The period from the full export has a null ``valid_from``, and the current period has a null ``valid_to``.
    """
    initial_statuses = orders.select(
        "order_id", "order_status", F.lit(None).cast("timestamp").alias("valid_from")
    )
    status_updates = updates.groupBy(
        "order_id", F.col("exported_at").alias("valid_from")
    ).agg(latest_version()["order_status"].alias("order_status"))
    # Most orders have no updates, so they have a single period and can skip the sort.
    updated_ids = distinct_keys(updates, "order_id")
    unchanged = initial_statuses.join(updated_ids, "order_id", "left_anti")
    single_periods = unchanged.withColumns(
        {"version": F.lit(1), "is_current": F.lit(True)}
    )
    versions = union_all(
        [initial_statuses.join(updated_ids, "order_id", "left_semi"), status_updates]
    )
    return union_all([_periods(versions), single_periods])


def _periods(versions: DataFrame) -> DataFrame:
    """Collapse consecutive versions with the same status into one period."""
    window = SlicedWindow(["order_id"], ["valid_from"])
    lagged = window.with_previous(
        window.slice(versions), "previous", "valid_from", "order_status"
    )
    period_starts = lagged.filter(
        F.isnull("previous") | ~F.equal_null("order_status", "previous.order_status")
    )
    periods = window.with_next(
        window.with_sums(period_starts, periods=F.lit(1)), "next", "valid_from"
    )
    return periods.select(
        "order_id",
        F.col("running_periods").cast("int").alias("version"),
        "order_status",
        "valid_from",
        F.col("next.valid_from").alias("valid_to"),
        F.isnull("next").alias("is_current"),
    )
