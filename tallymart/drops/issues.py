"""Track how data quality issues change as drops arrive.

The ledger is computed cumulatively across drops instead of rerunning every check after each one, so any
number of days needs only one pass over the full export.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.cleaning.export import CleanExport
from tallymart.drops.orders import get_latest_by_drop
from tallymart.drops.payments import deduplicate_payments
from tallymart.functions.times import as_utc, midnight
from tallymart.operators.frames import sum_by, union_all
from tallymart.quality import reports
from tallymart.quality.ledger import (
    LEDGER_METRICS,
    issue_counts,
    item_entries,
    payment_entries,
)
from tallymart.sources import layout
from tallymart.sources.warehouse import Warehouse

# Checks whose findings can be introduced or resolved by a later order version or payment.
_RESOLVABLE = (
    "orphan_orders",
    "orphan_order_items",
    "orphan_payments",
    "payment_mismatch",
    "delivered_unpaid_strict",
    "cancelled_paid",
)


def findings_by_drop(clean_export: CleanExport) -> DataFrame:
    """Return each order id's findings in the full export (null ``drop_date``) and after each drop affecting it.

    An id may appear twice for a date, with identical findings. All inputs are first aggregated to one row per
    id and date, so window partitions stay small regardless of how many items or versions an order has.
    """
    keys = ("order_id", "drop_date")
    running_window = Window.partitionBy("order_id").orderBy("drop_date")
    payments = deduplicate_payments(
        clean_export.payments, clean_export.payment_updates
    ).withColumnRenamed("first_drop_date", "drop_date")
    totals = sum_by(
        union_all(
            [item_entries(clean_export.items), payment_entries(payments, "drop_date")]
        ),
        *keys,
    )
    # The struct distinguishes a version with a null status from a row that is not an order version.
    versions = union_all(
        [clean_export.order_statuses, get_latest_by_drop(clean_export.order_updates)]
    ).select(
        *keys, F.struct("order_status").alias("version"), F.lit(1).alias("order_rows")
    )
    running_ledger = union_all([totals, versions]).select(
        *keys,
        F.last("version", ignorenulls=True)
        .over(running_window)["order_status"]
        .alias("order_status"),
        *[
            F.sum(metric).over(running_window).alias(metric)
            for metric in LEDGER_METRICS
        ],
    )
    return running_ledger.select(
        *keys,
        *[F.zeroifnull(count).alias(check) for check, count in issue_counts().items()],
    )


def issue_resolution(clean_export: CleanExport) -> DataFrame:
    """Classify each issue, by check and order id, as ``resolved``, ``open`` or ``new`` after the drops."""
    changes = [
        F.struct(
            F.lit(check).alias("issue"),
            F.bool_or(F.isnull("drop_date") & (F.col(check) > 0)).alias("before"),
            F.bool_or(F.col("is_last") & (F.col(check) > 0)).alias("after"),
        )
        for check in _RESOLVABLE
    ]
    before, after = F.col("before"), F.col("after")
    is_last = (
        F.lead("order_id")
        .over(Window.partitionBy("order_id").orderBy("drop_date"))
        .isNull()
    )
    return (
        findings_by_drop(clean_export)
        .filter(F.isnotnull("order_id"))
        .withColumn("is_last", is_last)
        .groupBy("order_id")
        .agg(F.array(*changes).alias("changes"))
        .select("order_id", F.inline("changes"))
        .filter(before | after)
        .select(
            "issue",
            "order_id",
            F.when(~after, "resolved")
            .when(~before, "new")
            .otherwise("open")
            .alias("state"),
        )
    )


def daily_issue_logs(clean_export: CleanExport, export_time: datetime) -> DataFrame:
    """Build the issues log for the full export and each drop on or after the export date.

    A drop's entries are timestamped at the following midnight.
    """
    export_time = as_utc(export_time)
    order_window = Window.partitionBy("order_id").orderBy("drop_date")
    deltas = findings_by_drop(clean_export).select(
        "drop_date",
        *[
            (F.col(check) - F.lag(check, default=0).over(order_window)).alias(check)
            for check in issue_counts()
        ],
    )
    # Placeholder rows add nothing to the counts but ensure that days without changes and empty exports are logged.
    placeholders = [clean_export.drop_dates, deltas.sparkSession.range(1).select()]
    entries = union_all(
        [
            deltas,
            reports.invalid_product_counts(clean_export.items, clean_export.products),
            *placeholders,
        ]
    )
    # The unpartitioned window has only one row per day.
    daily_counts = entries.groupBy("drop_date").agg(
        *[
            F.zeroifnull(F.sum(F.sum(check)).over(Window.orderBy("drop_date"))).alias(
                check
            )
            for check in reports.ISSUES
        ]
    )
    return reports.issues_log(
        daily_counts.filter(
            F.isnull("drop_date") | (F.col("drop_date") >= export_time.date())
        ),
        F.coalesce(midnight(F.date_add("drop_date", 1)), F.lit(export_time)),
    )


def extend_issues_log(
    clean_export: CleanExport, warehouse: Warehouse, export_time: datetime
) -> DataFrame:
    """Append missing runs to the stored issues log and return the full log. Existing runs are never modified."""
    logs = daily_issue_logs(clean_export, export_time)
    return warehouse.append(layout.ISSUES_LOG, logs, unless_stored="job_run_timestamp")


def with_count_change(log: DataFrame) -> DataFrame:
    """Return each issues log entry with the change in its count since the previous run."""
    previous = F.lag("count").over(
        Window.partitionBy("issue_type").orderBy("job_run_timestamp")
    )
    return log.select(
        "job_run_timestamp",
        "issue_type",
        "count",
        (F.col("count") - previous).alias("count_change"),
    )
