"""Streaming jobs for order updates, which may arrive out of order."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymart.cleaning.cleaners import clean_order_updates
from tallymart.drops.orders import latest_version, version_columns
from tallymart.functions.times import utc_hour
from tallymart.operators.frames import sum_by
from tallymart.sources.batch_table import BatchTable
from tallymart.streaming.runner import StreamJob, start_table_sink, start

_HOURLY_COUNTS_SCHEMA = (
    "hour_start timestamp, order_status string, on_time_count bigint, late_count bigint"
)


def track_order_state(
    raw_updates: DataFrame,
    folder: str,
    every: str | None = None,
    name: str | None = None,
) -> StreamJob:
    """Track each order's latest version and update count. An older version never overwrites a newer one."""
    state = (
        clean_order_updates(raw_updates)
        .groupBy("order_id")
        .agg(latest_version().alias("newest"), F.count("*").alias("update_count"))
        .select("order_id", *version_columns("newest"), "update_count")
    )
    return start_table_sink(state, ["order_id"], folder, every, name)


def count_statuses_hourly(
    raw_updates: DataFrame,
    folder: str,
    every: str | None = None,
    name: str | None = None,
    late_name: str | None = None,
    grace: timedelta = timedelta(hours=24),
) -> StreamJob:
    """Count updates by export hour and status, and write late updates to ``<folder>/late``.

    An update is late if it was exported more than ``grace`` before the latest update in any earlier drop. The
    watermark advances by ``drop_date``, so reading a backlog in one batch gives the same result as one batch per
    drop. Spark's built-in watermark would silently discard late rows, so watermarks are tracked in a separate table.
    """
    spark = raw_updates.sparkSession
    updates = clean_order_updates(raw_updates)
    counts = BatchTable(
        spark, f"{folder}/table", StructType.fromDDL(_HOURLY_COUNTS_SCHEMA), name=name
    ).registered()
    late_updates = BatchTable(
        spark, f"{folder}/late", updates.schema, name=late_name
    ).registered()
    max_export_times = BatchTable(
        spark, f"{folder}/newest", updates.select("drop_date", "exported_at").schema
    )
    process_batch = partial(
        _count_batch,
        counts=counts,
        late=late_updates,
        newest=max_export_times,
        grace=grace,
    )
    return StreamJob(
        start(spark, updates.writeStream.foreachBatch(process_batch), folder, every),
        counts.read,
    )


def _count_batch(
    batch: DataFrame,
    batch_id: int,
    counts: BatchTable,
    late: BatchTable,
    newest: BatchTable,
    grace: timedelta,
) -> None:
    """Update the watermarks, late updates and hourly counts for one micro-batch.

    The counts are committed last. A batch replayed before that commit sees the same watermarks.
    """
    if counts.has(batch_id):
        return
    if not newest.has(batch_id):
        export_times = newest.read().union(batch.select("drop_date", "exported_at"))
        newest.replace(
            batch_id,
            export_times.groupBy("drop_date").agg(
                F.max("exported_at").alias("exported_at")
            ),
        )
    # There is one row per day, so the unpartitioned window and the broadcast stay small.
    prior_drops = Window.orderBy("drop_date").rowsBetween(Window.unboundedPreceding, -1)
    watermarks = newest.read().select(
        "drop_date", F.max(F.unix_micros("exported_at")).over(prior_drops).alias("mark")
    )
    with_watermark = batch.join(F.broadcast(watermarks), "drop_date", "left")
    is_late = (
        F.col("mark") - F.unix_micros("exported_at")
        > grace // timedelta(microseconds=1)
    ).eqNullSafe(True)
    if not late.has(batch_id):
        late.apply(batch_id, with_watermark.filter(is_late).select(*batch.columns))
    increments = with_watermark.select(
        utc_hour("exported_at").alias("hour_start"),
        "order_status",
        (~is_late).cast("int").alias("on_time_count"),
        is_late.cast("int").alias("late_count"),
    )
    # The table has one row per hour and status regardless of update volume, so it is overwritten in full.
    counts.replace(
        batch_id,
        sum_by(counts.read().unionByName(increments), "hour_start", "order_status"),
    )
