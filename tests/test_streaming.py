"""Test streaming jobs by restarting them between file arrivals and replaying the last written micro-batch."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tallymart.cleaning import jobs
from tallymart.sources import schemas
from tallymart.streaming.items import check_item_references, total_weekly_load
from tallymart.streaming.jobs import run_streams
from tallymart.streaming.orders import count_statuses_hourly, track_order_state
from tallymart.streaming.payments import clean_payment_stream, reconcile_streams
from tallymart.streaming.runner import read_landing_stream
from tests.compare import rows_of
from tests.exports import (
    item,
    order,
    payment,
    product,
    make_shop_export,
    update,
    write_rows,
)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that lands one file per table, runs the job on all available input and returns its rows."""
    landed_batches = []

    def land_and_run(job, rows_by_table):
        # Simulate a crash after the last batch was written but before it was committed to the checkpoint.
        if landed_batches:
            for commit_file in (tmp_path / "job" / "checkpoint" / "commits").glob(
                f"*{len(landed_batches) - 1}*"
            ):
                commit_file.unlink()
        landed_batches.append(rows_by_table)
        for table, rows in rows_by_table.items():
            write_rows(
                tmp_path / table.folder / f"{len(landed_batches)}.parquet", table, rows
            )
        streams = [
            read_landing_stream(spark, str(tmp_path / table.folder), table)
            for table in rows_by_table
        ]
        return rows_of(job(*streams, str(tmp_path / "job")).result())

    return land_and_run


def test_payments_are_deduplicated_across_restarts(run):
    payment_with_nulls = payment("a", number=None, kind=None)
    assert run(
        clean_payment_stream,
        {
            schemas.PAYMENTS: [payment_with_nulls] * 25_000
            + [payment(None), payment("b", 0.0)]
        },
    ) == [payment_with_nulls]
    assert run(
        clean_payment_stream,
        {schemas.PAYMENTS: [payment_with_nulls, payment("b", 9.999)]},
    ) == [payment_with_nulls, payment("b")]


def test_stale_update_is_counted_but_does_not_overwrite_state(run):
    run(
        track_order_state,
        {
            schemas.ORDER_UPDATES: [
                update(order_id, "2025-10-02", 2, status="shipped") for order_id in "ab"
            ]
        },
    )
    late_updates = [
        update("a", "2025-10-01", 3, status="created"),
        update("b", "2025-10-02", 3, status="cancelled"),
    ]
    state = run(
        track_order_state,
        {schemas.ORDER_UPDATES: [*late_updates, update("order_id", "2025-10-03", 3)]},
    )
    assert [(row[0], row[2], row[-1]) for row in state] == [
        ("a", "shipped", 2),
        ("b", "cancelled", 2),
    ]


def test_payments_and_items_are_reconciled_regardless_of_arrival_order(run):
    first_batch = {
        schemas.ORDER_ITEMS: [item("a")],
        schemas.PAYMENTS: [payment("b", 20.0)],
    }
    assert run(reconcile_streams, first_batch) == [
        ("a", 10.0, None, "unpaid"),
        ("b", None, 20.0, None),
    ]
    second_batch = {
        schemas.ORDER_ITEMS: [item("b"), item("b")],
        schemas.PAYMENTS: [payment("b", 20.0), payment("a", 9.98)],
    }
    assert run(reconcile_streams, second_batch) == [
        ("a", 10.0, 9.98, "underpaid"),
        ("b", 20.0, 20.0, "fully_paid"),
    ]


def test_each_item_is_accepted_or_quarantined_exactly_once(
    spark, run, export, tmp_path
):
    clean_export = export(
        raw_orders=[order("a")],
        raw_products=[product(), product()],
        raw_category_translation=[("redes", "hammocks")],
        raw_sellers=[("s1", 1, "vila", "SP")],
    )

    def check_references(items_df, job_dir):
        return check_item_references(
            items_df,
            clean_export.orders,
            clean_export.products,
            clean_export.sellers,
            job_dir,
        )

    run(
        check_references,
        {schemas.ORDER_ITEMS: [item("a"), item("A"), item("a", price=-1.0)]},
    )
    quarantined_rows = run(
        check_references,
        {schemas.ORDER_ITEMS: [item("a"), item("A"), item("a", None, seller="s2")]},
    )
    assert [row[-3:] for row in quarantined_rows] == [
        (True, False, False),
        (True, False, False),
        (False, True, True),
    ]
    assert spark.read.parquet(str(tmp_path / "job" / "accepted")).count() == 2


def test_late_item_is_counted_in_its_event_time_utc_week(run):
    sunday_item = item("a", due="2025-09-07 23:59:59")
    monday_item = item("a", due="2025-09-08 00:00:00", freight=None)
    run(
        total_weekly_load,
        {
            schemas.ORDER_ITEMS: [
                sunday_item,
                monday_item,
                item("a", None),
                item("a", due="n/a"),
            ]
        },
    )
    assert run(total_weekly_load, {schemas.ORDER_ITEMS: [sunday_item]}) == [
        (date(2025, 9, 1), "p1", 2, 20.0),
        (date(2025, 9, 8), "p1", 1, 0.0),
    ]


def test_update_is_late_only_when_behind_one_day_watermark_from_earlier_batch(
    spark, run, tmp_path
):
    first_batch = [
        update("a", "2025-10-03 10:30", 3),
        update("b", "2025-10-01 10:00", 3),
        update(None, "2025-10-09", 3),
    ]
    run(count_statuses_hourly, {schemas.ORDER_UPDATES: first_batch})
    second_batch = [
        update("on time", "2025-10-02 10:30", 4, status=None),
        update("late", "2025-10-02 10:29:59", 4, status=None),
    ]
    assert run(count_statuses_hourly, {schemas.ORDER_UPDATES: second_batch}) == [
        (datetime(2025, 10, 1, 10), "delivered", 1, 0),
        (datetime(2025, 10, 2, 10), None, 1, 1),
        (datetime(2025, 10, 3, 10), "delivered", 1, 0),
    ]
    assert rows_of(
        spark.read.parquet(str(tmp_path / "job" / "late")).select("order_id")
    ) == [("late",)]


def test_lateness_is_evaluated_per_drop_within_backlog_batch(run):
    backlog = [
        update("late", "2025-10-01 09:00", 4),
        update("a", "2025-10-03", 3),
        update("b", "2025-10-01 09:30", 3),
    ]
    assert run(count_statuses_hourly, {schemas.ORDER_UPDATES: backlog}) == [
        (datetime(2025, 10, 1, 9), "delivered", 1, 1),
        (datetime(2025, 10, 3), "delivered", 1, 0),
    ]


def test_run_streams_keeps_catalog_tables_current_and_propagates_failures(
    spark, export, warehouse, tmp_path
):
    clean_export = make_shop_export(
        export, [order("a")], raw_sellers=[("s1", 1, "vila", "SP")]
    )
    for job in (jobs.ORDERS, jobs.PRODUCTS, jobs.SELLERS):
        job.run(clean_export.raw, warehouse)

    def land_and_run(file_number, rows_by_table):
        for table, rows in rows_by_table.items():
            write_rows(tmp_path / table.folder / f"{file_number}.parquet", table, rows)
        return dict(run_streams(str(tmp_path), warehouse, "live").collect())

    first_batch = {
        schemas.ORDER_ITEMS: [item("a"), item("b")],
        schemas.PAYMENTS: [],
        schemas.ORDER_UPDATES: [],
    }
    row_counts = land_and_run(1, first_batch)
    assert len(row_counts) == 8 and (
        row_counts["stream_accepted_items"],
        row_counts["stream_late_updates"],
    ) == (1, 0)
    assert land_and_run(2, {}) == row_counts
    assert land_and_run(3, {schemas.PAYMENTS: [payment("a")]}) == row_counts | {
        "stream_clean_payments": 1
    }
    statuses_df = spark.table("live.stream_payment_reconciliation").select(
        "order_id", "payment_status"
    )
    assert rows_of(statuses_df) == [("a", "fully_paid"), ("b", "unpaid")]

    (tmp_path / schemas.ORDER_UPDATES.folder / "4.parquet").write_text(
        "a made-up file that is not Parquet"
    )
    with pytest.raises(StreamingQueryException):
        land_and_run(4, {})
    assert not spark.streams.active
