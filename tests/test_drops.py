from datetime import date, datetime

import pytest

from tallymart.cleaning.export import CleanExport
from tallymart.config import EXPORT_DATE, EXPORT_TIME
from tallymart.drops.audit import audit_drops
from tallymart.drops.issues import extend_issues_log
from tallymart.drops.order_mart import refresh_order_mart
from tallymart.drops.orders import status_history, upsert_order_drops
from tallymart.drops.payments import merge_payment_drops
from tallymart.drops.schedule import DropChangedError, drop_days
from tallymart.sources.batch_table import BatchTable
from tallymart.sql_definitions import get_sql
from tests.compare import assert_matches_sql, rows_of
from tests.exports import (
    item,
    order,
    payment,
    payment_file,
    generate_dirty_tables,
    update,
    write_export,
)


def test_order_upsert_is_idempotent_and_handles_out_of_order_drops(
    tangled, tangled_dir, tmp_path
):
    days = drop_days(tangled.order_updates)
    for batch_days in (days[2:], days[1:2], days):
        table = upsert_order_drops(
            str(tmp_path), tangled.orders, tangled.order_updates, batch_days
        )
    assert_matches_sql(table.read(), get_sql("orders_upsert"), tangled_dir)


def test_duplicate_payment_keeps_first_drop_date(export, tmp_path):
    lines = [
        *payment_file(1, "a,1,,1,10", "b,1,,1,10"),
        *payment_file(2, "b,1,,1,10.001", "b,2,,1,10", "b,3,,1,0"),
    ]
    clean = export(
        raw_order_payments=[payment("a", kind=None)], payment_file_lines=lines
    )
    days = []
    for day in (date(2025, 10, 1), date(2025, 10, 2)):
        days.append(day)
        table = merge_payment_drops(
            str(tmp_path), clean.payments, clean.payment_updates, days
        )
    merged_df = table.read().select("order_id", "payment_sequential", "first_drop_date")
    assert rows_of(merged_df) == [("a", 1, None), ("b", 1, days[0]), ("b", 2, days[1])]


def test_rejects_late_file_for_already_merged_date(export, tmp_path):
    days = [date(2025, 10, 1)]
    first_update = update("a", "2025-10-01", 1)
    original_export = export(
        raw_order_updates=[first_update],
        payment_file_lines=payment_file(1, "a,1,,1,10"),
    )
    changed_export = export(
        raw_order_updates=[first_update, update("b", "2025-10-01", 1)],
        payment_file_lines=payment_file(1, "a,1,,1,10", "b,1,,1,10"),
    )
    for merge in (
        lambda clean: upsert_order_drops(
            f"{tmp_path}/orders", clean.orders, clean.order_updates, days
        ),
        lambda clean: merge_payment_drops(
            f"{tmp_path}/payments", clean.payments, clean.payment_updates, days
        ),
    ):
        merge(original_export)
        with pytest.raises(DropChangedError, match="2025-10-01"):
            merge(changed_export)


def test_interrupted_refresh_resumes_and_mart_is_correct_after_each_drop(
    tangled, tangled_dir, tmp_path, monkeypatch
):
    root = str(tmp_path / "mart")
    days = drop_days(tangled.drop_dates)
    original_apply = BatchTable.apply
    pending_failures = [("payments", days[1]), ("order_facts", days[3])]

    def apply_or_fail(table, label, df):
        if (
            pending_failures
            and (table.path.rsplit("/", 1)[1], label) == pending_failures[0]
        ):
            raise ConnectionError(pending_failures.pop(0))
        original_apply(table, label, df)

    monkeypatch.setattr(BatchTable, "apply", apply_or_fail)
    while pending_failures:
        with pytest.raises(ConnectionError):
            refresh_order_mart(root, tangled, days, EXPORT_DATE)
    mart = refresh_order_mart(root, tangled, days, EXPORT_DATE)

    assert_matches_sql(mart.read(), get_sql("order_facts_refresh"), tangled_dir)
    for index, day in enumerate(days):
        tables = generate_dirty_tables(seed=1)
        tables["raw_order_updates"] = [
            row for row in tables["raw_order_updates"] if row[-1] < day
        ]
        tables["payment_file_lines"] = [
            row for row in tables["payment_file_lines"] if row[2] < day
        ]
        snapshot_dir = write_export(tmp_path / str(day), **tables)
        assert_matches_sql(
            mart.read(without=days[index:]),
            get_sql("order_facts_refresh"),
            snapshot_dir,
        )


def test_earlier_drop_arriving_before_restart_creates_no_duplicates(
    tangled, tangled_dir, tmp_path
):
    days = drop_days(tangled.drop_dates)
    # Simulate a refresh that failed after merging the later drops but before updating the mart.
    upsert_order_drops(
        f"{tmp_path}/orders", tangled.orders, tangled.order_updates, days[1:]
    )
    merge_payment_drops(
        f"{tmp_path}/payments", tangled.payments, tangled.payment_updates, days[1:]
    )
    mart = refresh_order_mart(str(tmp_path), tangled, days, EXPORT_DATE)
    assert_matches_sql(mart.read(), get_sql("order_facts_refresh"), tangled_dir)


def test_drop_audit_assigns_one_outcome_per_row(export):
    updates = [
        update("a", "2025-10-01 09:00", 1),
        update("a", "2025-10-01 08:00", 2),
        update(None, "2025-10-01", 1),
    ]
    updates += [update("new", "2025-10-02", 2)] * 2
    # The malformed line is synthetic, added for this test.
    lines = payment_file(
        1,
        "a,1,voucher,1,10",
        "b,1,voucher,1,10",
        "b,1,voucher,1,10",
        "b,2,voucher,1,0",
        "cut off",
    )
    clean = export(
        raw_orders=[order("a")],
        raw_order_updates=updates,
        raw_order_payments=[payment("a")],
        payment_file_lines=lines,
    )
    assert [
        (day.day, outcome, count)
        for _, day, outcome, count in rows_of(audit_drops(clean))
    ] == [
        *[
            (1, "bad_amount", 1),
            (1, "inserted", 1),
            (1, "malformed", 1),
            (1, "sent_again", 2),
        ],
        *[
            (1, "null_key", 1),
            (1, "updated", 1),
            (2, "inserted", 1),
            (2, "superseded", 2),
        ],
    ]


def test_returning_to_previous_status_starts_new_history_period(export):
    updates = [
        update("a", "2025-10-01 01:00", 1, status="shipped"),
        update("a", "2025-10-01 02:00", 5, status="cancelled"),
        update("a", "2025-10-01 02:00", 1, status="delivered"),
        update("a", "2025-10-01 03:00", 1, status="Shipped"),
    ]
    clean = export(raw_orders=[order("a", status="shipped")], raw_order_updates=updates)
    cancelled_at = datetime(2025, 10, 1, 2)
    reshipped_at = datetime(2025, 10, 1, 3)
    assert rows_of(status_history(clean.orders, clean.order_updates)) == [
        ("a", 1, "shipped", None, cancelled_at, False),
        ("a", 2, "cancelled", cancelled_at, reshipped_at, False),
        ("a", 3, "shipped", reshipped_at, None, True),
    ]


def test_issues_log_appends_new_runs_and_preserves_existing_runs(export, warehouse):
    def extend_and_count(clean: CleanExport):
        log_df = extend_issues_log(clean, warehouse, EXPORT_TIME).filter(
            "issue_type = 'orphaned_order_items'"
        )
        return {
            run_ts.day: count
            for run_ts, count in rows_of(
                log_df.groupBy("job_run_timestamp").sum("count")
            )
        }

    first = update("a", "2025-10-01", 1)
    second = update("b", "2025-10-02", 2)
    assert extend_and_count(
        export(raw_order_items=[item("a"), item("b")], raw_order_updates=[first])
    ) == {1: 2, 2: 1}
    assert extend_and_count(
        export(raw_order_items=[item("c")] * 5, raw_order_updates=[first, second])
    ) == {1: 2, 2: 1, 3: 5}
