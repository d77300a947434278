"""Test that erasing a few customers does not shuffle entire tables."""

from datetime import datetime

from tallymart.config import EXPORT_TIME
from tallymart.plans import erasure
from tallymart.plans.daily_run import run_jobs
from tallymart.sources import schemas
from tests.compare import rows_of
from tests.exports import order, make_shop_export
from tests.spies import spy_on_row_counts


def test_erasure_joins_only_dormant_customer_rows(
    export, warehouse, tmp_path, monkeypatch
):
    orders = [
        order("old", "gone", bought="2023-01-01 10:00:00"),
        *[order(f"o{n}", f"c{n}") for n in range(30)],
    ]
    raw = make_shop_export(export, orders).raw
    run_jobs(raw, warehouse, EXPORT_TIME)
    joined_row_counts = spy_on_row_counts(monkeypatch, erasure, "flag_unmatched")
    report_df = erasure.erase_dormant(
        warehouse, raw.read(schemas.CUSTOMERS), datetime(2024, 10, 1), str(tmp_path)
    )
    assert [row[1:] for row in rows_of(report_df)] == [
        (1, 30, 30),
        (1, 30, 30),
        (1, 31, 30),
        (1, 31, 30),
    ]
    assert joined_row_counts == [1] * 4
