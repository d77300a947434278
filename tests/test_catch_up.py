"""Test that catch-up runs detect new and changed rows without copying the tables."""

import uuid
from datetime import datetime

import pyarrow.parquet as pq

from tallymart.config import EXPORT_TIME
from tallymart.operators import lineage
from tallymart.operators.frames import create_literal_df
from tallymart.plans.catch_up import catch_up_and_compare, hash_rows
from tallymart.plans.daily_run import run_jobs
from tests.exports import order, make_shop_export, update


def test_row_hashes_are_consistent_with_row_equality(spark):
    rows = [
        ("a", None, 0.0),
        ("a", None, -0.0),
        (None, "a", 0.0),
        ("a", "", 0.0),
        ("", "a", 0.0),
        (None,) * 3,
    ]
    df = create_literal_df(spark, rows * 2, "a string, b string, c double")
    assert hash_rows(df).distinct().count() == df.distinct().count() == 5


def test_leaves_no_copy_of_stored_rows_in_scratch_dir(
    export, warehouse, tmp_path, monkeypatch
):
    updates = [update("changed", "2025-10-02 10:00", 2, status="shipped")]
    raw = make_shop_export(
        export, [order("changed"), order("untouched")], raw_order_updates=updates
    ).raw
    run_jobs(raw, warehouse, EXPORT_TIME)
    monkeypatch.setattr(
        lineage, "scratch_folder", lambda *_: str(tmp_path / uuid.uuid4().hex)
    )

    report_df = catch_up_and_compare(raw, warehouse, datetime(2025, 10, 8))
    assert report_df.filter("table_name = 'orders'").first()[2:] == (2, 1)
    scratch_files = list(tmp_path.rglob("*.parquet"))
    assert scratch_files and not any(
        "untouched" in str(pq.ParquetFile(path).read().to_pylist())
        for path in scratch_files
    )
