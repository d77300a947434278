"""Test the jobs downstream of the daily pipeline: incremental catch-up, customer data erasure and the star schema."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallymart.config import EXPORT_TIME
from tallymart.marts.star import publish_star_schema
from tallymart.operators.concurrent import run_concurrently
from tallymart.plans.catch_up import catch_up, catch_up_and_compare
from tallymart.plans.daily_run import TABLES, run_jobs
from tallymart.plans.erasure import erase_dormant
from tallymart.sources import layout, schemas
from tallymart.sources.warehouse import Warehouse
from tallymart.sql_definitions import get_sql
from tests.compare import assert_matches_sql, rows_of
from tests.exports import customer, order, make_shop_export, generate_dirty_tables

A_WEEK_LATER = datetime(2025, 10, 8)


def read_all_tables(warehouse):
    read_tasks = [
        lambda table=table: rows_of(warehouse.read(table)) for table in TABLES
    ]
    return dict(zip(TABLES, run_concurrently(warehouse.spark, *read_tasks)))


def test_catch_up_ingests_late_files_without_duplicates(
    export, tangled, tangled_dir, warehouse
):
    run_jobs(tangled.raw, warehouse, EXPORT_TIME)
    tables = generate_dirty_tables(seed=1)
    updates = tables["raw_order_updates"]
    payment_lines = tables["payment_file_lines"]
    catch_up(
        export(
            raw_order_updates=updates[::2], payment_file_lines=payment_lines[::2]
        ).raw,
        warehouse,
        A_WEEK_LATER,
    )

    before = read_all_tables(warehouse)
    report = rows_of(catch_up_and_compare(tangled.raw, warehouse, A_WEEK_LATER))
    after = read_all_tables(warehouse)

    merge_queries = {layout.ORDERS: "orders_upsert", layout.PAYMENTS: "payments_merge"}
    for table, query_name in (
        merge_queries | {layout.ORDER_FACTS: "order_facts_refresh"}
    ).items():
        assert_matches_sql(warehouse.read(table), get_sql(query_name), tangled_dir)
    assert (len(after[layout.QUALITY_SUMMARY]), len(after[layout.ISSUES_LOG])) == (
        2,
        14,
    )
    assert report == sorted(
        (
            table.layer,
            table.name,
            len(rows),
            sum(row not in before[table] for row in rows),
        )
        for table, rows in after.items()
    )


def test_interrupted_erasure_completes_on_retry_and_leaves_no_copy_in_warehouse(
    export, warehouse, tmp_path, monkeypatch
):
    before_cutoff = "2024-09-30 23:59:59"
    cutoff = datetime(2024, 10, 1)
    hold_dir = str(tmp_path / "hold")
    orders = [
        order("a", "c1", bought=before_cutoff),
        order("b", "c2", bought=before_cutoff),
        order("d", "c4", bought=None),
    ]
    orders += [order("c", "c3", "cancelled", bought="2024-10-01 00:00:00")]
    customers = [
        customer("c1", "dormant"),
        customer("c2", "active"),
        customer("c3", "active"),
        customer("c4", "undated"),
    ]
    raw_export = make_shop_export(export, orders, raw_customers=customers).raw
    for run_time in (datetime(2025, 9, 1), EXPORT_TIME):
        run_jobs(raw_export, warehouse, run_time)

    def run_erasure():
        return rows_of(
            erase_dormant(
                warehouse, raw_export.read(schemas.CUSTOMERS), cutoff, hold_dir
            )
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        original_replace = Warehouse.replace
        patch.setattr(Warehouse, "withdraw_old_copies", lambda *_: 1 / 0)
        patch.setattr(
            Warehouse,
            "replace",
            lambda *args: (
                original_replace(*args) if args[1] == layout.CUSTOMERS else 1 / 0
            ),
        )
        run_erasure()
    assert run_erasure() == [
        ("customer_summary_table", 1, 2, 2),
        ("customers", 0, 2, 2),
        ("order_facts_table", 2, 6, 2),
        ("order_line_item_facts_table", 2, 6, 2),
    ]
    parquet_files = list(Path(warehouse.root.removeprefix("file:")).rglob("*.parquet"))
    assert parquet_files and not any(
        "dormant" in str(pq.ParquetFile(path).read().to_pylist())
        for path in parquet_files
    )

    versions = list(map(warehouse.version, TABLES))
    assert [row[1] for row in run_erasure()] == [0] * 4 and list(
        map(warehouse.version, TABLES)
    ) == versions


def test_each_sales_fact_joins_to_exactly_one_row_per_dimension(tangled, warehouse):
    facts_df = publish_star_schema(tangled, warehouse)
    for table in (
        layout.CUSTOMER_DIMENSION,
        layout.PRODUCT_DIMENSION,
        layout.SELLER_DIMENSION,
        layout.DATE_DIMENSION,
    ):
        facts_df = facts_df.join(
            warehouse.read(table), warehouse.read(table).columns[0]
        )
    assert facts_df.selectExpr("sum(units)").first()[0] == tangled.items.count()
    *date_rows, (unknown_date,) = rows_of(
        warehouse.read(layout.DATE_DIMENSION).select("calendar_date")
    )
    assert (
        unknown_date is None
        and len(date_rows) == (date_rows[-1][0] - date_rows[0][0]).days + 1
    )
