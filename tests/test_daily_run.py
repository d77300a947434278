import shutil
from dataclasses import replace
from datetime import datetime

import pytest

from tallymart import cli
from tallymart.cleaning import jobs
from tallymart.config import EXPORT_TIME
from tallymart.plans.catalog_run import run_catalog_pipeline
from tallymart.plans.daily_run import (
    JOB_TABLES,
    TRANSFORMATIONS_JOB,
    RunFailedError,
    run_daily_pipeline,
    run_jobs,
    count_rows_by_job,
)
from tallymart.plans.journal import JobJournal
from tallymart.plans.transformations import ISSUE_TABLES
from tallymart.sources import layout, schemas
from tallymart.sources.csv_files import write_csv
from tallymart.sources.raw import RawExport
from tallymart.sql_definitions import get_sql
from tests.compare import assert_matches_sql, rows_of, run_sql

# Maps each reference SQL query name to the output table that must match its result.
OUTPUT_TABLES = {
    **{
        job: tables[0]
        for job, tables in JOB_TABLES.items()
        if job != TRANSFORMATIONS_JOB
    },
    **ISSUE_TABLES,
    "order_facts": layout.ORDER_FACTS,
    "order_line_item_facts": layout.LINE_ITEM_FACTS,
    "customer_summary": layout.CUSTOMER_SUMMARY,
    "product_performance": layout.PRODUCT_PERFORMANCE,
    "dq_summary": layout.QUALITY_SUMMARY,
    "issues_log": layout.ISSUES_LOG,
}


@pytest.fixture(scope="module")
def csv_root(tangled, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("csv"))
    for table in schemas.FULL_EXPORT:
        write_csv(tangled.raw.read(table), f"{root}/{table.folder}")
    return root


def assert_table_matches_sql(warehouse, query_name, data_dir):
    columns = run_sql(get_sql(query_name), data_dir).column_names
    assert_matches_sql(
        warehouse.read(OUTPUT_TABLES[query_name]).select(*columns),
        get_sql(query_name),
        data_dir,
    )


def test_rerun_is_idempotent_and_later_run_appends_rows(spark, csv_root, warehouse):
    def run_and_count_rows(run_time):
        databases = (warehouse.clean_database, warehouse.inconsistencies_database)
        row_counts_df = run_daily_pipeline(
            spark, csv_root, warehouse.root, run_time, *databases
        )
        return dict(rows_of(row_counts_df.select("table_name", "row_count")))

    initial_counts = run_and_count_rows(EXPORT_TIME)
    assert set(
        run_jobs(
            RawExport.from_csv(spark, csv_root), warehouse, EXPORT_TIME, resume=False
        ).values()
    ) == {"done"}
    append_tables = (
        layout.ORDER_FACTS,
        layout.LINE_ITEM_FACTS,
        layout.QUALITY_SUMMARY,
        layout.ISSUES_LOG,
    )
    assert run_and_count_rows(datetime(2025, 11, 1)) == {
        **initial_counts,
        **{table.name: 2 * initial_counts[table.name] for table in append_tables},
    }
    assert (
        warehouse.read(layout.QUALITY_SUMMARY)
        .drop("job_run_timestamp")
        .distinct()
        .count()
        == 1
    )


def test_reruns_jobs_with_changed_input_or_output_and_rejects_sample_overwrite(
    spark, csv_root, warehouse, tmp_path
):
    root = shutil.copytree(csv_root, tmp_path / "raw")

    def run_and_get_executed_jobs(**options):
        statuses = run_jobs(
            RawExport.from_csv(spark, str(root)), warehouse, EXPORT_TIME, **options
        )
        return {job for job, status in statuses.items() if status == "done"}

    run_and_get_executed_jobs()
    initial_counts = count_rows_by_job(warehouse)
    (root / "sellers" / "late.csv").write_text("id,zip,city,state\nnew,1,vila,SP\n")
    assert run_and_get_executed_jobs() == {"clean_sellers"}
    warehouse.replace(
        layout.ORDERS, warehouse.read(layout.ORDERS).filter("order_id = 'o1'")
    )
    assert run_and_get_executed_jobs() == {"clean_orders", TRANSFORMATIONS_JOB}
    with pytest.raises(ValueError, match="holds full data"):
        run_and_get_executed_jobs(row_cap=5)
    with pytest.raises(ValueError, match="holds full data"):
        jobs.ORDERS.run(
            RawExport.from_csv(spark, csv_root), replace(warehouse, is_sample=True)
        )
    with pytest.raises(RunFailedError):
        run_jobs(RawExport.from_csv(spark, f"{root}/missing"), warehouse, EXPORT_TIME)
    assert count_rows_by_job(warehouse) == initial_counts | {
        "clean_sellers": initial_counts["clean_sellers"] + 1
    }


def test_truncated_journal_entry_is_treated_as_incomplete(spark, tmp_path):
    journal = JobJournal(spark, str(tmp_path))
    journal.record("job", status="done")
    assert (journal.latest("job"), journal.latest("other")) == ({"status": "done"}, {})
    (tmp_path / "job" / "00000001.json").write_text('{"sta')
    assert journal.latest("job") == {}


def test_cli_applies_row_cap_and_reports_failure(spark, csv_root, tmp_path, capsys):
    output_args = [
        "--output",
        str(tmp_path),
        "--clean-database",
        "cli_clean",
        "--inconsistencies-database",
        "cli_findings",
    ]
    assert (
        cli.main(
            ["clean", "order_items", "--raw", csv_root, "--row-cap", "20", *output_args]
        )
        == 0
    )
    assert 0 < spark.table("cli_clean.order_items").count() <= 20
    assert (
        cli.main(
            [
                "daily-run",
                "--raw",
                f"{csv_root}/missing",
                "--run-time",
                "2025-10-01",
                *output_args,
            ]
        )
        == 1
    )
    assert f"{TRANSFORMATIONS_JOB}: blocked" in capsys.readouterr().err
