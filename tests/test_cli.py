"""Test each CLI command on the dirty test export, invoking it as a scheduler would."""

import os
import subprocess
import sys
import uuid
from collections import defaultdict
from pathlib import Path

import pytest

from tallymart import cli
from tallymart.sources import layout, schemas
from tallymart.sources.batch_table import BatchTable
from tallymart.sources.csv_files import write_csv
from tallymart.sources.warehouse import Warehouse
from tallymart.sql_definitions import get_sql, inline_dependencies
from tests.compare import assert_matches_sql, rows_of
from tests.exports import item, generate_dirty_tables, write_rows


@pytest.fixture
def target(spark, tmp_path):
    suffix = uuid.uuid4().hex
    return Warehouse(
        spark, str(tmp_path / "warehouse"), f"clean_{suffix}", f"findings_{suffix}"
    )


@pytest.fixture
def run(target):
    """Provide a function that runs a CLI command against the ``target`` warehouse and returns its exit code."""
    options = ["--output", target.root, "--clean-database", target.clean_database]
    options += ["--inconsistencies-database", target.inconsistencies_database]
    return lambda *args: cli.main([*args, *options])


@pytest.fixture
def parquet(tangled_dir):
    return ["--raw", tangled_dir, "--raw-format", "parquet"]


def write_payment_files(root):
    contents_by_path = defaultdict(str)
    for file_name, _, drop_date, line in generate_dirty_tables(seed=1)[
        "payment_file_lines"
    ]:
        contents_by_path[
            Path(
                root, schemas.PAYMENT_LINES.folder, f"drop_date={drop_date}", file_name
            )
        ] += f"{line}\n"
    for path, text in contents_by_path.items():
        path.parent.mkdir(parents=True)
        path.write_text(text, encoding="utf-8")


def test_apply_drops_reads_discovered_tables_and_registers_merged_tables(
    spark, run, target, tangled, tangled_dir, tmp_path
):
    write_payment_files(tmp_path / "raw")
    for table in (*schemas.FULL_EXPORT, schemas.ORDER_UPDATES):
        write_csv(tangled.raw.read(table), f"{tmp_path}/raw/{table.folder}")
    assert (
        cli.main(["discover", "--raw", f"{tmp_path}/raw", "--database", "dropped"]) == 0
    )
    assert spark.table("dropped.payment_files").dtypes[-1] == ("drop_date", "date")

    assert (
        run(
            "apply-drops",
            "--raw",
            "dropped",
            "--raw-format",
            "catalog",
            "--export-time",
            "2025-10-01",
        )
        == 0
    )

    for table_name, query_name in {
        "orders": "orders_upsert",
        "payments": "payments_merge",
    }.items():
        assert_matches_sql(
            spark.table(f"{target.clean_database}_merged_20251001.{table_name}"),
            get_sql(query_name),
            tangled_dir,
        )


def test_run_without_checkpoint_dir_writes_only_under_output_root(parquet, tmp_path):
    (tmp_path / "temporary").mkdir()
    environment = os.environ | {
        "PYTHONPATH": str(Path(cli.__file__).parents[1]),
        "TMPDIR": f"{tmp_path}/temporary",
    }
    command = [
        "--master",
        "local[4]",
        "daily-run",
        *parquet,
        "--output",
        "out",
        "--run-time",
        "2025-10-01",
    ]
    subprocess.run(
        [sys.executable, "-m", "tallymart", *command],
        cwd=tmp_path,
        env=environment,
        check=True,
    )
    assert {
        path.relative_to(tmp_path).parts[0]
        for path in tmp_path.rglob("*")
        if path.is_file()
    } == {"out"}


def test_ingests_payment_files_from_drop_date_partitions(
    run, target, tangled_dir, tmp_path
):
    write_payment_files(tmp_path)

    assert run("ingest-payments", "--raw", str(tmp_path)) == 0

    valid_rows_sql = inline_dependencies(
        "SELECT * EXCLUDE (is_valid) FROM ingest_payment_csv WHERE is_valid"
    )
    assert_matches_sql(
        target.read(layout.PAYMENT_FILE_ROWS), valid_rows_sql, tangled_dir
    )


def test_audit_prints_counts(run, parquet, capsys):
    assert run("audit", *parquet) == 0
    assert "no_translation" in capsys.readouterr().out


def test_stream_checks_item_references_against_stored_clean_tables(
    spark, run, target, parquet, tmp_path
):
    write_rows(
        tmp_path / "landing" / "order_items" / "1.parquet",
        schemas.ORDER_ITEMS,
        [item("unheard of")],
    )
    stream_command = [
        "stream",
        "item_reference_checks",
        "--raw",
        str(tmp_path / "landing"),
    ]
    with pytest.raises(FileNotFoundError, match="no table is stored"):
        run(*stream_command)
    for table in ("orders", "products", "sellers"):
        assert run("clean", table, *parquet) == 0

    assert run(*stream_command) == 0

    quarantine_df = BatchTable.load(
        spark, f"{target.root}/streams/item_reference_checks/quarantine"
    ).read()
    assert rows_of(quarantine_df.select("order_id", "unknown_order")) == [
        ("unheard of", True)
    ]


def test_query_saves_result_and_fails_if_path_exists(spark, tangled_dir, tmp_path):
    command = [
        "query",
        "order_totals",
        "--raw",
        tangled_dir,
        "--save",
        str(tmp_path / "totals"),
    ]
    assert cli.main(command) == 0
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        cli.main(command)
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "totals")),
        get_sql("order_totals"),
        tangled_dir,
    )
