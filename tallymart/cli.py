"""Command-line interface. A scheduler can call ``daily-run``, or ``clean`` and ``transform`` as separate tasks."""

import argparse
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallymart.cleaning.audit import audit_cleaning
from tallymart.cleaning.export import CleanExport
from tallymart.cleaning.jobs import CLEANING_JOBS
from tallymart.cleaning.payment_files import ingest_payment_lines
from tallymart.cleaning.sampling import limit_export, write_sample
from tallymart.drops.issues import extend_issues_log, with_count_change
from tallymart.drops.order_mart import refresh_order_mart
from tallymart.drops.schedule import drop_days
from tallymart.functions.times import as_utc
from tallymart.marts.star import publish_star_schema
from tallymart.operators.lineage import ensure_checkpoint_dir
from tallymart.plans import transformations
from tallymart.plans.catalog_run import run_catalog_pipeline
from tallymart.plans.catch_up import catch_up
from tallymart.plans.daily_run import (
    TABLES,
    RunFailedError,
    run_jobs,
    count_rows_by_job,
)
from tallymart.plans.erasure import erase_dormant
from tallymart.queries import discover_queries
from tallymart.session import build_session, tune_shuffle_partitions
from tallymart.sources import files, layout, schemas
from tallymart.sources.discovery import discover_tables
from tallymart.sources.raw import RawExport
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming.jobs import STREAM_JOBS, run_streams

_READERS = {
    "csv": lambda spark, args: RawExport.from_csv(
        spark, args.raw, quarantine=args.quarantine
    ),
    "single-line-csv": lambda spark, args: RawExport.from_csv(
        spark, args.raw, False, args.quarantine
    ),
    "parquet": lambda spark, args: RawExport.from_parquet(spark, args.raw),
    "catalog": lambda spark, args: RawExport.from_catalog(spark, args.raw),
}
_CLEANERS = {job.table.name: job for job in CLEANING_JOBS}
_SHOWN_ROWS = 200


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    if "output" in args:
        ensure_checkpoint_dir(spark, files.qualify_path(spark, args.output))
    try:
        args.command(spark, args)
    except RunFailedError as error:
        for job, status in error.statuses.items():
            print(f"{job}: {status}", file=sys.stderr)
        return 1
    return 0


def _daily_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """clean all six tables, then write the marts, findings and reports"""
    warehouse = _warehouse(spark, args)
    statuses = run_jobs(
        _open_export(spark, args),
        warehouse,
        args.run_time,
        args.row_cap,
        resume=not args.redo,
    )
    for job, row_count in count_rows_by_job(warehouse).items():
        print(f"{job}: {statuses[job]}, {row_count} rows")


def _catalog_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """register the raw CSV folders in the catalog, and make the daily run from those tables"""
    databases = (args.database, args.clean_database, args.inconsistencies_database)
    _show(run_catalog_pipeline(spark, args.raw, args.output, args.run_time, *databases))


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """merge all waiting drops into the clean tables, and bring the marts, findings and reports up to date"""
    warehouse = _warehouse(spark, args)
    catch_up(_open_export(spark, args), warehouse, args.run_time)
    _show(warehouse.row_counts(TABLES))


def _star_schema(spark: SparkSession, args: argparse.Namespace) -> None:
    """publish the sales fact table and its four dimensions"""
    warehouse = _warehouse(spark, args)
    publish_star_schema(CleanExport(_open_export(spark, args)), warehouse)
    _show(warehouse.row_counts([layout.SALES_FACTS]))


def _erase_dormant(spark: SparkSession, args: argparse.Namespace) -> None:
    """erase the people who have bought nothing since a cutoff from the customer table and the marts"""
    customers = _open_export(spark, args).read(schemas.CUSTOMERS)
    _show(erase_dormant(_warehouse(spark, args), customers, args.cutoff, args.hold))


def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """run one cleaning job"""
    job = _CLEANERS[args.table]
    warehouse = replace(_warehouse(spark, args), is_sample=args.row_cap is not None)
    job.run(limit_export(_open_export(spark, args), args.row_cap), warehouse)
    _show(warehouse.row_counts([job.table]))


def _transform(spark: SparkSession, args: argparse.Namespace) -> None:
    """write the marts, findings and reports from stored clean tables"""
    warehouse = _warehouse(spark, args)
    warehouse.attach(transformations.INPUT_TABLES)
    tune_shuffle_partitions(spark, warehouse.path(layout.ORDER_ITEMS))
    transformations.run_transformations(warehouse, args.run_time)
    _show(warehouse.row_counts(transformations.OUTPUT_TABLES))


def _apply_drops(spark: SparkSession, args: argparse.Namespace) -> None:
    """merge the daily drops into orders, payments and the order mart, and extend the issues log"""
    clean_export = CleanExport(_open_export(spark, args))
    warehouse = _warehouse(spark, args)
    # The merged tables are initialised from one full export, so each export gets its own folder and database.
    export_date = args.export_time.date()
    folder = f"{warehouse.root}/merged/{export_date}"
    database = f"{args.clean_database}_merged_{export_date:%Y%m%d}"
    refresh_order_mart(
        folder, clean_export, drop_days(clean_export.drop_dates), export_date, database
    )
    log = with_count_change(
        extend_issues_log(clean_export, warehouse, args.export_time)
    )
    _show(log.orderBy(log.job_run_timestamp.desc(), "issue_type"))


def _ingest_payments(spark: SparkSession, args: argparse.Namespace) -> None:
    """store the lines of the daily payment files as typed rows, and quarantine malformed ones"""
    warehouse = _warehouse(spark, args)
    ingest_payment_lines(
        _open_export(spark, args).read(schemas.PAYMENT_LINES), warehouse
    )
    _show(
        warehouse.row_counts([layout.PAYMENT_FILE_ROWS, layout.MALFORMED_PAYMENT_LINES])
    )


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """quarantine the rows that cleaning rejects, and count them by reason"""
    _show(
        audit_cleaning(_open_export(spark, args), _warehouse(spark, args)).orderBy(
            "table_name", "outcome"
        )
    )


def _sample(spark: SparkSession, args: argparse.Namespace) -> None:
    """write clean tables for a repeatable share of the orders, for a trial run of transform"""
    warehouse = _warehouse(spark, args)
    write_sample(CleanExport(_open_export(spark, args)), warehouse, args.one_in)
    _show(warehouse.row_counts(transformations.INPUT_TABLES))


def _discover(spark: SparkSession, args: argparse.Namespace) -> None:
    """infer the schemas of CSV folders and register them as catalog tables"""
    headers = dict.fromkeys(args.header, True) | dict.fromkeys(args.no_header, False)
    _show(discover_tables(spark, args.raw, args.database, headers=headers))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """start or resume one streaming job, or all, on landing Parquet files"""
    jobs = list(STREAM_JOBS) if args.job == "all" else [args.job]
    database = args.stream_database or f"{args.clean_database}_streams"
    _show(
        run_streams(
            args.raw,
            _warehouse(spark, args),
            database,
            args.every,
            args.files_per_batch,
            jobs,
        )
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """run a ready-made query on raw Parquet tables, and show or save its result"""
    tune_shuffle_partitions(spark, args.raw)
    result = discover_queries()[args.name](spark, args.raw)
    if args.save:
        result.write.parquet(args.save)
    else:
        _show(result)


def _open_export(spark: SparkSession, args: argparse.Namespace) -> RawExport:
    """Open the raw export. For file sources, also tune the shuffle partitions to the input size."""
    if args.raw_format != "catalog":
        tune_shuffle_partitions(spark, args.raw)
    return _READERS[args.raw_format](spark, args)


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(
        spark, args.output, args.clean_database, args.inconsistencies_database
    )


def _show(df: DataFrame) -> None:
    df.show(_SHOWN_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallymart")
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *arguments: str) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_argument_specs()[argument])

    source_args = ("--raw", "--raw-format", "--quarantine")
    target_args = ("--output", "--clean-database", "--inconsistencies-database")
    add_command(
        "daily-run",
        _daily_run,
        *source_args,
        *target_args,
        "--run-time",
        "--row-cap",
        "--redo",
    )
    add_command(
        "catalog-run", _catalog_run, "--raw", "--database", *target_args, "--run-time"
    )
    add_command("catch-up", _catch_up, *source_args, *target_args, "--run-time")
    add_command("star-schema", _star_schema, *source_args, *target_args)
    add_command(
        "erase-dormant",
        _erase_dormant,
        *source_args,
        *target_args,
        "--cutoff",
        "--hold",
    )
    add_command("clean", _clean, "table", *source_args, *target_args, "--row-cap")
    add_command("transform", _transform, *target_args, "--run-time")
    add_command(
        "apply-drops", _apply_drops, *source_args, *target_args, "--export-time"
    )
    add_command("ingest-payments", _ingest_payments, *source_args, *target_args)
    add_command("audit", _audit, *source_args, *target_args)
    add_command("sample", _sample, *source_args, *target_args, "--one-in")
    add_command("discover", _discover, "--raw", "--database", "--header", "--no-header")
    add_command(
        "stream",
        _stream,
        "job",
        "--raw",
        *target_args,
        "--stream-database",
        "--every",
        "--files-per-batch",
    )
    add_command("query", _query, "name", "--raw", "--save")
    return parser


def _argument_specs() -> dict[str, dict]:
    return {
        "table": {"choices": _CLEANERS},
        "job": {"choices": [*STREAM_JOBS, "all"]},
        "name": {
            "choices": discover_queries(),
            "metavar": "name",
            "help": "one of: %(choices)s",
        },
        "--raw": {
            "required": True,
            "help": "root of the raw data, or its catalog database",
        },
        "--raw-format": {"choices": _READERS, "default": "csv"},
        "--quarantine": {
            "help": "with single-line-csv, a folder for damaged lines, which otherwise fail the job"
        },
        "--output": {"required": True, "help": "root of the warehouse"},
        "--clean-database": {"default": layout.CLEAN},
        "--inconsistencies-database": {"default": layout.INCONSISTENCIES},
        "--run-time": {
            "required": True,
            "type": _parse_utc_time,
            "help": "ISO 8601; UTC unless it names a zone",
        },
        "--export-time": {
            "required": True,
            "type": _parse_utc_time,
            "help": "when the full export was taken, in ISO 8601",
        },
        "--row-cap": {
            "type": int,
            "help": "a trial on whole orders, with up to this many rows in each large table",
        },
        "--redo": {
            "action": "store_true",
            "help": "also run the jobs that an earlier attempt finished",
        },
        "--one-in": {"type": int, "default": 10, "help": "take one order in this many"},
        "--database": {
            "default": "raw",
            "help": "catalog database for the tables found",
        },
        "--header": {
            "action": "append",
            "default": [],
            "help": "a folder whose files are known to have a header",
        },
        "--no-header": {
            "action": "append",
            "default": [],
            "help": "a folder whose files are known to have none",
        },
        "--cutoff": {
            "required": True,
            "type": _parse_utc_time,
            "help": "people whose last purchase is before this are erased",
        },
        "--hold": {
            "required": True,
            "help": "a restricted folder outside the warehouse, for the tables' old copies",
        },
        "--stream-database": {
            "help": "where the streams' tables are registered; by default <clean database>_streams"
        },
        "--every": {
            "help": "keep running, with a batch this often, such as '5 minutes'"
        },
        "--files-per-batch": {"type": int},
        "--save": {"help": "a new folder for the whole result, as Parquet"},
    }


def _parse_utc_time(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))
