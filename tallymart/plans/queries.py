"""End-to-end jobs that run on a directory of raw Parquet tables and write to a new scratch warehouse."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallymart.cleaning.jobs import CLEANING_JOBS
from tallymart.config import EXPORT_TIME
from tallymart.operators.concurrent import run_concurrently
from tallymart.operators.lineage import scratch_folder
from tallymart.plans.catch_up import catch_up_and_compare
from tallymart.plans.daily_run import run_jobs
from tallymart.plans.erasure import erase_dormant
from tallymart.plans.transformations import (
    INPUT_TABLES,
    OUTPUT_TABLES,
    run_transformations,
)
from tallymart.sources import schemas
from tallymart.sources.raw import RawExport
from tallymart.sources.warehouse import Warehouse

_CATCH_UP_RUN_TIME = EXPORT_TIME + timedelta(days=7)
_DORMANCY_CUTOFF = EXPORT_TIME.replace(year=EXPORT_TIME.year - 1)


def business_transformations(
    spark: SparkSession, data_dir: str, run_time: datetime = EXPORT_TIME
) -> DataFrame:
    """Write the five clean tables, build the 13 issue, mart and report tables, and return the output row counts."""
    raw = RawExport.from_parquet(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        *[
            partial(job.run, raw, warehouse)
            for job in CLEANING_JOBS
            if job.table in INPUT_TABLES
        ]
    )
    run_transformations(warehouse, run_time)
    return warehouse.row_counts(OUTPUT_TABLES)


def catch_up_run(
    spark: SparkSession, data_dir: str, run_time: datetime = _CATCH_UP_RUN_TIME
) -> DataFrame:
    """Run the daily pipeline on the full export, then ingest all incremental drops in one batch.

    Returns the total and new row counts for each table.
    """
    raw = RawExport.from_parquet(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_jobs(raw, warehouse, EXPORT_TIME)
    return catch_up_and_compare(raw, warehouse, run_time)


def dormant_customer_erasure(
    spark: SparkSession, data_dir: str, cutoff: datetime = _DORMANCY_CUTOFF
) -> DataFrame:
    """Run the daily pipeline, then erase customers whose latest purchase is before ``cutoff``.

    Returns a summary row for each of the four affected tables.
    """
    raw = RawExport.from_parquet(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_jobs(raw, warehouse, EXPORT_TIME)
    return erase_dormant(
        warehouse, raw.read(schemas.CUSTOMERS), cutoff, scratch_folder(spark, "held")
    )
