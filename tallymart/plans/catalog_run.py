"""Catalog-based daily pipeline: discover the raw folders, register them as tables, and clean those tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.operators.frames import union_all
from tallymart.plans.daily_run import TABLES, run_jobs
from tallymart.session import tune_shuffle_partitions
from tallymart.sources.discovery import discover_tables
from tallymart.sources.layout import CLEAN, INCONSISTENCIES, Table
from tallymart.sources.raw import RawExport
from tallymart.sources.warehouse import Warehouse


def run_catalog_pipeline(
    spark: SparkSession,
    raw_root: str,
    output_root: str,
    run_time: datetime,
    raw_database: str = "raw",
    clean_database: str = CLEAN,
    inconsistencies_database: str = INCONSISTENCIES,
) -> DataFrame:
    """Register the CSV folders under ``raw_root`` and build the 19 tables. Output is time zone independent.

    Returns each table's row count and the count and range of its timestamps, which would reveal a time zone shift.
    """
    warehouse = Warehouse(spark, output_root, clean_database, inconsistencies_database)
    tune_shuffle_partitions(spark, raw_root)
    discover_tables(spark, raw_root, raw_database)
    run_jobs(RawExport.from_catalog(spark, raw_database), warehouse, run_time)
    return union_all(_compute_table_stats(warehouse, table) for table in TABLES)


def _compute_table_stats(warehouse: Warehouse, table: Table) -> DataFrame:
    df = warehouse.read(table)
    timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    timestamps = F.array_compact(F.array(*timestamp_cols).cast("array<timestamp>"))
    return df.agg(
        F.lit(table.layer).alias("layer"),
        F.lit(table.name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.zeroifnull(F.sum(F.size(timestamps))).alias("time_count"),
        F.min(F.array_min(timestamps)).alias("earliest_time"),
        F.max(F.array_max(timestamps)).alias("latest_time"),
    )
