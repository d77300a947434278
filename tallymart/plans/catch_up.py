"""Ingest all pending file drops in one run and update the daily pipeline's tables under their existing names."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.cleaning.export import CleanExport
from tallymart.drops.orders import get_latest_orders
from tallymart.drops.payments import get_first_drop_dates
from tallymart.operators.concurrent import run_concurrently
from tallymart.operators.frames import union_all
from tallymart.operators.key_filter import split_by_match
from tallymart.operators.lineage import (
    materialize_as_table,
    short_lived_shuffles,
    working_tables,
)
from tallymart.plans.daily_run import TABLES
from tallymart.plans.transformations import OUTPUT_TABLES, run_transformations
from tallymart.sources import layout
from tallymart.sources.raw import RawExport
from tallymart.sources.warehouse import Warehouse

_UPDATED_TABLES = (layout.ORDERS, layout.PAYMENTS, *OUTPUT_TABLES)


def catch_up(raw: RawExport, warehouse: Warehouse, run_time: datetime) -> None:
    """Upsert the export's drops into the stored orders and payments, then rerun the transformations.

    Adds ``exported_at`` to orders and ``first_drop_date`` to payments. Both upserts are idempotent and neither
    filters by date, so late-arriving files are ingested and the run can be repeated or restarted at any
    point. Drops that have been merged may be left in place or archived.
    """
    clean_export = CleanExport(raw)
    warehouse.attach(TABLES)
    with short_lived_shuffles(warehouse.spark):
        run_concurrently(
            warehouse.spark,
            partial(_upsert_orders, warehouse, clean_export.order_updates),
            partial(_upsert_payments, warehouse, clean_export.payment_updates),
        )
    run_transformations(warehouse, run_time)


def catch_up_and_compare(
    raw: RawExport, warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Run :func:`catch_up` and return each table's ``row_count`` and count of ``new_rows`` (inserted or changed).

    Rows are compared using :func:`hash_rows`, so the comparison does not copy or shuffle the tables themselves.
    """
    spark = warehouse.spark
    warehouse.attach(_UPDATED_TABLES)
    original_columns = {
        table: warehouse.read(table).columns for table in _UPDATED_TABLES
    }

    def read_row_hashes(table: layout.Table) -> DataFrame:
        return hash_rows(warehouse.read(table).select(*original_columns[table]))

    with short_lived_shuffles(spark), working_tables(spark) as store:
        snapshots = run_concurrently(
            spark,
            *[partial(store, read_row_hashes(table)) for table in _UPDATED_TABLES]
        )
        catch_up(raw, warehouse, run_time)
        new_counts = materialize_as_table(
            union_all(
                _count_new_rows(old_hashes, read_row_hashes(table)).withColumn(
                    "table_name", F.lit(table.name)
                )
                for table, old_hashes in zip(_UPDATED_TABLES, snapshots)
            )
        )
    counts = warehouse.row_counts(TABLES)
    return counts.join(new_counts, "table_name", "left").select(
        *counts.columns, F.zeroifnull("new_rows").alias("new_rows")
    )


def hash_rows(df: DataFrame) -> DataFrame:
    """Return a 128-bit hash of each row as ``high`` and ``low``. Equal rows hash the same, treating nulls as equal."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    fields = [field for name in df.columns for field in (F.isnull(name), F.col(name))]
    return df.select(
        *[F.xxhash64(F.lit(half), *fields).alias(half) for half in ("high", "low")]
    )


def _count_new_rows(old_hashes: DataFrame, current_hashes: DataFrame) -> DataFrame:
    combined = union_all(
        [old_hashes, current_hashes.withColumn("is_current", F.lit(True))]
    )
    n_current = F.count("is_current")
    new_counts = combined.groupBy(*old_hashes.columns).agg(
        F.when(n_current == F.count("*"), n_current).alias("copies")
    )
    return new_counts.agg(F.sum("copies").alias("new_rows"))


def _upsert_orders(warehouse: Warehouse, updates: DataFrame) -> None:
    """Upsert orders, comparing only those that have an update and copying the rest unchanged."""
    existing = warehouse.read(layout.ORDERS)
    updates = materialize_as_table(updates)
    matched, unmatched = split_by_match(existing, updates, "order_id")
    warehouse.replace(
        layout.ORDERS, union_all([get_latest_orders(matched, updates), unmatched])
    )


def _upsert_payments(warehouse: Warehouse, updates: DataFrame) -> None:
    """Upsert payments, comparing stored ones by their first drop date, which a late-arriving file may move earlier."""
    existing = warehouse.read(layout.PAYMENTS)
    updates = materialize_as_table(updates)
    matched, unmatched = split_by_match(existing, updates, "order_id")
    merged = get_first_drop_dates(
        union_all([matched.withColumnRenamed("first_drop_date", "drop_date"), updates])
    )
    warehouse.replace(layout.PAYMENTS, union_all([merged, unmatched]))
