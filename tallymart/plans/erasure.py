"""Erase dormant customers from the customer table and the marts, retaining their orders and amounts."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.times import as_utc
from tallymart.operators.concurrent import run_concurrently
from tallymart.operators.frames import union_all
from tallymart.operators.joins import flag_unmatched, skew_join
from tallymart.operators.key_filter import KeyBloomFilter
from tallymart.operators.lineage import materialize_as_table
from tallymart.sources import files, layout
from tallymart.sources.layout import Table
from tallymart.sources.warehouse import Warehouse

_PERSON_KEY = "customer_unique_id"
_PII_COLUMNS = ("customer_id", _PERSON_KEY, "customer_city")
# Customer rows are deleted. Order rows are retained with their PII columns set to null.
_CUSTOMER_TABLES = (layout.CUSTOMERS, layout.CUSTOMER_SUMMARY)
_ORDER_TABLES = (layout.ORDER_FACTS, layout.LINE_ITEM_FACTS)


def find_dormant_customers(
    raw_customers: DataFrame, orders: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return customers whose latest dated purchase, across every account ever linked to them, is before ``cutoff``."""
    accounts = raw_customers.select("customer_id", _PERSON_KEY).dropna().distinct()
    latest_by_account = orders.groupBy("customer_id").agg(
        F.max("order_purchase_timestamp").alias("latest")
    )
    latest_by_person = (
        skew_join(accounts, latest_by_account, "customer_id")
        .groupBy(_PERSON_KEY)
        .agg(F.max("latest").alias("latest"))
    )
    return latest_by_person.filter(F.col("latest") < F.lit(as_utc(cutoff))).select(
        _PERSON_KEY
    )


def erase_dormant(
    warehouse: Warehouse, raw_customers: DataFrame, cutoff: datetime, hold_folder: str
) -> DataFrame:
    """Erase dormant customers from every partition of the four tables and return a summary row per table.

    No previous versions of these tables remain under the warehouse root. The library never deletes data, so
    they are moved to ``hold_folder``, which must be outside the root on the same file system. They still contain
    the erased rows: restrict access to that folder and delete it once the result is verified. Raw data and other
    tables are not modified.

    Tables with nothing to erase are not rewritten, so the job is resumable and idempotent.
    """
    if f"{files.qualify_path(warehouse.spark, hold_folder)}/".startswith(
        f"{warehouse.root}/"
    ):
        raise ValueError("the hold folder must lie outside the warehouse")
    tables = (*_CUSTOMER_TABLES, *_ORDER_TABLES)
    warehouse.attach([layout.ORDERS, *tables])
    dormant = materialize_as_table(
        find_dormant_customers(raw_customers, warehouse.read(layout.ORDERS), cutoff)
    )
    bloom_filter = KeyBloomFilter.of(dormant, _PERSON_KEY)
    jobs = [
        partial(_erase_from_table, warehouse, table, dormant, bloom_filter, hold_folder)
        for table in tables
    ]
    return union_all(run_concurrently(warehouse.spark, *jobs))


def _erase_from_table(
    warehouse: Warehouse,
    table: Table,
    dormant: DataFrame,
    likely: KeyBloomFilter,
    hold_folder: str,
) -> DataFrame:
    """Erase dormant customers from one table and return its summary row.

    Only rows that pass the Bloom filter ``likely`` are joined; the rest are copied unchanged.
    """
    candidates, unaffected = likely.split(warehouse.read(table))
    flagged = flag_unmatched(candidates, dormant, _PERSON_KEY, "stays")
    if erased_count := flagged.filter("NOT stays").count():
        if table in _CUSTOMER_TABLES:
            flagged = flagged.filter("stays")
        else:
            flagged = flagged.withColumns(
                {name: F.when(F.col("stays"), F.col(name)) for name in _PII_COLUMNS}
            )
        # Each fact table partition is a full snapshot, so it needs no rebalancing.
        rebalance = table in _CUSTOMER_TABLES
        warehouse.replace(
            table, unaffected.unionByName(flagged.drop("stays")), rebalance
        )
    warehouse.withdraw_old_copies(table, hold_folder)
    return warehouse.read(table).agg(
        F.lit(table.name).alias("table_name"),
        F.lit(erased_count).cast("long").alias("erased_rows"),
        F.count("*").alias("row_count"),
        F.count_distinct(_PERSON_KEY).alias("person_count"),
    )
