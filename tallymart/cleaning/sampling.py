"""Deterministic sampling of orders and their related rows, preserving referential integrity for trial runs."""

from dataclasses import replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.cleaning.export import CleanExport
from tallymart.operators.concurrent import run_concurrently
from tallymart.operators.frames import union_all
from tallymart.operators.joins import semi_join
from tallymart.sources import layout, schemas
from tallymart.sources.raw import RawExport
from tallymart.sources.schemas import RawTable
from tallymart.sources.warehouse import Warehouse

# The key column used to sample each table.
_SAMPLING_KEYS = {
    layout.ORDERS: "order_id",
    layout.ORDER_ITEMS: "order_id",
    layout.PAYMENTS: "order_id",
    layout.CUSTOMERS: "customer_id",
    layout.PRODUCTS: "product_id",
}


def is_sampled(key: Column | str, one_in: int) -> Column:
    """Check whether the first 32 bits of the key's MD5 are divisible by ``one_in``. Reproducible outside Spark."""
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint") % one_in == 0


def limit_export(raw: RawExport, max_rows: int | None) -> RawExport:
    """Limit the export to ``max_rows`` rows each of orders, items and payments, plus the rows they reference.

    All rows for an order ID are selected together, in ascending hash order, until one of the three tables hits the
    limit. The sample is therefore deterministic and introduces no new orphans. For each account, all rows with its
    ``customer_unique_id`` are included, so deduplication keeps the same row. Translations and daily drops are
    not filtered.
    """
    order_id_cols = {
        schemas.ORDERS: "col0",
        schemas.ORDER_ITEMS: "order_id",
        schemas.PAYMENTS: "order_id",
    }
    item_foreign_keys = {schemas.PRODUCTS: "product_id", schemas.SELLERS: "seller_id"}

    @cache
    def compute_hash_cutoff() -> int:
        hash_dfs = [
            raw.read(table).select(key).dropna().select(F.xxhash64(key))
            for table, key in order_id_cols.items()
        ]
        cutoffs = [
            row[0]
            for hash_df in hash_dfs
            for row in hash_df.orderBy(hash_df[0]).offset(max_rows).take(1)
        ]
        return min(cutoffs, default=2**63 - 1)

    def read(table: RawTable) -> DataFrame:
        df = raw.read(table)
        if key := order_id_cols.get(table):
            return df.filter(
                F.isnotnull(key) & (F.xxhash64(key) < compute_hash_cutoff())
            )
        if key := item_foreign_keys.get(table):
            return semi_join(df, read(schemas.ORDER_ITEMS), key)
        if table == schemas.CUSTOMERS:
            # Hash the ID for a null-safe join, since cleaning treats all null IDs as one customer.
            customers = df.withColumn("person", F.xxhash64("customer_unique_id"))
            referenced = semi_join(
                customers,
                read(schemas.ORDERS).selectExpr("col1 AS customer_id"),
                "customer_id",
            )
            return semi_join(customers, referenced, "person").drop("person")
        return df

    return raw if max_rows is None else replace(raw, read=read)


def write_sample(
    clean: CleanExport, warehouse: Warehouse, one_in: int = 10
) -> DataFrame:
    """Write samples of the five transformation input tables and return row counts by table and sampling key.

    Orders, items and payments are each filtered on their own order ID, which avoids a join and preserves the orphan
    rate. Customers and products are limited to those the sampled rows reference. Full tables are not overwritten.
    """
    warehouse = replace(warehouse, is_sample=True)
    for table in _SAMPLING_KEYS:
        warehouse.check_writable(table)
    in_sample = is_sampled("order_id", one_in)

    def write_orders_and_customers() -> None:
        orders = warehouse.replace(layout.ORDERS, clean.orders.filter(in_sample))
        warehouse.replace(
            layout.CUSTOMERS, semi_join(clean.customers, orders, "customer_id")
        )

    def write_items_and_products() -> None:
        items = warehouse.replace(layout.ORDER_ITEMS, clean.items.filter(in_sample))
        warehouse.replace(
            layout.PRODUCTS, semi_join(clean.products, items, "product_id")
        )

    def write_payments() -> None:
        warehouse.replace(layout.PAYMENTS, clean.payments.filter(in_sample))

    run_concurrently(
        warehouse.spark,
        write_orders_and_customers,
        write_items_and_products,
        write_payments,
    )
    sampled_keys = union_all(
        warehouse.read(table).select(
            F.lit(table.name).alias("table_name"), F.col(key).alias("key_value")
        )
        for table, key in _SAMPLING_KEYS.items()
    )
    return sampled_keys.groupBy("table_name", "key_value").agg(
        F.count("*").alias("row_count")
    )
