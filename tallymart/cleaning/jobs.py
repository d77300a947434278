"""The six cleaning jobs. Each reads only raw tables and overwrites one clean table, so they can run concurrently."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallymart.cleaning.export import CleanExport
from tallymart.operators.dedupe import keep_least_in_place
from tallymart.sources import layout, schemas
from tallymart.sources.layout import Table
from tallymart.sources.raw import RawExport
from tallymart.sources.schemas import RawTable
from tallymart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class CleaningJob:
    """A named job that builds one clean table from its raw ``sources`` and writes it to the warehouse."""

    name: str
    table: Table
    sources: Sequence[RawTable]
    rows: Callable[[CleanExport], DataFrame]

    def run(self, raw: RawExport, warehouse: Warehouse) -> DataFrame:
        """Clean, write and register the table, then return the stored result."""
        return warehouse.replace(
            self.table, self.rows(CleanExport(raw, keep_least_in_place))
        )


ORDERS = CleaningJob(
    "clean_orders", layout.ORDERS, [schemas.ORDERS], lambda clean: clean.orders
)
CUSTOMERS = CleaningJob(
    "clean_customers",
    layout.CUSTOMERS,
    [schemas.CUSTOMERS],
    lambda clean: clean.customers,
)
ORDER_ITEMS = CleaningJob(
    "clean_order_items",
    layout.ORDER_ITEMS,
    [schemas.ORDER_ITEMS],
    lambda clean: clean.items,
)
PRODUCTS = CleaningJob(
    "clean_products",
    layout.PRODUCTS,
    [schemas.PRODUCTS, schemas.CATEGORY_TRANSLATION],
    lambda clean: clean.products,
)
PAYMENTS = CleaningJob(
    "clean_payments", layout.PAYMENTS, [schemas.PAYMENTS], lambda clean: clean.payments
)
SELLERS = CleaningJob(
    "clean_sellers", layout.SELLERS, [schemas.SELLERS], lambda clean: clean.sellers
)

CLEANING_JOBS = (ORDERS, CUSTOMERS, ORDER_ITEMS, PRODUCTS, PAYMENTS, SELLERS)
