"""The clean tables of an export as lazy DataFrames, for queries that start from raw data."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallymart.cleaning import cleaners
from tallymart.cleaning.payment_files import clean_payment_lines
from tallymart.operators.dedupe import Dedupe, keep_least
from tallymart.sources import schemas
from tallymart.sources.raw import RawExport


@dataclass(frozen=True)
class CleanExport:
    """Cleaned view of a raw export. Nothing is persisted; cleaning becomes part of each downstream query plan.

    ``dedupe`` is the deduplication strategy for orders, customers and payments.
    """

    raw: RawExport
    dedupe: Dedupe = keep_least

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> CleanExport:
        """Create an export from a directory of raw Parquet tables."""
        return cls(RawExport.from_parquet(spark, data_dir))

    @cached_property
    def orders(self) -> DataFrame:
        """One row per order."""
        return cleaners.clean_orders(self.raw.read(schemas.ORDERS), dedupe=self.dedupe)

    @cached_property
    def purchases(self) -> DataFrame:
        """Orders projected to order ID, customer ID, status and purchase timestamp."""
        return cleaners.clean_orders(
            self.raw.read(schemas.ORDERS), through="order_purchase_timestamp"
        )

    @cached_property
    def order_statuses(self) -> DataFrame:
        """Orders projected to order ID, customer ID and status."""
        return cleaners.clean_orders(
            self.raw.read(schemas.ORDERS), through="order_status"
        )

    @cached_property
    def customers(self) -> DataFrame:
        """One row per ``customer_unique_id``."""
        return cleaners.clean_customers(self.raw.read(schemas.CUSTOMERS), self.dedupe)

    @cached_property
    def accounts(self) -> DataFrame:
        """One row per customer account."""
        return cleaners.clean_accounts(self.raw.read(schemas.CUSTOMERS))

    @cached_property
    def items(self) -> DataFrame:
        """One row per unit sold."""
        return cleaners.clean_order_items(self.raw.read(schemas.ORDER_ITEMS))

    @cached_property
    def products(self) -> DataFrame:
        """Products with a translated category. IDs may be duplicated."""
        return cleaners.clean_products(
            self.raw.read(schemas.PRODUCTS), self.raw.read(schemas.CATEGORY_TRANSLATION)
        )

    @cached_property
    def payments(self) -> DataFrame:
        """Deduplicated payments."""
        return cleaners.clean_payments(self.raw.read(schemas.PAYMENTS), self.dedupe)

    @cached_property
    def sellers(self) -> DataFrame:
        """One row per seller."""
        return cleaners.clean_sellers(self.raw.read(schemas.SELLERS))

    @cached_property
    def order_updates(self) -> DataFrame:
        """Order versions from the daily drops, including duplicates."""
        return cleaners.clean_order_updates(self.raw.read(schemas.ORDER_UPDATES))

    @cached_property
    def payment_updates(self) -> DataFrame:
        """Payments from the daily drops, including duplicates."""
        return clean_payment_lines(self.raw.read(schemas.PAYMENT_LINES))

    @cached_property
    def drop_dates(self) -> DataFrame:
        """Distinct drop dates, including those with no valid rows."""
        orders = self.raw.read(schemas.ORDER_UPDATES)
        payments = self.raw.read(schemas.PAYMENT_LINES)
        return orders.select("drop_date").union(payments.select("drop_date")).distinct()
