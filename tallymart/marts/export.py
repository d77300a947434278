"""Expose an export's marts as lazy DataFrames for queries that start from raw data."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from tallymart.cleaning.export import CleanExport
from tallymart.marts.customers import customer_summary
from tallymart.marts.orders import (
    get_complete_orders,
    order_facts_from_totals,
    line_item_facts,
    order_facts,
    order_facts_strict,
    aggregate_order_lines,
    product_sales,
)
from tallymart.marts.products import product_performance
from tallymart.operators.frames import add_optimizer_barrier


class MartExport(CleanExport):
    """The cleaned tables plus the marts used by downstream queries."""

    def order_facts(self, run_date: date) -> DataFrame:
        """Build the order mart from orders that have a customer, items and payments."""
        return order_facts(
            self.orders, self.customers, self.items, self.payments, run_date
        )

    def order_facts_strict(self) -> DataFrame:
        """Build the strict order mart from all orders, including incomplete ones."""
        return order_facts_strict(self.orders, self.accounts, self.items, self.payments)

    @cached_property
    def lines(self) -> DataFrame:
        """Items aggregated by order and product, so line-level rows and order totals share one scan of the items."""
        return add_optimizer_barrier(aggregate_order_lines(self.items))

    def line_item_facts(self, run_date: date) -> DataFrame:
        """Build the line item mart by joining each order mart row to its products."""
        facts = order_facts_from_totals(
            get_complete_orders(self.orders, self.lines, self.payments),
            self.customers,
            run_date,
        )
        return line_item_facts(facts, self.lines, self.products)

    def product_performance(self) -> DataFrame:
        """Compute metrics for the products in the line item mart without building that mart."""
        orders = get_complete_orders(self.purchases, self.lines, self.payments)
        return product_performance(
            product_sales(orders, self.customers, self.lines, self.products),
            has_repeats=False,
        )

    def customer_summary(self, run_date: date) -> DataFrame:
        """Aggregate the order mart by customer."""
        return customer_summary(self.order_facts(run_date), run_date)
