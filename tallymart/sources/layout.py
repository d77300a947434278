"""Warehouse table definitions. Each is stored at ``<root>/<layer>/<name>`` and registered in its layer's database."""

from dataclasses import dataclass

CLEAN = "clean"
INCONSISTENCIES = "inconsistencies"


@dataclass(frozen=True)
class Table:
    """A table's storage location and partition columns."""

    layer: str
    name: str
    partition_by: tuple[str, ...] = ()


# Written by the cleaning jobs.
ORDERS = Table(CLEAN, "orders")
CUSTOMERS = Table(CLEAN, "customers")
ORDER_ITEMS = Table(CLEAN, "order_items")
PRODUCTS = Table(CLEAN, "products")
PAYMENTS = Table(CLEAN, "payments")
SELLERS = Table(CLEAN, "sellers")

# Written by the transformations: marts, data quality check results and reports.
ORDER_FACTS = Table(CLEAN, "order_facts_table", ("year", "month"))
LINE_ITEM_FACTS = Table(CLEAN, "order_line_item_facts_table", ("year", "month"))
CUSTOMER_SUMMARY = Table(CLEAN, "customer_summary_table", ("customer_state",))
PRODUCT_PERFORMANCE = Table(CLEAN, "product_performance_table")
ORPHAN_ORDERS = Table(INCONSISTENCIES, "orphaned_orders_oi")
ORPHAN_ITEMS = Table(INCONSISTENCIES, "orphaned_oi_orders")
INVALID_PRODUCT_REFS = Table(INCONSISTENCIES, "orphaned_oi_products")
ORPHAN_PAYMENTS = Table(INCONSISTENCIES, "orphaned_payments_orders")
PAYMENT_MISMATCHES = Table(INCONSISTENCIES, "inconsistent_payments")
DELIVERED_UNPAID = Table(INCONSISTENCIES, "delivered_no_payments")
CANCELLED_PAID = Table(INCONSISTENCIES, "cancelled_with_payments")
QUALITY_SUMMARY = Table(
    INCONSISTENCIES, "data_quality_summary_table", ("job_run_timestamp",)
)
ISSUES_LOG = Table(INCONSISTENCIES, "issues_log_table", ("job_run_timestamp",))

# Written on demand.
ORDER_FACTS_STRICT = Table(CLEAN, "order_facts_strict", ("year", "month"))
CUSTOMER_SUMMARY_STRICT = Table(CLEAN, "customer_summary_strict", ("customer_state",))
ORDER_VERSIONS = Table(CLEAN, "order_versions")
ORDER_STATUS_HISTORY = Table(CLEAN, "order_status_history")
PAYMENT_FILE_ROWS = Table(CLEAN, "payment_file_rows")
MALFORMED_PAYMENT_LINES = Table(INCONSISTENCIES, "malformed_payment_lines")
DELIVERED_UNPAID_STRICT = Table(INCONSISTENCIES, "delivered_no_payments_strict")
EXACT_PAYMENT_MISMATCHES = Table(INCONSISTENCIES, "order_items")

# Star schema.
SALES_FACTS = Table(CLEAN, "fact_sales")
CUSTOMER_DIMENSION = Table(CLEAN, "dim_customer")
PRODUCT_DIMENSION = Table(CLEAN, "dim_product")
SELLER_DIMENSION = Table(CLEAN, "dim_seller")
DATE_DIMENSION = Table(CLEAN, "dim_date")
