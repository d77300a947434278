"""Raw table definitions and their fixed schemas. No job depends on schema inference."""

from dataclasses import dataclass


@dataclass(frozen=True)
class RawTable:
    """A table in the raw export. ``folder`` is both its CSV folder and its table name in a raw catalog database."""

    name: str
    folder: str
    schema: str

    @property
    def types(self) -> dict[str, str]:
        """Mapping of column name to data type, in schema order."""
        return dict(field.split() for field in self.schema.split(","))


# Orders and category translations arrive without column names.
ORDERS = RawTable(
    "raw_orders", "orders", ", ".join(f"col{position} string" for position in range(8))
)
CATEGORY_TRANSLATION = RawTable(
    "raw_category_translation",
    "product_category_name_translation",
    "col0 string, col1 string",
)
CUSTOMERS = RawTable(
    "raw_customers",
    "customers",
    "customer_id string, customer_unique_id string, customer_zip_code_prefix bigint, "
    "customer_city string, customer_state string",
)
ORDER_ITEMS = RawTable(
    "raw_order_items",
    "order_items",
    "order_id string, order_item_id bigint, product_id string, seller_id string, "
    "shipping_limit_date string, price double, freight_value double",
)
PAYMENTS = RawTable(
    "raw_order_payments",
    "order_payments",
    "order_id string, payment_sequential bigint, payment_type string, payment_installments bigint, "
    "payment_value double",
)
# The "lenght" misspelling comes from the source data.
PRODUCTS = RawTable(
    "raw_products",
    "products",
    "product_id string, product_category_name string, product_name_lenght bigint, "
    "product_description_lenght bigint, product_photos_qty bigint, product_weight_g bigint, "
    "product_length_cm bigint, product_height_cm bigint, product_width_cm bigint",
)
SELLERS = RawTable(
    "raw_sellers",
    "sellers",
    "seller_id string, seller_zip_code_prefix bigint, seller_city string, seller_state string",
)

FULL_EXPORT = (
    ORDERS,
    CUSTOMERS,
    ORDER_ITEMS,
    PAYMENTS,
    PRODUCTS,
    CATEGORY_TRANSLATION,
    SELLERS,
)

# Incremental daily drops that follow a full export.
ORDER_UPDATES = RawTable(
    "raw_order_updates",
    "order_updates",
    f"{ORDERS.schema}, exported_at timestamp, drop_date date",
)
PAYMENT_LINES = RawTable(
    "payment_file_lines",
    "payment_files",
    "file_name string, line_no bigint, drop_date date, line_text string",
)
