"""Cleaning rules for the six source tables.

IDs are never normalised: those that differ in case or trailing spaces are distinct. Trimming removes plain
spaces only.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.cleaning.rules import Rules
from tallymart.config import STATE_CODES
from tallymart.functions.money import amount, cents
from tallymart.functions.parsing import utc_time, whole_cents
from tallymart.operators.dedupe import Dedupe, keep_least
from tallymart.operators.joins import skew_join
from tallymart.sources import schemas
from tallymart.sources.schemas import RawTable

ORDER_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
ORDER_COLUMNS = ("order_id", "customer_id", "order_status", *ORDER_TIMES)
PAYMENT_COLUMNS = tuple(schemas.PAYMENTS.types)
_STATES = ", ".join(f"'{code}'" for code in STATE_CODES)


def _passthrough_columns(table: RawTable) -> dict[str, str]:
    return {name: name for name in table.types}


# Restore the column names and types. Unparseable timestamps become null and the order is kept.
ORDER_RULES = Rules(
    columns={
        "order_id": "col0",
        "customer_id": "col1",
        "order_status": "lower(replace(col2, ' ', ''))",
        **{
            name: utc_time(f"col{position}")
            for position, name in enumerate(ORDER_TIMES, start=3)
        },
    },
    checks={"null_key": "order_id IS NOT NULL", "header": "order_id <> 'order_id'"},
    unique_by=["order_id"],
)

# The state is validated untrimmed, after deduplication, so a customer is dropped if the retained row's is invalid.
CUSTOMER_RULES = Rules(
    columns={
        **_passthrough_columns(schemas.CUSTOMERS),
        "customer_zip_code_prefix": "coalesce(customer_zip_code_prefix, 0)",
        "customer_city": "lower(trim(customer_city))",
        "customer_state": "upper(customer_state)",
    },
    unique_by=["customer_unique_id"],
    survivor_checks={"bad_state": f"customer_state IN ({_STATES})"},
)

# The state is trimmed and validated before deduplication, so an account is kept if any of its rows is valid.
ACCOUNT_RULES = Rules(
    columns={**CUSTOMER_RULES.columns, "customer_state": "upper(trim(customer_state))"},
    checks={"null_key": "customer_id IS NOT NULL", **CUSTOMER_RULES.survivor_checks},
    unique_by=["customer_id"],
)

# Each row is one unit sold, so rows are not deduplicated. Zero-price items are kept.
ITEM_RULES = Rules(
    columns={
        **_passthrough_columns(schemas.ORDER_ITEMS),
        "order_item_id": "string(order_item_id)",
        "shipping_limit_date": utc_time("shipping_limit_date"),
        "price": whole_cents("price"),
        "freight_value": whole_cents("freight_value"),
    },
    checks={"bad_amount": "price >= 0"},
)

# Applied to the output of with_translation. A volume that overflows 64 bits becomes null. A zero width
# is multiplied first, so the volume is 0 even if length * height would overflow.
PRODUCT_RULES = Rules(
    columns={
        **{name.replace("_lenght", "_length"): name for name in schemas.PRODUCTS.types},
        "product_category_name_english": "product_category_name_english",
        "product_dimension_cm3": """if(
            product_width_cm = 0,
            product_width_cm * product_length_cm * product_height_cm,
            try_multiply(try_multiply(product_length_cm, product_height_cm), product_width_cm))""",
    },
    checks={
        "null_key": "product_id IS NOT NULL",
        "no_translation": "product_category_name_english IS NOT NULL",
    },
)

# Deduplicate on all columns, because different payments can share a sequence number.
PAYMENT_RULES = Rules(
    columns={
        **_passthrough_columns(schemas.PAYMENTS),
        "payment_value": whole_cents("payment_value"),
    },
    checks={"null_key": "order_id IS NOT NULL", "bad_amount": "payment_value > 0"},
    unique_by=PAYMENT_COLUMNS,
)

# As with customers, the state is validated after deduplication.
SELLER_RULES = Rules(
    columns={
        **_passthrough_columns(schemas.SELLERS),
        "seller_city": "lower(trim(seller_city))",
        "seller_state": "upper(trim(seller_state))",
    },
    checks={"null_key": "seller_id IS NOT NULL"},
    unique_by=["seller_id"],
    survivor_checks={"bad_state": f"seller_state IN ({_STATES})"},
)


def with_translation(raw_products: DataFrame, raw_translation: DataFrame) -> DataFrame:
    """Add each product's English category name, or null if there is no translation."""
    translations = raw_translation.toDF(
        "product_category_name", "product_category_name_english"
    )
    return skew_join(raw_products, translations, "product_category_name", "left")


def with_total_price(items: DataFrame) -> DataFrame:
    """Add ``total_price`` as price plus freight, or null if freight is null."""
    return items.withColumn(
        "total_price", amount(cents("price") + cents("freight_value"))
    )


def clean_orders(
    raw_df: DataFrame, through: str | None = None, dedupe: Dedupe = keep_least
) -> DataFrame:
    """Return one typed row per order, dropping header rows. Columns after ``through`` are pruned from the scan."""
    return ORDER_RULES.kept(raw_df, through, dedupe)


def clean_order_updates(raw_df: DataFrame) -> DataFrame:
    """Apply the order rules to order versions from the daily drops, without deduplicating."""
    return ORDER_RULES.checked(raw_df, "exported_at", "drop_date")


def clean_customers(raw_df: DataFrame, dedupe: Dedupe = keep_least) -> DataFrame:
    """Return one row per ``customer_unique_id``. Orders from a customer's other accounts will not join to it."""
    return CUSTOMER_RULES.kept(raw_df, dedupe=dedupe)


def clean_accounts(raw_df: DataFrame) -> DataFrame:
    """Return one row per customer account, so orders from any of a customer's accounts can be joined."""
    return ACCOUNT_RULES.kept(raw_df)


def clean_order_items(raw_df: DataFrame) -> DataFrame:
    """Return typed items with a non-negative price, adding ``total_price``."""
    return with_total_price(ITEM_RULES.kept(raw_df))


def clean_products(raw_df: DataFrame, raw_translation: DataFrame) -> DataFrame:
    """Return products with a translated category, adding the English name and volume. IDs may be duplicated."""
    return PRODUCT_RULES.kept(with_translation(raw_df, raw_translation))


def clean_payments(raw_df: DataFrame, dedupe: Dedupe = keep_least) -> DataFrame:
    """Return distinct payments with a non-null order ID and a positive value."""
    return PAYMENT_RULES.kept(raw_df, dedupe=dedupe)


def clean_sellers(raw_df: DataFrame) -> DataFrame:
    """Return one row per seller with a valid state code."""
    return SELLER_RULES.kept(raw_df)


def items_with_products(raw_items: DataFrame, products: DataFrame) -> DataFrame:
    """Join typed items, regardless of price, to every clean product row with the same ``product_id``."""
    return skew_join(ITEM_RULES.typed(raw_items), products, "product_id")


def product_categories(products: DataFrame) -> DataFrame:
    """Return one ``category`` per product, the first English name in sort order, to prevent join fan-out."""
    return products.groupBy("product_id").agg(
        F.min("product_category_name_english").alias("category")
    )
