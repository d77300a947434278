import math
import unicodedata
from collections import Counter
from datetime import datetime

from tallymart.cleaning.audit import audit_cleaning, quarantine_table
from tallymart.cleaning.cities import standard_spellings
from tallymart.cleaning.export import CleanExport
from tallymart.cleaning.payment_files import ingest_payment_lines
from tallymart.cleaning.sampling import is_sampled, write_sample
from tallymart.quality.orphans import orphan_items
from tallymart.sources import layout, schemas
from tests.compare import rows_of
from tests.exports import customer, item, order, payment, payment_file, product


def test_order_cleaning_drops_null_ids_and_headers_and_normalizes_status(export):
    rows = [order(None), order("order_id")]
    rows += [
        order("a", status=" Deli vered "),
        order("A", status="x\t"),
        order("b", status=None),
    ]
    orders_df = export(raw_orders=rows).orders
    assert rows_of(orders_df.select("order_id", "order_status")) == [
        ("A", "x\t"),
        ("a", "delivered"),
        ("b", None),
    ]


def test_parses_only_valid_timestamps_in_exact_format(export):
    invalid_timestamps = [
        "",
        "n/a",
        "0000-00-00 00:00:00",
        "0000-01-01 00:00:00",
        "01/02/2025 10:00",
        "2025-02-29 10:00:00",
    ]
    invalid_timestamps += [
        "2025-01-01 24:00:00",
        "2025-01-01 23:59:60",
        "2025-01-01T10:00:00",
        " 2025-01-01 10:00:00",
        "2025-01-01",
    ]
    rows = [
        order(text, bought=text)
        for text in [*invalid_timestamps, "2024-02-29 23:59:59"]
    ]
    parsed = dict(
        rows_of(
            export(raw_orders=rows).orders.select(
                "order_id", "order_purchase_timestamp"
            )
        )
    )
    assert parsed == {
        **dict.fromkeys(invalid_timestamps),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
    }


def test_order_deduplication_keeps_smallest_row_with_nulls_last(export):
    rows = [order("a", None, "approved"), order("a", "c2", "approved")]
    rows += [order("a", "c1", None), order("a", "c1", "shipped")]
    for input_rows in (rows, rows[::-1]):
        assert rows_of(
            export(raw_orders=input_rows).orders.select("customer_id", "order_status")
        ) == [("c1", "shipped")]


def test_leading_column_projections_match_full_orders_table(tangled):
    for projection_df in (tangled.purchases, tangled.order_statuses):
        assert rows_of(projection_df) == rows_of(
            tangled.orders.select(*projection_df.columns)
        )


def test_invalid_deduplicated_customer_is_dropped_but_valid_accounts_are_kept(export):
    clean = export(
        raw_customers=[
            customer("c1", "u1", state="XX"),
            customer("c2", "u1"),
            customer("c3", "u3", state="sp "),
            customer("c4", "u4", zip_prefix=None, city=" SÃO\t ", state="rj"),
        ]
    )
    assert rows_of(clean.customers) == [("c4", "u4", 0, "são\t", "RJ")]
    assert rows_of(clean.accounts.select("customer_id")) == [("c2",), ("c3",), ("c4",)]


def test_seller_state_is_trimmed_and_validated_after_deduplication(export):
    rows = [
        ("s1", None, " Vila ", " sp "),
        ("s2", 1, "a", "XX"),
        ("s2", 2, "a", "SP"),
        (None, 1, "a", "SP"),
    ]
    assert rows_of(export(raw_sellers=rows).sellers) == [("s1", None, "vila", "SP")]


def test_prices_are_rounded_half_up_before_validation(export):
    expected_prices = {
        1.005: 1.01,
        2.675: 2.68,
        0.004: 0.0,
        -0.004: 0.0,
        -0.0: 0.0,
        999_999_999_999.99: 999_999_999_999.99,
    }
    invalid_prices = [None, -0.005, -1.0, math.nan, math.inf, 1e12, 999_999_999_999.996]
    items_df = export(
        raw_order_items=[
            item(str(price), price=price)
            for price in [*expected_prices, *invalid_prices]
        ]
    ).items
    actual_prices = {
        order_id: str(price)
        for order_id, price in rows_of(items_df.select("order_id", "price"))
    }
    assert actual_prices == {
        str(raw): str(clean) for raw, clean in expected_prices.items()
    }


def test_total_price_is_exact_and_null_when_freight_is_null(export):
    items_df = export(
        raw_order_items=[item("a", price=0.1, freight=0.2), item("b", freight=None)]
    ).items
    assert rows_of(items_df.select("order_id", "total_price")) == [
        ("a", 0.3),
        ("b", None),
    ]


def test_products_require_category_translation_and_volume_does_not_overflow(export):
    sizes = {
        "box": (2, 3, 4),
        "huge": (9_999_999,) * 3,
        "flat": (2**40, 2**40, 0),
        "unknown": (None, 3, 0),
    }
    rows = [product(product_id, size=size) for product_id, size in sizes.items()]
    rows += [product(None), product("a", "Redes"), product("b", None)]
    products_df = export(
        raw_products=rows, raw_category_translation=[("redes", "hammocks")]
    ).products
    volumes = dict(rows_of(products_df.select("product_id", "product_dimension_cm3")))
    assert volumes == {"box": 24, "huge": None, "flat": 0, "unknown": None}


def test_payments_are_deduplicated_on_all_columns(export):
    rows = [
        payment("a", kind=None),
        payment("a", 10.001, kind=None),
        payment("a"),
        payment("a", 0.004),
        payment(None),
    ]
    assert rows_of(export(raw_order_payments=rows).payments) == [
        payment("a"),
        payment("a", kind=None),
    ]


def test_malformed_payment_lines_are_quarantined_with_raw_text(export, warehouse):
    # The malformed lines are synthetic test data.
    valid = {
        '"a","1","card, ""gold""","2","-1.50"': ("a", 1, 'card, "gold"', 2, -1.5),
        ',,"",,': (None,) * 5,
        f" b ,{-(2**63)},\\,0,7": (" b ", -(2**63), "\\", 0, 7.0),
    }
    malformed = [
        "a,1,x,1",
        "a,1,x,1,1,",
        'a,1,x,1,"12,50"',
        "a,1,x,1,1e3",
        "a,1,x,1,1.",
        "a, 1,x,1,1",
        'a,1,x"y,1,1',
    ]
    malformed += [
        'a,1,"x"y,1,1',
        f"a,{2**63},x,1,1",
        " ",
        '"' + 'lock""' * 20_000,
        "," * 50_000,
    ]
    lines_df = export(
        payment_file_lines=payment_file(1, "", *valid, *malformed)
    ).raw.read(schemas.PAYMENT_LINES)

    result_df = ingest_payment_lines(lines_df, warehouse)

    assert {row[4:] for row in rows_of(result_df.filter("is_valid"))} == set(
        valid.values()
    )
    assert [row[4:] for row in rows_of(result_df.filter("NOT is_valid"))] == [
        (None,) * 5
    ] * len(malformed)
    assert [
        row[-1] for row in rows_of(warehouse.read(layout.MALFORMED_PAYMENT_LINES))
    ] == malformed


def test_all_rejected_rows_are_quarantined_with_raw_values(export, warehouse):
    retained_order = order("a", status=" APPROVED")
    duplicate_order = order("a", status="Shipped", bought="n/a")
    orders = [
        retained_order,
        retained_order,
        duplicate_order,
        order(None),
        order(None),
        order("order_id"),
    ]
    customers = [customer("c1", state="XX"), customer("c2")]

    audit_cleaning(export(raw_orders=orders, raw_customers=customers).raw, warehouse)

    assert rows_of(warehouse.read(quarantine_table(schemas.ORDERS))) == [
        (*retained_order, "duplicate"),
        (*duplicate_order, "duplicate"),
        (*order("order_id"), "header"),
        *[(*order(None), "null_key")] * 2,
    ]
    assert rows_of(warehouse.read(quarantine_table(schemas.CUSTOMERS))) == [
        (*customers[0], "bad_state"),
        (*customers[1], "duplicate"),
    ]


def test_sample_preserves_clean_schema_and_introduces_no_orphans(tangled, warehouse):
    write_sample(tangled, warehouse, one_in=2)
    items_df = warehouse.read(layout.ORDER_ITEMS)
    orders_df = warehouse.read(layout.ORDERS)
    expected_orphans = rows_of(
        orphan_items(tangled.items, tangled.orders).filter(is_sampled("order_id", 2))
    )
    assert items_df.dtypes == tangled.items.dtypes
    assert (
        expected_orphans
        and rows_of(orphan_items(items_df, orders_df)) == expected_orphans
    )


def _edit_distance(left, right):
    left, right = (
        [
            char
            for char in unicodedata.normalize("NFD", text)
            if not unicodedata.category(char).startswith("M")
        ]
        for text in (left, right)
    )
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        curr_row = [i]
        for j, right_char in enumerate(right):
            curr_row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    curr_row[-1] + 1,
                )
            )
        prev_row = curr_row
    return prev_row[-1]


def test_city_standardization_matches_brute_force(spark, small_dir, export):
    # The misspellings and the long free-text note are synthetic test data.
    spellings = {
        1: ["são joão"] * 3
        + ["sao joao", "são joã", "sxx joão", "xxx joão", "", None, "nota " * 500],
        2: ["вила", "вилла", "вулкан", "ви", "в", "\U0001f600вила\U0001f600", "́"],
        3: ["́", "́", "ab", "abc"],
        0: ["skipped"],
    }
    rows = [
        customer(f"{prefix}-{i}", "u", prefix, city)
        for prefix, cities in spellings.items()
        for i, city in enumerate(cities)
    ]
    for accounts_df in (
        export(raw_customers=rows).accounts,
        CleanExport.from_parquet(spark, small_dir).accounts,
    ):
        counts = Counter(
            (row[2], row[3]) for row in rows_of(accounts_df) if row[2] and row[3]
        )
        canonical = dict(
            sorted(
                counts,
                key=lambda spelling: (-counts[spelling], spelling[1]),
                reverse=True,
            )
        )
        assert rows_of(standard_spellings(accounts_df)) == sorted(
            (
                prefix,
                city,
                count,
                (
                    canonical[prefix]
                    if city == canonical[prefix]
                    or _edit_distance(city, canonical[prefix]) <= 2
                    else city
                ),
            )
            for (prefix, city), count in counts.items()
        )
