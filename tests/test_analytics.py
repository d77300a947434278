"""Test the edge cases of each analysis on inputs small enough to verify by hand."""

from datetime import date

from tallymart.analytics import (
    cohorts,
    identity,
    logistics,
    products,
    revenue,
    rfm,
    settlement,
)
from tallymart.analytics.category_sets import frequent_category_sets
from tallymart.cleaning.export import CleanExport
from tallymart.config import EXPORT_DATE
from tallymart.functions.money import total
from tallymart.sources import schemas
from tests.compare import rows_of
from tests.exports import customer, item, order, payment, product, make_shop_export


def test_first_installment_gets_remainder_and_out_of_range_count_defaults_to_one(
    export,
):
    payments = [
        payment("a", 10.0, installments=3),
        payment("a", 5.0, kind=None, installments=121),
    ]
    clean = export(
        raw_orders=[order("a", bought="2024-11-30 23:59:59")],
        raw_order_payments=payments,
    )
    assert rows_of(revenue.installment_schedule(clean.orders, clean.payments)) == [
        (date(2024, 11, 1), "voucher", 1, 3.34),
        (date(2024, 11, 1), None, 1, 5.0),
        (date(2024, 12, 1), "voucher", 1, 3.33),
        (date(2025, 1, 1), "voucher", 1, 3.33),
    ]


def test_seller_shares_sum_to_amount_paid(export):
    items = [
        item("a", seller="s1"),
        item("a", seller="s2"),
        item("a", seller=None),
        item("b", seller="s1"),
    ]
    marts = make_shop_export(
        export, [order("a"), order("b", status="shipped")], raw_order_items=items
    )
    shares_df = settlement.seller_settlements(
        marts.orders, marts.items, marts.payments
    ).drop("purchase_month")
    assert rows_of(shares_df) == [
        ("s1", 1, 10.0, 3.33),
        ("s2", 1, 10.0, 3.34),
        (None, 1, 10.0, 3.33),
    ]


def test_item_with_null_freight_settles_at_price_without_refund(export):
    items = [
        item("a", seller="s1"),
        item("a", price=990.0, freight=None, seller="s2"),
        item("b", freight=None),
    ]
    payments = [payment("a", 1_000.0), payment("b", 12.0), payment("no items", 7.0)]
    marts = make_shop_export(
        export,
        list(map(order, ["a", "b", "no items"])),
        raw_order_items=items,
        raw_order_payments=payments,
    )
    shares_df = settlement.seller_settlements(marts.orders, marts.items, marts.payments)
    assert rows_of(shares_df.select("seller_id", "paid_share")) == [
        ("s1", 22.0),
        ("s2", 990.0),
        (None, 7.0),
    ]
    open_balances_df = settlement.aged_balances(
        marts.orders, marts.items, marts.payments, EXPORT_DATE
    )
    assert rows_of(open_balances_df) == [("surplus_before_freight", 30, 1, 2.0)]


def test_seller_shares_reconcile_with_delivered_order_payments(spark, large_dir):
    clean = CleanExport.from_parquet(spark, large_dir)
    delivered_payments_df = clean.payments.join(
        clean.orders.filter("order_status = 'delivered'"), "order_id"
    )
    shares_df = settlement.seller_settlements(clean.orders, clean.items, clean.payments)
    assert rows_of(shares_df.agg(total("paid_share"))) == rows_of(
        delivered_payments_df.agg(total("payment_value"))
    )


def test_aged_balances_include_only_finished_orders_and_use_whole_days(export):
    orders = [
        order("29", bought="2025-09-02 00:00:00"),
        order("30", bought="2025-09-01 23:59:59"),
        order("a cent"),
    ]
    orders += [
        order("called off", status="canceled", bought=None),
        order("under way", status="shipped"),
    ]
    payments = [payment("30", 4.0), payment("a cent", 9.99), payment("called off")]
    marts = make_shop_export(export, orders, raw_order_payments=payments)
    assert rows_of(
        settlement.aged_balances(marts.orders, marts.items, marts.payments, EXPORT_DATE)
    ) == [
        ("receivable", 0, 1, 10.0),
        ("receivable", 30, 1, 6.0),
        ("refund_due", None, 1, 10.0),
    ]


def test_rolling_weekly_revenue_excludes_sale_after_seven_days(export):
    facts_df = make_shop_export(
        export, [order("a", bought="2025-09-22 12:00:00")]
    ).order_facts_strict()
    trend = rows_of(revenue.daily_revenue_trend(facts_df, EXPORT_DATE))
    assert [row[3:] for row in trend] == [(10.0, 10.0, 10.0)] + [
        (0.0, 10.0, 10.0)
    ] * 6 + [(0.0, 0.0, 10.0)] * 2


def test_abc_class_uses_cumulative_share_of_higher_ranked_products(export):
    prices = {"a": 80.0, "b": 15.0, "c": 2.5, "d": 2.5, "free": 0.0}
    items_df = export(
        raw_order_items=[
            item("o", product_id, price) for product_id, price in prices.items()
        ]
    ).items
    classes_df = products.abc_classes(items_df).select(
        "position", "product_id", "abc_class"
    )
    assert rows_of(classes_df) == [
        (1, "a", "A"),
        (2, "b", "B"),
        (3, "c", "C"),
        (4, "d", "C"),
    ]


def test_order_is_open_until_day_before_delivery_and_overdue_after_promised_date(
    export,
):
    orders = [
        order(
            "late",
            bought="2025-09-26 09:00:00",
            promised="2025-09-27 00:00:00",
            delivered="2025-09-29 23:00:00",
        ),
        order(
            "same day", bought="2025-09-27 09:00:00", delivered="2025-09-27 23:00:00"
        ),
        order("called off", status="canceled", bought="2025-09-01 09:00:00"),
        order("waiting", status=None, bought="2025-09-30 09:00:00"),
    ]
    clean = export(raw_orders=orders, raw_order_items=[item("late")])
    backlog = rows_of(
        logistics.open_order_backlog(clean.orders, clean.items, EXPORT_DATE)
    )
    assert [(day.day, *metrics) for day, *metrics in backlog] == [
        (26, 1, 10.0, 0),
        (27, 1, 10.0, 0),
        (28, 1, 10.0, 1),
        (29, 0, 0.0, 0),
        (30, 1, 0.0, 0),
    ]


def test_customer_transitions_from_new_to_regular_to_inactive(export):
    orders = [
        order("a", bought="2025-04-30 10:00:00"),
        order("b", bought="2025-06-01 00:00:00"),
    ]
    transitions_df = cohorts.status_moves_by_month(
        make_shop_export(export, orders).order_facts(EXPORT_DATE), EXPORT_DATE
    )
    assert [
        (day.month, from_status, to_status)
        for day, from_status, to_status, _ in rows_of(transitions_df)
    ] == [
        (5, "none", "new"),
        (6, "new", "new"),
        (7, "new", "regular"),
        (8, "regular", "regular"),
        (9, "regular", "inactive"),
        (10, "inactive", "inactive"),
    ]


def test_customers_with_equal_spend_get_same_rfm_score(export):
    spend_by_customer = dict(zip("abcde", [1.0, 2.0, 2.0, 2.0, 2.01], strict=True))
    payments = [payment(key, amount) for key, amount in spend_by_customer.items()]
    marts = make_shop_export(
        export,
        [order(key, key) for key in spend_by_customer],
        raw_order_payments=payments,
    )
    scores_df = rfm.rfm_scores(marts.customer_summary(EXPORT_DATE), EXPORT_DATE)
    assert [row[-3:] for row in rows_of(scores_df)] == [
        (1, 1, monetary_score) for monetary_score in (1, 2, 2, 2, 5)
    ]


def test_identity_groups_link_accounts_transitively_but_not_on_null_ids(export):
    linked_accounts = [
        customer(f"c{i:02}", f"u{i + offset}") for i in range(40) for offset in (0, 1)
    ]
    raw = export(
        raw_customers=[
            *linked_accounts,
            customer("x", None),
            customer("y", None),
            customer(None, "u1"),
        ]
    ).raw
    groups_df = identity.identity_groups(raw.read(schemas.CUSTOMERS))
    assert rows_of(groups_df.drop("customer_id")) == [("c00", 40, 41)] * 40 + [
        ("x", 1, 0),
        ("y", 1, 0),
    ]


def test_frequent_category_sets_require_min_support_of_five_orders(export):
    clean = export(
        raw_order_items=[item(order_id, "p1") for order_id in "abcdef"]
        + [item(order_id, "p2") for order_id in "cdefg"],
        raw_products=[product("p1", "redes"), product("p2", "jogos")],
        raw_category_translation=[("redes", "hammocks"), ("jogos", "games")],
    )
    itemsets_df = frequent_category_sets(clean.items, clean.products)
    assert rows_of(itemsets_df) == [("games", 1, 5, 5 / 7), ("hammocks", 1, 6, 6 / 7)]
