from datetime import date

from tallymart.config import EXPORT_DATE
from tallymart.marts.customers import customer_summary_strict
from tallymart.marts.products import product_performance, product_performance_strict
from tallymart.marts.snapshots import snapshot_totals, write_snapshot
from tests.compare import rows_of
from tests.exports import customer, item, order, payment, product, make_shop_export


def test_payment_status_has_one_cent_tolerance(export):
    expected = {
        "0.28": "underpaid",
        "0.29": "fully_paid",
        "0.3": "fully_paid",
        "0.31": "fully_paid",
        "0.32": "overpaid",
    }
    orders = [order(order_id) for order_id in [*expected, "no freight", "nothing"]]
    items = [item(order_id, price=0.1) for order_id in expected] * 3 + [
        item("no freight", freight=None),
        item("nothing"),
    ]
    payments = [payment(order_id, float(order_id)) for order_id in expected] + [
        payment("no freight"),
        payment("nothing", 0.0),
    ]
    marts = make_shop_export(
        export, orders, raw_order_items=items, raw_order_payments=payments
    )

    def collect_statuses(facts_df):
        return dict(rows_of(facts_df.select("order_id", "payment_status")))

    assert collect_statuses(marts.order_facts(EXPORT_DATE)) == {
        **expected,
        "no freight": None,
    }
    assert collect_statuses(marts.order_facts_strict()) == {
        **expected,
        "no freight": None,
        "nothing": "unpaid",
    }


def test_days_and_months_use_utc_calendar(export):
    marts = make_shop_export(
        export,
        [order("a", bought="2025-01-31 23:59:00", delivered="2025-02-01 00:01:00")],
    )
    columns = ("days_to_delivery", "year", "month")
    assert rows_of(marts.order_facts(date(2026, 3, 9)).select(*columns)) == [
        (1, 2026, 3)
    ]
    assert rows_of(marts.order_facts_strict().select(*columns)) == [(1, 2025, 1)]


def test_shared_account_yields_one_row_per_customer_without_inflating_totals(export):
    items = [item("a"), item("a"), item("a", None)]
    customers = [customer(person="u1"), customer(person="u2")]
    marts = make_shop_export(
        export, [order("a")], raw_customers=customers, raw_order_items=items
    )
    columns = (
        "customer_unique_id",
        "order_calculated_total",
        "total_items_count",
        "unique_products_count",
    )
    assert rows_of(marts.order_facts(EXPORT_DATE).select(*columns)) == [
        ("u1", 30.0, 3, 1),
        ("u2", 30.0, 3, 1),
    ]


def test_customer_is_inactive_after_more_than_90_days_unless_new(export):
    old_timestamp = "2024-01-01 00:00:00"
    purchases = {
        "once": [old_timestamp],
        "90": [old_timestamp, "2025-07-03 00:00:00"],
        "91": [old_timestamp, "2025-07-02 23:59:59"],
        "undated": [None, None],
    }
    orders = [
        order(f"{name}-{n}", name, bought=ts)
        for name, times in purchases.items()
        for n, ts in enumerate(times)
    ]
    status_df = (
        make_shop_export(export, orders)
        .customer_summary(EXPORT_DATE)
        .select("customer_id", "customer_status")
    )
    assert dict(rows_of(status_df)) == {
        "once": "new",
        "90": "regular",
        "91": "inactive",
        "undated": "regular",
    }


def test_customer_state_comes_from_latest_order(export):
    accounts = [
        customer("c1", state="SP"),
        customer("c2", state="RJ"),
        customer("c3", state="AC"),
    ]
    orders = [order("a", "c3", bought=None), order("b", "c1"), order("c", "c2")]
    summary_df = customer_summary_strict(
        make_shop_export(export, orders, raw_customers=accounts).order_facts_strict(),
        EXPORT_DATE,
    )
    assert rows_of(
        summary_df.select("customer_state", "account_count", "total_orders")
    ) == [("SP", 3, 3)]


def test_product_marts_report_full_order_and_prorated_revenue(export):
    marts = make_shop_export(
        export,
        [order("a")],
        raw_order_items=[item("a", "p1"), item("a", "p2", 15.0), item("a", "p2", 15.0)],
        raw_order_payments=[payment("a", 20.0)],
        raw_products=[
            product("p1"),
            product("p2"),
            product("p2"),
            product("p2", "jogos"),
        ],
    )
    full_order_df = product_performance(marts.line_item_facts(EXPORT_DATE))
    prorated_df = product_performance_strict(
        marts.orders, marts.items, marts.payments, marts.products
    )
    assert [(*row[:2], *row[6:8]) for row in rows_of(full_order_df)] == [
        ("p1", "hammocks", 40.0, 20.0),
        ("p2", "games", 40.0, 20.0),
        ("p2", "hammocks", 40.0, 20.0),
    ]
    assert [(*row[:3], *row[-2:]) for row in rows_of(prorated_df)] == [
        ("p1", "hammocks", 1, 10.0, 5.0),
        ("p2", "games", 2, 30.0, 15.0),
    ]


def test_snapshot_overwrites_only_its_month_partition_even_when_empty(
    export, warehouse
):
    facts_df = make_shop_export(export, [order("a"), order("b")]).order_facts(
        EXPORT_DATE
    )
    for month, predicate in [
        (8, "true"),
        (9, "true"),
        (10, "true"),
        (9, "order_id = 'a'"),
        (10, "false"),
    ]:
        write_snapshot(warehouse, facts_df.filter(predicate), date(2025, month, 15))
    assert rows_of(snapshot_totals(warehouse)) == [
        (2025, 8, "fully_paid", 2, 20.0),
        (2025, 9, "fully_paid", 1, 10.0),
    ]
