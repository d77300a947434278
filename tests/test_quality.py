from tallymart.quality import (
    business_rules,
    prices,
    profile,
    reconciliation,
    references,
    trends,
)
from tallymart.quality.mismatch_causes import mismatch_causes
from tallymart.sources import schemas
from tests.compare import rows_of
from tests.exports import customer, item, order, payment


def collect_ids(df):
    return [row[0] for row in rows_of(df)]


def test_default_strict_and_exact_reconciliations_flag_different_mismatches(export):
    clean = export(
        raw_order_items=[
            item(order_id)
            for order_id in (
                "one cent",
                "two cents",
                "unpaid",
                "sent twice",
                "refunded",
            )
        ],
        raw_order_payments=[
            payment("one cent", 10.01),
            payment("two cents", 9.98),
            payment("no items"),
            *[payment("sent twice")] * 2,
            *[payment("refunded", value) for value in (15.0, -5.0)],
        ],
    )
    exact_df = reconciliation.exact_payment_mismatches(
        clean.items, clean.raw.read(schemas.PAYMENTS)
    )
    strict_df = reconciliation.payment_mismatches(
        clean.items, clean.payments, strict=True
    )
    assert collect_ids(
        reconciliation.payment_mismatches(clean.items, clean.payments)
    ) == ["refunded", "two cents"]
    assert collect_ids(strict_df) == ["no items", "refunded", "two cents", "unpaid"]
    assert collect_ids(exact_df) == ["one cent", "sent twice", "two cents"]


def test_mismatch_cause_is_consistent_with_sign_of_difference(export):
    def make_second_item(order_id, **fields):
        return (order_id, 2, *item(order_id, **fields)[2:])

    items = [
        item(order_id)
        for order_id in (
            "double_charge",
            "unpriced_item",
            "rejected_payment",
            "missing_payment",
        )
    ]
    items += [
        make_second_item("unpriced_item", price=None),
        make_second_item("missing_item"),
        *[item("repeated_item")] * 2,
    ]
    for order_id in ("missing_freight", "unexplained"):
        items += [item(order_id), make_second_item(order_id, freight=None)]
    payments = [
        payment(order_id, 25.0)
        for order_id in ("unpriced_item", "missing_freight", "missing_item")
    ]
    payments += [
        payment("double_charge"),
        payment("double_charge", number=2),
        payment("repeated_item"),
    ]
    payments += [
        payment("rejected_payment", 5.0),
        payment("rejected_payment", None, number=2),
    ]
    payments += [payment("missing_payment", 5.0, number=2), payment("unexplained", 5.0)]
    raw = export(raw_order_items=items, raw_order_payments=payments).raw

    causes_df = mismatch_causes(
        raw.read(schemas.ORDER_ITEMS), raw.read(schemas.PAYMENTS)
    )

    assert dict(rows_of(causes_df.select("order_id", "likely_cause"))) == {
        row[0]: row[0] for row in payments
    }


def test_unmatched_key_gets_suggestion_only_when_match_is_unambiguous(export):
    clean = export(
        raw_orders=[order("ab"), order("cd"), order("CD")],
        raw_order_items=[
            item(order_id) for order_id in ("ab", "AB ", "AB ", "cD", "ef", None)
        ],
    )
    assert rows_of(
        references.find_unmatched_keys(clean.items, clean.orders, "order_id")
    ) == [
        ("AB ", 2, "ab"),
        ("cD", 1, None),
        ("ef", 1, None),
        (None, 1, None),
    ]


def test_only_issue_rate_spike_triggers_alarm(export):
    unpaid_by_day = {1: 5, 8: 4, 15: 7, 22: 25}
    order_specs = [(day, n, f"{day}-{n}") for day in unpaid_by_day for n in range(50)]
    clean = export(
        raw_orders=[
            order(order_id, bought=f"2025-09-{day:02} 00:00:00")
            for day, _, order_id in order_specs
        ],
        raw_order_payments=[
            payment(order_id)
            for day, n, order_id in order_specs
            if n >= unpaid_by_day[day]
        ],
    )
    alarms_df = trends.weekly_issue_rates(
        clean.orders, clean.items, clean.payments
    ).filter("is_alarm")
    assert rows_of(alarms_df.selectExpr("issue", "day(week_start)", "rate")) == [
        ("delivered_unpaid_strict", 22, 0.5)
    ]


def test_single_affected_order_with_zero_baseline_does_not_trigger_alarm(export):
    days = [f"{month:02}-{day:02}" for month in (7, 8) for day in (1, 8, 15, 22)] + [
        "09-01"
    ]
    orders = [
        order(f"{day} {n}", bought=f"2025-{day} 00:00:00")
        for day in days
        for n in range(20)
    ]
    clean = export(
        raw_orders=orders, raw_order_payments=[payment(row[0]) for row in orders[:-1]]
    )
    rates_df = trends.weekly_issue_rates(clean.orders, clean.items, clean.payments)
    affected_df = rates_df.filter(
        "issue = 'delivered_unpaid_strict' AND affected_orders > 0"
    )
    assert rows_of(
        affected_df.select("affected_orders", "baseline_rate", "is_alarm")
    ) == [(1, 0.0, False)]


def test_detects_delivered_unpaid_orders(export):
    clean = export(
        raw_orders=[
            order("paid"),
            order("valueless"),
            order("none"),
            order("shipped", status="shipped"),
        ],
        raw_order_payments=[payment("paid"), payment("valueless", None)],
    )
    assert (
        collect_ids(business_rules.delivered_unpaid(clean.orders, clean.payments)) == []
    )
    assert collect_ids(
        business_rules.delivered_unpaid(clean.orders, clean.raw.read(schemas.PAYMENTS))
    ) == ["valueless"]
    assert collect_ids(
        business_rules.delivered_unpaid_strict(clean.orders, clean.payments)
    ) == ["none", "valueless"]


def test_cancelled_paid_matches_alternate_spellings_only_when_specified(export):
    clean = export(
        raw_orders=[
            order("a", status="Cancelled "),
            order("b", status="canceled"),
            order("c", status="cancelled"),
        ],
        raw_order_payments=[payment("a"), payment("a", number=2), payment("b")],
    )
    assert collect_ids(business_rules.cancelled_paid(clean.orders, clean.payments)) == [
        "a"
    ]
    assert collect_ids(
        business_rules.cancelled_paid(
            clean.orders, clean.payments, ["cancelled", "canceled"]
        )
    ) == ["a", "b"]


def test_payment_sequence_audit_counts_gaps_without_enumerating_them(export):
    payments = [
        payment("gap", number=2**63 - 1),
        payment("fine"),
        payment("fine", number=0),
    ]
    payments += [
        payment("twice", kind=None),
        payment("twice", number=2, kind=None),
        payment("twice", 5.0, number=2),
    ]
    assert rows_of(
        reconciliation.payment_sequence_audit(
            export(raw_order_payments=payments).payments
        )
    ) == [
        ("gap", 1, 2**63 - 2, 0, 0),
        ("twice", 3, 0, 1, 1),
    ]


def test_unpaid_order_resets_underpayment_streak(export):
    amounts = [9.0, 9.0, None, 9.0, 9.0, 9.0, 10.0, 9.5]
    clean = export(
        raw_orders=[order(str(n)) for n in range(len(amounts))],
        raw_customers=[customer()],
        raw_order_items=[item(str(n)) for n in range(len(amounts))],
        raw_order_payments=[payment(str(n), value) for n, value in enumerate(amounts)],
    )
    assert rows_of(reconciliation.repeat_underpayers(clean.order_facts_strict())) == [
        ("u1", 8, 6, 5.5, 3)
    ]


def test_price_outliers_differ_from_exact_median_by_more_than_5x(export):
    samples = {
        "even": [2.0, 2.01, 10.0, 10.01, 50.02, 50.03],
        "odd": [2.0, 10.0, 10.0, 50.0, 50.01],
        "rare": [1.0, 1.0, 1.0, 99.0, 0.0],
    }
    items_df = export(
        raw_order_items=[
            item("a", product, price)
            for product in samples
            for price in samples[product]
        ]
    ).items
    outliers_df = prices.price_outliers(items_df).select(
        "product_id", "price", "median_price"
    )
    assert rows_of(outliers_df) == [
        ("even", 2.0, 10.005),
        ("even", 50.03, 10.005),
        ("odd", 50.01, 10.0),
    ]


def test_profile_includes_all_columns_of_empty_tables(export):
    column_stats = rows_of(profile.column_profile(export().raw))
    assert len(column_stats) == 40
    assert {row[2:] for row in column_stats} == {
        (0, 0, 0, 0, None),
        (0, 0, 0, None, None),
    }
