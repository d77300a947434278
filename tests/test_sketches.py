"""Test that sketch estimates stay within their error bounds relative to exact counts."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tallymart.analytics import queries, sketches
from tallymart.config import EXPORT_DATE
from tallymart.sql_definitions import inline_dependencies
from tests.compare import rows_of, run_sql
from tests.exports import order


@pytest.fixture(params=["large_dir", "tangled_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(sql, data_dir):
    return rows_of(run_sql(inline_dependencies(sql), data_dir))


def close(estimate, exact, rel_tol, abs_tol):
    return abs(estimate - exact) <= max(rel_tol * exact, abs_tol)


def test_product_reach(spark, data_dir):
    exact_rows = run_reference_sql("FROM exact_product_reach", data_dir)
    estimates = rows_of(queries.approx_product_reach(spark, data_dir))
    assert [row[:2] for row in estimates] == [row[:2] for row in exact_rows]

    def count_within_tolerance(rel_tol, abs_tol):
        return sum(
            all(close(approx[i], exact[i], rel_tol, abs_tol) for i in (2, 3))
            for approx, exact in zip(estimates, exact_rows)
        )

    assert count_within_tolerance(0.05, 2) >= 0.95 * len(exact_rows)
    assert count_within_tolerance(0.2, 5) == len(exact_rows)


def assert_best_sellers(actual_rows, keys_by_kind):
    for kind, keys in keys_by_kind.items():
        units = Counter(key for key in keys if key is not None)
        reported, total = {
            key: estimate for row_kind, key, estimate in actual_rows if row_kind == kind
        }, units.total()
        assert {key for key, count in units.items() if count >= 0.002 * total} <= set(
            reported
        )
        assert all(
            units[key] >= 0.001 * total >= abs(units[key] - estimate)
            for key, estimate in reported.items()
        )


def test_best_sellers(spark, data_dir):
    items = run_sql(
        inline_dependencies(
            "SELECT product_id AS product, seller_id AS seller FROM clean_order_items"
        ),
        data_dir,
    )
    assert_best_sellers(
        rows_of(queries.approx_best_sellers(spark, data_dir)), items.to_pydict()
    )


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1002 = 1 THEN -2 WHEN id < 900 THEN -3 ELSE id END"
    items_df = spark.range(400_000, numPartitions=12).selectExpr(
        f"string({product_expr}) AS product_id",
        "string(floor(pow(id % 100003, 0.25) * id % 997)) AS seller_id",
    )
    keys_by_kind = items_df.toDF("product", "seller").toArrow().to_pydict()
    assert_best_sellers(
        rows_of(sketches.best_sellers(items_df, fan_in=4)), keys_by_kind
    )


def test_active_customers(spark, data_dir):
    customers_by_day = defaultdict(list)
    for day, customer_id in run_reference_sql(
        "SELECT order_purchase_timestamp::DATE AS day, customer_id FROM clean_orders",
        data_dir,
    ):
        if day and customer_id is not None:
            customers_by_day[day].append(customer_id)
    first_day = min(customers_by_day, default=EXPORT_DATE)
    estimates = rows_of(queries.approx_active_customers(spark, data_dir))
    assert [row[0] for row in estimates] == [
        first_day + timedelta(n) for n in range((EXPORT_DATE - first_day).days)
    ]
    for day, order_count, estimate in estimates:
        window_ids = [
            customer_id
            for offset in range(91)
            for customer_id in customers_by_day.get(day - timedelta(offset), [])
        ]
        assert order_count == len(window_ids) and close(
            estimate, len(set(window_ids)), 0.05, 2
        )


def test_window_without_orders_has_zero_counts(export):
    orders_df = export(raw_orders=[order("a", bought="2025-06-01 23:00:00")]).orders
    assert [
        row[1:] for row in rows_of(sketches.active_customers(orders_df, EXPORT_DATE))
    ] == [(1, 1)] * 91 + [(0, 0)] * 31
