"""Test that the separate code paths for bulk orders give the same results as enumerating all product pairs."""

import random

import pytest

from tallymart.analytics import queries
from tallymart.analytics.baskets import TILE_SIZE
from tallymart.sql_definitions import get_sql
from tests.compare import assert_matches_sql, rows_of
from tests.exports import item, write_export


@pytest.mark.parametrize(
    "query", [queries.products_bought_together, queries.product_copurchase_rank]
)
def test_overlapping_bulk_orders_are_counted_exactly(spark, tmp_path, query):
    rng = random.Random(0)
    sizes = [
        TILE_SIZE,
        TILE_SIZE + 1,
        TILE_SIZE + 1,
        2 * TILE_SIZE,
        2 * TILE_SIZE + 5,
        3 * TILE_SIZE,
        *[rng.randint(1, 12) for _ in range(150)],
    ]
    baskets = [rng.sample(range(4 * TILE_SIZE), size) for size in sizes]
    rows = [
        item(f"o{i}", f"p{product}")
        for i, basket in enumerate(baskets)
        for product in basket
    ]
    data_dir = write_export(tmp_path, raw_order_items=rows)
    assert_matches_sql(query(spark, data_dir), get_sql(query.__name__), data_dir)


@pytest.mark.parametrize("n_orders", [2, 3])
def test_bulk_orders_with_shared_products_skip_pair_enumeration(
    spark, tmp_path, n_orders
):
    size = 50_000
    rows = [
        item(f"o{n}", product_id)
        for n in range(n_orders)
        for product_id in (f"only in {n}", *map(str, range(size)))
    ]
    rows += [
        item("small", product_id) for product_id in ("0", "only in 0", "only in 1")
    ]
    ranks_df = queries.product_copurchase_rank(
        spark, write_export(tmp_path, raw_order_items=rows)
    )
    expected = dict.fromkeys(map(str, range(size)), size - 1 + n_orders)
    expected |= {f"only in {n}": size + (n < 2) for n in range(n_orders)}
    assert dict(ranks_df.select("product_id", "neighbour_count").collect()) == expected


def test_order_with_billion_pairs_is_not_exploded(spark, tmp_path):
    size = 50_000
    rows = [item("giant", f"p{i}") for i in range(size)]
    rows += [
        item(order_id, product_id)
        for order_id in "ab"
        for product_id in ("p1", "p2", "outsider")
    ]
    data_dir = write_export(tmp_path, raw_order_items=rows)

    assert rows_of(queries.products_bought_together(spark, data_dir)) == [
        ("p1", "p2", 3, 3, 3, 1.0)
    ]
    ranks = rows_of(queries.product_copurchase_rank(spark, data_dir))
    assert [row[:2] for row in ranks[:3]] == [
        ("outsider", 2),
        ("p0", size - 1),
        ("p1", size),
    ]
    assert sum(row[2] for row in ranks) == pytest.approx(1)
