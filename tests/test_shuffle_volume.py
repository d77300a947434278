"""Test that the daily pipeline minimizes shuffle volume and storage without changing results."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallymart.cleaning import jobs
from tallymart.marts import products
from tallymart.marts.orders import line_item_facts
from tallymart.operators import dedupe, grouping
from tallymart.sources import layout
from tests.compare import assert_matches_sql, rows_of
from tests.exports import order
from tests.spies import spy_on_row_counts, collect_shuffle_keys


def test_cleaning_shuffles_only_duplicate_orders(export, warehouse, monkeypatch):
    orders = [order(f"o{n}") for n in range(40)] + [
        order("o1"),
        order("o2", status="approved"),
    ]
    shuffled_row_counts = spy_on_row_counts(monkeypatch, dedupe, "keep_least")
    stored_df = jobs.ORDERS.run(export(raw_orders=orders).raw, warehouse)
    expected = {f"o{n}": "delivered" for n in range(40)} | {"o2": "approved"}
    assert rows_of(stored_df.select("order_id", "order_status")) == sorted(
        expected.items()
    )
    assert shuffled_row_counts == [4]


@pytest.mark.parametrize("bits", [6, 40])
def test_in_place_deduplication_handles_null_keys_and_hash_collisions(
    spark, monkeypatch, bits
):
    monkeypatch.setattr(grouping, "_FINGERPRINT_BITS", bits)
    df = spark.range(120).selectExpr(
        "string(nullif(id % 100, 0)) AS key", "nullif(id % 7, 3) AS value"
    )
    assert rows_of(dedupe.keep_least_in_place(df, ["key"])) == rows_of(
        dedupe.keep_least(df, ["key"])
    )


def test_product_mart_shuffles_only_line_items_sharing_a_grouping_key(
    spark, monkeypatch
):
    line_items_df = spark.range(60).selectExpr(
        "string(id % 5) AS product_id",
        "'games' AS product_category_name_english",
        "double(nullif(id % 50, 0)) AS order_calculated_total",
        "10D AS order_paid_total",
        "string(id) AS order_id",
        "string(nullif(id % 4, 0)) AS customer_id",
        "timestamp_seconds(nullif(id % 7, 0)) AS order_purchase_timestamp",
    )
    line_items_df = line_items_df.union(line_items_df.filter("order_id = '20'"))
    expected_df = products.product_performance(line_items_df)
    shuffled_row_counts = spy_on_row_counts(
        monkeypatch, products, "product_performance"
    )
    mart_df = products.product_performance_from_stored_lines(line_items_df)
    assert (mart_df.dtypes, rows_of(mart_df)) == (
        expected_df.dtypes,
        rows_of(expected_df),
    )
    assert shuffled_row_counts == [22]


def test_grouping_and_range_partitioning_share_one_shuffle(spark, capsys):
    df = spark.range(600).selectExpr(
        "string(nullif(id % 90, 0)) AS key", "nullif(id % 4, 0) AS state"
    )

    def aggregate(input_df):
        return input_df.groupBy("key", "state").agg(F.count("*"))

    range_partitioned_df = grouping.apply_per_key(
        df, "key", aggregate, ranged_by="state"
    )
    assert rows_of(range_partitioned_df) == rows_of(aggregate(df))
    assert collect_shuffle_keys(range_partitioned_df, capsys) == ["state"]


def test_high_cardinality_ids_are_dictionary_encoded(spark, warehouse):
    ids_df = spark.range(400_000, numPartitions=1).selectExpr(
        "md5(string(id div 2 % 50000)) AS product_id"
    )
    (path,) = warehouse.replace(layout.ORDER_ITEMS, ids_df).inputFiles()
    assert (
        pq.read_metadata(path).row_group(0).column(0).total_compressed_size < 3_000_000
    )
