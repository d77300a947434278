"""Test that shuffle optimizations do not change results."""

import re

import pytest
from pyspark.sql import functions as F

from tallymart.config import EXPORT_DATE
from tallymart.models import recommendations
from tallymart.operators.grouping import apply_per_key, hash_key_if_unique
from tests.compare import rows_of


@pytest.mark.parametrize("hot_rows", [100, 100_000])
def test_apply_per_key_handles_hot_regular_and_null_keys(spark, hot_rows):
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 200) END AS key"
    df = spark.range(3_000).selectExpr(key_expr, "id % 7 AS value")

    def aggregate(input_df):
        return input_df.groupBy("key").agg(F.count("*"), F.count_distinct("value"))

    assert rows_of(apply_per_key(df, "key", aggregate, hot_rows, sort=True)) == rows_of(
        aggregate(df)
    )


def test_key_is_hashed_only_when_there_are_no_collisions(spark, monkeypatch):
    df = spark.range(200).selectExpr("string(nullif(id % 100, 0)) AS key")
    hashed_df = df.select(hash_key_if_unique(df, "key").alias("key"))
    assert (hashed_df.dtypes, hashed_df.dropna().distinct().count()) == (
        [("key", "bigint")],
        99,
    )

    monkeypatch.setattr(F, "xxhash64", lambda column: F.hash(column).cast("long") % 10)
    assert rows_of(df.select(hash_key_if_unique(df, "key"))) == rows_of(df)


def test_candidates_are_partitioned_by_rank_only_for_high_volume_buyers(
    tangled, monkeypatch, capsys
):
    def run_recommendations():
        result_df = recommendations.recommend_products(
            tangled.purchases, tangled.items, EXPORT_DATE
        )
        result_df.explain()
        return rows_of(result_df), bool(
            re.search(
                r"hashpartitioning\(customer_id#\d+, rank#", capsys.readouterr().out
            )
        )

    expected, is_partitioned_by_rank = run_recommendations()
    assert expected and not is_partitioned_by_rank
    monkeypatch.setattr("tallymart.operators.grouping._SAMPLED_ROWS", 3)
    monkeypatch.setattr(recommendations, "_BIG_BUYER", 3)
    assert run_recommendations() == (expected, True)
