"""Test the physical plan properties that jobs rely on to scale to large datasets."""

import re

import pytest

from tallymart.config import EXPORT_DATE
from tallymart.marts.products import product_performance
from tallymart.operators.joins import skew_join
from tallymart.operators.lineage import materialize_as_table
from tallymart.queries import discover_queries
from tallymart.session import tune_shuffle_partitions
from tallymart.streaming.items import flag_references
from tests.settings import setting

# Simulate cluster scale: neither join side can be broadcast, and a hot partition far exceeds the skew threshold.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    ids_df = spark.range(30_000, numPartitions=8)
    return ids_df.selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS key", "md5(string(id)) AS payload"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_when_right_side_is_aggregated(
    spark, rows, plan_of, how
):
    counts_df = rows.groupBy("key").count()
    with setting(spark, LARGE_DATA_CONF):
        skew_join_df = skew_join(rows, counts_df, "key", how)
        plain_join_df = rows.join(counts_df, "key", how)
        assert len(skew_join_df.collect()) == len(plain_join_df.collect())
    assert "skew=true" in plan_of(skew_join_df, "simple")
    # If a future Spark version handles skew in the plain join too, skew_join can be removed.
    assert "skew=true" not in plan_of(plain_join_df, "simple")


def test_skew_is_detected_with_thousands_of_shuffle_partitions(spark, rows, plan_of):
    with setting(spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": "2500"}):
        joined_df = skew_join(
            rows, spark.range(1_000).selectExpr("string(id) AS key"), "key", "left"
        )
        assert len(joined_df.collect()) == 30_000
    assert "skew=true" in plan_of(joined_df, "simple")


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("order_item_totals", {"order_id", "price", "freight_value"}),
        ("approx_best_sellers", {"product_id", "seller_id", "price"}),
        ("approx_active_customers", {"col0", "col1", "col2", "col3"}),
    ],
)
def test_query_prunes_unused_columns(spark, tangled_dir, plan_of, name, columns):
    scans = re.findall(
        r"ReadSchema: struct<(.*)>",
        plan_of(discover_queries()[name](spark, tangled_dir)),
    )
    assert {
        field.split(":")[0] for scan in scans for field in scan.split(",")
    } == columns


def test_shuffle_partitions_scale_with_input_size_unless_set_explicitly(
    spark, tmp_path
):
    (tmp_path / "input").write_bytes(bytes(50_000))
    conf_key = "spark.sql.shuffle.partitions"
    with setting(spark, {conf_key: "3"}):
        tune_shuffle_partitions(spark, str(tmp_path), partition_bytes=10)
        assert spark.conf.get(conf_key) == "3"
        spark.conf.unset(conf_key)
        tune_shuffle_partitions(spark, str(tmp_path), partition_bytes=10)
        assert spark.conf.get(conf_key) == "5000"


def test_nonpositive_price_predicate_is_pushed_down(spark, tangled_dir, plan_of):
    assert "LessThan(price,0.01)" in plan_of(
        discover_queries()["nonpositive_price_items"](spark, tangled_dir)
    )


def test_mart_plans_avoid_forced_broadcasts_and_unscalable_operators(
    spark, tangled, plan_of
):
    with setting(spark, LARGE_DATA_CONF):
        plan = plan_of(product_performance(tangled.line_item_facts(EXPORT_DATE)))
        plan += plan_of(tangled.customer_summary(EXPORT_DATE))
    assert not re.findall(
        r"Broadcast|Cartesian|SinglePartition|Window|Expand|EvalPython", plan
    )


def test_line_item_and_product_marts_aggregate_items_once(spark, tangled, plan_of):
    with setting(spark, LARGE_DATA_CONF):
        marts = (tangled.line_item_facts(EXPORT_DATE), tangled.product_performance())
        assert all(mart.collect() for mart in marts)
    plans = [
        plan_of(mart, "simple").partition("== Initial Plan ==")[0] for mart in marts
    ]
    assert [
        len(re.findall("FileScan parquet [^ ]*freight_value", plan)) for plan in plans
    ] == [1, 1]
    assert [plan.count("- Exchange") for plan in plans] == [14, 17]


def test_item_reference_check_avoids_shuffling_all_known_ids(spark, tangled, plan_of):
    known_ids_df = materialize_as_table(
        spark.range(1_000).selectExpr("string(id) AS known_id")
    )
    with setting(spark, LARGE_DATA_CONF):
        ids_by_key = {
            key: known_ids_df.toDF(key)
            for key in ("order_id", "product_id", "seller_id")
        }
        plan = plan_of(flag_references(tangled.items, ids_by_key), "simple")
    operators_above_scans = [
        part.rpartition("Exchange hash")[2]
        for part in plan.split("FileScan parquet [known")
    ]
    assert len(operators_above_scans) == 4
    assert all(
        re.search("BroadcastHashJoin.*LeftSemi", part)
        for part in operators_above_scans[:-1]
    )
