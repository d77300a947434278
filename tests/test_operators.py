import random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallymart.operators.components import connected_components
from tallymart.operators.concurrent import run_concurrently
from tallymart.operators.dedupe import flag_first_per_key
from tallymart.operators.diff import diff_rows
from tallymart.operators.frames import apply_mapping, create_literal_df
from tallymart.operators.joins import skew_join
from tallymart.operators.lineage import (
    materialize,
    scratch_folder,
    ensure_checkpoint_dir,
    working_tables,
)
from tallymart.operators.sliced_window import SlicedWindow
from tallymart.sources import files
from tests.compare import rows_of
from tests.settings import setting


@pytest.fixture
def lopsided(spark):
    """Yield skewed data: half the rows share one key, the rest form small groups. AQE coalescing is disabled."""
    columns = (
        "if(id % 2 = 0, 'hot', string(id % 499)) AS key",
        "id",
        "hash(id) % 7 AS value",
    )
    with setting(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark.range(3_000).selectExpr(*columns)


@pytest.mark.parametrize("group", [["key"], []])
def test_sliced_window_sums_match_native_window(lopsided, group):
    window = SlicedWindow(group, [F.desc("value"), "id"])
    native_window = Window.partitionBy(*group)
    actual_df = window.with_sums(window.slice(lopsided), value=F.col("value"))
    running_sum = F.sum("value").over(native_window.orderBy(*window.order))
    expected_df = lopsided.select(
        "id", running_sum.alias("running"), F.sum("value").over(native_window)
    )
    assert rows_of(actual_df.select("id", "running_value", "total_value")) == rows_of(
        expected_df
    )


def test_sliced_window_lag_and_lead_skip_slices_emptied_by_filter(lopsided):
    window = SlicedWindow(["key"], ["id"])
    native_window = Window.partitionBy("key").orderBy("id")
    predicate = "id NOT BETWEEN 99 AND 2500"
    df = window.with_next(
        window.with_previous(window.slice(lopsided).filter(predicate), "before", "id"),
        "after",
        "id",
    )
    expected_df = lopsided.filter(predicate).select(
        "id", F.lag("id").over(native_window), F.lead("id").over(native_window)
    )
    assert rows_of(df.selectExpr("id", "before.id AS b", "after.id AS a")) == rows_of(
        expected_df
    )


def test_slicing_splits_hot_key_across_partitions(lopsided):
    partition_sizes_df = (
        SlicedWindow(["key"], ["id"])
        .slice(lopsided)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(size for _, size in rows_of(partition_sizes_df)) < 750


def test_flag_first_per_key_flags_exactly_one_row_on_ties(lopsided):
    flagged_df = flag_first_per_key(
        lopsided.drop("id"), ["key"], [F.col("value")], "first"
    )
    assert flagged_df.count() == 3_000
    assert rows_of(flagged_df.filter("first").drop("first")) == rows_of(
        lopsided.groupBy("key").min("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, how):
    left_df = create_literal_df(
        spark,
        [("a", 1), ("a", 2), ("A", 3), ("a ", 4), (None, 5), ("", 6)],
        "key string, l int",
    )
    right_df = create_literal_df(
        spark, [("a", 7), ("a", 8), (None, 9), ("", 10)], "key string, r int"
    )
    assert rows_of(skew_join(left_df, right_df, "key", how)) == rows_of(
        left_df.join(right_df, "key", how)
    )


def test_connected_components_match_naive_union_find(spark):
    rng = random.Random(0)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(rng.randrange(300, 600), rng.randrange(300, 600)) for _ in range(200)],
    ]
    edges += [(999, leaf) for leaf in range(700, 800)] + [(5_000, 5_000)]
    components = {}
    for edge in edges:
        merged = set().union(*[components.get(node, {node}) for node in edge])
        components.update(dict.fromkeys(merged, merged))
    actual_df = connected_components(
        spark.createDataFrame([*edges, (6_000, None)], "a long, b long")
    )
    assert rows_of(actual_df) == sorted(
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    )


def test_connected_components_on_long_chain_does_not_stall_query_planning(spark):
    edges_df = spark.range(50_000).selectExpr(
        "xxhash64(id) AS a", "xxhash64(id + 1) AS b"
    )
    min_node_id = edges_df.agg(F.min(F.least("a", "b"))).first()[0]
    assert rows_of(connected_components(edges_df).groupBy("component").count()) == [
        (min_node_id, 50_000)
    ]


def test_diff_rows_is_null_safe(spark):
    schema = "key string, a int, b int"
    before_df = create_literal_df(
        spark, [(None, 1, None), ("gone", None, None), ("edited", 1, None)], schema
    )
    after_df = create_literal_df(
        spark, [(None, 1, None), ("new", None, None), ("edited", None, 2)], schema
    )
    assert rows_of(diff_rows(before_df, after_df, ["key"])) == [
        ("edited", "updated", "a,b"),
        ("gone", "deleted", None),
        ("new", "inserted", None),
    ]


def test_apply_mapping_renames_casts_and_drops_columns(spark):
    df = create_literal_df(
        spark, [("1", 2, "x"), ("n/a", 3, "y")], "a string, b int, c string"
    )
    mapped_df = apply_mapping(df, [("b", "text", "string"), ("a", "number", "bigint")])
    assert (mapped_df.columns, rows_of(mapped_df)) == (
        ["text", "number"],
        [("2", 1), ("3", None)],
    )


def test_concurrent_jobs_all_finish_before_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_materialize_computes_once_and_uses_checkpoint_dir(spark):
    df = materialize(
        spark.range(5).selectExpr(
            "java_method('java.lang.System', 'nanoTime') AS moment"
        )
    )
    assert rows_of(df) == rows_of(df.select("*"))
    assert scratch_folder(spark, "x").startswith(ensure_checkpoint_dir(spark))
    assert ensure_checkpoint_dir(spark) in spark.sparkContext.getCheckpointDir()


def test_working_tables_are_deleted_on_exit_and_existing_dirs_are_preserved(
    spark, tmp_path
):
    with working_tables(spark) as store:
        (path,) = store(spark.range(1).coalesce(1)).inputFiles()
        assert files.exists(spark, path)
    assert not files.exists(spark, path)
    with pytest.raises(FileExistsError), files.new_folder(spark, str(tmp_path)):
        pass
    assert tmp_path.exists()


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(cluster_session)
