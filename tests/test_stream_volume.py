"""Test that micro-batches avoid shuffling the reference keys and that streaming tables are compressed."""

import pytest

from tallymart.operators.key_index import build_bucketed_key_index
from tallymart.sources.batch_table import BatchTable
from tallymart.streaming import items
from tests.compare import rows_of
from tests.settings import setting
from tests.spies import collect_shuffle_keys

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
ID_COLUMNS = ("order_id", "product_id", "seller_id")


def test_bucketed_key_index_is_not_shuffled_and_leaves_no_catalog_entry(spark, capsys):
    tables_before = spark.catalog.listTables()
    index_df = build_bucketed_key_index(
        spark.range(300).selectExpr("string(nullif(id % 100, 0)) AS known"), "known"
    )
    probe_df = spark.range(98, 102).selectExpr("string(id) AS asked")
    assert spark.catalog.listTables() == tables_before
    assert index_df.count() == 99
    with setting(spark, NO_BROADCAST_CONF):
        unmatched_df = probe_df.join(
            index_df, probe_df.asked == index_df.known, "left_anti"
        )
        assert collect_shuffle_keys(unmatched_df, capsys) == ["asked"]
        assert rows_of(unmatched_df) == [("100",), ("101",)]


@pytest.mark.parametrize("is_small", [True, False])
def test_items_are_shuffled_only_when_ids_exceed_broadcast_threshold(
    spark, capsys, monkeypatch, is_small
):
    if not is_small:
        monkeypatch.setattr(items, "_BROADCAST_BYTES", 0)
    batch_df = spark.sql(
        "VALUES ('1', '2', '3'), ('x', NULL, '3'), ('1', '2', 'x'), ('1', '2', 'x')"
    ).toDF(*ID_COLUMNS)
    reference_dfs = {
        key: spark.range(50).selectExpr(f"string(id) AS {key}") for key in ID_COLUMNS
    }
    with setting(spark, NO_BROADCAST_CONF):
        flagged_df = items.flag_references(batch_df, reference_dfs)
        assert (
            any(
                key.startswith("cast(")
                for key in collect_shuffle_keys(flagged_df, capsys)
            )
            != is_small
        )
        flags = rows_of(flagged_df.drop(*ID_COLUMNS))
    assert flags == [
        (False, False, False),
        (False, False, True),
        (False, False, True),
        (True, True, False),
    ]


def test_batches_are_stored_with_zstd(spark, tmp_path):
    table = BatchTable.open(str(tmp_path / "table"), spark.range(3, numPartitions=1))
    assert [path.suffixes[-2] for path in (tmp_path / "table").glob("*/*.parquet")] == [
        ".zstd"
    ]
    assert rows_of(table.read()) == [(0,), (1,), (2,)]
