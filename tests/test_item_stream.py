"""Test that valid items are accepted without a join."""

from tallymart.sources import schemas
from tallymart.streaming import items
from tallymart.streaming.runner import read_landing_stream
from tests.exports import item, write_rows
from tests.spies import spy_on_row_counts


def test_only_potentially_invalid_items_are_joined_to_reference_ids(
    spark, tmp_path, monkeypatch
):
    invalid_items = [
        item("lost"),
        item(None),
        item("a", "unlisted"),
        item("a", seller=None),
        item("a", seller=None),
    ]
    write_rows(
        tmp_path / "landing" / "items.parquet",
        schemas.ORDER_ITEMS,
        [item("a")] * 30 + invalid_items,
    )
    ids_df = spark.sql("SELECT 'a' AS order_id, 'p1' AS product_id, 's1' AS seller_id")
    joined_row_counts = spy_on_row_counts(monkeypatch, items, "flag_references")

    stream_df = read_landing_stream(
        spark, str(tmp_path / "landing"), schemas.ORDER_ITEMS
    )
    quarantine_df = items.check_item_references(
        stream_df, ids_df, ids_df, ids_df, str(tmp_path / "job")
    ).result()
    assert (
        quarantine_df.count(),
        spark.read.parquet(str(tmp_path / "job" / "accepted")).count(),
    ) == (5, 30)
    assert joined_row_counts == [5]
