"""Test that referential integrity checks avoid full-table shuffles."""

from tallymart.config import EXPORT_TIME
from tallymart.plans import transformations
from tallymart.plans.daily_run import run_jobs
from tallymart.sources import layout
from tests.exports import item, order, make_shop_export
from tests.spies import spy_on_row_counts


def test_integrity_checks_receive_only_candidate_orphan_items(
    export, warehouse, monkeypatch
):
    order_ids = [f"o{number}" for number in range(30)]
    items = [
        *map(item, order_ids),
        item("lost"),
        item(None),
        item("o1", "unlisted"),
        item("o2", None),
        item("o2", None),
    ]
    order_check_counts = spy_on_row_counts(
        monkeypatch, transformations, "offending_rows"
    )
    product_check_counts = spy_on_row_counts(
        monkeypatch, transformations, "invalid_product_refs"
    )
    run_jobs(
        make_shop_export(
            export, list(map(order, order_ids)), raw_order_items=items
        ).raw,
        warehouse,
        EXPORT_TIME,
    )
    assert [
        warehouse.read(table).count()
        for table in (layout.ORPHAN_ITEMS, layout.INVALID_PRODUCT_REFS)
    ] == [2, 3]
    assert (order_check_counts, product_check_counts) == ([4], [3])
