"""Streaming jobs for order items: referential integrity checks and totals by shipping week."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.cleaning.cleaners import clean_order_items
from tallymart.functions.money import total
from tallymart.functions.times import utc_week
from tallymart.operators.concurrent import run_concurrently
from tallymart.operators.joins import flag_unmatched, distinct_keys
from tallymart.operators.key_filter import KeyBloomFilter
from tallymart.operators.key_index import build_bucketed_key_index
from tallymart.operators.lineage import working_tables
from tallymart.sources.batch_table import BatchTable
from tallymart.streaming.runner import StreamJob, start_table_sink, start

# Maps each foreign key to the flag column that is set when it has no match in the reference table.
_FLAG_BY_KEY = {
    "order_id": "unknown_order",
    "product_id": "unknown_product",
    "seller_id": "unknown_seller",
}
# A batch's keys are broadcast if their size, including per-row overhead, is at most this many bytes.
_BROADCAST_BYTES = 64 << 20
_ROW_BYTES = 32


def flag_references(items: DataFrame, known_keys: Mapping[str, DataFrame]) -> DataFrame:
    """Add an unmatched flag for each of the three foreign keys, given their distinct values in ``known_keys``.

    A batch is usually much smaller than the reference tables, so its keys are broadcast to filter them with a
    semi join, and unused keys are never shuffled. Items are shuffled only if their keys are too large to broadcast.
    """
    key_bytes = items.agg(
        *[F.sum(F.octet_length(key) + _ROW_BYTES).alias(key) for key in _FLAG_BY_KEY]
    ).first()
    flagged = items
    for key, flag in _FLAG_BY_KEY.items():
        if (key_bytes[key] or 0) <= _BROADCAST_BYTES:
            matched_keys = F.broadcast(
                known_keys[key].join(
                    F.broadcast(distinct_keys(items, key)), key, "left_semi"
                )
            )
        else:
            matched_keys = known_keys[key].join(
                distinct_keys(items, key), key, "left_semi"
            )
        flagged = flag_unmatched(flagged, matched_keys, key, flag)
    return flagged


def split_orphan_candidates(
    items: DataFrame, known_keys: Mapping[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split items into those that may have a null or unknown foreign key and those that are definitely valid.

    Only the keys are shuffled.
    """

    def build_orphan_filter(key: str) -> KeyBloomFilter:
        return KeyBloomFilter.of(
            distinct_keys(items, key).join(known_keys[key], key, "left_anti"), key
        )

    flagged = items
    for key_filter in run_concurrently(
        items.sparkSession, *[partial(build_orphan_filter, key) for key in _FLAG_BY_KEY]
    ):
        flagged = key_filter.flag(flagged, _FLAG_BY_KEY[key_filter.key])
    is_candidate = F.greatest(
        *[F.col(flag) | F.isnull(key) for key, flag in _FLAG_BY_KEY.items()]
    )
    return flagged.filter(is_candidate).select(*items.columns), flagged.filter(
        ~is_candidate
    ).select(*items.columns)


def check_item_references(
    raw_items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    folder: str,
    every: str | None = None,
    name: str | None = None,
    accepted_name: str | None = None,
) -> StreamJob:
    """Clean items, appending valid ones to ``<folder>/accepted`` and flagged orphans to ``<folder>/quarantine``.

    The quarantine is the job's main table. Reference keys are read once, when the job starts.
    """
    spark = raw_items.sparkSession
    items = clean_order_items(raw_items)
    reference_tables = {
        "order_id": orders,
        "product_id": products,
        "seller_id": sellers,
    }
    known_keys = {
        key: build_bucketed_key_index(table, key)
        for key, table in reference_tables.items()
    }
    with_flags = items.withColumns(dict.fromkeys(_FLAG_BY_KEY.values(), F.lit(False)))
    accepted = BatchTable(
        spark, f"{folder}/accepted", items.schema, name=accepted_name
    ).registered()
    quarantine = BatchTable(
        spark, f"{folder}/quarantine", with_flags.schema, name=name
    ).registered()

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        orphan_candidates, valid_items = split_orphan_candidates(batch, known_keys)
        is_orphan = F.greatest(*_FLAG_BY_KEY.values())
        with working_tables(spark, "zstd") as materialize:
            flagged = materialize(
                flag_references(materialize(orphan_candidates), known_keys)
            )
            accepted_items = valid_items.union(
                flagged.filter(~is_orphan).select(*items.columns)
            )
            outputs = [
                (accepted, accepted_items),
                (quarantine, flagged.filter(is_orphan)),
            ]
            writes = [
                partial(table.apply, batch_id, df)
                for table, df in outputs
                if not table.has(batch_id)
            ]
            run_concurrently(spark, *writes)

    return StreamJob(
        start(spark, items.writeStream.foreachBatch(route_batch), folder, every),
        quarantine.read,
    )


def total_weekly_load(
    raw_items: DataFrame, folder: str, every: str | None = None, name: str | None = None
) -> StreamJob:
    """Aggregate the units and value due to ship by product and week. Late items count toward their shipping week."""
    weekly_totals = (
        clean_order_items(raw_items)
        .dropna(subset=["product_id", "shipping_limit_date"])
        .groupBy(utc_week("shipping_limit_date").alias("week_start"), "product_id")
        .agg(F.count("*").alias("units"), total("total_price").alias("total_value"))
    )
    return start_table_sink(
        weekly_totals, ["week_start", "product_id"], folder, every, name
    )
