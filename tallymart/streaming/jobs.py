"""Registry of streaming jobs, and helpers to run them against a landing folder, warehouse and catalog database."""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallymart.operators.frames import row_counts
from tallymart.sources import layout, schemas
from tallymart.sources.layout import Table
from tallymart.sources.schemas import RawTable
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming.items import check_item_references, total_weekly_load
from tallymart.streaming.orders import count_statuses_hourly, track_order_state
from tallymart.streaming.payments import clean_payment_stream, reconcile_streams
from tallymart.streaming.runner import StreamJob, read_landing_stream

_POLL_SECONDS = 0.2


@dataclass(frozen=True)
class StreamJobSpec:
    """A job's entry point, its raw input ``streams`` and its clean lookup tables (``looks_up``).

    ``side_tables`` lists any outputs besides the main table. With ``whole_drops`` set, the job reads
    all pending files in a single micro-batch.
    """

    start: Callable[..., StreamJob]
    streams: Sequence[RawTable]
    looks_up: Sequence[Table] = ()
    side_tables: Sequence[str] = ()
    whole_drops: bool = False


STREAM_JOBS = {
    "clean_payments": StreamJobSpec(clean_payment_stream, [schemas.PAYMENTS]),
    "order_state": StreamJobSpec(track_order_state, [schemas.ORDER_UPDATES]),
    "hourly_status_counts": StreamJobSpec(
        count_statuses_hourly,
        [schemas.ORDER_UPDATES],
        side_tables=["late_updates"],
        whole_drops=True,
    ),
    "payment_reconciliation": StreamJobSpec(
        reconcile_streams, [schemas.ORDER_ITEMS, schemas.PAYMENTS]
    ),
    "weekly_shipping_load": StreamJobSpec(total_weekly_load, [schemas.ORDER_ITEMS]),
    "item_reference_checks": StreamJobSpec(
        check_item_references,
        [schemas.ORDER_ITEMS],
        looks_up=[layout.ORDERS, layout.PRODUCTS, layout.SELLERS],
        side_tables=["accepted_items"],
    ),
}


def table_names(job_name: str) -> list[str]:
    """Return the catalog names of a job's tables, main table first."""
    return [f"stream_{name}" for name in (job_name, *STREAM_JOBS[job_name].side_tables)]


def start_stream(
    name: str,
    landing_dir: str,
    warehouse: Warehouse,
    database: str,
    every: str | None = None,
    files_per_batch: int | Mapping[str, int] | None = None,
) -> StreamJob:
    """Start or resume a job that reads Parquet files from ``<landing_dir>/<raw table's folder>``.

    Its checkpoint and data are stored in ``<warehouse root>/streams/<name>``, and its :func:`table_names` are
    registered in ``database``. Set ``files_per_batch`` per folder when tables differ in size: a limit that suits a
    small table splits a large one into many batches, and each batch rewrites the keys it updates.
    """
    spec = STREAM_JOBS[name]
    limit = None if spec.whole_drops else files_per_batch
    streams = []
    for table in spec.streams:
        table_limit = limit.get(table.folder) if isinstance(limit, Mapping) else limit
        streams.append(
            read_landing_stream(
                warehouse.spark, f"{landing_dir}/{table.folder}", table, table_limit
            )
        )
    warehouse.attach(spec.looks_up)
    qualified_names = [f"{database}.{table}" for table in table_names(name)]
    folder = f"{warehouse.root}/streams/{name}"
    return spec.start(
        *streams, *map(warehouse.read, spec.looks_up), folder, every, *qualified_names
    )


def run_streams(
    landing_dir: str,
    warehouse: Warehouse,
    database: str,
    every: str | None = None,
    files_per_batch: int | Mapping[str, int] | None = None,
    jobs: Sequence[str] = tuple(STREAM_JOBS),
) -> DataFrame:
    """Run the jobs concurrently until all terminate, and return the row counts of their catalog tables.

    If any stream fails, the others are stopped and the run fails. The next run resumes each from its checkpoint.
    """
    queries = []
    try:
        for name in jobs:
            queries.append(
                start_stream(
                    name, landing_dir, warehouse, database, every, files_per_batch
                ).query
            )
        while any(query.isActive for query in queries) and not any(
            query.exception() for query in queries
        ):
            time.sleep(_POLL_SECONDS)
        for query in queries:
            if error := query.exception():
                raise error
    finally:
        for query in queries:
            query.stop()
    tables = {
        table: warehouse.spark.table(f"{database}.{table}")
        for name in jobs
        for table in table_names(name)
    }
    return row_counts(tables, "table_name")
