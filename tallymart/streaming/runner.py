"""Shared helpers for the streaming jobs: file source, query startup and exactly-once sink."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallymart.sources.batch_table import BatchTable
from tallymart.sources.schemas import RawTable

# Late data is always accepted, so state is never evicted and must be kept off the JVM heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_MIN_CLUSTER_PARTITIONS = 200
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query. ``read`` returns its main table as of the last committed batch."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its main table."""
        self.query.awaitTermination()
        return self.read()


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    table: RawTable,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing folder, using the table's fixed schema."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(table.schema).options(**options).parquet(folder)


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None
) -> StreamingQuery:
    """Start a query with ``every`` as its trigger interval, such as ``"5 minutes"``.

    Without an interval, the query processes all available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    settings = {
        **_STATE_SETTINGS,
        "spark.sql.shuffle.partitions": str(_num_state_partitions(spark)),
    }
    with _START_LOCK, _apply_default_settings(spark, settings):
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{folder}/checkpoint")
            .start()
        )


def start_table_sink(
    stream: DataFrame, key: list[str], folder: str, every: str | None, name: str | None
) -> StreamJob:
    """Upsert each micro-batch into ``<folder>/table`` by ``key``, or append it if ``key`` is empty."""
    table = BatchTable(
        stream.sparkSession, f"{folder}/table", stream.schema, key, name=name
    ).registered()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # A replayed batch is already stored, but must still be executed for Spark to commit its state.
            batch.write.format("noop").mode("append").save()
        else:
            table.apply(batch_id, batch)

    writer = stream.writeStream.outputMode("update" if key else "append").foreachBatch(
        write_batch
    )
    return StreamJob(start(table.spark, writer, folder, every), table.read)


def _num_state_partitions(spark: SparkSession) -> int:
    """Return the state partition count: one per core, since each partition needs its own state store.

    A minimum applies on clusters, which may scale up later.
    """
    sc = spark.sparkContext
    min_partitions = 1 if sc.master.startswith("local") else _MIN_CLUSTER_PARTITIONS
    return max(sc.defaultParallelism, min_partitions)


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings not already set on the session. A query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
