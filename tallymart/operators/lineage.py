"""Materialize intermediate results on shared storage, where they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallymart.sources import files

_CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ensure_checkpoint_dir(spark: SparkSession, fallback_root: str | None = None) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    A session that names none gets, for good, a folder under ``fallback_root`` or else in its SQL warehouse. On a
    cluster, that must not be one machine's disk.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        root = fallback_root or spark.conf.get(
            "spark.sql.warehouse.dir", "file:spark-warehouse"
        )
        if root.startswith("file:") and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
            )
        checkpoint_dir = f"{root.rstrip('/')}/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to a reliable checkpoint, truncating its lineage."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Like :func:`materialize`, but write Parquet, which gives accurate size statistics and partition pruning.

    Use this in iterative algorithms. A checkpoint inherits its plan's size estimate, which every join
    multiplies, so after a dozen iterations the estimate has millions of digits and planning stalls.
    """
    return _write_and_reload(
        scratch_folder(rows.sparkSession, "staged"), rows, *partition_by
    )


@contextmanager
def working_tables(
    spark: SparkSession, compression: str | None = None
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`materialize_as_table` whose tables are deleted when the context exits."""
    with files.new_folder(spark, scratch_folder(spark, "working")) as temp_dir:
        yield lambda rows: _write_and_reload(
            f"{temp_dir}/{uuid.uuid4().hex}", rows, compression=compression
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame until the context exits. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files when each query ends, instead of waiting for garbage collection on the driver.

    An explicit session setting is left unchanged.
    """
    if was_unset := spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def _write_and_reload(
    path: str, rows: DataFrame, *partition_by: str, compression: str | None = None
) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
