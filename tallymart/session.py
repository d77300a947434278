"""SparkSession setup with the configuration the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tallymart.sources import files

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions, Spark reports average block sizes, which hides hot keys from AQE skew handling.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Unlike the default INT96, this type has statistics that let a scan skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run compiles several hundred generated classes, which are reused across iterations and micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("tallymart").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def tune_shuffle_partitions(
    spark: SparkSession, folder: str, partition_bytes: int = 128 * 1024**2
) -> None:
    """Configure one shuffle partition per ``partition_bytes`` of input in a folder, and at least one per core.

    Spark's default of 200 is too low for terabytes of data, and adaptive execution only coalesces partitions.
    An explicitly configured partition count is left unchanged.
    """
    config_key = "spark.sql.shuffle.partitions"
    if spark.conf.get(config_key, None) is None and files.exists(spark, folder):
        num_partitions = files.get_folder_size(spark, folder) // partition_bytes
        spark.conf.set(
            config_key, max(num_partitions, spark.sparkContext.defaultParallelism)
        )
