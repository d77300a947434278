"""Bucketed key indexes for repeated lookups."""

import uuid

from pyspark.sql import DataFrame

from tallymart.operators.joins import distinct_keys
from tallymart.operators.lineage import scratch_folder


def build_bucketed_key_index(df: DataFrame, key: str) -> DataFrame:
    """Store the distinct non-null keys with one bucket per shuffle partition, so joins need not shuffle them.

    The keys are unique, so the buckets are not skewed.
    """
    spark = df.sparkSession
    table_name = f"keys_{uuid.uuid4().hex}"
    # The distinct has already hash-partitioned the keys to match the buckets, so each bucket gets one file.
    writer = (
        distinct_keys(df, key)
        .write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key)
        .sortBy(key)
    )
    writer.saveAsTable(
        table_name, "parquet", path=scratch_folder(spark, "keys"), compression="zstd"
    )
    try:
        return spark.table(table_name)
    finally:
        # Bucketing requires a catalog table. The files and the DataFrame remain valid after it is dropped.
        spark.sql(f"DROP TABLE {table_name}")
