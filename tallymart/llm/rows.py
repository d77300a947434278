"""Helpers for processing texts in small chunks and joining the results back to the input rows."""

from collections.abc import Callable, Iterator, Mapping
from itertools import count, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallymart.llm.arrays import to_struct_array, slice_by_size

# Intermediate arrays are many times larger than the text. This chunk size keeps them close to the CPU cache size.
CHUNK_BYTES = 1 << 20
_MAX_TASKS = 200_000

_KEY_TYPE = "struct<doc_id: long, text_hash: long>"
KEY_FIELD = f"key {_KEY_TYPE}"


def row_key() -> Column:
    """Build a row's join key from its id, which may be null or duplicated, and a hash of its text."""
    # Match the nullable fields of a stored key. Otherwise a join would add a cast and shuffle the texts again.
    return F.struct("doc_id", F.xxhash64("text")).cast(_KEY_TYPE)


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``key`` and ``text`` of each row."""
    return docs.select(row_key().alias("key"), "text")


def unused_column_names(df: DataFrame, n_names: int) -> list[str]:
    """Generate temporary column names that do not collide with existing columns."""
    existing = {name.lower() for name in df.columns}
    return list(
        islice(
            (
                name
                for name in map("_working_{}".format, count())
                if name not in existing
            ),
            n_names,
        )
    )


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of about ``chunk_bytes`` bytes. Individual texts are never split, even if they are larger."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks with about ``chunk_bytes`` of ``text``. It must return the columns of ``schema``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"], chunk_bytes):
                yield pa.record_batch(func(batch[chunk]))

    return df.mapInArrow(process_batches, schema)


def group_evenly_by(df: DataFrame, partition_col: str, n_tasks: int) -> GroupedData:
    """Group by a column of consecutive ids, distributed evenly across tasks to avoid hash partitioning skew."""
    return df.repartitionById(min(n_tasks, _MAX_TASKS), partition_col).groupBy(
        partition_col
    )


def with_text_metrics(
    docs: DataFrame, metrics_func: Callable[[pa.Array], Mapping], schema: str
) -> DataFrame:
    """Add the columns of ``schema``, computed per chunk by ``metrics_func``. Only ``text`` is sent to Python."""

    @F.arrow_udf(schema)
    def compute_metrics(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_struct_array(**metrics_func(texts[chunk]))
                for chunk in chunk_texts(texts)
            ]
        )

    (result_col,) = unused_column_names(docs, 1)
    # Wrap the UDF in explode so that a downstream filter on the result cannot make Spark evaluate it twice.
    return flatten_struct(
        docs.withColumn(result_col, F.explode(F.array(compute_metrics("text")))),
        result_col,
    )


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields."""
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({name: F.col(struct_col)[name] for name in fields}).drop(
        struct_col
    )


def attach(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must have at most one row per ``key``. Unmatched documents get nulls."""
    (key,) = unused_column_names(docs, 1)
    return _join_results(docs.withColumn(key, row_key()), key, results, "left")


def lookup_documents(docs: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Join each row of ``lookup_df`` to one row of ``docs`` on ``key``, returning the columns of both.

    Documents with the same id and text are deduplicated, keeping the one whose other columns sort first as JSON.
    """
    key, rank_col = unused_column_names(docs, 2)
    sort_key = F.to_json(F.struct(docs.colRegex("`(?s)(?!text$).*`")))
    ranked = docs.withColumns({key: row_key(), rank_col: sort_key})
    ranked = ranked.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key).orderBy(rank_col))
    )
    return _join_results(
        ranked.filter(F.col(rank_col) == 1).drop(rank_col), key, lookup_df, "inner"
    )


def _join_results(docs: DataFrame, key: str, results: DataFrame, how: str) -> DataFrame:
    (result_col,) = unused_column_names(docs, 1)
    packed = results.select(
        F.col("key").alias(key),
        F.struct(*results.drop("key").columns).alias(result_col),
    )
    return flatten_struct(docs.join(packed, key, how).drop(key), result_col)
