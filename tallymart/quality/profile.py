"""Data profiling for the raw export, before any cleaning is applied."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.operators.frames import create_literal_df, union_all
from tallymart.operators.joins import semi_join
from tallymart.sources import schemas
from tallymart.sources.raw import RawExport
from tallymart.sources.schemas import RawTable

# Each cell stores its value in the struct field for its data type, which avoids casting numbers to strings.
_VALUE_FIELD_BY_TYPE = {"string": "text", "bigint": "whole", "double": "real"}


def column_profile(raw: RawExport) -> DataFrame:
    """Return row, null and exact distinct counts per column, plus blank count and maximum length for strings.

    All tables are unpivoted into a single aggregation by column and value, so each table is scanned once
    and frequent values are partially aggregated before the shuffle.
    """
    columns = [
        (table.name, name, dtype)
        for table in schemas.FULL_EXPORT
        for name, dtype in table.types.items()
    ]
    column_ids = {
        (table, name): column_id for column_id, (table, name, _) in enumerate(columns)
    }
    cells = union_all(
        raw.read(table).select(
            F.inline(
                F.array(
                    *[
                        _cell_struct(column_ids[table.name, name], name, dtype)
                        for name, dtype in table.types.items()
                    ]
                )
            )
        )
        for table in schemas.FULL_EXPORT
    )
    value_count = F.col("count")
    is_null = F.isnull("text") & F.isnull("whole") & F.isnull("real")
    column_stats = (
        cells.groupBy("number", *_VALUE_FIELD_BY_TYPE.values())
        .count()
        .groupBy("number")
        .agg(
            F.sum(value_count).alias("row_count"),
            F.sum(F.when(is_null, value_count)).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.sum(F.when(F.trim("text") == "", value_count)).alias("blank_count"),
            F.max(F.length("text")).alias("max_length"),
        )
    )
    column_metadata = create_literal_df(
        cells.sparkSession,
        [(column_id, *column) for column_id, column in enumerate(columns)],
        "number int, table_name string, column_name string, kind string",
    )
    return column_metadata.join(column_stats, "number", "left").select(
        "table_name",
        "column_name",
        *[
            F.zeroifnull(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ],
        F.when(F.col("kind") == "string", F.zeroifnull("blank_count")).alias(
            "blank_count"
        ),
        "max_length",
    )


def _cell_struct(column_id: int, name: str, dtype: str) -> Column:
    fields = [
        f"{name if dtype == field_type else f'CAST(NULL AS {field_type})'} AS {field}"
        for field_type, field in _VALUE_FIELD_BY_TYPE.items()
    ]
    return F.expr(f"struct({column_id} AS number, {', '.join(fields)})")


def duplicate_key_conflicts(raw: RawExport) -> DataFrame:
    """Return each duplicate key and the columns in which its rows differ.

    If no columns differ, the rows are harmless exact duplicates. Otherwise cleaning has to pick one version.
    """
    tables = {
        table: raw.read(table)
        for table in (schemas.CUSTOMERS, schemas.PRODUCTS, schemas.SELLERS)
    }
    tables[schemas.ORDERS] = raw.read(schemas.ORDERS).filter(
        F.col("col0") != "order_id"
    )
    return union_all(_find_key_conflicts(table, df) for table, df in tables.items())


def _find_key_conflicts(table: RawTable, df: DataFrame) -> DataFrame:
    key, *value_cols = df.columns
    differing_cols = [F.when(_has_multiple_values(name), name) for name in value_cols]
    # Duplicate keys are rare and can be found from the key column alone, so compare only their rows.
    duplicate_keys = df.groupBy(key).count().filter(F.col("count") > 1)
    return (
        semi_join(df, duplicate_keys, key)
        .groupBy(*df.columns)
        .count()
        .groupBy(F.lit(table.name).alias("table_name"), F.col(key).alias("key_value"))
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("version_count"),
            F.concat_ws(",", *differing_cols).alias("differing_columns"),
        )
    )


def _has_multiple_values(name: str) -> Column:
    """Return an aggregate that is true if the column has multiple distinct values, counting null as a value."""
    return (F.count(name) > 0) & (
        (F.count(name) < F.count("*")) | (F.min(name) != F.max(name))
    )
