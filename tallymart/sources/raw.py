"""Read the raw export from Parquet files, CSV folders or catalog tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.parsing import typed_text, utc_text
from tallymart.operators.frames import apply_mapping
from tallymart.sources import catalog, schemas
from tallymart.sources.csv_files import CSV_READ_OPTIONS, read_csv, read_drop_file_lines
from tallymart.sources.discovery import read_view_as_strings
from tallymart.sources.schemas import RawTable


@dataclass(frozen=True)
class RawExport:
    """A source of raw tables.

    ``read(table)`` returns a table with its fixed schema, and ``location(table)`` returns its path, if known.
    """

    read: Callable[[RawTable], DataFrame]
    location: Callable[[RawTable], str | None] = lambda table: None

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> RawExport:
        """Read each table from a ``<table name>.parquet`` file or folder."""

        def get_location(table: RawTable) -> str:
            return f"{folder}/{table.name}.parquet"

        return cls(
            lambda table: spark.read.schema(table.schema).parquet(get_location(table)),
            get_location,
        )

    @classmethod
    def from_csv(
        cls,
        spark: SparkSession,
        root: str,
        multi_line: bool = True,
        quarantine: str | None = None,
    ) -> RawExport:
        """Read each table from a folder of CSV files. Payment files from the daily drops are read line by line.

        A malformed record fails the job. If no value contains a line break, disable ``multi_line``: this saves a
        pass over the data and allows malformed lines to be written to a ``quarantine`` folder instead.
        """

        def get_location(table: RawTable) -> str:
            return f"{root}/{table.folder}"

        def read_table(table: RawTable) -> DataFrame:
            if table == schemas.PAYMENT_LINES:
                return read_drop_file_lines(spark, get_location(table))
            quarantine_path = quarantine and f"{quarantine}/{table.folder}"
            return read_csv(
                spark, get_location(table), table.types, multi_line, quarantine_path
            )

        return cls(cache(read_table), get_location)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> RawExport:
        """Read catalog tables, mapping columns by position because inferred names and types are unreliable.

        CSV columns are read as strings regardless of their catalog types, so that neither those types
        nor the session time zone can alter an ID or a timestamp.
        """

        def get_location(table: RawTable) -> str | None:
            name = f"{database}.{table.folder}"
            entries = (
                catalog.describe_table(spark, candidate)
                for candidate in (name, catalog.backing_table_name(name))
            )
            return next(
                (entry["location"] for entry in entries if "location" in entry), None
            )

        def read_table(table: RawTable) -> DataFrame:
            name = f"{database}.{table.folder}"
            if (
                table == schemas.PAYMENT_LINES
                and "line_text" not in spark.table(name).columns
            ):
                return read_drop_file_lines(spark, get_location(table))
            df = _read_untyped(spark, name)
            if len(df.columns) != len(table.types):
                raise ValueError(
                    f"{name} has {len(df.columns)} columns, not {len(table.types)}"
                )
            df = df.toDF(*table.types)
            df = df.withColumns(
                {
                    col: _normalize_to_utc(col, dtype, table.types[col])
                    for col, dtype in df.dtypes
                }
            )
            return apply_mapping(
                df, zip(table.types, table.types, table.types.values())
            )

        return cls(cache(read_table), get_location)


def _read_untyped(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table or view, with all columns as strings if it is backed by CSV files."""
    df = spark.table(name)
    metadata = catalog.describe_table(spark, name)
    if metadata.get("type") == "VIEW" and spark.catalog.tableExists(
        catalog.backing_table_name(name)
    ):
        return read_view_as_strings(spark, name)
    if metadata.get("provider", "").lower() != "csv":
        return df
    options = metadata.get("storage_properties", {})
    string_types = dict.fromkeys(df.columns, "string")
    if options.get("nullValue") == CSV_READ_OPTIONS["nullValue"]:
        read_kwargs = {
            "multi_line": options.get("multiLine") == "true",
            "header": options["header"] == "true",
        }
        return read_csv(spark, metadata["location"], string_types, **read_kwargs)
    # Another tool registered this table, so use the CSV dialect from its options.
    schema = ", ".join(f"`{column}` string" for column in string_types)
    return spark.read.schema(schema).options(**options).csv(metadata["location"])


def _normalize_to_utc(column: str, source_type: str, target_type: str) -> Column:
    """Normalize a column so that casting it to ``target_type`` does not depend on the session time zone."""
    if (source_type, target_type) == ("timestamp", "string"):
        return F.expr(utc_text(column))
    if target_type == "timestamp" and source_type != target_type:
        return F.expr(typed_text(f"string({column})", target_type))
    return F.col(column)
