"""Catalog registration for datasets written by path. All tables are external, so no data files are modified."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tallymart.sources import files


def describe_table(spark: SparkSession, name: str) -> dict:
    """Return table or view metadata, such as ``type``, ``provider`` and ``location``, or ``{}`` if not found."""
    if not spark.catalog.tableExists(name):
        return {}
    return json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").collect()[0][0]
    )


def validate_table_location(spark: SparkSession, name: str, path: str) -> None:
    """Raise ``ValueError`` unless the name is unused or refers to an external table at ``path``.

    This prevents a test run under a different root from replacing the catalog entries of production tables.
    """
    if not (metadata := describe_table(spark, name)):
        return
    if metadata.get("type") != "EXTERNAL":
        raise ValueError(f"{name} exists and is not an external table")
    if files.qualify_path(spark, metadata["location"]) != files.qualify_path(
        spark, path
    ):
        raise ValueError(
            f"{name} is registered at {metadata['location']}, not at {path}"
        )


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    source: str,
    options: Mapping[str, str],
    partition_by: Sequence[str] = (),
    new_partitions: Sequence[Sequence[object]] | None = None,
) -> None:
    """Register the files at ``path`` as ``<database>.<table>``. Call :func:`validate_table_location` first.

    New columns are added to an existing table, preserving its grants and comments. If a column was
    removed or changed type, the table is dropped and recreated. Pass the partition values in
    ``new_partitions`` to avoid listing every partition folder of an existing table.
    """
    database, schema = name.rsplit(".", 1)[0], schema.toNullable()
    existing_schema = (
        spark.table(name).schema if spark.catalog.tableExists(name) else None
    )
    needs_create = existing_schema is None or not _column_types(
        existing_schema
    ) <= _column_types(schema)
    if needs_create:
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {quote_sql_literal(path.rsplit('/', 1)[0])}"
        )
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        options_sql = ", ".join(
            f"{option} {quote_sql_literal(value)}" for option, value in options.items()
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING {source} "
            f"OPTIONS ({options_sql}) {partition_clause} LOCATION {quote_sql_literal(path)}"
        )
    elif new_fields := [
        field for field in schema if field.name not in existing_schema.names
    ]:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({StructType(new_fields).toDDL()})")
    if partition_by and (needs_create or new_partitions is None):
        spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
    elif new_partitions:
        specs = [
            ", ".join(
                f"{c} = {quote_sql_literal(str(v))}"
                for c, v in zip(partition_by, values)
            )
            for values in new_partitions
        ]
        spark.sql(
            f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(f'PARTITION ({spec})' for spec in specs)}"
        )
    spark.catalog.refreshTable(name)


def backing_table_name(view: str) -> str:
    """Return the name of a view's backing table, which is kept in a separate database to avoid clutter."""
    database, name = view.rsplit(".", 1)
    return f"{database}_files.{name}"


def register_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or update a view over its :func:`backing_table_name` table. Fails if ``name`` is an existing table."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.rsplit('.', 1)[0]}")
    statement = "ALTER VIEW" if spark.catalog.tableExists(name) else "CREATE VIEW"
    spark.sql(f"{statement} {name} AS {query}")


def _column_types(schema: StructType) -> set[tuple[str, str]]:
    return {(field.name, field.dataType.simpleString()) for field in schema}


def quote_sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
