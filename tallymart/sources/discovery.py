"""Infer the schemas of folders of CSV files and register them as catalog tables.

Spark's built-in inference cannot detect headers, and falls back to string for a column with a single ``n/a``.
Here the column count and types are inferred by frequency across all lines, which tolerates a few corrupt records.
"""

import json
import re
from collections import Counter
from collections.abc import Mapping
from contextlib import suppress
from dataclasses import astuple, dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymart.functions.parsing import (
    csv_cells,
    csv_fields,
    csv_text,
    integer,
    plain_decimal,
    typed_text,
    utc_time,
)
from tallymart.operators.concurrent import run_concurrently
from tallymart.operators.frames import create_literal_df
from tallymart.sources import catalog, files, schemas
from tallymart.sources.csv_files import CSV_READ_OPTIONS, read_records

# The value types that each column type accepts, narrowest column type first.
_COMPATIBLE_TYPES = {
    "bigint": {"bigint"},
    "double": {"bigint", "double"},
    "boolean": {"boolean"},
    "date": {"date"},
    "timestamp": {"date", "timestamp"},
}
_COLUMN_NAME_PATTERN = r"(?!(?i:true|false)$)[A-Za-z_][A-Za-z0-9_ ]*"
_NON_BLANK_PATTERN = r"[^\x00-\x20]"
_KNOWN_HEADERS = [
    list(table.types) for table in (*schemas.FULL_EXPORT, schemas.ORDER_UPDATES)
]
# Backing table option that stores the header its view filters out.
_HEADER_OPTION = "headerFields"
_REPORT_SCHEMA = (
    "table_name string, has_header boolean, row_count bigint, malformed_rows bigint, "
    "position int, column_name string, data_type string, null_count bigint, misfit_count bigint"
)


@dataclass(frozen=True)
class InferredColumn:
    """An inferred column. ``misfit_count`` counts values that do not match its type and will be read as null."""

    name: str
    data_type: str
    null_count: int
    misfit_count: int


@dataclass(frozen=True)
class InferredTable:
    """The inferred schema and row statistics for a folder of CSV files.

    ``malformed_rows`` counts rows with invalid quoting or the wrong field count; ``row_count`` excludes them.
    ``is_regular`` is true if no rows are malformed and the ``header``, if any, is the first line of every file and
    appears nowhere else. ``multi_line`` is true if quoted values contain line breaks.
    """

    header: list[str] | None
    row_count: int
    malformed_rows: int
    columns: list[InferredColumn]
    is_regular: bool
    multi_line: bool = False


def discover_tables(
    spark: SparkSession,
    root: str,
    database: str,
    agreement: float = 0.9,
    headers: Mapping[str, bool] | None = None,
) -> DataFrame:
    """Register each folder in ``root`` under its own name and return a report with one row per inferred column.

    ``headers`` overrides header detection for individual folders. Each table or view returns exactly the rows
    counted in the report: a regular folder becomes a CSV table, and any other becomes a view that filters out
    headers and malformed lines. Partition folders add partition columns. Source files are not modified.
    """
    root = files.qualify_path(spark, root)
    names = [
        name
        for name in files.list_folder(spark, root)
        if re.fullmatch(r"[^\W_]\w*", name)
    ]
    tasks = [
        partial(
            infer_table, spark, f"{root}/{name}", agreement, (headers or {}).get(name)
        )
        for name in names
    ]
    report_rows = []
    for name, table in zip(names, run_concurrently(spark, *tasks)):
        if table:
            _register(spark, f"{database}.{name}", f"{root}/{name}", table)
            summary = (name, bool(table.header), table.row_count, table.malformed_rows)
            report_rows += [
                (*summary, position, *astuple(column))
                for position, column in enumerate(table.columns, 1)
            ]
    return create_literal_df(spark, report_rows, _REPORT_SCHEMA)


def infer_table(
    spark: SparkSession,
    folder: str,
    agreement: float = 0.9,
    has_header: bool | None = None,
) -> InferredTable | None:
    """Infer the schema of a folder's CSV files, or return None if they contain no records.

    Each column gets the narrowest type that fits at least the ``agreement`` fraction of its non-null values.
    Unless ``has_header`` is given, the most common first line is treated as a header only if its fields are valid,
    distinct column names and one of these holds: multiple files, forming a majority, start with it; it does not
    match the inferred column types; or it matches a raw table's columns. Without a header, the columns are named
    ``col0``, ``col1`` and so on.

    Multiline parsing is used only if it leaves no malformed records.
    """
    lines_df = _read_lines(spark, folder).filter(
        F.col("value").rlike(_NON_BLANK_PATTERN)
    )
    infer = partial(
        _infer_table,
        opening=_find_header_candidate(lines_df),
        agreement=agreement,
        has_header=has_header,
    )
    table = infer(lines_df.select("value"))
    if table and table.malformed_rows and not _has_nested_files(spark, folder):
        with suppress(ValueError):
            multiline_table = infer(
                read_records(spark, folder, header=False).select(
                    F.col("record").alias("value")
                )
            )
            if multiline_table and multiline_table.is_regular:
                return replace(multiline_table, multi_line=True)
    return table


def read_view_as_strings(spark: SparkSession, view_name: str) -> DataFrame:
    """Read a view registered by :func:`discover_tables`, leaving the CSV fields as strings."""
    backing_table = catalog.backing_table_name(view_name)
    partition_cols = spark.table(backing_table).columns[1:]
    header = json.loads(
        catalog.describe_table(spark, backing_table)["storage_properties"][
            _HEADER_OPTION
        ]
    )
    column_types = dict.fromkeys(
        spark.table(view_name).drop(*partition_cols).columns, "string"
    )
    return spark.sql(
        _well_formed_rows_sql(backing_table, column_types, header, partition_cols)
    )


class _HeaderCandidate(NamedTuple):
    """The fields of the most common first line, the number of files that start with it, and the total file count."""

    fields: list[str | None]
    agreeing_files: int
    all_files: int


def _has_nested_files(spark: SparkSession, folder: str) -> bool:
    """Return whether any non-partition subfolder contains files."""
    return any(
        "=" not in path.split("/")[-2]
        for path in files.glob_paths(spark, f"{folder}/[^_.]*/*")
    )


def _read_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.text(folder, recursiveFileLookup=_has_nested_files(spark, folder))


def _find_header_candidate(lines_df: DataFrame) -> _HeaderCandidate:
    first_blocks_df = lines_df.filter("_metadata.file_block_start = 0")
    indexed_df = first_blocks_df.select(
        "_metadata.file_path", "value", F.monotonically_increasing_id().alias("place")
    )
    first_lines_df = indexed_df.groupBy("file_path").agg(
        F.min_by("value", "place").alias("value")
    )
    most_common_df = (
        first_lines_df.groupBy("value")
        .count()
        .selectExpr(
            "min_by(value, struct(-count, value)) AS value",
            "max(count) AS agreeing",
            "sum(count) AS files",
        )
    )
    fields, match_count, file_count = most_common_df.selectExpr(
        csv_fields("value"), "agreeing", "files"
    ).first()
    return _HeaderCandidate(fields or [], match_count or 0, file_count or 0)


def _infer_table(
    texts: DataFrame,
    opening: _HeaderCandidate,
    agreement: float,
    has_header: bool | None,
) -> InferredTable | None:
    # Exploding a one-element array stops the optimizer from inlining the split into every downstream filter.
    records_df = texts.selectExpr(f"explode(array({csv_fields('value')})) AS fields")
    width_counts_df = records_df.groupBy(F.array_size("fields").alias("width")).count()
    most_common_width = F.max_by(
        "width", F.when(F.isnotnull("width"), F.struct("count", "width"))
    )
    column_count, record_count = width_counts_df.agg(
        most_common_width, F.sum("count")
    ).first()
    if column_count is None:
        return None

    type_counts, candidate_type_counts = _count_value_types(
        records_df, column_count, opening.fields
    )
    candidate_count = candidate_type_counts[0].total()
    well_formed_count = (type_counts[0] + candidate_type_counts[0]).total()
    if has_header is None:
        has_majority = opening.agreeing_files > max(1, opening.all_files / 2)
        has_type_mismatch = any(
            _infer_column("", counts, agreement).data_type != "string"
            for counts in type_counts
        )
        has_header = _are_valid_column_names(opening.fields) and (
            has_majority or has_type_mismatch or opening.fields in _KNOWN_HEADERS
        )
    header = opening.fields if has_header and candidate_count else None
    if not header:
        type_counts = [
            counts + extra_counts
            for counts, extra_counts in zip(type_counts, candidate_type_counts)
        ]
    names = (
        map(_normalize_column_name, header)
        if header and _are_valid_column_names(header)
        else (f"col{n}" for n in range(column_count))
    )
    starts_every_file = candidate_count == opening.agreeing_files == opening.all_files
    return InferredTable(
        header=header,
        row_count=type_counts[0].total(),
        malformed_rows=record_count - well_formed_count,
        columns=[
            _infer_column(name, counts, agreement)
            for name, counts in zip(names, type_counts, strict=True)
        ],
        is_regular=record_count == well_formed_count
        and (starts_every_file or not header),
    )


def _count_value_types(
    records_df: DataFrame, column_count: int, opening: list[str | None]
) -> list[list[Counter]]:
    """Count the value types at each column position, for records with ``column_count`` fields.

    Return two lists of counters. Records that equal the header candidate ``opening`` are counted only in the second.
    """
    is_header_candidate = F.col("fields") == F.lit(opening).cast("array<string>")
    cells_df = records_df.filter(F.size("fields") == column_count).select(
        is_header_candidate.alias("is_opening"), F.posexplode("fields")
    )
    type_counts = [[Counter() for _ in range(column_count)] for _ in range(2)]
    for is_candidate, position, value_type, count in (
        cells_df.groupBy("is_opening", "pos", _infer_value_type("col"))
        .count()
        .collect()
    ):
        type_counts[is_candidate][position][value_type] = count
    return type_counts


def _infer_value_type(text_expr: str) -> Column:
    parse_exprs = {
        "bigint": integer(text_expr),
        "double": plain_decimal(text_expr),
        "boolean": f"nullif(lower({text_expr}) IN ('true', 'false'), false)",
        "date": utc_time(f"concat({text_expr}, ' 00:00:00')"),
        "timestamp": utc_time(text_expr),
        "string": text_expr,
    }
    when_clauses = " ".join(
        f"WHEN {expr} IS NOT NULL THEN '{value_type}'"
        for value_type, expr in parse_exprs.items()
    )
    return F.expr(f"CASE {when_clauses} ELSE 'null' END")


def _infer_column(name: str, type_counts: Counter, agreement: float) -> InferredColumn:
    non_null_count = type_counts.total() - type_counts["null"]
    for data_type, value_types in _COMPATIBLE_TYPES.items():
        match_count = sum(type_counts[value_type] for value_type in value_types)
        if match_count and match_count >= agreement * non_null_count:
            return InferredColumn(
                name, data_type, type_counts["null"], non_null_count - match_count
            )
    return InferredColumn(name, "string", type_counts["null"], 0)


def _are_valid_column_names(fields: list[str | None]) -> bool:
    names = {
        _normalize_column_name(field)
        for field in fields
        if field and re.fullmatch(_COLUMN_NAME_PATTERN, field)
    }
    return len(names) == len(fields)


def _normalize_column_name(field: str) -> str:
    return field.strip().lower().replace(" ", "_")


def _register(
    spark: SparkSession, name: str, folder: str, table: InferredTable
) -> None:
    backing_table = catalog.backing_table_name(name)
    was_view = catalog.describe_table(spark, name).get("type") == "VIEW"
    catalog.validate_table_location(
        spark,
        (
            backing_table
            if was_view and spark.catalog.tableExists(backing_table)
            else name
        ),
        folder,
    )
    catalog.validate_table_location(spark, backing_table, folder)
    # CSV parsing depends on column order and read options, so an existing catalog entry cannot simply be extended.
    spark.sql(f"DROP {'VIEW' if was_view else 'TABLE'} IF EXISTS {name}")
    spark.sql(f"DROP TABLE IF EXISTS {backing_table}")

    lines_schema = _read_lines(spark, folder).schema
    partition_cols = lines_schema.names[1:]
    column_types = {column.name: column.data_type for column in table.columns}
    options = {"recursiveFileLookup": json.dumps(_has_nested_files(spark, folder))}
    if table.is_regular and not column_types.keys() & set(partition_cols):
        schema = StructType.fromDDL(
            ", ".join(
                f"`{column}` {data_type}" for column, data_type in column_types.items()
            )
        )
        options |= CSV_READ_OPTIONS | {"header": json.dumps(bool(table.header))}
        options["multiLine"] = json.dumps(table.multi_line)
        catalog.register_table(
            spark,
            name,
            folder,
            StructType([*schema, *lines_schema[1:]]),
            "csv",
            options,
            partition_cols,
        )
    else:
        options[_HEADER_OPTION] = json.dumps(table.header)
        catalog.register_table(
            spark, backing_table, folder, lines_schema, "text", options, partition_cols
        )
        view_column_types = {
            f"{column}_in_file" if column in partition_cols else column: data_type
            for column, data_type in column_types.items()
        }
        catalog.register_view(
            spark,
            name,
            _well_formed_rows_sql(
                backing_table, view_column_types, table.header, partition_cols
            ),
        )


def _well_formed_rows_sql(
    lines_table: str,
    column_types: Mapping[str, str],
    header: list[str] | None,
    partition_cols: list[str],
) -> str:
    """Build a query that parses a table of text lines as CSV, filtering out headers and malformed lines."""
    text_exprs = [
        csv_text(f"get(cells, {position})") for position in range(len(column_types))
    ]
    select_exprs = [
        f"{typed_text(text_expr, data_type)} AS `{name}`"
        for text_expr, (name, data_type) in zip(text_exprs, column_types.items())
    ]
    header_literals = ", ".join(
        "NULL" if field is None else catalog.quote_sql_literal(field)
        for field in header or []
    )
    return f"""
        SELECT {', '.join([*select_exprs, *partition_cols])}
        FROM (SELECT *, explode(array({csv_cells('value')})) AS cells FROM {lines_table})
        WHERE value RLIKE r'{_NON_BLANK_PATTERN}' AND size(cells) = {len(column_types)}
            AND array({', '.join(text_exprs)}) <> array({header_literals})"""
