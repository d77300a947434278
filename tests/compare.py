"""Compare a query's result with that of DuckDB SQL over the same raw tables."""

import math
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallymart.sources import schemas

RAW_TABLES = (*schemas.FULL_EXPORT, schemas.ORDER_UPDATES, schemas.PAYMENT_LINES)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in RAW_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """The rows in a fixed order, with timestamps as naive UTC times."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        [
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Same columns, types and rows. Doubles may differ only by the rounding of a division or a long sum."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(rows_of(actual), rows_of(expected)):
        assert all(map(_values_match, got, wanted)), f"got {got}, expected {wanted}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (value is None, float(f"{value:.10g}") if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted
