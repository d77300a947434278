"""Strict parsing of the daily payment CSV files, with malformed lines quarantined."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.cleaning.cleaners import PAYMENT_COLUMNS, PAYMENT_RULES
from tallymart.functions.parsing import csv_fields, integer, plain_decimal
from tallymart.operators.concurrent import run_concurrently
from tallymart.operators.frames import union_all
from tallymart.sources import layout, schemas
from tallymart.sources.warehouse import Warehouse

_ORIGIN = ("file_name", "line_no", "drop_date")
_PARSERS = {"bigint": integer, "double": plain_decimal, "string": str}


def parse_payment_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into payment columns and an ``is_valid`` flag, skipping headers and empty lines.

    A line is valid if it has exactly the payment schema's fields, properly quoted, each empty or parseable
    as its type. Payment columns are null for invalid lines.
    """
    parse_exprs = []
    checks = [f"array_size(fields) <=> {len(PAYMENT_COLUMNS)}"]
    for position, (name, data_type) in enumerate(schemas.PAYMENTS.types.items()):
        field_expr = f"get(fields, {position})"
        parse_exprs.append(f"{_PARSERS[data_type](field_expr)} AS {name}")
        checks.append(f"({field_expr} IS NULL OR {name} IS NOT NULL)")
    payment_if_valid = [
        f"if(is_valid, {name}, NULL) AS {name}" for name in PAYMENT_COLUMNS
    ]
    return (
        lines.filter("line_no <> 1 AND line_text <> ''")
        # Exploding a one-element array stops the optimiser from inlining the split into every downstream filter.
        .selectExpr("*", f"explode(array({csv_fields('line_text')})) AS fields")
        .selectExpr("*", *parse_exprs)
        .selectExpr("*", f"{' AND '.join(checks)} AS is_valid")
        .selectExpr(*_ORIGIN, "line_text", "is_valid", *payment_if_valid)
    )


def clean_payment_lines(lines: DataFrame) -> DataFrame:
    """Return parsed payments that pass validation, with their ``drop_date``, without deduplicating."""
    return PAYMENT_RULES.checked(parse_payment_lines(lines), "drop_date")


def ingest_payment_lines(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write valid lines as typed rows, quarantine malformed ones as text, and return the union of both tables."""
    parsed = parse_payment_lines(lines)
    valid = parsed.filter("is_valid").select(*_ORIGIN, *PAYMENT_COLUMNS)
    malformed = parsed.filter(~F.col("is_valid")).select(*_ORIGIN, "line_text")
    stored, quarantined = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(layout.PAYMENT_FILE_ROWS, valid),
        lambda: warehouse.replace(layout.MALFORMED_PAYMENT_LINES, malformed),
    )
    combined = union_all(
        [
            stored.withColumn("is_valid", F.lit(True)),
            quarantined.withColumn("is_valid", F.lit(False)),
        ]
    )
    return combined.select(*_ORIGIN, "is_valid", *PAYMENT_COLUMNS)
