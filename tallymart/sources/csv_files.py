"""Lossless reading and writing of CSV folders, with detection of malformed records.

Spark's CSV reader supports either file splitting or multiline values, and in multiline mode one unmatched quote
consumes the rest of the file. This module splits files of any size into records and applies a single strict parser.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.parsing import csv_cells, csv_text, typed_text
from tallymart.operators.joins import semi_join, anti_join
from tallymart.operators.lineage import materialize_as_table
from tallymart.operators.sliced_window import SlicedWindow

# RFC 4180 with a header row. Whitespace is preserved, an unquoted empty field is null and "" is an empty string.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spark also reads "" as null unless nullValue is set to a sentinel that never occurs in the data.
CSV_READ_OPTIONS = {**CSV_DIALECT, "nullValue": "\uffffnull\uffff"}
# Unicode noncharacter delimiters make the CSV reader return whole lines. Unlike the text reader, it can skip headers.
_WHOLE_LINE_READ_OPTIONS = {
    **CSV_READ_OPTIONS,
    "sep": "\ufffe" * 2,
    "quote": "\uffff",
    "escape": "\uffff",
}

# A record spanning more lines than this is assumed to be caused by an unmatched quote.
MAX_RECORD_LINES = 10_000


def read_csv(
    spark: SparkSession,
    folder: str,
    types: Mapping[str, str],
    multi_line: bool = True,
    quarantine: str | None = None,
    header: bool = True,
) -> DataFrame:
    """Read a CSV folder, resolving columns by position or from partition folders. Unparseable numbers become null.

    A record with invalid quoting or the wrong field count is malformed and fails the job. With ``multi_line``
    disabled, malformed lines can be written to a new folder under ``quarantine`` instead.
    """
    if quarantine and multi_line:
        raise ValueError(
            "a quarantine needs multi_line off, since a stray quote hides where the next records end"
        )
    records = read_records(spark, folder, multi_line, header)
    data_columns = [name for name in types if name not in records.columns]
    is_valid = F.array_size("cells").eqNullSafe(len(data_columns))
    # Exploding a single-element array stops the optimizer from inlining the split into every downstream filter.
    parsed = records.selectExpr("*", f"explode(array({csv_cells('record')})) AS cells")
    if quarantine:
        parsed.filter(~is_valid).select("file_path", "record").write.parquet(
            f"{quarantine}/read={uuid.uuid4().hex}"
        )
        parsed = parsed.filter(is_valid)
    else:
        parse_error = F.raise_error(
            F.format_string("damaged CSV record in %s: %.200s", "file_path", "record")
        )
        # Inside a generator, the check runs on every record regardless of downstream filters or column pruning.
        parsed = parsed.withColumn(
            "cells",
            F.explode(F.array(F.when(is_valid, F.col("cells")).otherwise(parse_error))),
        )
    string_exprs = {name: f"string({name})" for name in types}
    string_exprs |= {
        name: csv_text(f"cells[{position}]")
        for position, name in enumerate(data_columns)
    }
    return parsed.selectExpr(
        *[
            f"{typed_text(string_exprs[name], dtype)} AS `{name}`"
            for name, dtype in types.items()
        ]
    )


def read_records(
    spark: SparkSession, folder: str, multi_line: bool = True, header: bool = True
) -> DataFrame:
    """Read each CSV ``record`` in a folder as a raw string, with its ``file_path`` and any partition columns.

    Files of any size are split across tasks. ``multi_line`` allows line breaks in quoted values, at the cost of one
    quick extra scan for lines with unbalanced quotes.
    """
    reader = (
        spark.read.schema("record string")
        .options(**_WHOLE_LINE_READ_OPTIONS)
        .option("header", header)
    )
    lines = reader.csv(folder).select("_metadata.file_path", "*")
    if not multi_line:
        return lines
    multiline_paths = (
        spark.read.text(folder)
        .filter(_has_unbalanced_quotes())
        .select("_metadata.file_path")
    )
    if not multiline_paths.count():
        return lines
    multiline_paths = materialize_as_table(multiline_paths.distinct())
    return anti_join(lines, multiline_paths, "file_path").unionByName(
        _read_multiline_records(multiline_paths, folder, header)
    )


def write_csv(df: DataFrame, folder: str, compression: str | None = None) -> None:
    """Write ``df`` to a new folder of CSV files that round-trip through :func:`read_csv`."""
    df.write.options(**CSV_DIALECT, timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSS").csv(
        folder, compression=compression
    )


def read_drop_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the text files in ``<folder>/drop_date=<date>/`` with line numbers. Large files are read in splits."""
    lines = spark.read.schema("value string, drop_date date").text(folder)
    indexed = lines.selectExpr(
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS place_in_block",
        "drop_date",
        "value AS line_text",
    )
    file_window = SlicedWindow(["file_path"], ["file_block_start", "place_in_block"])
    numbered = file_window.with_sums(file_window.slice(indexed), lines=F.lit(1))
    return numbered.selectExpr(
        "file_name", "running_lines AS line_no", "drop_date", "line_text"
    )


def _has_unbalanced_quotes() -> Column:
    return F.col("value").contains('"') & (F.regexp_count("value", F.lit('"')) % 2 == 1)


def _read_multiline_records(paths: DataFrame, folder: str, header: bool) -> DataFrame:
    """Read records from the given files. A line starts a record if an even number of quotes precedes it in its file."""
    text_df = paths.sparkSession.read.text(folder, lineSep="\n")
    position = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    lines = semi_join(
        text_df.select("_metadata.file_path", position.alias("place"), "*"),
        paths,
        "file_path",
    )
    file_window = SlicedWindow(["file_path"], ["place"])
    quote_parity = _has_unbalanced_quotes().cast("int")
    lines = file_window.with_sums(file_window.slice(lines), flips=quote_parity)
    lines = file_window.with_sums(
        lines, starts=((F.col("running_flips") - quote_parity) % 2 == 0).cast("int")
    )
    record_key = ["file_path", "running_starts", *text_df.columns[1:]]
    by_record = materialize_as_table(
        lines.select(*record_key, "place", "value")
    ).groupBy(*record_key)
    if oversized := by_record.count().filter(F.col("count") > MAX_RECORD_LINES).first():
        raise ValueError(
            f"damaged CSV record in {oversized.file_path}: a quote stays open for {oversized['count']} lines"
        )

    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "value")))["value"], "\n"
    )
    records = by_record.agg(F.regexp_replace(record_text, r"\r\z", "").alias("record"))
    is_header = (
        (F.col("running_starts") == 1) & ~F.col("record").contains("\n") & header
    )
    # Skip blank lines, as Spark's CSV reader does.
    return records.filter(~is_header & F.col("record").rlike(r"[^\x00-\x20]")).drop(
        "running_starts"
    )
