"""Small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.compare import rows_of

_LONG, _TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": _LONG,
            "text": _TEXT,
            "lang": _TEXT,
            "source": _TEXT,
            "n_chars": _LONG,
        }
    ),
    "labels": pa.schema({"doc_id": _LONG, "quality": pa.int32(), "toxic": pa.int32()}),
    "benchmark": pa.schema({"item_id": _LONG, "text": _TEXT}),
    "pages": pa.schema({"page_id": _LONG, "url": _TEXT, "html": _TEXT}),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "nul\x00 and no-break space \x1f",
    "İ K É ß 😀 漢字漢字",
    "same line\nsame line\n\n \nsame line\r\nsame line",
    "a " * 300,
    "x" * 3_000,
]

# Column names that the operators use internally, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = [
    "key",
    "node",
    "words",
    "size",
    "count",
    "result",
    "start",
    "party",
    "column_0",
    "_WORKING_0",
    "a.b c",
]


def generate_text(seed: object, n_words: int) -> str:
    """Generate multiline text from synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    syllables = "ka lo mi ren tus é an or ña the of in ed st ing".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 1, 1])[0] for word in words
    ).rstrip()


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the named schema, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def make_df(
    spark: SparkSession, rows: list[tuple], name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(make_table(name, rows))


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            make_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_edge_case_corpus() -> dict[str, list[tuple]]:
    """Build edge-case texts, duplicates, shared passages, license lines and benchmark items with unique doc ids."""
    item = generate_text("item", 30)
    page = generate_text("page", 400)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        *[
            replace_random_words(generate_text("family", 120), n, n % 4)
            for n in range(12)
        ],
        *[
            f"{generate_text(n, 40 * n)} {item.upper()[: 90 + 20 * n]} {generate_text(-n, 9)}"
            for n in range(10)
        ],
        "CC BY cc-by, cc\nby; All rights  reserved. GNU general public License cc",
        "Short item! two words, lone",
        generate_text("long", 30_000),
    ]
    sources = ["web", None, "Books", "é", "web"]
    htmls = [
        None,
        "",
        page,
        page,
        page,
        "é" * 500,
        "é" * 500,
        "x" * 999,
        "x" * 999,
        "\r\n\r\nWARC/1.1\r\n",
    ]
    return {
        "documents": [
            (7 * n - 20, text, None, sources[n % 5], None)
            for n, text in enumerate(texts)
        ],
        "labels": [
            (-20, 1, 0),
            (36, 0, None),
            (64, 1, 0),
            (71, None, 0),
            (9_999, 0, 0),
        ],
        "benchmark": [
            (2, item),
            (10, item),
            (10, item),
            (3, "short item"),
            (4, "lone"),
            (5, None),
            (6, "!?"),
        ],
        "pages": [
            (n - 3, [None, "http://a.example/ä b\r\nX: y"][n % 2], html)
            for n, html in enumerate(htmls)
        ],
    }


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a documents DataFrame of edge cases.

    Includes a duplicate row, duplicate and null ids, missing and very long texts, and a column
    for each of ``INTERNAL_COLUMN_NAMES``.
    """
    rows = [(1, generate_text("twice", 60), "en", "web", 1)] * 2 + [
        (2, generate_text("one text", 60)),
        (2, generate_text("another", 60)),
        (None, generate_text("no id", 60)),
        (None, None),
        (3, "", "en", "web", 0),
        (4, generate_text("very long", 60_000), "en", "books", 1),
    ]
    return make_df(spark, rows).withColumns(
        {name: F.lit(name) for name in INTERNAL_COLUMN_NAMES}
    )


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the DuckDB result of ``sql``, ignoring any extra DataFrame columns."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql).to_arrow_table()
    expected_rows = [
        tuple(
            pytest.approx(value, rel=1e-10) if isinstance(value, float) else value
            for value in row
        )
        for row in rows_of(expected)
    ]
    assert rows_of(result_df.select(*expected.column_names)) == expected_rows
