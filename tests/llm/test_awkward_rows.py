"""Test how every operator handles null and duplicate ids, duplicate rows and passthrough columns."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallymart.llm.decontamination import find_contamination
from tallymart.llm.jaccard import similarity_classes
from tallymart.llm.licenses import scan_licenses
from tallymart.llm.likelihood import score_documents
from tallymart.llm.quality import fit_line_model, evaluate_quality
from tallymart.llm.repeats import remove_repeats
from tallymart.llm.token_counts import count_tokens
from tallymart.llm.url_lists import filter_urls
from tests.llm.corpora import (
    INTERNAL_COLUMN_NAMES,
    make_edge_case_documents,
    make_df,
    generate_text,
)


def filter_with_all_urls_blocked(docs):
    fetched_docs = docs.withColumns(
        {
            "url": F.lit("https://a.example/"),
            "fetched_at": F.timestamp_seconds(F.lit(1)),
        }
    )
    blocklist_df = fetched_docs.withColumns(
        {
            "pattern": F.col("url"),
            "action": F.lit("block"),
            "listed_at": F.col("fetched_at"),
        }
    )
    return filter_urls(
        fetched_docs, blocklist_df.withColumn("category", F.col("source"))
    )


def make_benchmark(docs):
    return make_df(
        docs.sparkSession, [(1, generate_text("twice", 60))], "benchmark"
    ).withColumn("window", F.lit(0))


OPERATORS = {
    "n_links": lambda docs, _: similarity_classes(docs),
    "blocked": lambda docs, _: filter_with_all_urls_blocked(docs),
    "n_base": lambda docs, _: scan_licenses(docs),
    "n_removed": lambda docs, _: remove_repeats(docs),
    "n_tokens": count_tokens,
    "kept": lambda docs, _: evaluate_quality(
        docs, fit_line_model(docs, docs.withColumn("quality", F.lit(1)))
    ),
    "score": score_documents,
    "n_hit": lambda docs, _: find_contamination(docs, make_benchmark(docs)),
}


@pytest.mark.parametrize("result", OPERATORS)
def test_operator_populates_result_and_preserves_rows_and_columns(
    spark, vocabulary, result
):
    docs = make_edge_case_documents(spark).withColumn(result, F.lit("stale"))
    output_df = OPERATORS[result](docs, vocabulary)
    rows = output_df.collect()

    assert output_df.columns[: len(docs.columns)] == docs.columns and len(
        set(output_df.columns)
    ) == len(output_df.columns)
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in docs.collect()
    )
    assert all(row[result] not in (None, "stale") for row in rows)
    assert all(row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES)
    first, second = (row for row in rows if row.doc_id == 1)
    assert first == second


@pytest.mark.parametrize(
    "result, expected",
    [("n_links", 2), ("n_removed", 0), ("n_hit", 0), ("kept", False)],
)
def test_operator_handles_all_null_input(spark, result, expected):
    output_df = OPERATORS[result](make_df(spark, [(None, None)] * 3), None)
    assert [row[result] for row in output_df.collect()] == [expected] * 3
