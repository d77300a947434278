"""Test the predefined queries against reference SQL on realistic, edge-case and empty tables."""

import pytest

from tallymart.llm import queries
from tallymart.sql_definitions import get_sql
from tests.llm.corpora import assert_matches_sql

STATEMENTS = {
    "near_duplicate_classes": "near_duplicate_classes",
    "warc_round_trip": "warc_round_trip",
    "license_labels": "license_phrases",
    "quality_verdicts": "quality_measures",
    "document_likelihoods": "word_model_scores",
    "benchmark_overlap": "benchmark_overlap",
}


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("data", ["small_dir", "odd_corpus_dir", "empty_corpus_dir"])
def test_query_matches_reference_sql(request, spark, name, data):
    if name == "document_likelihoods":
        request.getfixturevalue("vocabulary")
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(
        getattr(queries, name)(spark, data_dir), get_sql(STATEMENTS[name]), data_dir
    )


@pytest.mark.usefixtures("vocabulary")
@pytest.mark.parametrize(
    "query", [queries.source_mix, queries.repeated_passages, queries.token_counts]
)
def test_empty_input_returns_no_rows(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []
