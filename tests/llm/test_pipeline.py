"""Test the corpus pipeline on known-bad documents, edge-case rows and empty tables."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, main, run
from tallymart.llm.queries import read_table
from tallymart.operators.lineage import materialize_as_table
from tests.llm.corpora import (
    INTERNAL_COLUMN_NAMES,
    make_edge_case_documents,
    replace_random_words,
    generate_text,
    write_corpus,
)


def test_each_stage_removes_targeted_documents_and_preserves_clean_ones(
    spark, tmp_path
):
    passage = generate_text("passage", 60)
    item = generate_text("item", 30)
    clean = {n: generate_text(n, 120) for n in range(30)} | {
        30: f"{generate_text(30, 80)}\n{passage}"
    }
    # Synthetic low-quality documents: navigation menus and repetitive text.
    low_quality = {
        n: " | ".join(generate_text(n, 50).split()) for n in range(40, 50)
    } | {50: "again and " * 40, 51: None}
    duplicates = {60: clean[1], 61: replace_random_words(clean[2], 0, 1)}
    repeated_passages = {70: f"{generate_text(70, 80)}:{passage}", 71: passage}
    texts = (
        clean
        | low_quality
        | duplicates
        | repeated_passages
        | {80: f"{generate_text(80, 100)} {item}"}
    )
    folder = write_corpus(
        tmp_path,
        documents=[
            (n, text, "en", f"source{n % 4}", len(text or ""))
            for n, text in texts.items()
        ],
        labels=[(n, int(n in clean)) for n in range(0, 50, 2)],
        benchmark=[(1, item)],
    )

    docs = input_docs = read_table(spark, folder, "documents")
    for (name, stage), dropped_ids in zip(
        STAGES, [low_quality, duplicates, [71], [80]]
    ):
        docs = materialize_as_table(stage(spark, docs, folder))
        texts = {n: text for n, text in texts.items() if n not in dropped_ids}
        texts |= (
            {70: f"{generate_text(70, 80)}:"} if name == "repeated_passages" else {}
        )
        assert docs.schema == input_docs.schema
        assert sorted(docs.select("doc_id", "text", "n_chars").collect()) == [
            (n, t, len(t)) for n, t in texts.items()
        ]

    main([folder, f"{folder}/mix"])
    chunks = spark.read.parquet(f"{folder}/mix").collect()
    assert all(chunk.text in texts[chunk.doc_id] for chunk in chunks)
    sampled_tokens = [
        sum(len(chunk.text.split()) for chunk in chunks if chunk.source == f"source{n}")
        for n in range(4)
    ]
    total_tokens = sum(len(text.split()) for text in texts.values())
    assert sampled_tokens == pytest.approx(
        [total_tokens * weight / 13 for weight in (5, 2, 1, 5)], rel=0.01
    )


@pytest.mark.parametrize("name, n_rows", list(zip(dict(STAGES), [6, 6, 8, 8, None])))
def test_stage_handles_edge_case_rows_and_preserves_columns(
    spark, empty_corpus_dir, name, n_rows
):
    passthrough_columns = [
        *INTERNAL_COLUMN_NAMES,
        "kept",
        "n_words",
        "n_removed",
        "contaminated",
        "others",
    ]
    docs = make_edge_case_documents(spark).withColumns(
        {column: F.lit(column) for column in passthrough_columns}
    )
    output_df = dict(STAGES)[name](spark, docs, empty_corpus_dir)
    rows = output_df.collect()
    assert rows and all(
        row[column] == column for row in rows for column in passthrough_columns
    )
    assert n_rows is None or (len(rows), output_df.columns) == (n_rows, docs.columns)


def test_empty_tables_pass_through_all_stages(spark, empty_corpus_dir):
    assert run(spark, empty_corpus_dir).collect() == []
