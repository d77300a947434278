"""Test the suffix index and repeated-substring removal against brute-force reference implementations."""

import hashlib
import random
import re
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest

from tallymart.llm import queries
from tallymart.llm.bwt import build_index
from tallymart.llm.repeats import remove_repeats
from tallymart.llm.storage import private_folder
from tests.compare import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_df,
    generate_text,
)


def remove_repeats_by_brute_force(rows, width):
    """Yield the remaining bytes and the removed spans for each row."""
    first_doc_by_window = {}
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for start in range(len(data) - width + 1):
            first_doc_by_window.setdefault(data[start : start + width], doc_id)
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[start : start + width]] < doc_id
            ):
                removal_mask[start : start + width] = b"\1" * width
        yield bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        ), [match.span() for match in re.finditer(b"\1+", removal_mask)]


@pytest.mark.parametrize("seed", range(25))
def test_index_matches_sorted_suffixes(tmp_path, seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, 10, rng.integers(1, 15))
    matrix = rng.choice([0, 1, 255], (len(lengths), 9)).astype(np.uint8)
    with private_folder(tmp_path.as_uri()) as temp_dir:
        index = build_index(matrix, lengths, temp_dir, chunk_rows=seed + 1)

    strings = [row[:length].tobytes() for row, length in zip(matrix, lengths)]
    suffixes = sorted(
        string[start:] for string in strings for start in range(len(string) + 1)
    )
    assert index.lcp.tolist() == [0] + [
        len(commonprefix(pair)) for pair in pairwise(suffixes)
    ]
    for string, rows in zip(strings, index.suffix_rows(10)):
        assert [suffixes[row] for row in rows[: len(string)]] == [
            string[start:] for start in range(len(string))
        ]
        assert index.bwt[rows[1 : len(string) + 1]].tobytes() == string
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "width, settings",
    [
        (50, {}),
        (50, {"block_bytes": 20_000, "crowd_size": 4}),
        (50, {"block_bytes": 50_000, "crowd_size": 0}),
        (5, {"block_bytes": 50_000}),
        (224, {"block_bytes": 50_000}),
    ],
)
def test_remove_repeats_matches_brute_force_for_any_partitioning(
    spark, width, settings
):
    rng = random.Random(1)
    passage = generate_text("passage", 80)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[replace_random_words(passage, n, n % 5) for n in range(15)],
        *[
            f"{generate_text(n, 10)}{passage[n : n + 45 + n]}{generate_text(-n, 10)}"
            for n in range(12)
        ],
        *["".join(rng.choices("ab", [9, 1], k=rng.randrange(200))) for _ in range(20)],
        generate_text("long", 12_000),
        replace_random_words(generate_text("long", 12_000), 0, 300),
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, -5),
        (None, passage),
        (3, passage),
        (3, passage),
        (2**63 - 1, passage),
    ]
    docs_df = make_df(spark, [(*row, None, None, i) for i, row in enumerate(rows)])

    actual = (
        remove_repeats(docs_df, width, whole_characters=False, **settings)
        .toArrow()
        .sort_by("n_chars")
        .to_pylist()
    )
    for row, (doc_id, text), (remaining, spans) in zip(
        actual, rows, remove_repeats_by_brute_force(rows, width), strict=True
    ):
        assert (row["doc_id"], row["text"]) == (
            doc_id,
            None if text is None else remaining,
        )
        assert [(span["start"], span["stop"]) for span in row["spans"]] == spans
        assert row["n_bytes"] - row["n_removed"] == len(remaining)


def test_matches_respect_document_and_character_boundaries(spark):
    middle = generate_text("middle", 30)
    ascii_text = "".join(map(chr, range(33, 113)))
    rows = [
        (1, f"é{middle}é"),
        (2, f"ɩ{middle}è"),
        (3, ascii_text[:40]),
        (4, ascii_text[40:]),
        (5, ascii_text),
        (6, "y" * 200),
    ]
    actual = dict(
        remove_repeats(make_df(spark, rows)).select("doc_id", "text").collect()
    )
    assert actual == dict(rows) | {2: "ɩè"}


def test_repeated_passages_query_matches_brute_force(spark, small_dir):
    rows = rows_of(
        queries.read_table(spark, small_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for (doc_id, text), (remaining, spans) in zip(
            rows, remove_repeats_by_brute_force(rows, 50)
        )
    ]
    assert rows_of(queries.repeated_passages(spark, small_dir)) == expected


def test_documents_are_scanned_and_shuffled_once(spark, odd_corpus_dir, capsys):
    result_df = remove_repeats(
        queries.read_table(spark, odd_corpus_dir, "documents"), block_bytes=50_000
    )
    result_df.collect()
    result_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1 and "ENSURE_REQUIREMENTS" not in final_plan
