"""Test the prefix-filtered join against a brute-force sliding-window search."""

import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tallymart.llm.bloom import BloomFilter
from tallymart.llm.decontamination import find_contamination
from tests.llm.corpora import make_df


def find_hits_by_sliding_window(words, items, window_size, containment):
    hit_mask = bytearray(len(words))
    matched_ids = set()
    for item_id, item in items:
        for window in (
            item[i : i + window_size]
            for i in range(max(len(item) - window_size + 1, 1))
            if item
        ):
            ngram_size = min(3, len(window))
            offsets = range(len(window) - ngram_size + 1)
            for start in range(len(words) - len(window) + 1):
                n_matches = sum(
                    words[start + i : start + i + ngram_size]
                    == window[i : i + ngram_size]
                    for i in offsets
                )
                if n_matches >= Fraction(containment) * len(offsets):
                    hit_mask[start : start + len(window)] = b"\1" * len(window)
                    matched_ids.add(item_id)
    return (
        sum(hit_mask),
        [match.span() for match in re.finditer(b"\1+", hit_mask)],
        sorted(matched_ids - {None}),
    )


@pytest.mark.parametrize("size, containment", [(6, "1"), (9, "0.55")])
def test_join_matches_sliding_window_search(spark, size, containment):
    rng = random.Random(size)
    items = [(n, rng.choices("abc", k=rng.randrange(4, 16))) for n in range(8)]
    items += [items[0], (8, ["e"]), (9, ["d", "a"]), (10, []), (None, list("aabbcc"))]
    texts = [
        rng.choices("abcde", [30, 30, 30, 2, 1], k=rng.randrange(60)) for _ in range(80)
    ]
    docs = make_df(
        spark, [(n, "-".join(words).upper()) for n, words in enumerate(texts)]
    )
    benchmark = make_df(
        spark, [(item_id, " ".join(words)) for item_id, words in items], "benchmark"
    )

    actual = sorted(
        find_contamination(docs, benchmark, size, float(containment)).collect()
    )
    expected = [
        find_hits_by_sliding_window(words, items, size, containment) for words in texts
    ]
    assert [(row.n_hit, row.hit_spans, row.item_ids) for row in actual] == expected


def test_flags_contamination_at_five_percent_word_overlap(spark):
    item = [f"q{n}" for n in range(13)]
    texts = [item + ["filler"] * 247, item + ["filler"] * 248, item[:12], item[::-1]]
    docs = make_df(spark, [(n, " ".join(words)) for n, words in enumerate(texts)])
    actual = sorted(
        find_contamination(
            docs, make_df(spark, [(1, " ".join(item))], "benchmark")
        ).collect()
    )
    assert [(row.n_hit, row.contaminated) for row in actual] == [
        (13, True),
        (13, False),
        (0, False),
        (0, False),
    ]
    assert not any(
        row.n_hit
        for row in find_contamination(docs, make_df(spark, [], "benchmark")).collect()
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = np.random.default_rng(0).integers(0, 2**64, 200_000, np.uint64)
    bloom = BloomFilter.of(
        spark.createDataFrame(pa.table({"hash": hashes[:5_000].view(np.int64)}))
    )
    matched_indices = bloom.passing(hashes)
    assert (
        matched_indices[:5_000].tolist() == list(range(5_000))
        and len(matched_indices) < 5_010
    )
