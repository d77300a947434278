"""Test the Jaccard join against a brute-force pairwise comparison, and check its underlying statistics."""

from itertools import combinations

import numpy as np
import pytest

from tallymart.llm import jaccard
from tallymart.llm.arrays import sizes_to_bounds
from tallymart.llm.jaccard import drop_near_duplicates, similarity_classes
from tallymart.llm.minhash import MinHashScheme, prob_similarity_at_least
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_df,
    generate_text,
)


def make_similarity_edge_cases():
    """Build edge-case rows for the similarity join.

    Includes a dense cluster near the threshold, a transitive chain, a pair exactly at the threshold,
    shared passages, and edge-case texts and ids.
    """
    words = [f"w{n}" for n in range(400)]
    texts = [
        *[
            replace_random_words(generate_text("family", 150), n, n % 4)
            for n in range(70)
        ],
        *[" ".join(words[start : start + 104]) for start in range(100, 290, 10)],
        *[" ".join(words[:n]) for n in (8, 9, 24, 30)],
        *[f"{generate_text('shared', 60)} {generate_text(n, 25)}" for n in range(20)],
        *[
            f"{generate_text('template', 104)} {generate_text(-n, n % 30)}"
            for n in range(1, 70)
        ],
        *[
            " ".join(
                words[300 : 400 - n % 2 * 7] + [f"{n}.{i}" for i in range(n % 5 * 6)]
            )
            for n in range(60)
        ]
        * 2,
        *EDGE_CASE_TEXTS,
        generate_text("long", 20_000),
        replace_random_words(generate_text("long", 20_000), 1, 100),
    ]
    rows = [(n * 37 % 1009, text) for n, text in enumerate(texts)]
    return rows + [
        rows[5],
        (None, texts[1]),
        (None, "no id at all"),
        (rows[7][0], "an id that another text has"),
    ]


def classes_by_brute_force(rows):
    """Return each row's similarity class (a set of row indices) and link count by comparing all pairs."""
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    classes = [frozenset([n]) for n in range(len(rows))]
    n_links = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b]):
            n_links[a] += 1
            n_links[b] += 1
            for member in (merged := classes[a] | classes[b]):
                classes[member] = merged
    return classes, n_links


def min_member_id(rows, members):
    return min((rows[n][0] for n in members if rows[n][0] is not None), default=None)


def make_numbered_df(spark, rows):
    return make_df(spark, [(*row, None, None, index) for index, row in enumerate(rows)])


@pytest.mark.parametrize("block_texts", [200, 6])
def test_classes_and_link_counts_match_brute_force(spark, block_texts):
    rows = make_similarity_edge_cases()
    classes, n_links = classes_by_brute_force(rows)
    actual = (
        similarity_classes(make_numbered_df(spark, rows), block_texts=block_texts)
        .toArrow()
        .sort_by("n_chars")
    )
    assert actual["n_links"].to_pylist() == n_links
    assert actual["class_id"].to_pylist() == [
        min_member_id(rows, members) for members in classes
    ]


@pytest.mark.parametrize("block_texts", [200, 1])
def test_deduplication_keeps_one_row_with_min_id_per_class(spark, block_texts):
    rows = make_similarity_edge_cases()
    classes, _ = classes_by_brute_force(rows)
    deduplicated = drop_near_duplicates(
        make_numbered_df(spark, rows), block_texts=block_texts
    ).collect()
    assert len(deduplicated) == len(set(classes))
    assert {classes[row.n_chars]: row.doc_id for row in deduplicated} == {
        members: min_member_id(rows, members) for members in classes
    }


@pytest.mark.parametrize("own_words, n_links", [(2, 1_499), (16, 0), (60, 0)])
def test_texts_sharing_a_passage_skip_pairwise_comparison(
    spark, monkeypatch, own_words, n_links
):
    original_tiles = jaccard._SimilarityJoin.tiles
    large_tile_counts = []

    def spy_on_tiles(join, members):
        large_tile_counts.append(
            original_tiles(join, members).filter("size(members) > 200").count()
        )
        return original_tiles(join, members)

    monkeypatch.setattr(jaccard._SimilarityJoin, "tiles", spy_on_tiles)
    rows = [
        (
            n,
            generate_text("passage", 104)
            + "".join(f" {n}.{i}" for i in range(own_words)),
        )
        for n in range(1_500)
    ]
    assert similarity_classes(make_df(spark, rows)).select(
        "n_links"
    ).distinct().collect() == [(n_links,)]
    assert large_tile_counts == [0]


def test_posterior_matches_beta_tail_probability():
    grid = np.linspace(0, 1, 200_001)
    density = grid**21 * (1 - grid) ** 9
    assert prob_similarity_at_least(0.8, 21, 30) == pytest.approx(
        density[grid >= 0.8].sum() / density.sum(), rel=1e-3
    )


@pytest.mark.parametrize(
    "n_own, band_rate, survivors", [(10, 0.8**5, 2_000), (40, 0.5**5, 0)]
)
def test_pruning_keeps_pairs_at_threshold_and_drops_pairs_far_below(
    n_own, band_rate, survivors
):
    pair_hashes = np.random.default_rng(0).integers(
        0, 2**64, (2_000, 80 + 2 * n_own), np.uint64
    )
    hash_sets = np.concatenate([pair_hashes[:, n_own:], pair_hashes[:, :-n_own]])
    scheme = MinHashScheme.for_threshold(0.8, 1e-7)
    signatures = scheme.signatures(
        hash_sets.ravel(), sizes_to_bounds(np.full(len(hash_sets), hash_sets.shape[1]))
    )
    left = np.arange(2_000)
    right = np.arange(2_000, 4_000)
    assert (signatures[left] == signatures[right]).mean() == pytest.approx(
        band_rate, rel=0.05
    )
    assert len(scheme.prune(signatures, left, right)[0]) == survivors
