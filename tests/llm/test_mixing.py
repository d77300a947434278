"""Test apportionment against sequential seat allocation, and check the source mixing invariants."""

from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from tallymart.llm import queries
from tallymart.llm.apportionment import allocate_capped_shares, sainte_lague
from tallymart.llm.mixing import mix_sources
from tests.compare import rows_of
from tests.llm.corpora import make_df

WEIGHTS = {"big": 1, "middle": 3, "small": 4, None: 1}


def compute_capped_shares(weights, caps, budget):
    capped = set()
    while True:
        remaining, uncapped_weight = budget - sum(caps[n] for n in capped), sum(
            w for n, w in enumerate(weights) if n not in capped
        )
        shares = [
            caps[n] if n in capped else w and remaining * w / uncapped_weight
            for n, w in enumerate(weights)
        ]
        if not (over_cap := {n for n, share in enumerate(shares) if share > caps[n]}):
            return shares
        capped |= over_cap


@pytest.mark.parametrize("seed", range(30))
def test_seats_and_shares_match_reference_implementations(seed):
    rng = np.random.default_rng(seed)
    weights = rng.integers(0, 6, seed % 7 + 1)
    caps = rng.integers(0, 40, seed % 7 + 1)
    seats = [0] * len(weights)
    for total_seats in range(1, 120):
        if eligible := [
            n for n, weight in enumerate(weights) if weight and seats[n] < caps[n]
        ]:
            seats[
                max(eligible, key=lambda n: Fraction(int(weights[n]), 2 * seats[n] + 1))
            ] += 1
        assert sainte_lague(weights.astype(float), caps, total_seats).tolist() == seats
        assert allocate_capped_shares(weights, caps, total_seats) == pytest.approx(
            compute_capped_shares(weights, caps, total_seats)
        )


@pytest.fixture(scope="module")
def docs(spark):
    """Build documents in which each word encodes its document id and position."""
    sources = (
        ["big"] * 80 + ["middle"] * 25 + ["small"] * 4 + [None] * 8 + ["unweighted"] * 3
    )
    rows = [
        (n, " ".join(f"{n}.{i}" for i in range(n * 13 % 170)), "en", source)
        for n, source in enumerate(sources)
    ]
    return make_df(
        spark,
        [*rows, rows[106], (None, None, None, "big"), (200, " \n", None, "wordless")],
    )


@pytest.fixture(scope="module")
def mixture(docs):
    return mix_sources(docs, WEIGHTS, shard_blocks=40)


def test_source_token_counts_are_within_one_block_of_target(mixture):
    rows = mixture.documents.collect()
    sampled_tokens = Counter()
    for row in rows:
        assert 0 <= row.taken <= 3 * row["size"]
        sampled_tokens[row.source] += row.taken
    targets = {row.source: row.target for row in rows}
    assert len(rows) == 123 and sum(targets.values()) == pytest.approx(
        sum(row["size"] for row in rows)
    )
    assert targets["small"] == 3 * sum(
        row["size"] for row in rows if row.source == "small"
    )
    assert (
        targets["middle"] == pytest.approx(3 * targets["big"])
        and sampled_tokens["unweighted"] == 0
    )
    assert all(
        abs(sampled_tokens[source] - target) <= mixture.block_tokens
        for source, target in targets.items()
    )


def test_shards_contain_full_blocks_in_target_proportions(docs, mixture):
    blocks, word_counts = defaultdict(list), Counter()
    for row in mixture.texts(docs).collect():
        words = row.text.split()
        assert words == [
            f"{row.doc_id}.{row.first_token + i}" for i in range(row.n_tokens)
        ]
        blocks[row.shard, row.block, row.source] += range(
            row.position, row.position + row.n_tokens
        )
        word_counts.update((row.source, word) for word in words)
    assert all(
        sorted(positions) == list(range(mixture.block_tokens))
        for positions in blocks.values()
    )
    assert sorted(40 * shard + block for shard, block, _ in blocks) == list(
        range(len(blocks))
    )
    assert (
        np.ptp([n for (source, _), n in word_counts.items() if source == "middle"]) <= 1
    )

    quotas = {(row.shard, row.source): row.n_blocks for row in mixture.quotas.collect()}
    blocks_per_source = Counter(source for _, _, source in blocks)
    assert quotas == Counter((shard, source) for shard, _, source in blocks)
    for (shard, source), quota in quotas.items():
        assert (
            shard == len(blocks) // 40
            or abs(quota - 40 * blocks_per_source[source] / len(blocks)) < 2
        )


def test_mix_depends_on_seed_but_not_partitioning(docs, mixture):
    baseline = rows_of(mixture.documents)
    assert (
        rows_of(mix_sources(docs.repartition(5), WEIGHTS, shard_blocks=40).documents)
        == baseline
    )
    assert (
        rows_of(mix_sources(docs, WEIGHTS, shard_blocks=40, seed=1).documents)
        != baseline
    )


@pytest.mark.parametrize("data", ["small_dir", "odd_corpus_dir"])
def test_source_mix_query_applies_5_2_1_weights(request, spark, data):
    rows = queries.source_mix(spark, request.getfixturevalue(data)).collect()
    sources = sorted(
        {row.source for row in rows}, key=lambda source: (source is None, source)
    )
    source_groups = [
        [row for row in rows if row.source == source] for source in sources
    ]
    sizes = [sum(row["size"] for row in group) for group in source_groups]
    weights = [(5, 2, 1)[n % 3] for n in range(len(sizes))]
    for group, size, target in zip(
        source_groups,
        sizes,
        compute_capped_shares(weights, [3 * size for size in sizes], sum(sizes)),
    ):
        assert all(
            (row.source_size, row.target) == (size, pytest.approx(target))
            for row in group
        )
        assert sum(row.taken for row in group) == pytest.approx(target, rel=0.01)
