"""Test that the key filter prunes most non-matching rows before a join, with no false negatives."""

import pytest

from tallymart.operators import key_filter
from tallymart.operators.key_filter import possible_matches, split_by_match
from tests.compare import rows_of


@pytest.fixture
def rows(spark):
    return spark.range(6_000).selectExpr("string(nullif(id % 3000, 0)) AS key", "id")


def test_filter_keeps_matches_and_null_keys_with_few_false_positives(rows):
    candidate_ids = {
        row_id
        for _, row_id in rows_of(possible_matches(rows, rows.filter("id < 100"), "key"))
    }
    assert (
        candidate_ids >= {*range(100), *range(3_000, 3_100)}
        and len(candidate_ids) < 220
    )


@pytest.mark.parametrize("address_bits", [1, 20])
def test_split_by_match_is_exact_even_when_filter_is_saturated(
    rows, monkeypatch, address_bits
):
    monkeypatch.setattr(key_filter, "_ADDRESS_BITS", address_bits)
    matched, unmatched = map(
        rows_of, split_by_match(rows, rows.filter("id < 100"), "key")
    )
    assert matched == [row for row in rows_of(rows) if 0 < row[1] % 3_000 < 100]
    assert unmatched == [row for row in rows_of(rows) if not 0 < row[1] % 3_000 < 100]
