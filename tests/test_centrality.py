"""Test that PageRank iterations process each basket within its partition, without shuffling by basket."""

import re

from tallymart.analytics import centrality
from tallymart.sql_definitions import get_sql
from tests.compare import assert_matches_sql


def test_iteration_does_not_shuffle_by_basket(tangled, capsys):
    centrality.copurchase_rank(tangled.items, iterations=1).explain()
    assert not re.search(r"hashpartitioning\(~?basket", capsys.readouterr().out)


def test_join_path_for_large_baskets_gives_same_scores(
    tangled, tangled_dir, monkeypatch
):
    monkeypatch.setattr(centrality, "_GIANT_BASKET", 2)
    assert_matches_sql(
        centrality.copurchase_rank(tangled.items),
        get_sql("product_copurchase_rank"),
        tangled_dir,
    )
