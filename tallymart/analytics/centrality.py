"""Product centrality in the co-purchase graph."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.analytics.baskets import Baskets, is_large_basket, join_basket_partners
from tallymart.operators.concurrent import run_concurrently
from tallymart.operators.frames import union_all
from tallymart.operators.joins import skew_join
from tallymart.operators.lineage import materialize, materialize_as_table

_ITERATIONS_PER_CHECKPOINT = 4
# Members are hash-partitioned by basket into blocks of up to roughly this many rows. Giant baskets use joins instead.
_BLOCK_MEMBERS = 2_000_000
_GIANT_BASKET = 20_000


def copurchase_rank(
    items: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank, where the edge weight between two products is the number of orders they share.

    The edge list is never built. Each product contributes ``score / weight`` to each of its baskets and receives
    the basket totals minus its own contribution. This is equivalent, at a cost linear in the number of items.
    """
    baskets = Baskets.of(items)
    nodes = materialize(
        baskets.members.groupBy("product").agg(
            F.sum(F.col("size") - 1).alias("weight"),
            F.count("*").alias("baskets"),
            F.max("size").alias("biggest_size"),
            F.max_by("basket", F.struct("size", "basket")).alias("biggest"),
        )
    )
    scores, neighbour_counts = run_concurrently(
        items.sparkSession,
        lambda: _compute_pagerank(baskets.members, nodes, iterations, damping),
        lambda: materialize(_count_neighbours(baskets.members, nodes)),
    )
    ranked = scores.join(neighbour_counts, "product").join(baskets.products, "product")
    return ranked.select("product_id", "neighbour_count", "score")


def _compute_pagerank(
    members: DataFrame, nodes: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Run PageRank. Each iteration shuffles a product's contribution once per block it is in, not once per basket."""
    uniform_score = 1 / max(nodes.count(), 1)
    is_giant = F.col("size") > _GIANT_BASKET
    n_members, n_giant = members.agg(F.count("*"), F.count_if(is_giant)).first()
    n_blocks = max(
        members.sparkSession.sparkContext.defaultParallelism,
        n_members // _BLOCK_MEMBERS + 1,
    )
    block = F.pmod(F.xxhash64("basket"), F.lit(n_blocks)).alias("block")
    blocks = members.filter(~is_giant).select(block, "basket", "product")
    product_blocks = blocks.groupBy("product").agg(
        F.collect_set("block").alias("blocks")
    )
    routing = materialize_as_table(
        nodes.select("product", "weight").join(product_blocks, "product", "left")
    )
    new_score = (1 - damping) * uniform_score + damping * F.sum("drawn")

    scores = nodes.select("product", F.lit(uniform_score).alias("score"))
    for iteration in range(1, iterations + 1):
        contribs = scores.join(routing, "product").selectExpr(
            "product AS payer", "score / weight AS paid", "blocks"
        )
        incoming = _sum_contributions_by_block(blocks, contribs)
        if n_giant:
            incoming = incoming.union(
                _sum_contributions_by_join(members.filter(is_giant), contribs)
            )
        scores = incoming.groupBy("product").agg(new_score.alias("score"))
        # With giant baskets each iteration reads the scores three times, so the plan would triple without a checkpoint.
        if n_giant or iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize_as_table(scores)
    return scores


def _sum_contributions_by_block(blocks: DataFrame, payments: DataFrame) -> DataFrame:
    """Sum each product's incoming contributions per block, as ``drawn``."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def sum_block_contributions(members, contribs):
        product_idx = pc.index_in(
            members["product"], value_set=contribs["payer"]
        ).to_numpy()
        basket_idx = (
            members["basket"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        outgoing = contribs["paid"].to_numpy()[product_idx]
        incoming = np.bincount(
            product_idx,
            np.bincount(basket_idx, outgoing)[basket_idx] - outgoing,
            len(contribs),
        )
        return pa.table({"product": contribs["payer"], "drawn": incoming})

    messages = payments.select(F.explode("blocks").alias("to_block"), "payer", "paid")
    return (
        blocks.groupBy("block")
        .cogroup(messages.groupBy("to_block"))
        .applyInArrow(sum_block_contributions, "product long, drawn double")
    )


def _sum_contributions_by_join(members: DataFrame, payments: DataFrame) -> DataFrame:
    """Sum each product's incoming contributions per basket, as ``drawn``. Handles baskets of any size."""
    contribs = skew_join(
        members, payments.selectExpr("payer AS product", "paid"), "product"
    )
    basket_totals = contribs.groupBy("basket").agg(F.sum("paid").alias("pot"))
    return skew_join(contribs, basket_totals, "basket").selectExpr(
        "product", "pot - paid AS drawn"
    )


def _count_neighbours(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Count each product's neighbours from the size of its largest basket, enumerating only partners outside it.

    Products in the same set of large baskets have the same partners there. Each such group is handled through one
    representative (``leader``), so bulk orders of the same products generate no pairs, regardless of size.
    """
    large = members.filter(is_large_basket())
    small = members.filter(~is_large_basket())
    leaders = materialize(_assign_representatives(large))
    leader_members = skew_join(
        large, leaders.filter("product = leader"), "product", "left_semi"
    )
    bulk_pairs = materialize(
        _pairs_outside_largest_basket(leader_members, members, nodes)
    )
    group_sizes = leaders.groupBy(F.col("leader").alias("partner")).count()
    by_leader = (
        skew_join(bulk_pairs, group_sizes, "partner")
        .groupBy(F.col("product").alias("leader"))
        .sum("count")
    )
    bulk_counts = skew_join(leaders, by_leader.toDF("leader", "count"), "leader")

    pairs = skew_join(
        _pairs_outside_largest_basket(small, members, nodes), leaders, "product", "left"
    )
    pairs = skew_join(
        pairs, leaders.toDF("partner", "partner_leader"), "partner", "left"
    )
    join_keys = ["leader", "partner_leader"]
    small_only_pairs = skew_join(
        pairs, bulk_pairs.toDF(*join_keys), join_keys, "left_anti"
    )
    largest_basket_counts = nodes.withColumn("count", F.col("biggest_size") - 1)
    partial_counts = union_all(
        [
            largest_basket_counts,
            bulk_counts,
            small_only_pairs.withColumn("count", F.lit(1)),
        ]
    )
    return partial_counts.groupBy("product").agg(
        F.sum("count").alias("neighbour_count")
    )


def _assign_representatives(large: DataFrame) -> DataFrame:
    """Map each ``product`` in a large basket to its ``leader``, grouping by a 128-bit hash of its set of baskets."""
    hash_cols = [
        F.bit_xor(F.xxhash64(F.lit(half), "basket")).alias(half)
        for half in ("high", "low")
    ]
    fingerprints = large.groupBy("product").agg(*hash_cols)
    leaders = fingerprints.groupBy("high", "low").agg(F.min("product").alias("leader"))
    return skew_join(fingerprints, leaders, ["high", "low"]).select("product", "leader")


def _pairs_outside_largest_basket(
    member_subset: DataFrame, members: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return distinct product-partner pairs in ``member_subset``, except those in the product's largest basket."""
    with_largest = skew_join(
        member_subset, nodes.select("product", "biggest"), "product"
    )
    outside_largest = materialize(
        with_largest.filter(F.col("basket") != F.col("biggest"))
    )
    basket_partners = members.select(
        F.col("basket").alias("biggest"), F.col("product").alias("partner")
    )
    pairs = (
        join_basket_partners(outside_largest, member_subset)
        .select("product", "biggest", "partner")
        .distinct()
    )
    return pairs.join(basket_partners, ["biggest", "partner"], "left_anti").select(
        "product", "partner"
    )
