"""A Jaccard similarity join on word shingles, with Bayesian pruning of candidates and exact verification.

1. Documents with the same words are deduplicated into one *node*, so exact duplicates are never compared.
2. Nodes that share a band of their MinHash signatures form an LSH *bucket*. A large bucket is split into blocks, and
   each block or pair of blocks is a *tile* of bounded size. Tiles are distributed across all tasks.
3. Each tile compares the signatures of its pairs a few values at a time, and prunes a pair once the posterior
   probability that it reaches the threshold falls below the tolerance.
4. The texts of the remaining pairs are joined to their tiles, where their shingle sets are compared exactly.

A tile emits one count and one link per member, so the pairs of a dense cluster are never materialized as rows. Two
lossless optimizations reduce the work in large buckets. Texts with too many unique shingles, which only share a passage,
are skipped. And texts that differ only in their unique shingles, such as pages generated from one template, are
compared through a single representative per shingle profile.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm.arrays import to_list_array
from tallymart.llm.jaccard_tiles import tokenize_for_shingles, prune_tiles, verify_tiles
from tallymart.llm.minhash import MinHashScheme
from tallymart.llm.own_shingles import PROFILE_COLUMNS, shingle_profiles
from tallymart.llm.rows import (
    KEY_FIELD,
    attach,
    lookup_documents,
    keyed_texts,
    map_chunks,
)
from tallymart.operators.components import connected_components
from tallymart.operators.joins import distinct_keys, skew_join
from tallymart.operators.lineage import materialize_as_table, working_tables

_BUCKET_COLUMNS = ["band", "value"]
_MEMBER_COLUMNS = [*_BUCKET_COLUMNS, "node", "copies", "n_shingles"]
# Approximate shingle budget per block, so blocks of long texts have fewer members.
_BLOCK_SHINGLES = 400_000
# Sentinel label for fringe nodes; never a valid component id.
_FRINGE = -1


def similarity_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tolerance: float = 1e-7,
    block_texts: int = 200,
) -> DataFrame:
    """Cluster documents by linking those whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Adds ``n_links``, the number of other rows that a row is linked to, and ``class_id``, the minimum id in the
    row's connected component. There are no false positives. A pair exactly at the threshold is missed with a
    probability on the order of ``tolerance``, and a more similar pair far less often.

    Words are split on whitespace, and A to Z are lowercased. A text shorter than a shingle counts as one shingle, so
    null and empty texts are duplicates of each other. Rows are matched by text only, regardless of id; a cluster
    with only null ids has a null ``class_id``. ``block_texts`` limits the tile size and does not affect the result.

    Exact counts take time quadratic in the number of a text's near-duplicates with distinct shingle profiles.
    :func:`drop_near_duplicates` needs no counts and avoids that cost.
    """
    with working_tables(docs.sparkSession) as store:
        join = _SimilarityJoin(
            docs, store, threshold, shingle_words, tolerance, block_texts
        )
        profiles = join.crowd()
        links = (
            join.links(_within_block_tiles(join.blocks(join.members)))
            if profiles is None
            else _links_via_representatives(join, profiles)
        )
        link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        nodes = join.classes(_components(links)).join(link_counts, "node", "left")
        class_ids = nodes.groupBy("component").agg(
            F.min("key.doc_id").alias("class_id")
        )
        by_fingerprint = skew_join(nodes, class_ids, "component").select(
            "fingerprint",
            "class_id",
            (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
        )
        fingerprints = join.signed.select("key", "fingerprint").distinct()
        return attach(
            docs,
            materialize_as_table(
                skew_join(fingerprints, by_fingerprint, "fingerprint").drop(
                    "fingerprint"
                )
            ),
        )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tolerance: float = 1e-7,
    block_texts: int = 200,
) -> DataFrame:
    """Keep exactly one row, the one with the minimum id, from each cluster of :func:`similarity_classes`.

    Within-block pairs are compared first, which takes linear time and connects most of a dense cluster. The
    cross-block pass then skips pairs within a bucket's largest component, since they are already connected.
    """
    with working_tables(docs.sparkSession) as store:
        join = _SimilarityJoin(
            docs, store, threshold, shingle_words, tolerance, block_texts
        )
        components = _components(
            join.links(_within_block_tiles(join.blocks(join.members)))
        )
        if (profiles := join.crowd()) is not None:
            unresolved = join.members.filter("n_blocks > 1").join(
                profiles.filter("NOT is_hopeless").drop("copies"), "node"
            )
            links = join.links(
                join.tiles(join.deal(_mark_settled_members(unresolved, components)))
            )
            components = connected_components(
                components.union(links.select("node", "root"))
            )
        keys_to_keep = (
            join.classes(components)
            .groupBy("component")
            .agg(_first_key())
            .select("key")
        )
        return lookup_documents(docs, materialize_as_table(keys_to_keep))


class _SimilarityJoin:
    """The intermediate tables of one similarity join, and the steps that turn its LSH buckets into links.

    Bucket members flagged as ``settled`` do not need to be compared with each other.
    """

    def __init__(
        self,
        docs: DataFrame,
        store: Callable,
        threshold: float,
        width: int,
        tolerance: float,
        block_texts: int,
    ):
        self.store = store
        self.threshold = threshold
        self.width = width
        self.block_texts = block_texts
        self.scheme = MinHashScheme.for_threshold(threshold, tolerance)
        schema = (
            f"{KEY_FIELD}, fingerprint string, n_shingles long, signature array<long>"
        )
        self.signed = store(
            map_chunks(
                keyed_texts(docs),
                partial(_compute_signatures, self.scheme, width),
                schema,
            )
        )
        nodes = self.signed.groupBy("fingerprint").agg(
            _first_key(),
            F.count("*").alias("copies"),
            *[F.first(name).alias(name) for name in ("n_shingles", "signature")],
        )
        # Materialize the rows so that the nondeterministic node ids stay stable.
        self.nodes = store(nodes.withColumn("node", F.monotonically_increasing_id()))
        bands = self.nodes.select(
            "*", F.posexplode("signature").alias(*_BUCKET_COLUMNS)
        )
        self.members = self.deal(bands.withColumn("settled", F.lit(False)))
        candidates = self.nodes.select("key", "node", "signature").join(
            distinct_keys(self.members, "node"), "node"
        )
        self.candidates = store(
            lookup_documents(docs.select("doc_id", "text"), candidates)
        )

    def deal(self, members: DataFrame) -> DataFrame:
        """Hash each member into a ``block``. The first ``n_open`` of a bucket's ``n_blocks`` hold those not ``settled``.

        Buckets with no pairs to compare are dropped.
        """
        members = members.select(*_MEMBER_COLUMNS, "settled")
        is_settled = F.col("settled")
        weight = F.greatest(
            F.lit(_BLOCK_SHINGLES // self.block_texts),
            F.least("n_shingles", F.lit(_BLOCK_SHINGLES)),
        )
        block_counts = [
            F.ceil(
                F.sum(F.when(condition, weight).otherwise(0)) / _BLOCK_SHINGLES
            ).alias(name)
            for name, condition in (("n_open", ~is_settled), ("n_settled", is_settled))
        ]
        buckets = members.groupBy(*_BUCKET_COLUMNS).agg(
            F.count("*").alias("size"), *block_counts
        )
        assigned = skew_join(
            members, buckets.filter("size > 1 AND n_open > 0"), _BUCKET_COLUMNS
        )
        member_hash = F.xxhash64("node", "band")
        n_open = F.col("n_open")
        block = F.when(is_settled, n_open + F.pmod(member_hash, "n_settled")).otherwise(
            F.pmod(member_hash, n_open)
        )
        assigned = assigned.withColumns(
            {"block": block, "n_blocks": n_open + F.col("n_settled")}
        )
        return self.store(
            assigned.select(*_MEMBER_COLUMNS, "block", "n_open", "n_blocks")
        )

    def crowd(self) -> DataFrame | None:
        """Return the nodes of multi-block buckets with their ``copies`` and shingle profiles, or None if there are none.

        Profiles are computed among these nodes only. A node with s shared and u unique shingles has a similarity of
        at most s / (s + u) to any other; ``is_hopeless`` is set if that bound is below the threshold. Its similarity
        to a node with at least as many unique shingles is at most s / (s + 2u); ``is_fringe`` is set if that bound
        is below the threshold, so two fringe nodes are never linked.
        """
        large_bucket_nodes = (
            self.members.filter("n_blocks > 1")
            .select("node", "copies", "n_shingles")
            .distinct()
        )
        if not (n_shingles := large_bucket_nodes.agg(F.sum("n_shingles")).first()[0]):
            return None
        texts = self.candidates.join(large_bucket_nodes.select("node"), "node")
        profiles = large_bucket_nodes.drop("n_shingles").join(
            shingle_profiles(texts, self.width, n_shingles), "node"
        )
        size, n_unique = F.col("size"), F.col("n_own")
        upper_bounds = {
            "is_hopeless": (size - n_unique) / size,
            "is_fringe": (size - n_unique) / (size + n_unique),
        }
        return self.store(
            profiles.withColumns(
                {name: bound < self.threshold for name, bound in upper_bounds.items()}
            )
        )

    def blocks(self, members: DataFrame) -> DataFrame:
        """Return one row per block, with its ``members`` and their signatures."""
        with_signatures = members.join(
            self.candidates.select("node", "signature"), "node"
        )
        # Range partitioning balances members across tasks; hash partitioning would spread full blocks or tiles unevenly.
        blocks = with_signatures.repartitionByRange(*_BUCKET_COLUMNS, "block").groupBy(
            *_BUCKET_COLUMNS, "block", "n_open", "n_blocks"
        )
        return blocks.agg(
            F.collect_list(F.struct("block", "node", "copies", "signature")).alias(
                "members"
            )
        )

    def tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles covering all pairs in each bucket, except those where both members are ``settled``."""
        blocks = self.store(self.blocks(members))
        return _within_block_tiles(blocks).union(_cross_block_tiles(blocks))

    def links(self, tiles: DataFrame) -> DataFrame:
        """Return one row per tile and linked ``node``, with the bucket ``value``, ``n_links`` and a connected ``root``."""
        schema = (
            tiles.select("tile").schema.toNullable().toDDL()
            + ", node long, copies long, partners array<long>"
        )
        candidates = tiles.mapInArrow(partial(prune_tiles, self.scheme), schema)
        with_texts = skew_join(
            candidates, self.candidates.select("node", "text"), "node"
        )
        members = F.sort_array(
            F.collect_list(F.struct("node", "copies", "partners", "text"))
        )
        tiles_with_texts = (
            with_texts.repartitionByRange("tile")
            .groupBy("tile")
            .agg(members.alias("members"))
        )
        verify = partial(verify_tiles, self.threshold, self.width)
        return self.store(
            tiles_with_texts.mapInArrow(
                verify, "value long, node long, n_links long, root long"
            )
        )

    def classes(self, components: DataFrame) -> DataFrame:
        """Return every node with its ``component``."""
        return _with_component(
            self.nodes.select("node", "fingerprint", "key", "copies"), components
        )


def _compute_signatures(
    scheme: MinHashScheme, width: int, rows: pa.RecordBatch
) -> dict:
    shingles, bounds = tokenize_for_shingles(rows["text"]).shingle_hashes(width)
    signatures = scheme.signatures(shingles, bounds)
    return {
        "key": rows["key"],
        "fingerprint": [
            xxhash.xxh3_128_hexdigest(doc_shingles)
            for doc_shingles in np.split(shingles, bounds[1:-1])
        ],
        "n_shingles": np.diff(bounds),
        "signature": to_list_array(
            signatures.ravel(), np.arange(len(bounds)) * scheme.n_bands
        ),
    }


def _first_key() -> Column:
    """Aggregate a group to the row key with the minimum id, ordering null ids last."""
    return F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"].alias("key")


def _tile_key(other_block: Column) -> Column:
    block_pair = [
        F.least("block", other_block).alias("first"),
        F.greatest("block", other_block).alias("last"),
    ]
    return F.struct(*_BUCKET_COLUMNS, *block_pair).alias("tile")


def _within_block_tiles(blocks: DataFrame) -> DataFrame:
    """Build one tile per block of two or more members that are not ``settled``."""
    return blocks.filter("block < n_open AND size(members) > 1").select(
        _tile_key(F.col("block")), "members"
    )


def _cross_block_tiles(blocks: DataFrame) -> DataFrame:
    """Build one tile per pair of blocks in a bucket, unless both hold ``settled`` members."""
    n_others = F.when(F.col("block") < F.col("n_open"), F.col("n_blocks")).otherwise(
        F.col("n_open")
    )
    other_blocks = F.array_remove(F.sequence(F.lit(0), n_others - 1), F.col("block"))
    block_pairs = blocks.filter("n_blocks > 1").withColumn(
        "other", F.explode(other_blocks)
    )
    return block_pairs.groupBy(_tile_key(F.col("other"))).agg(
        F.flatten(F.sort_array(F.collect_list("members"))).alias("members")
    )


def _components(links: DataFrame) -> DataFrame:
    return connected_components(links.select("node", "root"))


def _links_via_representatives(join: _SimilarityJoin, profiles: DataFrame) -> DataFrame:
    """Compute all links, comparing large-bucket nodes through one representative per shingle profile.

    The representative (``leader``) carries the total document count of the nodes that share its profile.
    """
    matchable = profiles.filter("NOT is_hopeless")
    groups = matchable.groupBy(*PROFILE_COLUMNS).agg(
        F.min("node").alias("leader"), F.sum("copies").alias("all_copies")
    )
    group_members = join.store(skew_join(matchable, groups, PROFILE_COLUMNS))

    # Small buckets still cover pairs involving an unprofiled node. Representatives are compared in separate buckets.
    small_bucket_members = join.members.filter("n_blocks = 1").join(
        profiles.selectExpr("node", "true AS settled"), "node", "left"
    )
    representatives = group_members.filter("node = leader").selectExpr(
        "node", "all_copies AS copies", "is_fringe AS settled"
    )
    rep_members = (
        join.members.drop("copies")
        .join(representatives, "node")
        .withColumn("value", F.bitwise_not("value"))
    )
    links = join.links(
        join.tiles(
            join.deal(
                small_bucket_members.fillna({"settled": False}).unionByName(rep_members)
            )
        )
    )

    is_rep_link = F.col("value") < 0
    rep_link_counts = (
        links.filter(is_rep_link)
        .groupBy(F.col("node").alias("leader"))
        .agg(F.sum("n_links").alias("n_links"))
    )
    # The similarity of two nodes with the same profile is exactly the bound that defines `is_fringe`.
    n_group_links = F.when(F.col("is_fringe"), 0).otherwise(
        F.col("all_copies") - F.col("copies")
    )
    inherited_links = skew_join(
        group_members, rep_link_counts, "leader", "left"
    ).select(
        "node",
        (F.zeroifnull("n_links") + n_group_links).alias("n_links"),
        F.col("leader").alias("root"),
    )
    direct_links = links.select(
        "node", F.when(is_rep_link, 0).otherwise(F.col("n_links")), "root"
    )
    return join.store(inherited_links.filter("n_links > 0").union(direct_links))


def _mark_settled_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Flag as ``settled`` each bucket's largest component or its fringe members, whichever group is larger."""
    labels = F.array("component", F.when(F.col("is_fringe"), _FRINGE))
    labeled = _with_component(members, components).withColumn(
        "labels", F.array_compact(labels)
    )
    label_counts = (
        labeled.select(*_BUCKET_COLUMNS, F.explode("labels").alias("label"))
        .groupBy(*_BUCKET_COLUMNS, "label")
        .count()
    )
    largest = label_counts.groupBy(*_BUCKET_COLUMNS).agg(
        F.max(F.struct("count", "label"))["label"].alias("largest")
    )
    return skew_join(labeled, largest, _BUCKET_COLUMNS).withColumn(
        "settled", F.array_contains("labels", F.col("largest"))
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
