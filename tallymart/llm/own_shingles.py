"""Separate each text's *exclusive* shingles, which occur in no other text, from its shared shingles.

Comparing the texts requires only the shared shingles and the count of exclusive ones.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.arrays import (
    to_binary_array,
    sizes_to_bounds,
    has_multiple_values,
    assign_shards,
)
from tallymart.llm.jaccard_tiles import tokenize_for_shingles
from tallymart.llm.rows import group_evenly_by, map_chunks
from tallymart.llm.texts import Texts

# Per text: the distinct shingle count, the exclusive shingle count, and a hash of the set of shared shingles.
PROFILE_COLUMNS = ["size", "n_own", "shared_digest"]

_SHARD_SHINGLES = 1 << 20
# Sentinel owner for a shingle that occurs in more than one node.
_MULTIPLE_OWNERS = -1


def shingle_profiles(texts: DataFrame, width: int, n_shingles: int) -> DataFrame:
    """Compute ``PROFILE_COLUMNS`` for each ``node`` from its ``text``, given an estimated total of ``n_shingles``.

    Shingles are deduplicated within each chunk before the shuffle, so frequent shingles do not cause shard skew.
    """
    n_shards = max(
        n_shingles // _SHARD_SHINGLES,
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    texts = texts.select("node", "text")
    schema = "node long, size long, n_own long, digest long"
    sharded = map_chunks(
        texts,
        partial(_shard_shingles, width, n_shards),
        "shard int, shingles binary, holders binary",
    )
    exclusive_stats = group_evenly_by(sharded, "shard", n_shards).applyInArrow(
        _profile_exclusive_shingles, schema
    )
    total_stats = map_chunks(texts, partial(_profile_all_shingles, width), schema)
    # Exclusive shingles are XORed into the digest twice, so they cancel out.
    profiles = (
        total_stats.union(exclusive_stats)
        .groupBy("node")
        .agg(F.sum("size"), F.sum("n_own"), F.bit_xor("digest"))
    )
    return profiles.toDF("node", *PROFILE_COLUMNS)


def _profile_all_shingles(width: int, rows: pa.RecordBatch) -> dict:
    hashes, bounds = tokenize_for_shingles(rows["text"]).shingle_hashes(width)
    sets = [
        np.unique(shingles)
        for shingles in np.split(hashes.view(np.int64), bounds[1:-1])
    ]
    digests = [np.bitwise_xor.reduce(shingles) for shingles in sets]
    return {
        "node": rows["node"],
        "size": list(map(len, sets)),
        "n_own": [0] * len(sets),
        "digest": digests,
    }


def _shard_shingles(width: int, n_shards: int, rows: pa.RecordBatch) -> dict:
    hashes, bounds = tokenize_for_shingles(rows["text"]).shingle_hashes(width)
    shingles, owners = _find_sole_owners(
        hashes, np.repeat(rows["node"].to_numpy(), np.diff(bounds))
    )
    shards, sizes = np.unique(assign_shards(shingles, n_shards), return_counts=True)
    bounds = sizes_to_bounds(sizes)
    return {
        "shard": shards,
        "shingles": to_binary_array(shingles, bounds),
        "holders": to_binary_array(owners, bounds),
    }


def _profile_exclusive_shingles(dealt: pa.Table) -> pa.Table:
    shingles, owners = _find_sole_owners(
        *[Texts.of(dealt[name]).data.view(np.int64) for name in ("shingles", "holders")]
    )
    is_exclusive = owners != _MULTIPLE_OWNERS
    nodes, node_indices, counts = np.unique(
        owners[is_exclusive], return_inverse=True, return_counts=True
    )
    digests = np.zeros_like(nodes)
    np.bitwise_xor.at(digests, node_indices, shingles[is_exclusive])
    return pa.table(
        {
            "node": nodes,
            "size": np.zeros_like(nodes),
            "n_own": counts,
            "digest": digests,
        }
    )


def _find_sole_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles and each one's sole owner, or ``_MULTIPLE_OWNERS`` if it is shared."""
    distinct, first_indices, shingle_indices = np.unique(
        shingles, return_index=True, return_inverse=True
    )
    return distinct, np.where(
        has_multiple_values(shingle_indices, owners),
        _MULTIPLE_OWNERS,
        owners[first_indices],
    )
