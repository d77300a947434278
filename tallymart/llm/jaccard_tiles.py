"""Executor-side steps of the Jaccard join: prune each tile's pairs by signature, then verify the rest by text.

A *tile* is a bounded set of candidate pairs, either within one block of texts or between two blocks.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallymart.llm.arrays import (
    to_list_array,
    sizes_to_bounds,
    expand_groups,
    slice_by_size,
)
from tallymart.llm.minhash import MinHashScheme
from tallymart.llm.texts import SPACED_WORD_PATTERN, Texts, Words

_PAIRS_PER_BATCH = 1 << 18
_BITSET_WORDS_PER_BATCH = 1 << 20


def tokenize_for_shingles(texts: pa.Array) -> Words:
    """Tokenize texts for shingling: lowercase A to Z and split on whitespace."""
    return Texts.of(texts).lowered().words(SPACED_WORD_PATTERN)


def prune_tiles(
    scheme: MinHashScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Prune the candidate pairs in rows of ``tile`` and ``members`` by their MinHash signatures.

    Yields one row per member that still has a pair. ``partners`` lists its paired nodes that come later in the tile.
    """
    for batch in batches:
        members, sizes = (
            batch["members"].flatten(),
            batch["members"].value_lengths().to_numpy(),
        )
        nodes = members.field("node").to_numpy()
        signatures = np.asfortranarray(
            members.field("signature").flatten().to_numpy().reshape(len(nodes), -1)
        )
        band, first_block, last_block = (
            batch["tile"].field(name).to_numpy() for name in ("band", "first", "last")
        )

        # Members are sorted by block. Pair each with those after it or, in a cross-block tile, with the second block.
        tile_idx = expand_groups(sizes)[0]
        tile_stop = np.repeat(np.cumsum(sizes), sizes)
        in_last_block = members.field("block").to_numpy() == last_block[tile_idx]
        n_cross_partners = (
            np.bincount(tile_idx, in_last_block).astype(np.int64)[tile_idx]
            * ~in_last_block
        )
        n_partners = np.where(
            (first_block == last_block)[tile_idx],
            tile_stop - np.arange(len(nodes)) - 1,
            n_cross_partners,
        )

        member_bounds = sizes_to_bounds(sizes)
        for tile_slice in slice_by_size(
            np.bincount(tile_idx, n_partners), _PAIRS_PER_BATCH
        ):
            first_member = member_bounds[tile_slice.start]
            left, offset_from_end = expand_groups(
                n_partners[first_member : member_bounds[tile_slice.stop]]
            )
            left += first_member
            left, right = _filter_first_shared_band(
                signatures,
                left,
                tile_stop[left] - 1 - offset_from_end,
                band[tile_idx[left]],
            )
            left, right = scheme.prune(signatures, left, right)
            paired_idx = np.union1d(left, right)
            partners = to_list_array(
                nodes[right], np.append(left.searchsorted(paired_idx), len(left))
            )
            passthrough = {
                name: members.field(name).take(paired_idx)
                for name in ("node", "copies")
            }
            yield pa.record_batch(
                {
                    "tile": batch["tile"].take(tile_idx[paired_idx]),
                    **passthrough,
                    "partners": partners,
                }
            )


def _filter_first_shared_band(
    signatures: np.ndarray, left: np.ndarray, right: np.ndarray, tile_bands: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep each pair only in the first band it shares, which deduplicates pairs without shuffling them."""
    for band_idx, band_values in enumerate(signatures.T):
        keep_idx = np.flatnonzero(
            (tile_bands <= band_idx) | (band_values[left] != band_values[right])
        )
        left = left[keep_idx]
        right = right[keep_idx]
        tile_bands = tile_bands[keep_idx]
    return left, right


def verify_tiles(
    threshold: float, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify the candidate pairs in rows of ``tile`` and ``members`` (sorted by node) by exact Jaccard similarity.

    Yields one row per linked member, with its linked document count and the minimum node it reaches in that tile.
    """
    for batch in batches:
        members, sizes = (
            batch["members"].flatten(),
            batch["members"].value_lengths().to_numpy(),
        )
        nodes = members.field("node").to_numpy()
        copies = members.field("copies").to_numpy()
        n_links = np.zeros_like(nodes)
        roots = nodes.copy()
        for tile in (slice(*bounds) for bounds in pairwise(sizes_to_bounds(sizes))):
            partners = members.field("partners")[tile]
            left = partners.value_parent_indices().to_numpy()
            right = nodes[tile].searchsorted(partners.flatten())
            is_match = (
                _jaccard_similarities(members.field("text")[tile], width, left, right)
                >= threshold
            )
            left, right = left[is_match], right[is_match]
            np.add.at(
                n_links[tile],
                np.append(left, right),
                copies[tile][np.append(right, left)],
            )
            roots[tile] = nodes[tile][_label_components(len(partners), left, right)]
        bucket_values = np.repeat(batch["tile"].field("value").to_numpy(), sizes)
        yield pa.record_batch(
            {"value": bucket_values, "node": nodes, "n_links": n_links, "root": roots}
        ).filter(n_links > 0)


def _jaccard_similarities(
    texts: pa.Array, width: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of text pairs, using bitsets over the shingles found in multiple texts."""
    codes, bounds = tokenize_for_shingles(texts).shingle_codes(width)
    packed = np.sort(np.repeat(np.arange(len(texts)), np.diff(bounds)) << 32 | codes)
    packed = packed[np.diff(packed, prepend=-1) > 0]
    text_idx = packed >> 32
    shingle_ids = packed & 0xFFFFFFFF
    sizes = np.bincount(text_idx)
    is_shared = np.bincount(shingle_ids) > 1
    shared_mask = is_shared[shingle_ids]
    bit_idx = np.cumsum(is_shared)[shingle_ids[shared_mask]]
    bitsets = np.zeros((len(texts), np.count_nonzero(is_shared) // 64 + 1), np.uint64)
    np.add.at(
        bitsets.ravel(),
        text_idx[shared_mask] * bitsets.shape[1] + (bit_idx >> 6),
        (1 << (bit_idx & 63)).view(np.uint64),
    )

    n_common = np.empty(len(left), np.int64)
    for chunk in slice_by_size(
        np.full(len(left), bitsets.shape[1]), _BITSET_WORDS_PER_BATCH
    ):
        n_common[chunk] = np.bitwise_count(
            bitsets[left[chunk]] & bitsets[right[chunk]]
        ).sum(axis=1)
    return n_common / (sizes[left] + sizes[right] - n_common)


def _label_components(
    n_members: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each member with the minimum index in its connected component."""
    roots = np.arange(n_members)
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
