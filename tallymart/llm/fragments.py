"""Split texts into short overlapping fragments, so that identical byte windows can be co-located.

A window's *anchor* is its minimizer: the minimum hash among its shorter substrings (Roberts et al., "Reducing
Storage Requirements for Biological Sequence Comparison", 2004). Identical windows share an anchor, and adjacent
ones usually do. A *fragment* is a run of windows with the same anchor. A subset of its windows is stored as a
32-bit mask.
"""

from dataclasses import dataclass, replace

import numpy as np

from tallymart.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    encode_rows,
    expand_groups,
    mix64,
    windows_at,
)
from tallymart.llm.texts import Texts

MAX_WINDOWS = 32
_CHUNK_BYTES = 1 << 15


@dataclass(frozen=True)
class Fragments:
    """Runs of ``window``-byte windows in ``data``, with start offsets, window counts, doc ids and routing hashes."""

    data: np.ndarray
    window: int
    starts: np.ndarray
    n_windows: np.ndarray
    doc_ids: np.ndarray
    routes: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, indexer: np.ndarray) -> "Fragments":
        columns = (self.starts, self.n_windows, self.doc_ids, self.routes)
        return Fragments(
            self.data, self.window, *[column[indexer] for column in columns]
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each fragment in bytes."""
        return self.n_windows + self.window - 1

    def matrix(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a byte matrix with one row per fragment, and a mask of the bytes within each fragment's length."""
        width = int(self.lengths.max(initial=self.window))
        valid_mask = (
            np.arange(width, dtype=np.uint8) < self.lengths.astype(np.uint8)[:, None]
        )
        return windows_at(self.data, self.starts, width), valid_mask

    def anchors(self) -> np.ndarray:
        """Recompute each fragment's anchor from its first window."""
        first_windows = windows_at(self.data, self.starts, self.window).ravel()
        texts = Texts(first_windows, np.arange(len(self) + 1) * self.window)
        return anchored_fragments(texts, self.doc_ids, self.window).routes

    def distinct(self) -> tuple["Fragments", np.ndarray]:
        """Deduplicate fragments by content, keeping the lowest doc id.

        Also returns each input fragment's index in the deduplicated result.
        """
        rows, valid_mask = self.matrix()
        codes = encode_rows(
            np.column_stack([rows * valid_mask, self.n_windows.astype(np.uint8)])
        )
        unique_idx = np.empty(codes.max(initial=-1) + 1, np.int64)
        unique_idx[codes] = np.arange(len(codes))
        deduped = self[unique_idx]
        np.minimum.at(deduped.doc_ids, codes, self.doc_ids)
        return deduped, codes

    def inherit(
        self, deduped: "Fragments", codes: np.ndarray, masks: np.ndarray
    ) -> np.ndarray:
        """Propagate ``masks`` from the result of :meth:`distinct` back to the original fragments.

        Each mask marks the windows that also occur in a document with a lower id.
        """
        return np.where(
            self.doc_ids > deduped.doc_ids[codes],
            (1 << self.n_windows) - 1,
            masks[codes],
        ).astype("<u4")

    def split(
        self, split_mask: np.ndarray
    ) -> tuple["Fragments", np.ndarray, np.ndarray]:
        """Split the fragments in ``split_mask`` into single windows routed by content hash. Others are unchanged.

        Also returns each part's parent fragment index and its offset within that parent.
        """
        parent, offset = expand_groups(np.where(split_mask, self.n_windows, 1))
        parts, is_split = self[parent], split_mask[parent]
        parts = replace(
            parts,
            starts=parts.starts + offset,
            n_windows=np.where(is_split, 1, parts.n_windows),
        )
        hashes = np.zeros(np.count_nonzero(is_split), np.uint64)
        for column in parts[is_split].matrix()[0].T:
            hashes = hashes * GOLDEN_GAMMA + column
        parts.routes[is_split] = mix64(hashes)
        return parts, parent, offset


def anchored_fragments(texts: Texts, doc_ids: np.ndarray, window: int) -> Fragments:
    """Split texts into fragments, in text order and routed by anchor, that cover every window exactly once."""
    max_windows = min(window // 2 + 1, MAX_WINDOWS)
    sizes = np.diff(texts.bounds)
    n_valid = np.maximum(sizes - window + 1, 0)
    is_valid_start = np.repeat(
        np.tile([True, False], len(sizes)),
        np.column_stack([n_valid, sizes - n_valid]).ravel(),
    )
    is_run_start = np.zeros(len(is_valid_start) + 1, bool)
    is_run_start[texts.bounds] = True

    anchors = [np.zeros(0, np.uint64)]
    prev_hash = np.uint64(0)
    for start in range(0, len(is_valid_start), _CHUNK_BYTES):
        stop = min(start + _CHUNK_BYTES, len(is_valid_start))
        min_hashes = _min_hashes(
            texts.data[start : stop + window - 1], stop - start, window, max_windows
        )
        min_hashes = (min_hashes | 1) * is_valid_start[start:stop]
        is_run_start[start:stop] |= min_hashes != np.append(prev_hash, min_hashes[:-1])
        anchors.append(min_hashes.compress(is_run_start[start:stop]))
        prev_hash = min_hashes[-1]

    run_bounds = np.flatnonzero(is_run_start)
    run_sizes = np.diff(run_bounds) * is_valid_start[run_bounds[:-1]]
    # Split runs longer than max_windows, which only occur in periodic text.
    run_idx, part_idx = expand_groups(-(-run_sizes // max_windows))
    starts = run_bounds[run_idx] + max_windows * part_idx
    fragment_doc_ids = np.repeat(doc_ids, np.diff(starts.searchsorted(texts.bounds)))
    n_windows = np.minimum(run_sizes[run_idx] - max_windows * part_idx, max_windows)
    return Fragments(
        texts.data,
        window,
        starts,
        n_windows,
        fragment_doc_ids,
        mix64(np.concatenate(anchors)[run_idx]),
    )


def _min_hashes(
    data: np.ndarray, n_windows: int, window: int, substrings_per_window: int
) -> np.ndarray:
    """Return the minimum hash over the equal-length substrings of each of the first ``n_windows`` windows."""
    length = window - substrings_per_window + 1
    n_substrings = n_windows + substrings_per_window - 1
    blocks = np.zeros(n_windows + window, np.uint64)
    blocks[: len(data)] = sliding_uint64(data)
    blocks <<= np.uint64(8 * max(8 - length, 0))
    hashes = np.zeros(n_substrings, np.uint64)
    for offset in (*range(0, length - 8, 8), max(length - 8, 0)):
        hashes ^= hashes >> 32
        hashes += blocks[offset : offset + n_substrings]
        hashes *= GOLDEN_GAMMA
    n_covered = 1
    while n_covered < substrings_per_window:
        step = min(n_covered, substrings_per_window - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered += step
    return hashes
