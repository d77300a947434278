"""Column-wise Burrows-Wheeler transform (BWT) and longest common prefix (LCP) construction for many short strings.

Bauer, Cox, Rosone and Sciortino, "Lightweight LCP Construction for Next-Generation Sequencing Datasets",
WABI 2012. The rows of the index are the suffixes of all strings in sorted order. Each round extends every string
by one symbol to the left. It scans the previous round's file sequentially, merges in the new suffixes and writes
the next file. The same pass computes the next round's insert positions and LCP updates.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from tallymart.llm.arrays import sizes_to_bounds

# Each row is stored as two bytes: the symbol preceding its suffix, and its LCP with the previous row.
MAX_LENGTH = 255
CHUNK_ROWS = 1 << 17


class CollectionIndex(NamedTuple):
    """BWT and LCP arrays of a string collection. Empty suffixes sort first, and LCPs stop at the end of a string."""

    bwt: np.ndarray
    lcp: np.ndarray
    # Row index of each full string. It has no preceding symbol, so its BWT entry is a placeholder.
    whole: np.ndarray

    def suffix_rows(self, depth: int) -> np.ndarray:
        """Return the rows of each string's suffixes at offsets 0 to ``depth - 1``, undefined past the string's end."""
        suffix_idx = np.delete(np.arange(len(self.bwt), dtype=np.int32), self.whole)
        inverse_lf = np.concatenate(
            [self.whole, suffix_idx[np.argsort(self.bwt[suffix_idx], kind="stable")]]
        )
        rows = [self.whole]
        for _ in range(depth - 1):
            rows.append(inverse_lf[rows[-1]])
        return np.column_stack(rows)


class _RoundChanges(NamedTuple):
    """The row inserts and LCP updates for one round, each in ascending row order."""

    new_rows: np.ndarray
    lcp_rows: np.ndarray
    lcps: np.ndarray


def build_index(
    strings: np.ndarray,
    lengths: np.ndarray,
    temp_fs: fs.FileSystem,
    chunk_rows: int = CHUNK_ROWS,
) -> CollectionIndex:
    """Index the first ``lengths`` bytes of each row of ``strings``, spilling each round to an empty ``temp_fs``.

    Shorter strings start in later rounds, so that all finish in the last. This keeps the files small and allows
    all 256 byte values in the text, because no end marker is ever ranked.
    """
    width = int(lengths.max())
    longest_first = np.argsort(-lengths, kind="stable")
    columns = np.ascontiguousarray(strings[longest_first].T)
    # Number of strings with a (possibly empty) suffix starting at each column.
    n_active = len(lengths) - sizes_to_bounds(np.bincount(lengths))

    active_ids = np.zeros(0, np.int64)
    changes = _RoundChanges(active_ids, active_ids, active_ids)
    frequencies = np.zeros(256, np.int64)
    temp_fs.open_output_stream(str(width + 1)).close()
    for column in range(width, -1, -1):
        new_ids = np.arange(n_active[column + 1], n_active[column])
        active_ids = np.concatenate([new_ids, active_ids])
        changes = changes._replace(new_rows=np.concatenate([new_ids, changes.new_rows]))
        symbols = (
            columns[column - 1][active_ids]
            if column
            else np.zeros(len(active_ids), np.uint8)
        )
        frequencies += np.bincount(symbols, minlength=256)
        scanner = (
            _RoundScanner(n_active[column - 1] + sizes_to_bounds(frequencies)[:-1])
            if column
            else None
        )
        with temp_fs.open_input_stream(
            str(column + 1)
        ) as source, temp_fs.open_output_stream(str(column)) as sink:
            for chunk, is_new in _merge_changes(
                source, int(frequencies.sum()), changes, symbols, chunk_rows
            ):
                sink.write(chunk)
                if scanner:
                    scanner.read(chunk, is_new)
        temp_fs.delete_file(str(column + 1))
        if scanner:
            active_ids = active_ids[np.argsort(symbols, kind="stable")]
            changes = scanner.changes()

    with temp_fs.open_input_stream("0") as final_file:
        rows = np.frombuffer(final_file.readall(), np.uint8)
    full_string_rows = np.empty(len(lengths), np.int32)
    full_string_rows[longest_first[active_ids]] = changes.new_rows
    return CollectionIndex(rows[0::2], rows[1::2], full_string_rows)


def _merge_changes(
    source: pa.NativeFile,
    n_rows: int,
    changes: _RoundChanges,
    symbols: np.ndarray,
    chunk_rows: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge ``changes`` into the rows of ``source``, yielding each chunk with a mask of its inserted rows."""
    for start in range(0, n_rows, chunk_rows):
        size = min(chunk_rows, n_rows - start)
        inserted = slice(*changes.new_rows.searchsorted([start, start + size]))
        updated = slice(*changes.lcp_rows.searchsorted([start, start + size]))
        positions = changes.new_rows[inserted] - start
        chunk = np.empty(size, "<u2")
        is_new = np.zeros(size, bool)
        is_new[positions] = True
        chunk[positions] = symbols[inserted]
        chunk[~is_new] = np.frombuffer(source.read(2 * (size - len(positions))), "<u2")
        chunk.view(np.uint8)[1::2][changes.lcp_rows[updated] - start] = changes.lcps[
            updated
        ]
        yield chunk, is_new


class _RoundScanner:
    """Computes the next round's changes from the chunks of the current round's file.

    By the LF mapping, the n-th row with symbol c extends to the n-th suffix that begins with c. That suffix's LCP
    is 1 plus the minimum LCP among the rows since the previous c.
    """

    def __init__(self, bucket_starts: np.ndarray):
        self.next_rows = bucket_starts
        self.least_since = np.full(256, -1, np.int16)
        self.new_rows, self.updates = [], []

    def read(self, chunk: np.ndarray, is_new: np.ndarray) -> None:
        size = len(chunk)
        lcp = np.append((chunk >> 8).astype(np.uint8), np.uint8(MAX_LENGTH))
        # Pack symbol, position and is_new into one sort key, to order rows by symbol and then by position.
        keys = chunk.astype(np.uint32) << 24
        keys |= np.arange(0, 2 * size, 2, dtype=np.uint32)
        keys |= is_new
        keys.sort()
        bounds = np.append(
            keys.searchsorted(np.arange(256, dtype=np.uint32) << 24), size
        )
        counts = bounds[1:] - bounds[:-1]
        symbols = np.flatnonzero(counts)

        # The LCP changes at an inserted suffix and at the next row. Always include each symbol's first row,
        # since it may follow an insert from an earlier chunk.
        is_inserted = (keys & 1).astype(bool)
        needs_update = is_inserted.copy()
        needs_update[1:] |= is_inserted[:-1]
        needs_update[bounds[symbols]] = True
        ranks = np.flatnonzero(needs_update)
        first_idx = ranks.searchsorted(bounds[symbols])
        range_starts = _decode_positions(keys[ranks - 1]) + 1
        range_starts[first_idx] = 0
        changed_keys = keys[ranks]
        min_lcps = _range_minima(
            lcp, range_starts, _decode_positions(changed_keys) + 1
        ).astype(np.int16)
        min_lcps[first_idx] = np.minimum(min_lcps[first_idx], self.least_since[symbols])
        target_rows = (self.next_rows - bounds[:-1]).take(changed_keys >> 24) + ranks
        self.new_rows.append(target_rows.compress(is_inserted[ranks]))
        self.updates.append(target_rows << 8 | (min_lcps + 1))

        tail_starts = _decode_positions(keys[bounds[symbols + 1] - 1]) + 1
        self.least_since = np.minimum(self.least_since, lcp.min())
        self.least_since[symbols] = _range_minima(
            lcp, tail_starts, np.full(len(tail_starts), size)
        )
        self.next_rows += counts

    def changes(self) -> _RoundChanges:
        updates = np.sort(np.concatenate(self.updates))
        return _RoundChanges(
            np.sort(np.concatenate(self.new_rows)),
            updates >> 8,
            updates.astype(np.uint8),
        )


def _decode_positions(keys: np.ndarray) -> np.ndarray:
    return (keys & 0xFFFFFF) >> 1


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each range, or the value at its start if empty. Ranges should be mostly ascending."""
    # Reverse the ranges so the gaps between them run backwards and reduceat does not scan them.
    edges = np.empty(2 * len(starts), np.intp)
    edges[0::2], edges[1::2] = starts[::-1], stops[::-1]
    return np.minimum.reduceat(values, edges)[-2::-2]
