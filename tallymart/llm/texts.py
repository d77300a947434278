"""Vectorized word tokenization over UTF-8 bytes in NumPy, with equivalent rules for Spark columns."""

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymart.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    sliding_uint64,
    encode,
    encode_rows,
    expand_groups,
    mix64,
    sum_by_group,
    windows_at,
)

# Spaced words are delimited by ASCII whitespace. Plain words are alphanumeric runs in lowercased text.
# All non-ASCII characters count as word characters, so tokenizing bytes or characters gives the same result.
SPACED_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
PLAIN_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_WORD_BYTES = {
    pattern: bytes(bool(re.match(pattern, chr(byte))) for byte in range(256))
    for pattern in (SPACED_WORD_PATTERN, PLAIN_WORD_PATTERN)
}


def plain_words(text: Column | str) -> Column:
    """Split text into alphanumeric words, lowercasing ASCII letters. Null yields an empty array."""
    # Translating separators to spaces while lowercasing is much faster than regex matching.
    from_chars = string.ascii_uppercase + _SEPARATORS
    to_chars = string.ascii_lowercase + " " * len(_SEPARATORS)
    return F.array_remove(
        F.split(F.translate(F.coalesce(text, F.lit("")), from_chars, to_chars), " "), ""
    )


def split_plain_words(text: str) -> list[str]:
    """Split a Python string using the same rules as :func:`plain_words`."""
    return re.findall(PLAIN_WORD_PATTERN, text.encode().lower().decode())


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored as a contiguous byte buffer with boundary offsets."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of an Arrow string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def translated(self, table: bytes) -> np.ndarray:
        """Map each byte through a 256-entry lookup table."""
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.translated(bytes(range(256)).lower()), self.bounds)

    def pieces(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Extract the given byte ranges, which must be ascending and non-overlapping."""
        offsets = np.append(np.column_stack([starts, stops]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).take(
            2 * np.arange(len(starts))
        )

    def words(self, pattern: str) -> "Words":
        """Tokenize each text using ``SPACED_WORD_PATTERN`` or ``PLAIN_WORD_PATTERN``."""
        is_word_byte = self.translated(_WORD_BYTES[pattern]).view(bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        stops = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return Words(self, starts, stops, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class Words:
    """The byte ranges of the words in a batch of texts, with offsets that group the words by text."""

    texts: Texts
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def values(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return self.texts.pieces(self.starts, self.stops)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        lengths = self.stops - self.starts
        n_chunks = (lengths + 7) >> 3
        word_idx, chunk_idx = expand_groups(n_chunks)
        remaining_bytes = (lengths[word_idx] - 8 * chunk_idx).view(np.uint64)
        chunks = sliding_uint64(self.texts.data)[
            self.starts[word_idx] + 8 * chunk_idx
        ] << (64 - 8 * np.minimum(remaining_bytes, 8))
        return sum_by_group(
            mix64(chunks + remaining_bytes * GOLDEN_GAMMA), sizes_to_bounds(n_chunks)
        )

    def shingle_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of each ``width``-word shingle and the offsets that group shingles by text.

        A text with fewer than ``width`` words, including an empty text, yields a single shingle.
        """
        padded, starts, bounds = self._spaced_out(self.hashes(), width)
        rolling_hashes = np.zeros(len(padded) - width, np.uint64)
        for offset in range(width):
            rolling_hashes = (
                rolling_hashes * GOLDEN_GAMMA
                + padded[offset : offset + len(rolling_hashes)]
            )
        return mix64(rolling_hashes[starts]), bounds

    def shingle_codes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`shingle_hashes`, but return collision-free codes that are only comparable within this batch."""
        padded, starts, bounds = self._spaced_out(encode(self.values())[0] + 1, width)
        return encode_rows(windows_at(padded, starts, width)), bounds

    def _spaced_out(
        self, values: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word values zero-padded after each text, the shingle start indices and their per-text offsets."""
        padded = np.zeros(len(values) + width * len(self.bounds), values.dtype)
        padded[np.arange(len(values)) + width * self.owners()] = values
        n_shingles = np.maximum(self.counts - width + 1, 1)
        text_idx, shingle_idx = expand_groups(n_shingles)
        return (
            padded,
            self.bounds[text_idx] + width * text_idx + shingle_idx,
            sizes_to_bounds(n_shingles),
        )
