"""Per-line features for the quality rules. They describe form rather than vocabulary, so they are language-agnostic."""

from dataclasses import dataclass

import numpy as np

from tallymart.llm.arrays import encode, encode_rows, sum_by_group, windows_at
from tallymart.llm.texts import SPACED_WORD_PATTERN, Texts, Words

REPEAT_WINDOW = 8

# Byte classes counted per line. A non-ASCII UTF-8 character has exactly one byte that is not a continuation byte.
_BYTE_CLASSES = {
    "symbols": b"#*$%&|<>",
    "capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "digits": b"0123456789",
    "exclamations": b"!",
    "continuations": bytes(range(0x80, 0xC0)),
}
_BYTE_CLASS_LOOKUP = bytes(
    next(
        (i for i, members in enumerate(_BYTE_CLASSES.values(), 1) if byte in members), 0
    )
    for byte in range(256)
)
_SENTENCE_ENDS = list(b'.?"')
# A line with at most this many words and no sentence-ending punctuation is a fragment, such as a link or a button.
_FRAGMENT_WORDS = 3

# Every feature except the constant signals boilerplate and is near 0 for prose, regardless of wrapping or punctuation.
# Styles not seen in training are therefore treated as content.
FEATURES = (
    "constant",
    "capitals",
    "digits",
    "symbols",
    "exclamations",
    "stutters",
    "repeat_words",
    "fragment",
    "seen_before",
)


@dataclass(frozen=True)
class Lines:
    """The non-blank lines of a batch of texts: per-text bounds, zero-based line numbers and named per-line counts."""

    bounds: np.ndarray
    numbers: np.ndarray
    counts: dict[str, np.ndarray]

    @classmethod
    def of(cls, texts: Texts) -> "Lines":
        """Split texts on newlines and compute the per-line counts."""
        words = texts.words(SPACED_WORD_PATTERN)
        line_offsets = np.union1d(
            texts.bounds, np.flatnonzero(texts.data == ord("\n")) + 1
        )
        non_blank_idx = np.flatnonzero(np.diff(words.starts.searchsorted(line_offsets)))
        starts = line_offsets[non_blank_idx]
        stops = line_offsets[non_blank_idx + 1]
        stops = stops - (texts.data[stops - 1] == ord("\n"))
        bounds = starts.searchsorted(texts.bounds)
        text_idx = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        word_bounds = np.append(words.starts.searchsorted(starts), len(words.starts))

        counts = _byte_counts(texts, starts)
        codes = encode(words.values())[0]
        repeats_previous_word = np.diff(codes, prepend=-1) == 0
        repeats_previous_word[word_bounds[:-1]] = False
        is_duplicate_line = np.ones(len(starts), bool)
        is_duplicate_line[
            np.unique(
                text_idx << 32 | encode(texts.pieces(starts, stops))[0],
                return_index=True,
            )[1]
        ] = False
        counts |= {
            "words": np.diff(word_bounds),
            "characters": sum_by_group(words.stops - words.starts, word_bounds)
            - counts["continuations"],
            "stutters": sum_by_group(repeats_previous_word, word_bounds),
            "repeat_words": sum_by_group(
                _in_repeated_window(words, codes), word_bounds
            ),
            "ends_sentence": np.isin(
                texts.data[words.stops[word_bounds[1:] - 1] - 1], _SENTENCE_ENDS
            ),
            "seen_before": is_duplicate_line,
        }
        return cls(
            bounds,
            non_blank_idx - line_offsets.searchsorted(texts.bounds)[text_idx],
            counts,
        )

    def per_text(self, name: str) -> np.ndarray:
        """Sum the named count over each text's lines."""
        return sum_by_group(self.counts[name], self.bounds)

    def features(self) -> np.ndarray:
        """Return the feature matrix: one row of ``FEATURES`` per line, with values between 0 and 1."""
        n_words = self.counts["words"]
        n_chars = np.maximum(self.counts["characters"], 1)
        per_word_features = ("symbols", "exclamations", "stutters", "repeat_words")
        columns = {
            "constant": np.ones(len(n_words)),
            **{name: self.counts[name] / n_chars for name in ("capitals", "digits")},
            **{
                name: np.minimum(self.counts[name] / n_words, 1)
                for name in per_word_features
            },
            "fragment": (n_words <= _FRAGMENT_WORDS) & ~self.counts["ends_sentence"],
            "seen_before": self.counts["seen_before"],
        }
        return np.column_stack([columns[name] for name in FEATURES])


def _byte_counts(texts: Texts, line_starts: np.ndarray) -> dict[str, np.ndarray]:
    class_ids = texts.translated(_BYTE_CLASS_LOOKUP)
    n_classes = len(_BYTE_CLASSES)
    positions = np.flatnonzero(class_ids > 0)
    line_idx = np.repeat(
        np.arange(len(line_starts)),
        np.diff(positions.searchsorted(line_starts), append=len(positions)),
    )
    counts = np.bincount(
        line_idx * n_classes + class_ids[positions] - 1,
        minlength=len(line_starts) * n_classes,
    )
    return dict(zip(_BYTE_CLASSES, counts.reshape(-1, n_classes).T))


def _in_repeated_window(words: Words, codes: np.ndarray) -> np.ndarray:
    """Flag the words covered by an n-gram of ``REPEAT_WINDOW`` words that occurs more than once in the same text."""
    text_idx = words.owners().astype(codes.dtype)
    starts = np.flatnonzero(
        np.arange(len(codes)) + REPEAT_WINDOW <= words.bounds[text_idx + 1]
    )
    window_codes = encode_rows(
        np.column_stack([windows_at(codes, starts, REPEAT_WINDOW), text_idx[starts]])
    )
    repeated_starts = starts[np.bincount(window_codes)[window_codes] > 1]
    is_covered = np.zeros(len(codes), bool)
    is_covered[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return is_covered
