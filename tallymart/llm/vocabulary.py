"""A scored subword vocabulary and the lattice of a word's possible segmentations."""

import math
import os
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from heapq import merge
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
from sentencepiece import SentencePieceProcessor

# SentencePiece's whitespace marker, and the penalty it subtracts from the minimum score for unknown characters.
SPACE = "▁"
_UNKNOWN_PENALTY = 10.0

_DEFAULT_FILE = "piece_bpe_32k.model"


@dataclass(frozen=True)
class Vocabulary:
    """The pieces and scores of a SentencePiece model. The serialized model is retained for text normalization."""

    scores: Mapping[str, float]
    byte_fallback: bool
    model: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a model file, defaulting to ``$TOKENIZER_DIR/piece_bpe_32k.model``."""
        model = Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_FILE)
        ).read_bytes()
        sp = SentencePieceProcessor(model_proto=model)
        ids = range(len(sp))
        special_checks = (sp.is_unknown, sp.is_control, sp.is_unused, sp.is_byte)
        scores = {
            sp.id_to_piece(i): sp.get_score(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        return cls(scores, any(map(sp.is_byte, ids)), model)

    def with_probabilities(self) -> "Vocabulary":
        """Return a vocabulary whose scores are natural log probabilities.

        Unigram scores are unchanged. BPE scores are integers that only encode rank, so the n-th piece is assigned
        a probability proportional to 1/n (Zipf's law). Tied pieces share the minimum rank.
        """
        costs = -np.array(list(self.scores.values()))
        if (costs % 1).any():
            return self
        weights = 1 / (np.sort(costs).searchsorted(costs) + 1)
        return replace(
            self,
            scores=dict(zip(self.scores, np.log(weights / weights.sum()).tolist())),
        )

    def with_counts(
        self, counts: Mapping[str, float], prior_count: float
    ) -> "Vocabulary":
        """Return a vocabulary with log probabilities re-estimated from piece ``counts``.

        For smoothing, ``prior_count`` pseudocounts are distributed according to the current probabilities.
        Out-of-vocabulary characters with a nonzero count are added as new pieces.
        """
        weights = defaultdict(float, counts)
        for piece, score in self.with_probabilities().scores.items():
            weights[piece] += prior_count * math.exp(score)
        total = math.fsum(weights.values())
        return replace(
            self,
            scores={
                piece: math.log(weight / total)
                for piece, weight in weights.items()
                if weight
            },
        )


class Lattice:
    """A segmentation lattice built with Aho-Corasick matching, supporting Viterbi and forward-backward."""

    def __init__(self, vocabulary: Vocabulary):
        self.normalize = SentencePieceProcessor(model_proto=vocabulary.model).normalize
        self._byte_fallback = vocabulary.byte_fallback
        self._alphabet = {piece for piece in vocabulary.scores if len(piece) == 1}
        self._unknown = (1, min(vocabulary.scores.values()) - _UNKNOWN_PENALTY)
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()

    def best_count(self, word: str) -> int:
        """Count the tokens on the Viterbi path, storing only a score and a count per position, not the path.

        As in unigram tokenizers, only a strictly higher score replaces the best path, so ties favor the longer
        final piece. With byte fallback, an unknown character counts as one token per byte. Without it, consecutive
        unknown characters count as a single token.
        """
        # The last element of each list (index -1) holds the initial state, before the first character.
        best_scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * (len(word) + 1)
        unknown, last_unknown_end = self._unknown, None
        for end, piece in self._pieces(word):
            prev_end = end - piece[0]
            score = best_scores[prev_end] + piece[1]
            if score > best_scores[end]:
                best_scores[end], n_tokens = score, 1
                if piece is unknown:
                    n_tokens = (
                        len(word[end].encode())
                        if self._byte_fallback
                        else int(last_unknown_end != prev_end)
                    )
                    last_unknown_end = end
                counts[end] = counts[prev_end] + n_tokens
        return counts[len(word) - 1]

    def log_marginal(self, word: str) -> float:
        """Return the natural log of the total weight of all paths, using the forward algorithm in log space."""
        return self._forward(word, self._pieces(word))[len(word) - 1]

    def expected_counts(self, words: Iterable[str]) -> dict[str, float]:
        """Return each piece's expected count in ``words``, weighting segmentations by posterior probability."""
        counts = defaultdict(float)
        for word in words:
            pieces = list(self._pieces(word))
            forward = self._forward(word, pieces)
            # Posterior probability that a piece ends at each position, propagated backward from the end of the word.
            boundary_probs = [0.0] * (len(word) - 1) + [1.0, 0.0]
            for end, (length, score) in reversed(pieces):
                prev_end = end - length
                posterior = boundary_probs[end] * math.exp(
                    forward[prev_end] + score - forward[end]
                )
                boundary_probs[prev_end] += posterior
                counts[word[prev_end + 1 : end + 1]] += posterior
        return counts

    @staticmethod
    def _forward(
        word: str, pieces: Iterable[tuple[int, tuple[int, float]]]
    ) -> list[float]:
        forward = [-math.inf] * len(word) + [0.0]
        for end, (length, score) in pieces:
            high = forward[end - length] + score
            low = forward[end]
            if high < low:
                high, low = low, high
            forward[end] = high + math.log1p(math.exp(low - high))
        return forward

    def _pieces(self, word: str) -> Iterable[tuple[int, tuple[int, float]]]:
        """Return ``(end, (length, score))`` for each match, ordered by inclusive end index, then longest first."""
        matches = self._automaton.iter(word)
        if self._alphabet.issuperset(word):
            return matches
        unknown_matches = (
            (pos, self._unknown)
            for pos, char in enumerate(word)
            if char not in self._alphabet
        )
        return merge(matches, unknown_matches, key=itemgetter(0))
