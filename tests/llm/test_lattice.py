"""Test token counts against two reference unigram tokenizers, and likelihoods against exhaustive segmentation."""

import math
import random
import struct
from collections import Counter
from dataclasses import replace
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tallymart.llm.likelihood import score_documents
from tallymart.llm.queries import document_likelihoods, read_table, token_counts
from tallymart.llm.token_counts import count_tokens
from tallymart.llm.vocabulary import Lattice, Vocabulary
from tests.compare import rows_of
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df, generate_text

# Appending this protobuf message to a model file sets the model type to unigram.
UNIGRAM_MODEL_TYPE_PROTO = b"\x12\x02\x18\x01"


def build_unigram_tokenizer(vocabulary):
    byte_pieces = [
        (f"<0x{byte:02X}>", 0.0) for byte in range(256) if vocabulary.byte_fallback
    ]
    return Unigram(
        [("<unk>", 0.0), *byte_pieces, *vocabulary.scores.items()],
        0,
        vocabulary.byte_fallback,
    )


def assert_token_counts_match(spark, vocabulary, texts):
    tokenizer = build_unigram_tokenizer(vocabulary)
    normalize = Lattice(vocabulary).normalize
    actual = (
        count_tokens(make_df(spark, list(enumerate(texts))), vocabulary)
        .toArrow()
        .sort_by("doc_id")
    )
    assert actual["n_tokens"].to_pylist() == [
        len(tokenizer.tokenize(normalize(text or ""))) for text in texts
    ]


def compute_word_probability(scores, word):
    splits = [
        (word[:n], word[n:]) for n in range(1, len(word) + 1) if word[:n] in scores
    ]
    return (
        sum(
            math.exp(scores[piece]) * compute_word_probability(scores, suffix)
            for piece, suffix in splits
        )
        if word
        else 1.0
    )


def reestimate_scores(scores, words):
    """Run one EM step, weighting each piece occurrence by the posterior probability of the segmentations using it."""
    counts = Counter(
        {piece: 1_000 * math.exp(score) for piece, score in scores.items()}
    )
    for word in words:
        for start, end in combinations(range(len(word) + 1), 2):
            if (piece := word[start:end]) in scores:
                context_prob = compute_word_probability(
                    scores, word[:start]
                ) * compute_word_probability(scores, word[end:])
                counts[piece] += (
                    context_prob
                    * math.exp(scores[piece])
                    / compute_word_probability(scores, word)
                )
    total = counts.total()
    return {piece: math.log(count / total) for piece, count in counts.items()}


def test_token_counts_match_unigram_tokenizer_on_full_texts(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        "  indented   and ▁ spaced  ",
        generate_text("long", 20_000),
        *[generate_text(n, 50) for n in range(40)],
    ]
    assert_token_counts_match(spark, vocabulary, texts)


def test_token_counts_query_matches_tokenizer(spark, small_dir, vocabulary):
    tokenizer = build_unigram_tokenizer(vocabulary)
    normalize = Lattice(vocabulary).normalize
    docs = rows_of(read_table(spark, small_dir, "documents").select("doc_id", "text"))
    expected = [
        (doc_id, len(tokenizer.tokenize(normalize(text)))) for doc_id, text in docs
    ]
    assert rows_of(token_counts(spark, small_dir)) == expected


def test_token_counts_match_sentencepiece_unigram_model(vocabulary, tmp_path):
    # SentencePiece sums in single precision, so the -1e9 score of whitespace pieces would round away all other scores.
    model = (
        vocabulary.model.replace(struct.pack("<f", -1e9), struct.pack("<f", -40_000))
        + UNIGRAM_MODEL_TYPE_PROTO
    )
    (path := tmp_path / "unigram.model").write_bytes(model)
    lattice = Lattice(Vocabulary.load(str(path)))
    tokenizer = SentencePieceProcessor(model_proto=model)
    texts = [generate_text(n, n % 40) for n in range(300)] + EDGE_CASE_TEXTS[1:-1]
    assert [lattice.best_count(lattice.normalize(text)) for text in texts] == list(
        map(len, tokenizer.encode(texts))
    )


@pytest.mark.parametrize("across_words", [{}, {"b▁a": -1.0}])
def test_tie_breaking_and_unknown_character_handling_match_tokenizer(
    spark, vocabulary, across_words
):
    # Scores proportional to piece length make all segmentations tie.
    scores = {
        piece: -float(len(piece))
        for piece in ["▁", "a", "b", "▁a", "aa", "ab", "bab", "aaab", "xa"]
    }
    rng = random.Random(0)
    texts = ["".join(rng.choices("aaabb xy", k=rng.randrange(25))) for _ in range(300)]
    assert_token_counts_match(
        spark,
        replace(vocabulary, scores=scores | across_words, byte_fallback=False),
        texts,
    )


def test_with_probabilities_converts_ranks_and_is_idempotent(vocabulary):
    converted = vocabulary.with_probabilities()
    assert sum(map(math.exp, converted.scores.values())) == pytest.approx(1)
    assert (
        converted.scores["▁the"] > converted.scores["▁Device"]
        and converted.with_probabilities() == converted
    )


def test_very_long_word_does_not_underflow(vocabulary):
    assert (
        -math.inf
        < Lattice(vocabulary.with_probabilities()).log_marginal("\U0010ffffxy" * 20_000)
        < -100_000
    )


@pytest.mark.parametrize("broadcast_words", [0, 20, 10_000])
def test_score_marginalizes_over_segmentations_for_any_broadcast_size(
    spark, vocabulary, broadcast_words
):
    rows = [(n, generate_text(n, 10 * n).title()) for n in range(12)] + [
        (3, generate_text(3, 30).title()),
        (None, "the"),
        (20, None),
    ]
    docs = make_df(spark, rows)
    actual = score_documents(
        docs, vocabulary, F.col("doc_id") > 1, broadcast_words=broadcast_words
    ).collect()

    train_docs = [(text or "").split() for doc_id, text in rows if (doc_id or 0) > 1]
    n_tokens = sum(map(len, train_docs)) + len(train_docs)
    eos_prob = (len(train_docs) + 1) / (n_tokens + 2)
    word_counts = Counter(
        f"▁{word.encode().lower().decode()}" for words in train_docs for word in words
    )
    scores = reestimate_scores(vocabulary.with_probabilities().scores, word_counts)

    def compute_smoothed_prob(word):
        return (
            word_counts[word]
            + len(word_counts) * compute_word_probability(scores, word)
        ) / (word_counts.total() + len(word_counts))

    assert len(actual) == len(rows)
    for row in actual:
        words = (row.text or "").encode().lower().decode().split()
        expected = sum(
            math.log10(compute_smoothed_prob(f"▁{word}") * (1 - eos_prob))
            for word in words
        ) + math.log10(eos_prob)
        assert (row.n_tokens, row.train_tokens, row.score) == (
            len(words) + 1,
            n_tokens,
            pytest.approx(expected),
        )


def test_real_words_outscore_scrambled_words_without_training_data(spark, vocabulary):
    docs = make_df(
        spark,
        [(1, "the house stands by the water"), (2, "hte oehsu tsdnsa yb eht wrtae")],
    )
    plain, scrambled = sorted(score_documents(docs, vocabulary, F.lit(False)).collect())
    assert plain.score > scrambled.score and (plain.n_known, plain.base_score) == (
        0,
        pytest.approx(0),
    )


def test_held_out_text_with_known_words_matches_word_model_score(spark, vocabulary):
    # Use synthetic words so that none of them is a single vocabulary piece.
    docs = make_df(spark, [(n, "zxqv wrtkj zxqv qqpfh") for n in range(200)])
    row = (
        score_documents(docs, vocabulary, F.col("doc_id") > 0)
        .filter("doc_id = 0")
        .first()
    )
    assert row.score == pytest.approx(row.base_score, rel=0.01)


def test_edge_case_texts_have_finite_scores(spark, vocabulary, odd_corpus_dir):
    scores = [
        row.score for row in document_likelihoods(spark, odd_corpus_dir).collect()
    ]
    assert len(scores) == read_table(spark, odd_corpus_dir, "documents").count()
    assert all(-math.inf < score < 0 for score in scores)
