"""Score documents by their likelihood under a subword lattice model, with a smoothed unigram model as a baseline.

The lattice model generates a text word by word, with an end-of-text probability estimated from training. A word's
probability is the sum over all its paths: the whole word, weighted by its training count, and every segmentation into
vocabulary pieces, so unseen words are scored by their subwords. The subword paths are weighted by the number of
distinct training words (Witten-Bell smoothing), and the piece probabilities are learned from those words.

The corpus is reduced to a *lexicon* of distinct words, and each is scored once. A bounded number of the most frequent
words are then looked up in a broadcast table. The remaining words, which include no hot keys, go through a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm.arrays import to_list_array, sizes_to_bounds, sum_by_group
from tallymart.llm.rows import KEY_FIELD, attach, keyed_texts, map_chunks
from tallymart.llm.texts import SPACED_WORD_PATTERN, Texts, Words
from tallymart.llm.vocabulary import Lattice, Vocabulary
from tallymart.operators.joins import skew_join
from tallymart.operators.lineage import materialize_as_table

# Larger chunks pre-aggregate more repeated words and amortize indexing the broadcast table, but use more memory.
_CHUNK_BYTES = 2 << 20
_MAX_BROADCAST_WORD_LENGTH = 40
# Prior weight of the vocabulary's original probabilities, as a pseudo-count of training pieces.
_PRIOR_PIECES = 1_000

# Per-word values that are summed for each document.
_TERMS = ("known", "base", "lattice")


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    training: Column | None = None,
    smoothing: float = 0.1,
    broadcast_words: int = 300_000,
    fitting_passes: int = 1,
) -> DataFrame:
    """Score every document with models trained on the rows where ``training`` is true (all rows by default).

    A text's tokens are its words, split on whitespace with A to Z lowercased, plus an end-of-text token. A null or
    empty text has only that token. Adds ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and two
    log10 probabilities of the text: ``score`` from the lattice, and ``base_score`` from word counts with additive
    ``smoothing`` over the training words plus one unknown word.

    Without training rows, the baseline is 0 and the end-of-text probability is 1/2. Duplicate rows each count in
    training. ``broadcast_words`` limits the broadcast size and does not affect the result. ``fitting_passes`` is the
    number of expectation-maximization (EM) iterations over all distinct training words.
    """
    lexicon = materialize_as_table(
        _build_lexicon(docs, F.lit(True) if training is None else training)
    )
    totals = _Totals.of(lexicon, broadcast_words)
    lexicon = materialize_as_table(
        _with_subword_log_prob(
            lexicon, _fit_vocabulary(vocabulary, lexicon, fitting_passes)
        )
    )
    log_normalizer = math.log10(totals.n_tokens + smoothing * (totals.n_distinct + 1))
    terms = lexicon.filter(F.length("word") > 0).select(
        "word",
        (F.col("band") >= totals.least_broadcast_band).alias("frequent"),
        (F.col("trained") > 0).cast("double").alias("known"),
        (F.log10(F.col("trained") + smoothing) - log_normalizer).alias("base"),
        _word_log_prob(totals).alias("lattice"),
    )
    end_prob = (totals.n_ends + 1) / (totals.n_tokens + 2)
    scores = _document_sums(docs, terms).select(
        "key",
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("known").cast("long") + int(totals.n_ends > 0)).alias("n_known"),
        F.lit(totals.n_tokens).cast("long").alias("train_tokens"),
        (
            F.col("base") + (math.log10(totals.n_ends + smoothing) - log_normalizer)
        ).alias("base_score"),
        (
            F.col("lattice")
            + F.col("n_words") * math.log10(1 - end_prob)
            + math.log10(end_prob)
        ).alias("score"),
    )
    return attach(docs, scores)


@dataclass(frozen=True)
class _Totals:
    """Training counts of tokens, distinct tokens and texts, and the minimum frequency band to broadcast."""

    n_tokens: int
    n_distinct: int
    n_ends: int
    least_broadcast_band: float

    @classmethod
    def of(cls, lexicon: DataFrame, broadcast_words: int) -> "_Totals":
        train_count = F.col("trained")
        band_stats = lexicon.groupBy("band").agg(
            F.count("*").alias("n_words"),
            F.sum(train_count).alias("n_tokens"),
            F.count_if(train_count > 0).alias("n_distinct"),
            F.sum(F.when(F.length("word") == 0, train_count).otherwise(0)).alias(
                "n_ends"
            ),
        )
        rows = sorted(band_stats.collect(), reverse=True)
        min_band = math.inf
        remaining_capacity = broadcast_words
        for row in rows:
            remaining_capacity -= row.n_words
            if remaining_capacity >= 0 and row.band >= 0:
                min_band = row.band
        return cls(
            *[
                sum(row[name] for row in rows)
                for name in ("n_tokens", "n_distinct", "n_ends")
            ],
            min_band,
        )


def _build_lexicon(docs: DataFrame, training: Column) -> DataFrame:
    """Return each distinct ``word`` with its training count (``trained``) and frequency ``band``.

    The empty word is the end-of-text token. There are four bands per doubling of frequency; words too long to
    broadcast get band -1.
    """
    texts = docs.select("text", F.coalesce(training, F.lit(False)).alias("training"))
    partial_counts = map_chunks(
        texts, _count_words, "word binary, seen long, trained long", _CHUNK_BYTES
    )
    word_counts = partial_counts.groupBy("word").agg(
        F.sum("seen").alias("seen"), F.sum("trained").alias("trained")
    )
    band = F.when(
        F.length("word") <= _MAX_BROADCAST_WORD_LENGTH, F.floor(4 * F.log2("seen"))
    ).otherwise(-1)
    return word_counts.select("word", "trained", band.alias("band"))


def _fit_vocabulary(
    vocabulary: Vocabulary, lexicon: DataFrame, n_passes: int
) -> Vocabulary:
    """Fit piece probabilities to the training words with EM. Each word counts once, as unseen words are rare words."""
    words = lexicon.filter((F.col("trained") > 0) & (F.length("word") > 0)).select(
        "word"
    )
    fitted = vocabulary.with_probabilities()
    for _ in range(n_passes):
        count_pieces = partial(
            _count_pieces, lexicon.sparkSession.sparkContext.broadcast(vars(fitted))
        )
        # Safe to collect: there is at most one row per piece or single character, regardless of corpus size.
        counts = (
            words.mapInArrow(count_pieces, "piece string, count double")
            .groupBy("piece")
            .sum("count")
        )
        fitted = vocabulary.with_counts(dict(counts.collect()), _PRIOR_PIECES)
    return fitted


def _with_subword_log_prob(lexicon: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``spelt``, the word's log10 probability marginalized over all subword segmentations."""
    broadcast_vocabulary = lexicon.sparkSession.sparkContext.broadcast(vars(vocabulary))

    @F.arrow_udf("double")
    def lattice_scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lattice = Lattice(Vocabulary(**broadcast_vocabulary.value))
        for words in batches:
            normalized = _normalize_words(lattice, words)
            yield pa.array(
                [lattice.log_marginal(word) / math.log(10) for word in normalized],
                pa.float64(),
            )

    return lexicon.withColumn("spelt", lattice_scores("word"))


def _word_log_prob(totals: _Totals) -> Column:
    """Interpolate the whole-word and subword probabilities, as log10. Unseen words stay in log space to avoid underflow."""
    subword_weight = max(totals.n_distinct - (totals.n_ends > 0), 1)
    train_count = F.col("trained")
    log_subword_mass = F.col("spelt") + math.log10(subword_weight)
    log_total_mass = F.when(
        train_count > 0, F.log10(train_count + F.pow(10.0, log_subword_mass))
    ).otherwise(log_subword_mass)
    return log_total_mass - math.log10(totals.n_tokens - totals.n_ends + subword_weight)


def _document_sums(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Return ``n_words`` and the sum of each per-word term for every row ``key``."""
    frequent = (
        terms.filter("frequent").select("word", *_TERMS).toArrow().combine_chunks()
    )
    schema = f"{KEY_FIELD}, n_words long, known double, base double, lattice double, rare array<binary>"
    sum_frequent_terms = partial(
        _sum_frequent_word_terms, docs.sparkSession.sparkContext.broadcast(frequent)
    )
    partial_sums = materialize_as_table(
        map_chunks(
            keyed_texts(docs), sum_frequent_terms, schema, _CHUNK_BYTES
        ).dropDuplicates(["key"])
    )
    rare_words = partial_sums.select(
        "key.*", F.explode(F.col("rare").cast("array<string>")).alias("word")
    )
    rare_words = skew_join(
        rare_words,
        terms.filter("NOT frequent").withColumn("word", F.col("word").cast("string")),
        "word",
    )
    contributions = partial_sums.select("key.*", "n_words", *_TERMS).unionByName(
        rare_words.select("doc_id", "text_hash", F.lit(0).alias("n_words"), *_TERMS)
    )
    doc_sums = contributions.groupBy("doc_id", "text_hash").agg(
        *[F.sum(name).alias(name) for name in ("n_words", *_TERMS)]
    )
    return doc_sums.withColumn("key", F.struct("doc_id", "text_hash"))


def _tokenize(texts: pa.Array) -> Words:
    return Texts.of(texts).lowered().words(SPACED_WORD_PATTERN)


def _normalize_words(lattice: Lattice, words: pa.Array) -> Iterator[str]:
    return (
        lattice.normalize(word.decode(errors="replace")) for word in words.to_pylist()
    )


def _count_pieces(
    vocabulary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lattice = Lattice(Vocabulary(**vocabulary.value))
    if counts := lattice.expected_counts(
        word for batch in batches for word in _normalize_words(lattice, batch["word"])
    ):
        yield pa.record_batch({"piece": list(counts), "count": list(counts.values())})


def _count_words(rows: pa.RecordBatch) -> dict:
    words = _tokenize(rows["text"])
    training = rows["training"].to_numpy(zero_copy_only=False)
    end_tokens = pa.repeat(pa.scalar(b"", pa.large_binary()), len(rows))
    tokens = pa.concat_arrays([words.values(), end_tokens]).dictionary_encode()
    codes = tokens.indices.to_numpy()
    is_training_token = np.append(np.repeat(training, words.counts), training)
    return {
        "word": tokens.dictionary.cast(pa.binary()),
        "seen": np.bincount(codes),
        "trained": np.bincount(
            codes[is_training_token], minlength=len(tokens.dictionary)
        ),
    }


def _sum_frequent_word_terms(frequent: Broadcast, rows: pa.RecordBatch) -> dict:
    lookup_table = frequent.value
    words = _tokenize(rows["text"])
    values = words.values().cast(pa.binary())
    lookup_idx = (
        pc.index_in(values, value_set=lookup_table["word"]).fill_null(-1).to_numpy()
    )
    text_idx, is_rare = words.owners(), lookup_idx < 0
    # Rare words have index -1, which selects the zero appended to each column.
    totals = {
        name: np.bincount(
            text_idx, np.append(lookup_table[name], 0.0)[lookup_idx], len(rows)
        ).astype(float)
        for name in _TERMS
    }
    rare_words = to_list_array(
        values.filter(is_rare), sizes_to_bounds(sum_by_group(is_rare, words.bounds))
    )
    return {"key": rows["key"], "n_words": words.counts, **totals, "rare": rare_words}
