"""Compute unigram tokenizer token counts for each text without materializing the tokens."""

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.vocabulary import SPACE, Lattice, Vocabulary

# Limits for the per-task LRU cache of token counts by word. Longer words are recomputed every time.
_WORD_CACHE_SIZE = 1 << 18
_MAX_CACHED_WORD_LENGTH = 48


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in each text's highest-scoring (Viterbi) segmentation.

    Texts are normalized by the vocabulary's model, and scores are summed in double precision. Null and empty
    texts have zero tokens. BOS and EOS tokens are not counted, and their literal forms are treated as plain text.
    """
    # If no piece spans a word boundary, each word can be segmented independently.
    can_split_words = SPACE in vocabulary.scores and not any(
        SPACE in piece.lstrip(SPACE) for piece in vocabulary.scores
    )
    pretokenize = re.compile(
        f"{SPACE}*[^{SPACE}]*" if can_split_words else "(?s).+"
    ).findall
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lattice = Lattice(Vocabulary(**broadcast_vocabulary.value))
        cached_count = lru_cache(_WORD_CACHE_SIZE)(lattice.best_count)

        def count_text_tokens(text: bytes | None) -> int:
            words = (
                pretokenize(lattice.normalize(text.decode(errors="replace")))
                if text
                else []
            )
            return sum(
                [
                    (
                        cached_count(w)
                        if len(w) <= _MAX_CACHED_WORD_LENGTH
                        else lattice.best_count(w)
                    )
                    for w in words
                ]
            )

        for texts in batches:
            yield pa.array(
                [count_text_tokens(text.as_py()) for text in texts], pa.int64()
            )

    return docs.withColumn("n_tokens", count_tokens_udf(F.col("text").cast("binary")))
