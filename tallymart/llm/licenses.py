"""Scan documents for license notices with an exact set-similarity join, using only Spark SQL functions.

See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", WWW 2008. A *token* is a word bigram, so
word order matters. A *block* is a sliding window twice as long as the longest template. Blocks overlap by half, so
every notice fits within one, regardless of line breaks. A block contains a template if it has at least a given
fraction of the template's distinct tokens.

Tokens that appear in no template cannot contribute to an overlap and are dropped as the text is read. The rest are
sorted by ascending corpus frequency, and only the prefixes of the sorted sets are joined (prefix filtering).
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm.license_notices import PHRASES, TEMPLATES
from tallymart.llm.rows import attach, row_key, flatten_struct, unused_column_names
from tallymart.llm.texts import plain_words, split_plain_words
from tallymart.operators.frames import create_literal_df
from tallymart.operators.joins import skew_join
from tallymart.operators.lineage import materialize_as_table

# Template sets above this size use a shuffle join instead of a broadcast join.
_BROADCAST_BYTES = 4 << 20


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    threshold: float = 0.8,
    phrases: Sequence[tuple[str, str]] = PHRASES,
) -> DataFrame:
    """Label documents by the ``templates`` (``label``, ``text``) and literal ``phrases`` that they contain.

    Words are runs of letters and digits, with A to Z lowercased, and are indexed from 0. Adds these columns:

    - ``n_words``: the word count.
    - ``n_base``, ``first_word``, ``last_word``: the number of phrase matches and their first and last start positions.
    - ``base_labels``: the labels of the matched phrases.
    - ``matches``: the best block for each template label, with ties going to the earliest.
    - ``score``: the highest containment in ``matches``, or 0 if it is empty.
    - ``labels``: the labels from both phrases and templates.

    Labels are sorted and distinct. Null and empty texts have no words and no labels. Templates with a null label or
    fewer than two words match nothing.
    """
    if templates is None:
        templates = create_literal_df(
            docs.sparkSession, TEMPLATES, "label string, text string"
        )
    best_matches = (
        matching_blocks(docs, templates, threshold)
        .groupBy("key", "label")
        .agg(
            F.max_by(
                F.struct("label", "containment", "start", "stop"),
                F.struct("containment", -F.col("start")),
            ).alias("m")
        )
    )
    matches = best_matches.groupBy("key").agg(
        F.sort_array(F.collect_list("m")).alias("matches")
    )
    scanned = attach(_with_phrases(docs, phrases), matches).withColumn(
        "matches", F.coalesce("matches", F.array())
    )
    matches_col = F.col("matches")
    return scanned.withColumns(
        {
            "labels": F.sort_array(F.array_union("base_labels", matches_col["label"])),
            "score": F.coalesce(F.array_max(matches_col["containment"]), F.lit(0.0)),
        }
    )


def matching_blocks(
    docs: DataFrame, templates: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Return every block-template match: row ``key``, word range ``start`` to ``stop``, ``label``, ``containment``."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    templates = templates.select("label", plain_words("text").alias("words"))
    templates = templates.filter("label IS NOT NULL AND size(words) > 1").distinct()
    templates = templates.withColumn("template", F.xxhash64("label", "words"))
    max_words, n_bytes = templates.agg(
        F.max(F.size("words")), F.sum(F.octet_length(F.to_json("words")))
    ).first()
    stride = max_words or 1

    # A block starts every `stride` words, so any `stride` consecutive words fit within some block.
    template_tokens = (
        _explode_tokens(templates).select("template", "label", "token").distinct()
    )
    known_tokens = template_tokens.select("token").distinct()
    known_tokens = (
        F.broadcast(known_tokens)
        if (n_bytes or 0) <= _BROADCAST_BYTES
        else known_tokens
    )
    texts = docs.select(row_key().alias("key"), plain_words("text").alias("words"))
    hits = materialize_as_table(
        _explode_tokens(texts)
        .join(known_tokens, "token", "left_semi")
        .select("key", "place", "token")
    )

    occurrences = hits.select("token", F.lit(1).alias("n")).union(
        known_tokens.select("token", F.lit(0))
    )
    frequencies = occurrences.groupBy("token").agg(F.sum("n").alias("frequency"))
    stride_idx = F.floor(F.col("place") / stride)
    block_tokens = hits.withColumn(
        "start", F.explode(F.array(stride_idx * stride, (stride_idx - 1) * stride))
    ).filter("start >= 0")
    block_sets = _token_sets_by_rarity(
        block_tokens, frequencies, ["key", "start"], "ours"
    )
    template_sets = _token_sets_by_rarity(
        template_tokens, frequencies, ["template", "label"], "theirs"
    )
    template_sets = template_sets.withColumn(
        "needed", F.ceil(F.size("theirs") * F.lit(Decimal(str(threshold)))).cast("int")
    )
    return _containment_join(block_sets, template_sets).select(
        "key",
        "start",
        (F.col("start") + 2 * stride + 1).alias("stop"),
        "label",
        "containment",
    )


def _explode_tokens(texts: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per bigram ``token``, with its position in ``place``."""
    bigrams = F.arrays_zip("words", F.slice("words", 2, F.size("words")).alias("next"))
    exploded = texts.select("*", F.posexplode(bigrams).alias("place", "pair")).filter(
        F.isnotnull("pair.next")
    )
    return exploded.withColumn(
        "token", F.concat_ws(" ", "pair.words", "pair.next")
    ).drop("words", "pair")


def _token_sets_by_rarity(
    tokens: DataFrame, frequencies: DataFrame, key: list[str], output_col: str
) -> DataFrame:
    """Collect the distinct tokens for each key, sorted by ascending frequency."""
    sorted_tokens = F.sort_array(F.collect_set(F.struct("frequency", "token")))["token"]
    return (
        skew_join(tokens, frequencies, "token")
        .groupBy(*key)
        .agg(sorted_tokens.alias(output_col))
    )


def _containment_join(blocks: DataFrame, templates: DataFrame) -> DataFrame:
    """Return each block-template pair that shares at least ``needed`` tokens once, with its ``containment``.

    ``ours`` holds the block's tokens and ``theirs`` the template's.
    """
    block_size = F.size("ours")
    template_size = F.size("theirs")
    min_overlap = F.col("needed")
    prefix = F.slice("theirs", 1, template_size - min_overlap + 1)
    prefix_index = templates.select(
        "*", F.posexplode(prefix).alias("their_rank", "token")
    )
    probes = blocks.select("*", F.posexplode("ours").alias("our_rank", "token"))

    length_filter = block_size >= min_overlap
    # Both sets must have enough tokens left from the first common token on. This also bounds the block's prefix.
    positional_filter = (
        F.least(block_size - F.col("our_rank"), template_size - F.col("their_rank"))
        >= min_overlap
    )
    pairs = skew_join(probes, prefix_index, "token").filter(
        length_filter & positional_filter
    )
    pairs = pairs.withColumn("common", F.array_intersect("theirs", "ours"))
    verified = pairs.filter(
        (F.get("common", 0) == F.col("token")) & (F.size("common") >= min_overlap)
    )
    return verified.withColumn("containment", F.size("common") / template_size)


def _with_phrases(docs: DataFrame, phrases: Sequence[tuple[str, str]]) -> DataFrame:
    words_col, matches_col, summary_col = unused_column_names(docs, 3)
    matches = [
        _find_phrase_matches(F.col(words_col), label, phrase)
        for label, text in phrases
        if (phrase := split_plain_words(text))
    ]
    empty_matches = F.array().cast("array<struct<start: long, label: string>>")
    docs = docs.withColumn(words_col, plain_words("text")).withColumn(
        matches_col, F.concat(empty_matches, *matches)
    )
    starts = F.col(matches_col)["start"]
    summary = F.struct(
        F.size(words_col).cast("long").alias("n_words"),
        F.size(matches_col).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.sort_array(F.array_distinct(F.col(matches_col)["label"])).alias(
            "base_labels"
        ),
    )
    return flatten_struct(
        docs.withColumn(summary_col, summary).drop(words_col, matches_col), summary_col
    )


def _find_phrase_matches(words: Column, label: str, phrase: list[str]) -> Column:
    """Return the ``start`` and ``label`` of every exact occurrence of the phrase."""

    def matches_at(start: Column) -> Column:
        return F.slice(words, start + 1, len(phrase)) == F.lit(phrase)

    # Most texts lack at least one of the words, and checking for that is cheaper than testing every position.
    has_all_words = F.forall(F.lit(phrase), lambda word: F.array_contains(words, word))
    starts = F.when(
        has_all_words, F.filter(F.sequence(F.lit(0), F.size(words) - 1), matches_at)
    ).otherwise(F.array())
    return F.transform(
        starts,
        lambda start: F.struct(
            start.cast("long").alias("start"), F.lit(label).alias("label")
        ),
    )
