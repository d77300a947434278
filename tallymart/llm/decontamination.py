"""Find benchmark passages in documents with a prefix-filtered set similarity join.

Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", WWW 2008. A *window* of an item's words is
a set of shingles, each with its offset. A document matches the window where a span of the same length contains
enough of them. If k of n shingles are required, the span must contain one of any n - k + 1. So only the rarest
n - k + 1, the window's *prefix*, are joined with the documents; for full containment that is a single shingle.

Neither side has to be small. Bloom filters drop non-matching shingles before both shuffles.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_bounds,
    expand_groups,
)
from tallymart.llm.bloom import BloomFilter
from tallymart.llm.rows import (
    KEY_FIELD,
    attach,
    keyed_texts,
    map_chunks,
    with_text_metrics,
)
from tallymart.llm.texts import PLAIN_WORD_PATTERN, Texts, Words, plain_words
from tallymart.operators.joins import skew_join
from tallymart.operators.lineage import materialize_as_table

_PROBE_SCHEMA = f"{KEY_FIELD}, n_words long, place long, shingle long, context_start long, context string"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    containment: float = 1.0,
    min_hit_ratio: float = 0.05,
    shingle_words: int = 3,
) -> DataFrame:
    """Measure each document's overlap with the items of ``benchmark``, which has ``item_id`` and ``text``.

    Words are runs of letters and digits, with A to Z lower-cased. A window is ``window_words`` consecutive words
    of an item, or all of a shorter item. It matches where a document has at least a ``containment`` fraction of its
    shingles at the same relative offsets; 1 requires the exact word sequence. Words in a match count as *hits*.

    Adds ``n_words``, ``n_hit``, ``hit_spans`` (merged word ranges), the sorted matching ``item_ids``, and
    ``contaminated``: the fraction of words hit is nonzero and at least ``min_hit_ratio``. Null text is treated as
    empty on both sides. Duplicate items count once. An item with a null id produces hits but is not listed.
    """
    hits = (
        window_occurrences(docs, benchmark, window_words, containment, shingle_words)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    # If the materialized hits are small enough, Spark broadcasts them and avoids shuffling the documents.
    hits = materialize_as_table(
        hits.select("key", "item_ids", _merge_spans(F.col("spans")).alias("hit_spans"))
    )
    result = attach(
        with_text_metrics(
            docs, lambda texts: {"n_words": _tokenize(texts).counts}, "n_words long"
        ),
        hits,
    )
    result = result.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("hit_spans", "item_ids")}
    )
    result = result.withColumn(
        "n_hit",
        F.expr("aggregate(hit_spans, 0L, (n, span) -> n + span.stop - span.start)"),
    )
    threshold = Fraction(str(min_hit_ratio))
    n_hit = F.col("n_hit")
    meets_threshold = (
        n_hit * threshold.denominator >= F.col("n_words") * threshold.numerator
    )
    return result.withColumn("contaminated", (n_hit > 0) & meets_threshold)


def window_occurrences(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    containment: float = 1.0,
    shingle_words: int = 3,
) -> DataFrame:
    """Return the row ``key``, word range (``start`` to ``stop``) and ``item_id`` of every window match."""
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    # Materialize the windows so Spark has accurate size statistics when deciding whether to broadcast them.
    windows = materialize_as_table(_item_windows(benchmark, window_words))
    shingles = materialize_as_table(
        map_chunks(
            windows.select(F.col("window").alias("text")).distinct(),
            partial(_window_shingles, shingle_words, Fraction(str(containment))),
            "window string, size long, width long, needed long, offset long, shingle long",
        )
    )
    widths = [row.width for row in shingles.select("width").distinct().collect()] or [
        shingle_words
    ]
    prefixes = materialize_as_table(_prefixes(shingles, docs, widths))
    probes = map_chunks(
        keyed_texts(docs),
        partial(_build_probes, _build_bloom_filter(prefixes), widths, window_words),
        _PROBE_SCHEMA,
    )

    # Derive the window's start from the shingle's offset, and drop candidates that extend outside the document.
    candidates = skew_join(probes, prefixes, "shingle").withColumn(
        "start", F.col("place") - F.col("offset")
    )
    candidates = candidates.withColumn("stop", F.col("start") + F.col("size")).filter(
        "start >= 0 AND stop <= n_words"
    )
    verified = candidates.filter(_count_aligned_shingles() >= F.col("needed")).select(
        "key", "start", "stop", "window"
    )
    return skew_join(verified.distinct(), windows, "window").drop("window")


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct (``item_id``, ``window``) pairs, with each window's words joined by spaces."""
    items = benchmark.select("item_id", plain_words("text").alias("words")).filter(
        F.size("words") > 0
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, window_words), " ")
    )
    return items.select("item_id", F.explode(windows).alias("window")).distinct()


def _prefixes(shingles: DataFrame, docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Select each window's rarest shingles, ranked by frequency in all documents and then in all windows."""
    counts = map_chunks(
        docs.select("text"),
        partial(_count_shingles, _build_bloom_filter(shingles), widths),
        "shingle long, n long",
    )
    frequencies = (
        counts.union(shingles.select("shingle", F.lit(0)))
        .groupBy("shingle")
        .agg(
            F.sum("n").alias("in_docs"), F.count_if(F.col("n") == 0).alias("in_windows")
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("window").orderBy(
            "in_docs", "in_windows", "shingle", "offset"
        )
    )
    n_shingles = F.col("size") - F.col("width") + 1
    ranked = skew_join(shingles, frequencies, "shingle").withColumn("rank", rank)
    return ranked.filter(F.col("rank") <= n_shingles - F.col("needed") + 1).select(
        *shingles.columns
    )


def _build_bloom_filter(shingles: DataFrame) -> BloomFilter:
    return BloomFilter.of(shingles.select("shingle"))


def _count_aligned_shingles() -> Column:
    """Count the window's shingles that match the document at their offsets, comparing words rather than hashes."""
    doc_words = F.slice(
        F.split("context", " "),
        F.col("start") - F.col("context_start") + 1,
        F.col("size"),
    )
    word_matches = F.zip_with(
        doc_words,
        F.split("window", " "),
        lambda doc_word, item_word: doc_word == item_word,
    )

    def accumulate(acc: Column, is_match: Column) -> Column:
        run = F.when(is_match, acc["run"] + 1).otherwise(0)
        return F.struct(
            run.alias("run"),
            (acc["found"] + (run >= F.col("width")).cast("int")).alias("found"),
        )

    return F.aggregate(
        word_matches,
        F.struct(F.lit(0).alias("run"), F.lit(0).alias("found")),
        accumulate,
    )["found"]


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans within each row. The spans must be sorted."""

    @F.arrow_udf("array<struct<start: long, stop: long>>")
    def merge_spans_udf(rows: pa.Array) -> pa.Array:
        starts, stops = (field.to_numpy() for field in rows.flatten().flatten())
        # Put the row index in the high bits so spans from different rows never merge.
        row_offsets = np.repeat(np.arange(len(rows)), rows.value_lengths()) << 32
        max_stops = np.maximum.accumulate(row_offsets + stops)
        is_start = np.append(True, (row_offsets + starts)[1:] > max_stops[:-1])
        merged = to_struct_array(
            start=starts[is_start],
            stop=(max_stops - row_offsets)[np.roll(is_start, -1)],
        )
        return to_list_array(
            merged, (row_offsets[is_start] >> 32).searchsorted(np.arange(len(rows) + 1))
        )

    return merge_spans_udf(spans)


def _tokenize(texts: pa.Array) -> Words:
    return Texts.of(texts).lowered().words(PLAIN_WORD_PATTERN)


def _window_shingles(
    width: int, containment: Fraction, windows: pa.RecordBatch
) -> dict:
    words = _tokenize(windows["text"])
    parts = []
    for shingle_width in np.unique(np.minimum(words.counts, width)).tolist():
        hashes, bounds = words.shingle_hashes(shingle_width)
        window_idx, offset = expand_groups(np.diff(bounds))
        matches_width = np.minimum(words.counts, width)[window_idx] == shingle_width
        parts.append(
            np.stack([window_idx, offset, hashes.view(np.int64)])[:, matches_width]
        )
    window_idx, offset, shingle = np.hstack(parts)
    sizes = words.counts[window_idx]
    widths = np.minimum(sizes, width)
    min_matches = np.array(
        [math.ceil(containment * n) for n in range(sizes.max() + 1)]
    )[sizes - widths + 1]
    columns = {
        "size": sizes,
        "width": widths,
        "needed": min_matches,
        "offset": offset,
        "shingle": shingle,
    }
    return {"window": windows["text"].take(window_idx)} | columns


def _filter_shingles(
    wanted: BloomFilter, widths: Sequence[int], words: Words
) -> Iterator[np.ndarray]:
    """For each width, yield the text index, word position and hash of the shingles that pass the Bloom filter."""
    for width in widths:
        hashes, bounds = words.shingle_hashes(width)
        matches = wanted.passing(hashes)
        text_idx = bounds.searchsorted(matches, side="right") - 1
        yield np.stack(
            [text_idx, matches - bounds[text_idx], hashes[matches].view(np.int64)]
        )


def _count_shingles(
    wanted: BloomFilter, widths: Sequence[int], rows: pa.RecordBatch
) -> dict:
    shingles, counts = np.unique(
        np.hstack(list(_filter_shingles(wanted, widths, _tokenize(rows["text"]))))[2],
        return_counts=True,
    )
    return {"shingle": shingles, "n": counts}


def _build_probes(
    wanted: BloomFilter, widths: Sequence[int], reach: int, rows: pa.RecordBatch
) -> dict:
    """Return the shingles that may be in a prefix, each with the surrounding words that a window could cover."""
    words = _tokenize(rows["text"])
    text_idx, position, shingle = np.hstack(
        list(_filter_shingles(wanted, widths, words))
    )
    starts = np.maximum(position - reach + 1, 0)
    stops = np.minimum(position + reach, words.counts[text_idx])
    probe_idx, offset = expand_groups(stops - starts)
    context_words = (
        words.values()
        .take((words.bounds[text_idx] + starts)[probe_idx] + offset)
        .cast(pa.binary())
    )
    context = pc.binary_join(
        to_list_array(context_words, sizes_to_bounds(stops - starts)), b" "
    ).view(pa.string())
    columns = {
        "n_words": words.counts[text_idx],
        "place": position,
        "shingle": shingle,
        "context_start": starts,
    }
    return {"key": rows["key"].take(text_idx)} | columns | {"context": context}
