"""Quality filtering: classify each line as content or boilerplate, and keep documents that are mostly content."""

from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.arrays import to_list_array, sizes_to_bounds, sum_by_group
from tallymart.llm.crf import BOILERPLATE, CONTENT, LineCrf
from tallymart.llm.line_features import FEATURES, Lines
from tallymart.llm.rows import map_chunks, with_text_metrics
from tallymart.llm.texts import Texts

_SEQUENCE_LINES = 32

_RESULT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    boilerplate_lines array<long>, content_share double
"""


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = 2_000,
    sample_lines: int = 100_000,
) -> LineCrf:
    """Train the line classifier from ``labels``, where ``quality`` is 1 for good documents and 0 for low-quality ones.

    Training uses at most ``sample_documents`` labelled ids, sampled by hash, and at most ``sample_lines`` of their
    lines, lowest line numbers first. Each line inherits its document's label. Documents are concatenated in hash
    order, so the CRF also sees transitions between content and boilerplate.

    Labels with a null id or quality are ignored, and an id with multiple labels uses the lowest. If there are no
    labelled lines, the model classifies every line as content.
    """
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(
        "doc_id"
    )
    sampled_labels = (
        labels_by_doc.agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_documents)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    label = F.when(F.col("quality") > 0, CONTENT).otherwise(BOILERPLATE)
    texts = texts.select(
        F.xxhash64("doc_id", "text").alias("document"), label.alias("label"), "text"
    )
    lines = map_chunks(
        texts,
        _labelled_lines,
        "document long, label int, line long, features array<double>",
    )
    sample = lines.orderBy("line", "document").limit(sample_lines).toArrow()
    sample = sample.sort_by([("document", "ascending"), ("line", "ascending")])

    # Pad the last sequence by wrapping around to the start of the sample.
    shape = (-(-len(sample) // _SEQUENCE_LINES), _SEQUENCE_LINES)
    features = np.resize(
        sample["features"].combine_chunks().flatten().to_numpy(),
        (*shape, len(FEATURES)),
    )
    return LineCrf.fit(features, np.resize(sample["label"].to_numpy(), shape))


def evaluate_quality(
    docs: DataFrame,
    model: LineCrf,
    min_content_share: float = 0.5,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to each document without a shuffle.

    Words are split on whitespace and lines on line feeds; blank lines are skipped. The metrics are ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (duplicates of an earlier line), ``n_repeat_words`` (words in an
    8-gram that repeats within the text), ``boilerplate_lines`` (line numbers), and ``content_share`` (the
    fraction of words outside boilerplate lines).

    ``base_failed`` flags documents with too few words or too many repeated words. A document is kept if it passes
    both checks and meets ``min_content_share``. A null or empty text has all metrics 0 and is not kept.
    """
    with_metrics = with_text_metrics(
        docs, partial(_compute_metrics, model), _RESULT_SCHEMA
    )
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    passes_filters = ~base_failed & (F.col("content_share") >= min_content_share)
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": passes_filters}
    )


def _labelled_lines(rows: pa.RecordBatch) -> dict:
    lines = Lines.of(Texts.of(rows["text"]))
    doc_columns = {
        name: np.repeat(rows[name].to_numpy(), np.diff(lines.bounds))
        for name in ("document", "label")
    }
    features = to_list_array(
        lines.features().ravel(), np.arange(len(lines.numbers) + 1) * len(FEATURES)
    )
    return doc_columns | {"line": lines.numbers, "features": features}


def _compute_metrics(model: LineCrf, texts: pa.Array) -> dict:
    lines = Lines.of(Texts.of(texts))
    scores = (lines.features() * model.weights).sum(axis=1).tolist()
    labels = chain.from_iterable(
        model.decode(scores[start:stop]) for start, stop in pairwise(lines.bounds)
    )
    is_boilerplate = np.fromiter(labels, np.int8) == BOILERPLATE
    n_words = lines.per_text("words")
    return {
        "n_words": n_words,
        "word_chars": lines.per_text("characters"),
        "n_symbols": lines.per_text("symbols"),
        "n_dup_lines": lines.per_text("seen_before"),
        "n_repeat_words": lines.per_text("repeat_words"),
        "boilerplate_lines": to_list_array(
            lines.numbers[is_boilerplate],
            sizes_to_bounds(sum_by_group(is_boilerplate, lines.bounds)),
        ),
        "content_share": sum_by_group(
            lines.counts["words"] * ~is_boilerplate, lines.bounds
        )
        / np.maximum(n_words, 1),
    }
