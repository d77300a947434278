"""Predefined corpus queries. Each takes a Spark session and a directory of Parquet tables, and scans full tables."""

from collections.abc import Sequence
from datetime import datetime
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.llm.crf import LineCrf
from tallymart.llm.decontamination import find_contamination
from tallymart.llm.jaccard import similarity_classes
from tallymart.llm.licenses import scan_licenses
from tallymart.llm.likelihood import score_documents
from tallymart.llm.mixing import Source, mix_sources
from tallymart.llm.quality import fit_line_model, evaluate_quality
from tallymart.llm.repeats import remove_repeats
from tallymart.llm.token_counts import count_tokens
from tallymart.llm.vocabulary import Vocabulary
from tallymart.llm.warc_reader import read_warc
from tallymart.llm.warc_writer import extract_page_id, write_warc
from tallymart.operators.lineage import scratch_folder

# Fixed timestamp, because the pages table has no fetch time.
CRAWL_TIME = datetime(2025, 10, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def line_model(spark: SparkSession, data_dir: str) -> LineCrf:
    """Train the line classifier on the labelled documents in ``data_dir``."""
    return fit_line_model(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def rotating_weights(sources: Sequence[Source]) -> list[float]:
    """Return one weight per source, cycling through 5, 2 and 1."""
    return list(islice(cycle([5, 2, 1]), len(sources)))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count (5-word shingles, similarity threshold 0.8)."""
    return similarity_classes(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix of at most three epochs."""
    mixture = mix_sources(read_table(spark, data_dir, "documents"), rotating_weights)
    return mixture.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back, and return each record's metadata."""
    archive_dir = scratch_folder(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir, CRAWL_TIME)
    return read_warc(spark, archive_dir).select(
        extract_page_id(F.col("headers")["warc-record-id"]).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id(F.col("headers")["warc-refers-to"]).alias("refers_to"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license phrases and notices in each document."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    labels = [F.array_join(name, ",").alias(name) for name in ("base_labels", "labels")]
    return scanned.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", *labels, "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 50+ bytes across documents; report bytes removed and a hash of the remaining text."""
    deduplicated = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        whole_characters=False,
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(F.coalesce("text", F.lit(b"")), 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Count the unigram tokens in each document."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, Vocabulary.load(vocabulary_path)).select(
        "doc_id", "n_tokens"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filters."""
    evaluated = evaluate_quality(
        read_table(spark, data_dir, "documents"), line_model(spark, data_dir)
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "content_share"
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Compute each document's log probability, holding out 10% of the documents from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = score_documents(
        read_table(spark, data_dir, "documents"),
        Vocabulary.load(vocabulary_path),
        ~is_held_out,
    )
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-grams shared with the benchmark, and summarize the matching items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )
