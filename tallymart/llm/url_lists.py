"""Point-in-time filtering of captured URLs against the blocklists and allowlists active at fetch time.

A list is a changelog of timestamped entries. Each entry blocks, allows or removes a ``pattern`` under a
``category``, effective from ``listed_at``. A pattern is a domain, which also matches its subdomains, optionally
followed by whole path segments: ``example.org/ads`` matches ``https://www.example.org/ads/1`` but not
``example.org/adsl``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm.rows import flatten_struct, unused_column_names
from tallymart.operators.joins import skew_join
from tallymart.operators.lineage import materialize_as_table
from tallymart.operators.sliced_window import SlicedWindow

# In ascending priority, to break ties between entries with the same category, pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

# Matches an optional scheme and userinfo, the host (group 1), an optional port, and the path (group 2).
_URL_PATTERN = r"^\s*+(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?+(?:[^/?#]*@)?+(\[[^\]/]*\]|[^/?#:\s]*)(?::\d*)?([^?#\s]*)"
_MICROS_PER_DAY = 86_400_000_000


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Return each ``category``, ``pattern`` and ``action`` with its validity interval ``[valid_from, valid_to)``.

    An entry is valid until the next one with the same category and pattern; the latest has a null ``valid_to``.
    Patterns are normalized by stripping the scheme, port, query, leading ``*.`` and trailing slash. Entries are
    deduplicated, and a null category becomes an empty string. Entries with no host, no timestamp or an action
    outside ``ACTIONS`` are ignored.
    """
    host = F.regexp_replace(_extract_host(F.col("pattern")), r"^\*?\.", "")
    normalized = entries.filter(host != "").select(
        F.coalesce("category", F.lit("")).alias("category"),
        F.concat_ws("/", host, _extract_path_segments(F.col("pattern"))).alias(
            "pattern"
        ),
        F.col("listed_at").cast("timestamp").alias("valid_from"),
        F.array_position(F.lit(list(ACTIONS)), F.col("action"))
        .cast("int")
        .alias("strength"),
    )
    changes = normalized.filter("valid_from IS NOT NULL AND strength > 0").groupBy(
        "category", "pattern", "valid_from"
    )
    changes = changes.agg(
        F.element_at(F.lit(list(ACTIONS)), F.max("strength")).alias("action")
    )
    window = SlicedWindow(["category", "pattern"], ["valid_from"])
    intervals = window.with_next(window.slice(changes), "next", "valid_from").filter(
        "action != 'remove'"
    )
    return intervals.select(
        "category",
        "pattern",
        "action",
        "valid_from",
        F.col("next.valid_from").alias("valid_to"),
    )


def filter_urls(
    captures: DataFrame, entries: DataFrame, period_days: int = 90
) -> DataFrame:
    """Evaluate each capture's ``url`` against the entries active at its ``fetched_at``.

    Adds ``host``, ``blocked``, and the best match's ``rule`` (its pattern), ``category`` and ``listed_at``.
    Matching entries are ranked by longest domain, then longest path, then block before allow, then category in
    ascending order. Host matching is case-insensitive; path matching is case-sensitive.

    A capture with no matching entry, no host or no timestamp is not blocked and has a null rule. Duplicate rows
    get identical results. The range join is keyed on pattern and time bins of ``period_days``, so each capture is
    only compared with nearby intervals. The bin size does not affect the result.
    """
    intervals = materialize_as_table(validity_intervals(entries))
    parts = F.split("pattern", "/")
    n_labels = F.size(F.split(parts[0], r"\."))
    n_segments = F.size(parts) - 1
    max_depths = intervals.agg(F.max(n_labels), F.max(n_segments)).first()

    def to_period(timestamp_col: str) -> Column:
        return F.floor(F.unix_micros(timestamp_col) / (period_days * _MICROS_PER_DAY))

    capture_key = F.struct(
        "url", F.col("fetched_at").cast("timestamp").alias("fetched_at")
    )
    valid_captures = (
        captures.select(capture_key.alias("capture"))
        .select("capture", "capture.*")
        .dropna()
    )
    valid_captures = valid_captures.withColumn("period", to_period("fetched_at"))
    # Safe to collect: the number of distinct periods is bounded by the date range.
    periods = F.lit(
        sorted(valid_captures.agg(F.collect_set("period")).first()[0])
    ).cast("array<long>")
    first_period = to_period("valid_from")
    last_period = to_period("valid_to")
    overlapping_periods = F.filter(
        periods,
        lambda p: (p >= first_period) & (last_period.isNull() | (p <= last_period)),
    )
    # Materialize so that Spark has accurate size statistics when deciding whether to broadcast.
    binned_intervals = materialize_as_table(
        intervals.withColumn("period", F.explode(overlapping_periods))
    )
    candidates = _with_covering_patterns(
        valid_captures, max_depths[0] or 1, max_depths[1] or 0
    )
    matches = skew_join(
        candidates.drop("url"), binned_intervals, ["pattern", "period"]
    ).filter("valid_from <= fetched_at AND (valid_to IS NULL OR fetched_at < valid_to)")

    is_blocked = F.col("action") == "block"
    match_struct = F.struct(
        is_blocked.alias("blocked"),
        F.col("pattern").alias("rule"),
        "category",
        F.col("valid_from").alias("listed_at"),
    )
    key_col, match_col = unused_column_names(captures, 2)
    precedence = F.struct(-n_labels, -n_segments, ~is_blocked, "category")
    best_matches = matches.groupBy(F.col("capture").alias(key_col)).agg(
        F.min_by(match_struct, precedence).alias(match_col)
    )
    annotated = flatten_struct(
        captures.withColumn(key_col, capture_key)
        .join(best_matches, key_col, "left")
        .drop(key_col),
        match_col,
    )
    return annotated.withColumns(
        {
            "blocked": F.coalesce("blocked", F.lit(False)),
            "host": F.nullif(_extract_host(F.col("url")), F.lit("")),
        }
    )


def _extract_host(url: Column) -> Column:
    return F.rtrim(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit("."))


def _extract_path_segments(url: Column) -> Column:
    return F.array_remove(F.split(F.regexp_extract(url, _URL_PATTERN, 2), "/"), "")


def _with_covering_patterns(
    urls: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each ``url`` into one row per candidate ``pattern``, up to the given domain and path depths."""
    urls = urls.withColumns(
        {
            "labels": F.split(_extract_host(F.col("url")), r"\."),
            "segments": _extract_path_segments(F.col("url")),
        }
    )
    label_counts = F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(max_labels)))
    segment_counts = F.sequence(
        F.lit(0), F.least(F.size("segments"), F.lit(max_segments))
    )
    urls = urls.withColumn("n_labels", F.explode(label_counts)).withColumn(
        "n_segments", F.explode(segment_counts)
    )
    domain = F.array_join(F.slice("labels", -F.col("n_labels"), F.col("n_labels")), ".")
    pattern = F.concat_ws("/", domain, F.slice("segments", 1, F.col("n_segments")))
    return urls.withColumn("pattern", pattern).drop(
        "labels", "segments", "n_labels", "n_segments"
    )
