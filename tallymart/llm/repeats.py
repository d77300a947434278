"""Exact substring deduplication across documents, using suffix indexes built column by column.

A single corpus-wide index would need one iteration per byte of the longest text. Instead, documents are partitioned
into *blocks* and split into short fragments, which are routed to *shards* by anchor. Identical windows always reach
the same shard, whose index (see :mod:`tallymart.llm.bwt`) identifies the first document containing each window.

Each block sends two rounds of requests to the shards, and responses preserve the request order:

1. Find the anchors that also occur in other blocks. A fragment whose anchor occurs in no other document cannot be
   a duplicate. It is not sent, so text without duplicates costs four bytes per fragment.
2. Find the windows of the remaining fragments that also occur under a lower document id. Identical fragments are
   indexed once, under their lowest id.

Anchors and strings are deduplicated within each block before they are sent. To avoid skew, the fragments of a *hot*
anchor (``_CROWDED``), such as a common phrase in many contexts, are split into windows distributed across all shards.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymart.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    sizes_to_bounds,
    has_multiple_values,
    assign_shards,
    sum_by_group,
)
from tallymart.llm.bwt import MAX_LENGTH, build_index
from tallymart.llm.fragments import MAX_WINDOWS, Fragments, anchored_fragments
from tallymart.llm.rows import group_evenly_by, flatten_struct, unused_column_names
from tallymart.llm.storage import private_folder
from tallymart.llm.texts import Texts
from tallymart.operators.lineage import scratch_folder
from tallymart.sources.files import qualify_path

_MAX_WINDOW_BYTES = MAX_LENGTH - MAX_WINDOWS + 1
# Per-row overhead added to the text size when sizing blocks.
_ROW_BYTES = 64
_PARTS_PER_TASK = 4

_ALONE, _SHARED, _CROWDED = range(3)

_ANCHOR_REQUEST_SCHEMA = "shard int, block int, anchors binary, counts binary"
_WINDOW_REQUEST_SCHEMA = (
    "shard int, block int, strings binary, n_windows binary, doc_ids binary"
)
_RESPONSE_SCHEMA = "block int, shard int, topic string, answers binary"
_RESULT_SCHEMA = "text binary, n_bytes long, n_removed long, spans array<struct<start: long, stop: long>>"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    whole_characters: bool = True,
    block_bytes: int = 4 << 20,
    crowd_size: int = 50_000,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs in a document with a lower ``doc_id``.

    Matching uses the original texts, and repeats within a single document are preserved. ``text`` is replaced with
    the remaining text. Adds ``n_bytes`` (the original size), ``n_removed`` and ``spans`` (the maximal removed byte
    ranges). With ``whole_characters``, partially matched characters are preserved; otherwise ``text`` is binary.

    Null texts stay null. Rows with a null id are excluded from matching, and rows with the same id are not
    deduplicated against each other. ``block_bytes`` sizes the blocks and shards, which need about 30 times as much
    memory. An anchor with over ``crowd_size`` fragments is treated as a hot key. Neither setting affects the result.
    """
    if not 1 <= min_bytes <= _MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be between 1 and {_MAX_WINDOW_BYTES}")
    spark = docs.sparkSession
    total_bytes = (
        docs.select(F.sum(F.zeroifnull(F.octet_length("text")) + _ROW_BYTES)).first()[0]
        or 0
    )
    scratch_dir = qualify_path(spark, scratch_folder(spark, "suffixes"))
    search = _RepeatSearch(
        min_bytes,
        whole_characters,
        total_bytes // block_bytes + 1,
        crowd_size,
        scratch_dir,
    )

    # Pass input columns through under positional names, blanking the original text to avoid shuffling two copies.
    aliases = [f"column_{i}" for i in range(len(docs.columns))]
    doc_id_col, text_col, result_col = unused_column_names(docs, 3)
    df = docs.withColumns(
        {
            doc_id_col: F.col("doc_id").cast("long"),
            text_col: F.col("text"),
            "text": F.lit(""),
        }
    )
    deduplicated = flatten_struct(
        search.run(df.toDF(*aliases, "doc_id", "text")).toDF(*docs.columns, result_col),
        result_col,
    )
    return (
        deduplicated.withColumn("text", F.col("text").cast("string"))
        if whole_characters
        else deduplicated
    )


@dataclass(frozen=True)
class _RepeatSearch:
    """The deduplication query plan and the steps run on each of its ``n_parts`` blocks and ``n_parts`` shards."""

    window: int
    whole_characters: bool
    n_parts: int
    crowd_size: int
    folder: str

    def run(self, df: DataFrame) -> DataFrame:
        """Deduplicate the texts, replacing ``doc_id`` and ``text`` with a ``result`` struct."""
        schema = (
            df.drop("doc_id", "text")
            .schema.toNullable()
            .add("result", StructType.fromDDL(_RESULT_SCHEMA))
        )
        # All three passes use the same grouping, so Spark shuffles the texts only once.
        blocks = self._by(
            "block",
            df.withColumn(
                "block", F.pmod(F.hash("doc_id", "text"), F.lit(self.n_parts))
            ),
        )
        # Wrap the methods in lambdas, because Spark would count a bound method's `self` as an argument.
        anchor_requests = blocks.applyInArrow(
            lambda rows: self.ask_about_anchors(rows), _ANCHOR_REQUEST_SCHEMA
        )
        anchor_responses = self._by("shard", anchor_requests).applyInArrow(
            lambda requests: self.answer_about_anchors(requests), _RESPONSE_SCHEMA
        )
        cogrouped = blocks.cogroup(self._by("block", anchor_responses))
        window_requests = cogrouped.applyInArrow(
            lambda rows, responses: self.ask_about_windows(rows, responses),
            _WINDOW_REQUEST_SCHEMA,
        )
        window_responses = self._by("shard", window_requests).applyInArrow(
            lambda requests: self.answer_about_windows(requests), _RESPONSE_SCHEMA
        )
        cogrouped = blocks.cogroup(
            self._by("block", anchor_responses.union(window_responses))
        )
        return cogrouped.applyInArrow(
            lambda rows, responses: self.cut(rows, responses).cast(
                to_arrow_schema(schema)
            ),
            schema,
        )

    def ask_about_anchors(self, rows: pa.Table) -> pa.Table:
        anchors, counts = np.unique(
            _Block(self, rows).fragments.routes, return_counts=True
        )
        routing, bounds = self._address(rows, anchors)
        # A 32-bit hash is enough within a shard: a collision only causes a fragment to be sent unnecessarily.
        columns = {"anchors": anchors.astype("<u4"), "counts": counts.astype("<u4")}
        return pa.table(
            routing
            | {
                name: to_binary_array(values, bounds)
                for name, values in columns.items()
            }
        )

    def answer_about_anchors(self, requests: pa.Table) -> pa.Table:
        anchors = Texts.of(requests["anchors"])
        _, anchor_indices, n_blocks = np.unique(
            anchors.data.view("<u4"), return_inverse=True, return_counts=True
        )
        n_fragments = np.bincount(
            anchor_indices, Texts.of(requests["counts"]).data.view("<u4")
        )
        anchor_status = np.select(
            [n_fragments > self.crowd_size, n_blocks > 1], [_CROWDED, _SHARED], _ALONE
        )
        return _build_responses(
            requests,
            "anchors",
            anchor_status.astype(np.uint8)[anchor_indices],
            anchors.bounds // 4,
        )

    def ask_about_windows(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        strings = _Candidates(_Block(self, rows), responses).questions
        routing, bounds = self._address(rows, strings.routes)
        matrix, valid_mask = strings.matrix()
        data = matrix[valid_mask]
        compressor = zstandard.ZstdCompressor(level=1)
        compressed = [
            compressor.compress(data[start:stop])
            for start, stop in pairwise(sizes_to_bounds(strings.lengths)[bounds])
        ]
        columns = {
            "strings": pa.array(compressed, pa.binary()),
            "n_windows": to_binary_array(strings.n_windows.astype(np.uint8), bounds),
            "doc_ids": to_binary_array(strings.doc_ids, bounds),
        }
        return pa.table(routing | columns)

    def answer_about_windows(self, requests: pa.Table) -> pa.Table:
        data = b"".join(
            map(
                zstandard.ZstdDecompressor().decompress, requests["strings"].to_pylist()
            )
        )
        packed_counts = Texts.of(requests["n_windows"])
        n_windows = packed_counts.data.astype(np.int64)
        starts = sizes_to_bounds(n_windows + self.window - 1)[:-1]
        doc_ids = Texts.of(requests["doc_ids"]).data.view(np.int64)
        fragments = Fragments(
            np.frombuffer(data, np.uint8),
            self.window,
            starts,
            n_windows,
            doc_ids,
            starts,
        )
        strings, codes = fragments.distinct()
        # After deduplicating the strings, many anchors belong to a single document and need no indexing.
        anchor_indices = np.unique(strings.anchors(), return_inverse=True)[1]
        shared_indices = np.flatnonzero(
            has_multiple_values(anchor_indices, strings.doc_ids)[anchor_indices]
        )
        masks = np.zeros(len(strings), "<u4")
        if len(shared_indices):
            masks[shared_indices] = self._repeated(strings[shared_indices])
        return _build_responses(
            requests,
            "windows",
            fragments.inherit(strings, codes, masks),
            packed_counts.bounds,
        )

    def cut(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = _Block(self, rows)
        texts = block.texts
        starts, stops = _merge_windows(
            texts, _Candidates(block, responses).repeated_windows(), self.window
        )
        if self.whole_characters:
            starts, stops = _align_to_char_boundaries(texts, starts, stops)
        span_bounds = starts.searchsorted(texts.bounds)
        n_bytes = np.diff(texts.bounds)
        n_removed = sum_by_group(stops - starts, span_bounds)
        remaining_bytes = Texts.of(
            texts.pieces(np.append(0, stops), np.append(starts, len(texts.data)))
        ).data
        text_offsets = np.repeat(texts.bounds[:-1], np.diff(span_bounds))
        has_text = block.rows["text"].is_valid().combine_chunks()
        result = to_struct_array(
            text=pc.if_else(
                has_text,
                to_binary_array(remaining_bytes, sizes_to_bounds(n_bytes - n_removed)),
                None,
            ),
            n_bytes=n_bytes,
            n_removed=n_removed,
            spans=to_list_array(
                to_struct_array(start=starts - text_offsets, stop=stops - text_offsets),
                span_bounds,
            ),
        )
        return block.rows.drop_columns(["doc_id", "text", "block"]).append_column(
            "result", result
        )

    def _by(self, partition_col: str, df: DataFrame) -> GroupedData:
        n_tasks = max(
            self.n_parts // _PARTS_PER_TASK,
            df.sparkSession.sparkContext.defaultParallelism,
        )
        return group_evenly_by(df, partition_col, min(n_tasks, self.n_parts))

    def _address(
        self, rows: pa.Table, routing_keys: np.ndarray
    ) -> tuple[dict, np.ndarray]:
        """Return the routing columns and per-shard bounds for a block's requests, which must be in shard order."""
        shards, sizes = np.unique(
            assign_shards(routing_keys, self.n_parts), return_counts=True
        )
        return {
            "shard": shards,
            "block": pa.repeat(rows["block"][0], len(shards)),
        }, sizes_to_bounds(sizes)

    def _repeated(self, strings: Fragments) -> np.ndarray:
        """Return a bitmask per string marking the windows that also occur under a lower document id.

        Adjacent suffixes share a window if their longest common prefix (LCP) is at least the window length.
        """
        with private_folder(self.folder) as temp_dir:
            index = build_index(strings.matrix()[0], strings.lengths, temp_dir)
        depth = int(strings.n_windows.max())
        valid_mask = np.arange(depth) < strings.n_windows[:, None]
        intervals = np.cumsum(index.lcp < self.window, dtype=np.int32)[
            index.suffix_rows(depth)[valid_mask]
        ]
        doc_ids = np.repeat(strings.doc_ids, strings.n_windows)
        min_doc_ids = np.full(intervals.max() + 1, doc_ids.max())
        np.minimum.at(min_doc_ids, intervals, doc_ids)
        is_duplicate = np.zeros((len(strings), MAX_WINDOWS), bool)
        is_duplicate[:, :depth][valid_mask] = min_doc_ids[intervals] < doc_ids
        return np.packbits(is_duplicate, bitorder="little").view("<u4")


class _Block:
    """A block's rows, sorted so that every pass sees the same order, with null ids last."""

    def __init__(self, search: _RepeatSearch, rows: pa.Table):
        self.search = search
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])

    @cached_property
    def texts(self) -> Texts:
        return Texts.of(self.rows["text"])

    @cached_property
    def fragments(self) -> Fragments:
        doc_ids = self.rows["doc_id"].drop_null().to_numpy()
        return anchored_fragments(
            Texts.of(self.rows["text"][: len(doc_ids)]), doc_ids, self.search.window
        )


class _Candidates:
    """A block's candidate duplicate fragments and the distinct strings that represent them in shard requests."""

    def __init__(self, block: _Block, responses: pa.Table):
        self.answers = responses.sort_by("shard")
        anchor_status = self._told("anchors")
        all_fragments = block.fragments
        anchors, anchor_indices = np.unique(all_fragments.routes, return_inverse=True)
        is_shared = (anchor_status != _ALONE) | has_multiple_values(
            anchor_indices, all_fragments.doc_ids
        )

        self.fragments = all_fragments[np.flatnonzero(is_shared[anchor_indices])]
        self.strings, self.string_codes = self.fragments.distinct()
        has_hot_anchor = np.isin(
            self.strings.routes, anchors[anchor_status == _CROWDED]
        )
        self.parts, self.parents, self.offsets = self.strings.split(has_hot_anchor)
        requests, codes = self.parts.distinct()
        shard_order = np.argsort(
            assign_shards(requests.routes, block.search.n_parts), kind="stable"
        )
        self.questions = requests[shard_order]
        self.question_codes = np.argsort(shard_order)[codes]

    def repeated_windows(self) -> np.ndarray:
        """Return the ascending start offsets of windows that also occur under a lower document id."""
        part_masks = self.parts.inherit(
            self.questions, self.question_codes, self._told("windows").view("<u4")
        )
        string_masks = np.zeros(len(self.strings), np.int64)
        np.add.at(string_masks, self.parents, part_masks << self.offsets)
        masks = self.fragments.inherit(self.strings, self.string_codes, string_masks)
        set_bits = np.flatnonzero(
            np.unpackbits(masks.view(np.uint8), bitorder="little").view(bool)
        )
        fragment_indices, offsets = np.divmod(set_bits, MAX_WINDOWS)
        return self.fragments.starts[fragment_indices] + offsets

    def _told(self, topic: str) -> np.ndarray:
        return Texts.of(
            self.answers["answers"].filter(pc.equal(self.answers["topic"], topic))
        ).data


def _build_responses(
    requests: pa.Table, topic: str, values: np.ndarray, bounds: np.ndarray
) -> pa.Table:
    table = requests.select(["block", "shard"]).append_column(
        "topic", pa.repeat(topic, len(requests))
    )
    return table.append_column("answers", to_binary_array(values, bounds))


def _merge_windows(
    texts: Texts, window_starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent windows within each text."""
    is_boundary = np.ones(len(window_starts) + 1, bool)
    is_boundary[1:-1] = np.diff(window_starts) > width
    is_boundary[window_starts.searchsorted(texts.bounds)] = True
    return window_starts[is_boundary[:-1]], window_starts[is_boundary[1:]] + width


def _align_to_char_boundaries(
    texts: Texts, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Shrink spans to UTF-8 character boundaries. A character has at most three continuation bytes."""
    is_continuation = np.append(texts.data & 0xC0 == 0x80, False)
    is_continuation[texts.bounds] = False
    for _ in range(3):
        starts = starts + is_continuation[starts]
        stops = stops - is_continuation[stops]
    return starts[starts < stops], stops[starts < stops]
