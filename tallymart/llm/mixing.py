"""Mix sources to target weights by allocating fixed-size token blocks with Sainte-Lague apportionment.

1. Each source's documents are concatenated in a seeded random order, once per allowed *epoch*, and the resulting
   stream is split into fixed-size blocks. Tokens are whitespace-delimited words.
2. Each output block is a *seat* in the apportionment, allocated in turn to the source with the highest quotient.
   Consecutive seats form a shard, so every shard and range of shards has integer quotas close to the target weights.
3. Each source's blocks are sampled in a seeded random order, exhausting one epoch before starting the next.

Only document sizes are shuffled until the texts are requested, and no task processes an entire source.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.apportionment import allocate_capped_shares, sainte_lague
from tallymart.llm.rows import (
    lookup_documents,
    row_key,
    flatten_struct,
    unused_column_names,
)
from tallymart.llm.texts import SPACED_WORD_PATTERN
from tallymart.operators.joins import skew_join
from tallymart.operators.lineage import materialize_as_table
from tallymart.operators.sliced_window import SlicedWindow

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]

# The table of sources is held in memory and broadcast.
MAX_SOURCES = 100_000
# Reduce the block size until the smallest target spans _BLOCKS_PER_TARGET blocks or the mix reaches _MAX_SHRUNK_BLOCKS.
_BLOCKS_PER_TARGET = 100
_MAX_SHRUNK_BLOCKS = 1_000_000
# A prime larger than any block count, so modular multiplication by it permutes the block indices.
_STRIDE = 2**61 - 1


@dataclass(frozen=True)
class Mixture:
    """Sampling plan for a data mixture.

    ``documents`` has one row per input row: ``doc_id``, ``source``, ``size``, the source's ``source_size`` and
    ``target``, and ``taken``, the tokens sampled across all epochs. ``quotas`` holds ``n_blocks`` per ``shard``
    and ``source``. ``pieces`` maps each document segment (``key``, ``first_token``, ``n_tokens``) to its output
    location (``shard``, ``block``, ``position``).
    """

    block_tokens: int
    documents: DataFrame
    quotas: DataFrame
    pieces: DataFrame

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return one row per segment, with its document's columns and only the segment's words as ``text``."""
        segment_col, words_col = unused_column_names(docs, 2)
        segments = F.collect_list(F.struct(*self.pieces.drop("key").columns))
        df = lookup_documents(
            docs, self.pieces.groupBy("key").agg(segments.alias(segment_col))
        )
        df = df.withColumn(
            words_col,
            F.regexp_extract_all("text", F.lit(rf"{SPACED_WORD_PATTERN}\s*"), 0),
        )
        df = flatten_struct(
            df.withColumn(segment_col, F.explode(segment_col)), segment_col
        )
        text = F.array_join(
            F.slice(words_col, F.col("first_token") + 1, F.col("n_tokens")), ""
        )
        return df.withColumn("text", text).drop(words_col)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mixture:
    """Plan a mix of ``budget_share`` times the total token count, divided among ``source`` values by ``weights``.

    ``weights`` is either a mapping, where missing sources have weight 0, or a function of the sorted list of
    sources. Null is treated as a regular source and sorts last. Each target is capped at ``max_epochs`` times its
    source's size, and no document is sampled more than ``max_epochs`` times; the excess is redistributed to the
    other sources by weight. Each source ends up within about one block of its target. For a small corpus, the
    block size is reduced to limit this error.

    Null and empty texts have size 0 and are never sampled. Duplicate rows count as separate documents. The result
    is deterministic for the same rows and seed. Raises ``ValueError`` for more than ``MAX_SOURCES`` sources.
    """
    size = F.zeroifnull(F.regexp_count("text", F.lit(SPACED_WORD_PATTERN))).cast("long")
    doc_sizes = materialize_as_table(
        docs.select(row_key().alias("key"), "source", size.alias("size"))
    )
    names, sizes = _source_sizes(doc_sizes)
    source_weights = np.array(
        (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        ),
        float,
    )
    if not (np.isfinite(source_weights) & (source_weights >= 0)).all():
        raise ValueError("weights must be finite and not negative")
    targets = allocate_capped_shares(
        source_weights, max_epochs * sizes, budget_share * sizes.sum()
    )
    block_size = _block_size(targets, block_tokens)
    columns = {
        "source": pa.array(names, pa.string()),
        "party": np.arange(len(names)),
        "source_size": sizes,
    }
    sources = F.broadcast(
        docs.sparkSession.createDataFrame(pa.table(columns | {"target": targets}))
    )

    caps = max_epochs * sizes // block_size
    n_seats = min(round(targets.sum() / block_size), int(caps[targets > 0].sum()))
    quotas = docs.sparkSession.range(math.ceil(n_seats / shard_blocks)).mapInArrow(
        partial(_compute_shard_quotas, targets, caps, n_seats, shard_blocks),
        "shard long, party long, n_blocks long, first_seat long, first_block long",
    )
    quotas = quotas.join(sources, "party")
    doc_offsets = _with_token_offsets(doc_sizes, sources, seed)
    # Spark's size estimates ignore explode, so without the hint it would broadcast a row for every block.
    assignments = _assign_shard_blocks(quotas, block_size, seed).hint("merge")
    segments = skew_join(
        _split_into_blocks(doc_offsets, max_epochs, block_size),
        assignments,
        ["party", "cut"],
    )

    # Source and offset uniquely identify a non-empty document.
    sampled_counts = segments.groupBy("party", "offset", "size").agg(
        F.sum("n_tokens").alias("taken")
    )
    documents = doc_offsets.join(
        sampled_counts, ["party", "offset", "size"], "left"
    ).select(
        "key.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
    )
    segments = segments.select(
        "key",
        "source",
        "shard",
        "block",
        "position",
        "epoch",
        "first_token",
        "n_tokens",
    )
    return Mixture(
        block_size, documents, quotas.select("shard", "source", "n_blocks"), segments
    )


def _source_sizes(doc_sizes: DataFrame) -> tuple[list[Source], np.ndarray]:
    rows = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("size"))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    rows.sort(key=lambda row: (row.source is None, row.source))
    return [row.source for row in rows], np.array(
        [row["size"] for row in rows], np.int64
    )


def _block_size(targets: np.ndarray, max_size: int) -> int:
    preferred_size = (
        targets.min(where=targets > 0, initial=math.inf) / _BLOCKS_PER_TARGET
    )
    return int(
        min(max_size, max(1, preferred_size, targets.sum() / _MAX_SHRUNK_BLOCKS))
    )


def _compute_shard_quotas(
    targets: np.ndarray,
    caps: np.ndarray,
    n_seats: int,
    shard_blocks: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each shard's quotas independently, as the difference in cumulative allocation before and after it."""
    for batch in batches:
        for shard in batch["id"].to_pylist():
            before, after = (
                sainte_lague(targets, caps, min(n * shard_blocks, n_seats))
                for n in (shard, shard + 1)
            )
            source_ids = np.flatnonzero(after > before)
            quotas = (after - before)[source_ids]
            columns = {
                "n_blocks": quotas,
                "first_seat": before[source_ids],
                "first_block": np.cumsum(quotas) - quotas,
            }
            yield pa.record_batch(
                {"shard": np.full(len(source_ids), shard), "party": source_ids}
                | columns
            )


def _with_token_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Add source statistics and the ``offset`` of each document's first token in its source's stream."""
    df = doc_sizes.withColumnRenamed("source", "own").join(
        sources, F.col("own").eqNullSafe(F.col("source"))
    )
    window = SlicedWindow(["party"], ["lot", "key"])
    sliced = window.slice(
        df.select("party", F.xxhash64(F.lit(seed), "key").alias("lot"), "key", "size")
    )
    running_totals = window.with_sums(sliced, size=F.col("size"))
    offsets = running_totals.select(
        "party", "key", "size", (F.col("running_size") - F.col("size")).alias("offset")
    )
    return materialize_as_table(offsets).join(sources, "party")


def _split_into_blocks(
    doc_offsets: DataFrame, n_epochs: int, block_size: int
) -> DataFrame:
    """Split documents into segments at block boundaries for each epoch. ``cut`` is the source block's index."""
    df = doc_offsets.filter("size > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(n_epochs - 1)))
    )
    df = df.withColumn("start", F.col("epoch") * F.col("source_size") + F.col("offset"))
    df = df.withColumn(
        "cut",
        F.expr(
            f"explode(sequence(start DIV {block_size}, (start + size - 1) DIV {block_size}))"
        ),
    )
    doc_start = F.col("start")
    block_start = F.col("cut") * block_size
    start = F.greatest(doc_start, block_start)
    stop = F.least(doc_start + F.col("size"), block_start + block_size)
    return df.withColumns(
        {
            "first_token": start - doc_start,
            "n_tokens": stop - start,
            "position": start - block_start,
        }
    )


def _assign_shard_blocks(quotas: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Assign a source block (``cut``) to each output ``block`` of each ``shard``."""
    seats = quotas.withColumn(
        "index", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    seats = seats.withColumn("seat", F.col("first_seat") + F.col("index"))
    # A block belongs to the epoch in which it ends.
    seats = seats.withColumn(
        "pass", F.expr(f"((seat + 1) * {block_size} - 1) DIV source_size")
    )
    epoch_start, epoch_stop = (
        F.expr(f"(pass + {step}) * source_size DIV {block_size}") for step in (0, 1)
    )
    permuted = F.col("seat").cast("decimal(18)") * _STRIDE + F.xxhash64(
        F.lit(seed), "source", "pass"
    )
    return seats.select(
        "party",
        "shard",
        (F.col("first_block") + F.col("index")).alias("block"),
        (epoch_start + F.pmod(permuted, epoch_stop - epoch_start).cast("long")).alias(
            "cut"
        ),
    )
