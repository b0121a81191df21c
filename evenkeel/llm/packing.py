"""Pack documents into fixed-length training sequences with a target mixture of sources."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from evenkeel.llm.batches import binary_array, slice_text_batches
from evenkeel.llm.round_robin import RoundRobin
from evenkeel.llm.tokenizing import BulkTokenizer
from evenkeel.llm.words import sizes_to_offsets
from evenkeel.operators.joins import Lookup
from evenkeel.operators.ordering import running_totals
from evenkeel.sources.folders import materialize

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Number of sequences that one task fills at a time.
WINDOWS_PER_SEGMENT = 1_024
# ``min_run`` for training: about one sentence, which allows up to 64 sources per sequence.
TRAINING_RUN = 16

_TOKENIZE_BATCH_BYTES = 8 << 20
# Share given to unlisted sources when the listed shares sum to 1, so that they drain last.
_MIN_SHARE = 1e-4
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    shares: Mapping[str, float] | None = None,
    window: int = 1_024,
    eos_id: int = 0,
    stretch_windows: int = WINDOWS_PER_SEGMENT,
    min_run: int = 1,
) -> DataFrame:
    """Split documents into pieces that fill sequences of ``window`` tokens; at most one is short.

    Each ``source`` is a queue of token ids, with ``eos_id`` appended to each document. Every
    sequence draws from the queues according to ``shares``, to within a token or two, until they
    are exhausted. Unlisted sources split the remainder in proportion to their token counts.

    With many sources, this would fragment the documents. A source whose share of a sequence is
    below ``min_run`` tokens therefore skips some sequences and then emits a run of that length.
    Shares are then accurate to about two runs. A run is shorter only at the end of a sequence, or
    when its source has less than one run per segment of ``stretch_windows`` sequences.

    A piece holds ``length`` of the ``doc_tokens`` tokens of ``doc_id``, beginning at ``start``, and
    is placed at ``offset`` in sequence ``sequence_id``. ``ids`` stores the tokens as little-endian
    32-bit integers. Null text is treated as empty, long texts span as many sequences as needed,
    null sources share a queue, and duplicate rows are each packed. Other columns are ignored, and
    empty input gives empty output. The tokenizer defaults to `DEFAULT_TOKENIZER` in
    ``TOKENIZER_DIR``.
    """
    if not 1 <= min_run <= window:
        raise ValueError(f"min_run must be between 1 and the window, not {min_run}")
    shares = dict(shares or {})
    if any(share <= 0 for share in shares.values()) or sum(shares.values()) > 1 + 1e-9:
        raise ValueError("shares must be positive and add up to at most 1")
    path = tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    docs = docs.select(col("doc_id").cast("long"), col("source").cast("string"), "text")
    queue_lookup = _source_queues(docs, list(shares))
    queued_docs = queue_lookup.join(docs, "left").selectExpr(
        "doc_id", "zeroifnull(queue) AS queue", "text"
    )
    tokenized = materialize(
        _tokenize(queued_docs, BulkTokenizer(Path(path).read_text("utf-8")), eos_id)
    )

    partition_totals = materialize(
        tokenized.groupBy("queue", "part").agg(F.sum("doc_tokens").alias("tokens"))
    )
    queue_totals = partition_totals.groupBy("queue").sum("tokens").toArrow()
    queue_ids, token_counts = (column.to_numpy() for column in queue_totals.columns)
    totals = np.zeros(queue_ids.max(initial=len(shares)) + 1, np.int64)
    totals[queue_ids] = token_counts
    scheduler = RoundRobin(
        totals, _queue_weights(totals, shares), window, stretch_windows, min_run
    )
    base_offsets = running_totals(
        partition_totals, ["queue"], ["part"], {"through": col("tokens")}
    )
    base_offsets = Lookup(
        base_offsets.selectExpr("queue", "part", "through - tokens AS base"),
        ["queue", "part"],
    )
    positioned_docs = base_offsets.join(tokenized).selectExpr(
        "doc_id", "doc_tokens", "queue", "base + within AS position", "ids"
    )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queue in pc.unique(batch["queue"]):
                yield _split_at_segments(
                    batch.filter(pc.equal(batch["queue"], queue)), scheduler
                )

    def pack_segment(chunks: pa.Table) -> pa.Table:
        return _split_at_windows(chunks, scheduler)

    schema = "doc_id long, doc_tokens long, queue long, position long, ids binary, start long"
    segments = positioned_docs.mapInArrow(
        split_batches, f"{schema}, length long, stretch long"
    ).groupBy("stretch")
    return segments.applyInArrow(pack_segment, f"{_PIECES_SCHEMA}, ids binary")


def assemble_sequences(
    pieces: DataFrame, window: int = 1_024, pad_id: int = 0
) -> DataFrame:
    """Return each ``sequence_id`` with its ``tokens`` count and its ``ids`` padded to ``window``.

    Sequences whose length is a power of two are not padded. ``offsets`` lists the start of each
    piece, so that attention can be masked at piece boundaries.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded = rpad(ids, 4 * window, lit(pad_id.to_bytes(4, "little")))
    return grouped.select(
        "sequence_id",
        "tokens",
        when(bit_count("tokens") == 1, ids).otherwise(padded).alias("ids"),
        col("pieces.offset").alias("offsets"),
    )


def _source_queues(docs: DataFrame, listed_sources: list[str]) -> Lookup:
    """Map each ``source`` to a 1-based ``queue``, listed sources first. 0 is reserved for nulls."""
    sources = materialize(docs.select("source").dropna().distinct())
    list_position = array_position(
        lit(listed_sources).cast("array<string>"), col("source")
    )
    ranked = running_totals(
        sources, [], ["source"], {"rank": (list_position == 0).cast("long")}
    )
    queue = when(list_position > 0, list_position).otherwise(
        len(listed_sources) + col("rank")
    )
    return Lookup(ranked.select("source", queue.alias("queue")), ["source"])


def _queue_weights(totals: np.ndarray, shares: dict[str, float]) -> np.ndarray:
    listed_queues = slice(1, len(shares) + 1)
    weights = np.maximum(totals, 1.0)
    weights[listed_queues] = 0
    weights *= max(1 - sum(shares.values()), _MIN_SHARE) / weights.sum()
    weights[listed_queues] = list(shares.values())
    return weights


def _tokenize(
    queued_docs: DataFrame, tokenizer: BulkTokenizer, eos_id: int
) -> DataFrame:
    """Tokenize each document, recording its partition and its queue offset in that partition."""

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        prior_totals = pd.Series([], dtype=np.int64)
        for batch in slice_text_batches(batches, _TOKENIZE_BATCH_BYTES):
            ids, offsets = tokenizer.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            sizes = np.diff(offsets) + 1
            by_queue = pd.concat(
                [prior_totals, pd.Series(sizes, batch["queue"])]
            ).groupby(level=0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "queue": batch["queue"],
                    "part": pa.repeat(TaskContext.get().partitionId(), len(batch)),
                    "within": by_queue.cumsum().to_numpy()[len(prior_totals) :] - sizes,
                    "doc_tokens": sizes,
                    "ids": binary_array(ids, sizes_to_offsets(sizes) * ids.itemsize),
                }
            )
            prior_totals = by_queue.sum()

    return queued_docs.mapInArrow(
        tokenize_partition,
        "doc_id long, queue long, part long, within long, doc_tokens long, ids binary",
    )


def _split_token_runs(
    ids: pa.Array, lengths: np.ndarray, split_points: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Concatenate runs of token ids and split them at run boundaries and ``split_points``.

    Returns the flat ids, the piece boundaries, and each piece's run index and offset in that run.
    """
    offsets = sizes_to_offsets(lengths)
    data = b"".join(ids.to_pylist())
    bounds = np.sort(np.concatenate([offsets, split_points]))
    bounds = bounds[np.diff(bounds, prepend=-1) > 0]
    run_indices = np.searchsorted(offsets, bounds[:-1], side="right") - 1
    flat_ids = np.frombuffer(data, f"<u{len(data) // offsets[-1]}")
    return flat_ids, bounds, run_indices, bounds[:-1] - offsets[run_indices]


def _split_at_segments(docs: pa.RecordBatch, scheduler: RoundRobin) -> pa.RecordBatch:
    """Split the documents of one queue at segment boundaries."""
    docs = docs.sort_by("position")
    positions = docs["position"].to_numpy()
    sizes = docs["doc_tokens"].to_numpy()
    first_segment, segment_starts = scheduler.cut(
        docs["queue"][0].as_py(), positions[0], positions[-1] + sizes[-1]
    )
    split_rows = np.searchsorted(positions, segment_starts[1:], side="right") - 1
    split_offsets = np.minimum(
        segment_starts[1:] - positions[split_rows], sizes[split_rows]
    )
    ids, bounds, doc_indices, starts = _split_token_runs(
        docs["ids"], sizes, sizes_to_offsets(sizes)[split_rows] + split_offsets
    )
    positions = positions[doc_indices] + starts
    return pa.record_batch(
        {
            **{
                name: docs[name].take(doc_indices)
                for name in ("doc_id", "doc_tokens", "queue")
            },
            "position": positions,
            "ids": binary_array(ids, bounds * ids.itemsize),
            "start": starts,
            "length": np.diff(bounds),
            "stretch": first_segment
            + np.searchsorted(segment_starts, positions, side="right")
            - 1,
        }
    )


def _turns(scheduler: RoundRobin, segment: int) -> np.ndarray:
    """Return the window, offset and length of each non-empty turn, sorted by queue and window."""
    turns = []
    for window, allocation in enumerate(scheduler.windows(segment)):
        queues = np.flatnonzero(allocation)
        lengths = allocation[queues]
        turns.append(
            [queues, np.full(len(queues), window), lengths.cumsum() - lengths, lengths]
        )
    turns = np.hstack(turns)
    return turns[1:, np.argsort(turns[0], kind="stable")]


def _split_at_windows(chunks: pa.Table, scheduler: RoundRobin) -> pa.Table:
    """Distribute the document chunks of one segment across its windows."""
    chunks = chunks.sort_by([("queue", "ascending"), ("position", "ascending")])
    segment = chunks["stretch"][0].as_py()
    windows, offsets, lengths = _turns(scheduler, segment)
    turn_bounds = sizes_to_offsets(lengths)
    ids, bounds, chunk_indices, starts = _split_token_runs(
        chunks["ids"], chunks["length"].to_numpy(), turn_bounds
    )
    turn_indices = np.searchsorted(turn_bounds, bounds[:-1], side="right") - 1
    return pa.table(
        {
            "doc_id": chunks["doc_id"].take(chunk_indices),
            "start": chunks["start"].to_numpy()[chunk_indices] + starts,
            "length": np.diff(bounds),
            "doc_tokens": chunks["doc_tokens"].take(chunk_indices),
            "sequence_id": segment * scheduler.stretch_windows + windows[turn_indices],
            "offset": offsets[turn_indices] + bounds[:-1] - turn_bounds[turn_indices],
            "ids": binary_array(ids.astype("<u4"), 4 * bounds),
        }
    )
