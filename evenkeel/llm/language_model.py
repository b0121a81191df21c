"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.llm.batches import (
    add_struct_fields,
    binary_array,
    read_broadcast_uncached,
    doc_key,
    make_text_udf,
    slice_text_batches,
    unpack_row,
    pack_row,
)
from evenkeel.llm.bloom import LogFrequencyBloom, assign_shards
from evenkeel.llm.unigrams import COUNTING_BYTES, hash_tokens
from evenkeel.llm.words import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    segment_sums,
    segment_indices,
)
from evenkeel.sources.folders import materialize, create_scratch_folder
from evenkeel.sources.listing import arrow_can_open

# Approximate amount of training text whose n-grams make up one filter shard.
TEXT_BYTES_PER_SHARD = 8 << 20
_MAX_TASKS = 100_000

# The filter is distributed in sections of about this size. A worker loads one section at a time.
SECTION_BYTES = 8 << 20
# Executors store all sections on disk and scan them once per slice of text.
MAX_BROADCAST_BYTES = 32 << 30

# For larger filters, texts are hashed into buckets (``parcel``) of about this size, and each
# bucket's keys are shuffled to the filter.
PARCEL_BYTES = 8 << 20
# Each section replica serves about as many lookups as this many buckets generate in total.
_BATCHES_PER_COPY = 4
_BYTES_PER_ROW = 32

# Shuffle record for a partial count. Counts above the maximum are split across several records.
_RECORD = np.dtype([("tag", "<u4"), ("count", "u1")])
_MAX_RECORD_COUNT = 255
_UNIGRAM_SMOOTHING = 0.1


@dataclass(frozen=True)
class _Smoothing:
    """Jelinek-Mercer interpolation of relative frequencies, starting from unigrams."""

    bloom: LogFrequencyBloom
    weights: tuple[float, ...]
    tokens: int
    vocabulary: int
    leaves_out: bool = False

    def score(
        self, texts: pa.Array, lookup_levels: Callable[[np.ndarray], np.ndarray]
    ) -> dict:
        """Score texts, using ``lookup_levels`` to probe the filter for their distinct keys."""
        tokens, offsets = hash_tokens(texts)
        keys, is_complete = map(
            np.stack, zip(*_ngrams(tokens, offsets, len(self.weights) + 1))
        )
        key_codes, distinct_keys = pd.factorize(keys[is_complete])
        levels = np.zeros(keys.shape, np.int16)
        levels[is_complete] = lookup_levels(distinct_keys)[key_codes]

        def estimate_counts(order: int) -> np.ndarray:
            counts = self.bloom.estimate(levels[order])
            if not self.leaves_out:
                return counts
            doc_counts = _within_doc_counts(keys[order], is_complete[order], offsets)
            return np.where(
                levels[order] > self.bloom.quantise(doc_counts), counts - doc_counts, 0
            )

        counts, total_tokens, vocab_size = (
            estimate_counts(0),
            self.tokens,
            self.vocabulary,
        )
        if self.leaves_out:
            doc_lengths = np.diff(offsets)
            held_out_vocab = segment_sums(
                (counts == 0) / _within_doc_counts(keys[0], is_complete[0], offsets),
                offsets,
            )
            total_tokens, vocab_size = np.repeat(
                np.maximum(
                    [total_tokens - doc_lengths, vocab_size - held_out_vocab], 0
                ),
                doc_lengths,
                1,
            )
        normalizer = total_tokens + _UNIGRAM_SMOOTHING * (vocab_size + 1)
        probs = np.minimum((counts + _UNIGRAM_SMOOTHING) / normalizer, 1)
        for order, weight in enumerate(self.weights, 1):
            context_counts = np.roll(counts, 1) * is_complete[order]
            # An n-gram cannot be more frequent than its parts. This cap removes most false positives.
            counts = np.minimum(
                np.minimum(counts, context_counts), estimate_counts(order)
            )
            interpolated = (1 - weight) * probs + weight * counts / np.maximum(
                context_counts, 1
            )
            probs = np.where(context_counts > 0, interpolated, probs)
        scores = segment_sums(np.log10(probs), offsets)
        return {"score": scores, "perplexity": 10 ** (-scores / np.diff(offsets))}


@dataclass(frozen=True)
class NgramModel:
    """A trained n-gram model. ``shards`` stores the filter in ``shard`` and ``bits`` columns."""

    shards: DataFrame
    shard_count: int
    size_in_bytes: int
    smoothing: _Smoothing

    def leaving_one_out(self) -> NgramModel:
        """Return a leave-one-out model that scores each training text as if it were held out.

        Use this to rank the training corpus itself. A text's own n-grams are subtracted from the
        counts, and an n-gram is treated as unseen if the text alone accounts for its quantised
        level. Duplicates of the text still contribute to the counts.
        """
        return replace(self, smoothing=replace(self.smoothing, leaves_out=True))


def train_ngram_model(
    docs: DataFrame,
    weights: Sequence[float] = (0.3, 0.15),
    bloom: LogFrequencyBloom = LogFrequencyBloom(),
    text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
) -> NgramModel:
    """Count the n-grams of all texts and store them in a Bloom filter sized to the corpus.

    ``weights`` holds the interpolation weights of bigrams, trigrams and so on against the lower
    orders. Rare n-grams are not pruned, so a training text scores higher than a similar held-out
    text. Tokenization matches `unigram_scores`, and duplicate rows are each counted.
    """
    if not all(0 <= weight < 1 for weight in weights):
        raise ValueError("weights must be at least 0 and under 1")
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
    shard_count = math.ceil(text_bytes / text_bytes_per_shard)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, COUNTING_BYTES):
            for keys, is_complete in _ngrams(
                *hash_tokens(batch["text"]), len(weights) + 1
            ):
                yield _partial_counts(keys[is_complete], shard_count)

    def build_shard(group: pa.Table) -> pa.Table:
        records = np.frombuffer(b"".join(group["records"].to_pylist()), _RECORD)
        packed = np.sort(records["tag"].astype(np.int64) << 8 | records["count"])
        tag_starts = np.flatnonzero(np.diff(packed >> 8, prepend=-1))
        tags = packed[tag_starts] >> 8
        counts = np.add.reduceat(packed & _MAX_RECORD_COUNT, tag_starts)
        is_unigram = tags & 1 == 0
        bits = bloom.build(tags, counts)
        row = (
            group["shard"][0],
            bits.tobytes(),
            counts[is_unigram].sum(),
            is_unigram.sum(),
        )
        return pa.table(
            [[value] for value in row], ["shard", "bits", "tokens", "vocabulary"]
        )

    # Use one partition per shard so the filter can be fetched in small pieces for broadcasting.
    num_partitions = min(shard_count, _MAX_TASKS)
    shards = materialize(
        docs.select("text")
        .mapInArrow(count_ngrams, "shard long, records binary")
        .withColumn("task", (col("shard") % num_partitions).cast("int"))
        .repartitionById(num_partitions, "task")
        .groupBy("task", "shard")
        .applyInArrow(
            build_shard, "shard long, bits binary, tokens long, vocabulary long"
        )
    )
    metrics = octet_length("bits"), "tokens", "vocabulary"
    size_in_bytes, total_tokens, vocab_size = shards.agg(
        *(zeroifnull(F.sum(m)) for m in metrics)
    ).first()
    smoothing = _Smoothing(bloom, tuple(weights), total_tokens, vocab_size)
    return NgramModel(
        shards.select("shard", "bits"), shard_count, size_in_bytes, smoothing
    )


def score_texts(
    docs: DataFrame, model: NgramModel, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add each full text's log10 probability (``score``) and per-token ``perplexity``.

    Null texts are scored as empty strings, and a model trained on no documents scores everything 0.
    Duplicate rows are preserved, empty input gives empty output, and existing columns with the
    output names are overwritten.

    The filter is broadcast in sections, so no text is shuffled. If it exceeds
    ``max_broadcast_bytes``, lookup keys are shuffled to the filter instead, with identical scores.
    """
    if model.size_in_bytes > max_broadcast_bytes:
        return _score_with_shuffle(docs, model)
    return _score_with_broadcast(docs, model.smoothing, _BroadcastFilter.of(model))


def materialize_scores(
    docs: DataFrame, model: NgramModel, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Eagerly compute each row's ``doc`` key (see `doc_key`) and `score_texts` results.

    A lazy result keeps a copy of the filter on every node for its whole lifetime. This function
    materializes the result and then releases the broadcasts.
    """

    def materialize_result(scored: DataFrame) -> DataFrame:
        return materialize(scored.select(doc_key(), "score", "perplexity"))

    if model.size_in_bytes > max_broadcast_bytes:
        return materialize_result(_score_with_shuffle(docs, model))
    with closing(_BroadcastFilter.of(model)) as broadcast_filter:
        return materialize_result(
            _score_with_broadcast(docs, model.smoothing, broadcast_filter)
        )


def _score_with_broadcast(
    docs: DataFrame, smoothing: _Smoothing, broadcast_filter: _BroadcastFilter
) -> DataFrame:
    def score_batch(texts: pa.Array) -> dict:
        return smoothing.score(texts, broadcast_filter.levels)

    return add_struct_fields(
        docs, make_text_udf(score_batch, "score double, perplexity double")("text")
    )


@dataclass(frozen=True)
class _BroadcastFilter:
    """A Bloom filter stored as one broadcast variable per section.

    ``homes`` maps each shard to its section and its position within that section.
    """

    bloom: LogFrequencyBloom
    sections: list[Broadcast]
    homes: np.ndarray

    @classmethod
    def of(cls, model: NgramModel) -> _BroadcastFilter:
        sc = model.shards.sparkSession.sparkContext
        sections = []
        pending_shards = []
        shard_locations = np.full((2, model.shard_count), -1, np.int32)

        def broadcast_section() -> None:
            sections.append(
                sc.broadcast((b"".join(pending_shards), list(map(len, pending_shards))))
            )
            pending_shards.clear()

        for shard, bits in _fetch_shards(model.shards):
            if (
                pending_shards
                and sum(map(len, pending_shards)) + len(bits) > SECTION_BYTES
            ):
                broadcast_section()
            shard_locations[:, shard] = len(sections), len(pending_shards)
            pending_shards.append(bits)
        broadcast_section()
        return cls(model.smoothing.bloom, sections, shard_locations)

    def close(self) -> None:
        """Destroy the broadcast variables for all sections."""
        for section in self.sections:
            section.destroy()

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Look up the quantised level of each key, loading one section at a time."""
        section_ids, shard_positions = self.homes.take(
            assign_shards(keys, self.homes.shape[1]), axis=1
        )
        sort_order = np.argsort(
            section_ids.astype(np.min_scalar_type(-len(self.sections))), kind="stable"
        )
        bounds = np.searchsorted(
            section_ids, np.arange(len(self.sections) + 1), sorter=sort_order
        )
        levels = np.zeros(len(keys), np.int16)
        for section, start, stop in zip(self.sections, bounds, bounds[1:]):
            if len(indices := sort_order[start:stop]):
                bits, sizes = read_broadcast_uncached(section)
                words = np.frombuffer(bits, "<u8")
                offsets = sizes_to_offsets(sizes) // words.itemsize
                levels[indices] = self.bloom.probe(
                    words, offsets, keys[indices], shard_positions[indices]
                )
        return levels


def _fetch_shards(shards: DataFrame) -> Iterator[tuple[int, bytes]]:
    """Yield ``(shard, bits)`` pairs on the driver, one at a time.

    A single job stages all shards as files in the shared folder. Fetching them as task results
    costs one job per shard and several copies in the driver JVM, so that is only a fallback for
    when Arrow cannot open the folder.
    """
    with create_scratch_folder(shards.sparkSession, "filter").draft() as staging_dir:
        staging_uri = staging_dir.uri()
        if not arrow_can_open(staging_uri):
            yield from shards.toLocalIterator()
            return

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, folder = FileSystem.from_uri(staging_uri)
            for batch in batches:
                paths = [f"{folder}/{uuid.uuid4().hex}" for _ in range(len(batch))]
                for path, bits in zip(paths, batch["bits"]):
                    with file_system.open_output_stream(path, None) as stream:
                        stream.write(bits.as_buffer())
                yield pa.record_batch({"shard": batch["shard"], "path": paths})

        file_system, _ = FileSystem.from_uri(staging_uri)
        files = shards.mapInArrow(write_shards, "shard long, path string").collect()
        for shard, path in sorted(files):
            with file_system.open_input_file(path) as stream:
                yield shard, stream.read()


def _ngrams(
    tokens: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n from 1 to ``order``, yield the n-gram key ending at each token and a validity mask.

    The previous text's end marker doubles as a start marker. Only unigrams have even keys.
    """
    _, positions = segment_indices(np.diff(offsets))
    keys = tokens & ~np.uint64(1)
    for length in range(1, order + 1):
        if length > 1:
            keys = mix64(np.roll(keys, 1) * GOLDEN_GAMMA + tokens) | np.uint64(1)
        yield keys, positions >= length - 2


def _within_doc_counts(
    keys: np.ndarray, is_complete: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Count how often the n-gram ending at each token occurs in the same document."""
    doc_indices, _ = segment_indices(np.diff(offsets))
    doc_ngram_codes = pd.factorize(doc_indices << 32 | pd.factorize(keys)[0])[0]
    return np.bincount(doc_ngram_codes, is_complete)[doc_ngram_codes]


def _partial_counts(keys: np.ndarray, shard_count: int) -> pa.RecordBatch:
    """Count keys and pack the counts into one row per shard."""
    keys, counts = np.unique(keys, return_counts=True)
    key_indices, positions = segment_indices(-(-counts // _MAX_RECORD_COUNT))
    records = np.empty(len(key_indices), _RECORD)
    records["tag"] = keys[key_indices]
    records["count"] = np.minimum(
        counts[key_indices] - positions * _MAX_RECORD_COUNT, _MAX_RECORD_COUNT
    )
    shards = assign_shards(keys[key_indices], shard_count)
    shard_starts = np.flatnonzero(np.diff(shards, prepend=-1))
    byte_offsets = np.append(shard_starts, len(records)) * _RECORD.itemsize
    return pa.record_batch(
        {
            "shard": shards[shard_starts],
            "records": binary_array(records.view(np.uint8), byte_offsets),
        }
    )


def _concat_shards(shards: pa.Table, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit words of ``count`` shards and their offsets.

    A missing shard is represented by a single zero word.
    """
    shard_words = [np.zeros(1, "<u8")] * count
    for shard, bits in zip(shards["shard"].to_pylist(), shards["bits"]):
        shard_words[shard % count] = np.frombuffer(bits.as_buffer(), "<u8")
    return np.concatenate(shard_words), sizes_to_offsets(
        [len(words) for words in shard_words]
    )


def _distinct_keys(texts: pa.Array, order: int) -> np.ndarray:
    """Return the texts' distinct n-gram keys in ascending order, which is also shard order."""
    ngrams = _ngrams(*hash_tokens(texts), order)
    keys = np.sort(np.concatenate([keys[is_complete] for keys, is_complete in ngrams]))
    return keys[np.append(True, keys[1:] != keys[:-1])]


def _unpack(packed: pa.ChunkedArray, dtype: str) -> np.ndarray:
    """Deserialize a binary column into one flat numeric array."""
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)


def _pack(values: np.ndarray, offsets: np.ndarray, dtype: str) -> pa.Array:
    """Serialize the values between each pair of consecutive offsets into a byte string."""
    values = values.astype(dtype)
    return binary_array(values.view(np.uint8), offsets * values.itemsize)


def _score_with_shuffle(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Score texts in buckets, using levels looked up by shuffling keys to the filter sections.

    Levels are returned in the bucket's key order, so the keys need not be shuffled back.
    """
    smoothing = model.smoothing
    ((_, doc_type),) = docs.select(doc_key()).dtypes
    schema = StructType.fromDDL(f"doc {doc_type}, score double, perplexity double")

    def score_bucket(bucket: pa.Table, responses: pa.Table) -> pa.Table:
        texts = bucket["text"].combine_chunks()
        keys = _distinct_keys(texts, len(smoothing.weights) + 1)
        levels = _unpack(responses.sort_by("section")["levels"], "<i2")
        scores = smoothing.score(
            texts, lambda lookup_keys: levels[np.searchsorted(keys, lookup_keys)]
        )
        return pa.table({"doc": bucket["doc"], **scores}, to_arrow_schema(schema))

    total_bytes = (
        docs.agg(F.sum(zeroifnull(octet_length("text")) + _BYTES_PER_ROW)).first()[0]
        or 1
    )
    bucket_count = math.ceil(total_bytes / PARCEL_BYTES)
    texts = docs.select(doc_key(), "text").dropDuplicates(["doc"])
    texts = materialize(
        texts.withColumn("parcel", pmod(xxhash64("doc"), lit(bucket_count)))
    )
    responses = _probe_sections(texts.drop("doc"), bucket_count, model)
    scores = (
        texts.groupBy("parcel")
        .cogroup(responses.groupBy("parcel"))
        .applyInArrow(score_bucket, schema)
    )
    scored = docs.select(doc_key(), pack_row()).join(scores, "doc")
    return unpack_row(scored, ["score", "perplexity"])


def _probe_sections(
    texts: DataFrame, bucket_count: int, model: NgramModel
) -> DataFrame:
    """Look up ``levels`` for each bucket's distinct n-grams, one row per ``parcel`` and ``section``.

    Keys are deduplicated within each bucket, so frequent n-grams do not skew the load on sections.
    """
    smoothing = model.smoothing
    shard_count = model.shard_count
    shards_per_section = math.ceil(
        shard_count * SECTION_BYTES / max(model.size_in_bytes, SECTION_BYTES)
    )
    replica_count = math.ceil(
        bucket_count * shards_per_section / shard_count / _BATCHES_PER_COPY
    )

    def build_requests(bucket: pa.Table) -> pa.Table:
        keys = _distinct_keys(
            bucket["text"].combine_chunks(), len(smoothing.weights) + 1
        )
        section_ids, shard_positions = np.divmod(
            assign_shards(keys, shard_count), shards_per_section
        )
        offsets = np.flatnonzero(np.diff(section_ids, prepend=-1, append=-1))
        return pa.table(
            {
                "parcel": pa.repeat(bucket["parcel"][0], len(offsets) - 1),
                "section": section_ids[offsets[:-1]],
                "owners": _pack(shard_positions, offsets, "<u4"),
                "tags": _pack(keys, offsets, "<u4"),
            }
        )

    def probe_section(requests: pa.Table, shards: pa.Table) -> pa.Table:
        tags, shard_positions = (
            _unpack(requests[name], "<u4") for name in ("tags", "owners")
        )
        levels = smoothing.bloom.probe(
            *_concat_shards(shards, shards_per_section),
            tags.astype(np.uint64),
            shard_positions,
        )
        offsets = sizes_to_offsets(
            pc.binary_length(requests["tags"]).to_numpy() // tags.itemsize
        )
        responses = requests.select(["parcel", "section"])
        return responses.append_column("levels", _pack(levels, offsets, "<i2"))

    schema = "parcel long, section long, owners binary, tags binary"
    requests = texts.groupBy("parcel").applyInArrow(build_requests, schema)
    requests = requests.withColumn("copy", (col("parcel") % replica_count).cast("int"))
    shards = model.shards.selectExpr(
        "*",
        f"shard div {shards_per_section} AS section",
        f"explode(sequence(0, {replica_count - 1})) AS copy",
    )
    cogrouped = requests.groupBy("section", "copy").cogroup(
        shards.groupBy("section", "copy")
    )
    return cogrouped.applyInArrow(
        probe_section, "parcel long, section long, levels binary"
    )
