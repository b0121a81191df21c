"""Exact unigram scores, used as a baseline for language models."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, log10, size, zeroifnull

from evenkeel.llm.batches import doc_key, make_text_udf, slice_text_batches
from evenkeel.llm.words import GOLDEN_GAMMA, Words, sizes_to_offsets, segment_sums
from evenkeel.operators.joins import salted_join
from evenkeel.sources.folders import Folder, materialize, create_scratch_folder

END_OF_TEXT = GOLDEN_GAMMA
# Token counts are pre-aggregated over this many bytes of text before the shuffle.
COUNTING_BYTES = 8 << 20
# Tokens with a relative frequency above 1 / MAX_BROADCAST_TOKENS are broadcast, which keeps the
# broadcast below this many entries of 16 bytes each. Rarer tokens are looked up with a join.
MAX_BROADCAST_TOKENS = 4_000_000


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit word hashes, with `END_OF_TEXT` after each text, and per-text offsets."""
    words = Words.split(texts)
    return np.insert(words.hashes(), words.offsets[1:], END_OF_TEXT), sizes_to_offsets(
        words.counts + 1
    )


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``token`` in the documents."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, COUNTING_BYTES):
            tokens, counts = np.unique(
                hash_tokens(batch["text"])[0], return_counts=True
            )
            yield pa.record_batch({"token": tokens.view(np.int64), "count": counts})

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "token long, count long"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def unigram_scores(
    docs: DataFrame,
    train_docs: DataFrame,
    smoothing: float = 0.1,
    max_broadcast_tokens: int = MAX_BROADCAST_TOKENS,
) -> DataFrame:
    """Compute ``base_score``, the additively smoothed log10 probability, for each ``doc``.

    See `doc_key` for ``doc``. Tokens are whitespace-separated words with A-Z lowercased, plus one
    end-of-text token; null text has only that token. ``n_tokens`` counts a document's tokens,
    ``n_known`` those seen in ``train_docs``, and ``train_tokens`` all training tokens. Duplicate
    training rows are counted separately. With no training rows, all scores are 0. The result is
    materialized and the larger intermediate tables are deleted.
    """
    with create_scratch_folder(docs.sparkSession, "unigrams").draft() as scratch:
        return materialize(
            _score_documents(docs, train_docs, smoothing, max_broadcast_tokens, scratch)
        )


def _broadcast_counts(counts: DataFrame) -> Broadcast:
    """Broadcast a token index and its counts, with a trailing 0 for tokens not in the index."""
    table = counts.toArrow()
    return counts.sparkSession.sparkContext.broadcast(
        (pd.Index(table["token"].to_numpy()), np.append(table["count"].to_numpy(), 0))
    )


def _score_documents(
    docs: DataFrame,
    train_docs: DataFrame,
    smoothing: float,
    max_broadcast_tokens: int,
    scratch: Folder,
) -> DataFrame:
    counts = (scratch / "counts").write(count_tokens(train_docs))
    total_tokens, vocab_size = counts.agg(
        zeroifnull(F.sum("count")), count("*")
    ).first()
    denominator = total_tokens + smoothing * (vocab_size + 1)
    counts_broadcast = _broadcast_counts(
        counts.where(col("count") * float(max_broadcast_tokens) > total_tokens)
    )
    # Arrow would otherwise hold the memory used to collect the counts for the driver's lifetime.
    pa.default_memory_pool().release_unused()

    def score_frequent_tokens(texts: pa.Array) -> dict:
        tokens, offsets = hash_tokens(texts)
        tokens = tokens.view(np.int64)
        index, frequent_counts = counts_broadcast.value
        token_counts = frequent_counts[index.get_indexer(tokens)]
        is_rare = token_counts == 0
        return {
            "n_tokens": np.diff(offsets),
            "gain": segment_sums(np.log10(1 + token_counts / smoothing), offsets),
            "rare": pa.ListArray.from_arrays(
                sizes_to_offsets(is_rare)[offsets], tokens[is_rare]
            ),
        }

    score_udf = make_text_udf(
        score_frequent_tokens, "n_tokens long, gain double, rare array<long>"
    )
    scored = docs.select(doc_key(), score_udf("text").alias("found")).select(
        "doc", "found.*"
    )
    scored = (scratch / "frequent").write(scored.dropDuplicates(["doc"]))
    rare_scores = (
        salted_join(
            scored.select("doc", explode("rare").alias("token")), counts, ["token"]
        )
        .groupBy("doc")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(1 + col("count") / smoothing)).alias("rare_gain"),
        )
    )
    all_unknown_score = col("n_tokens") * float(np.log10(smoothing / denominator))
    return scored.join(rare_scores, "doc", "left").select(
        "doc",
        "n_tokens",
        (col("n_tokens") - size("rare") + zeroifnull("rare_known")).alias("n_known"),
        lit(total_tokens).cast("long").alias("train_tokens"),
        (all_unknown_score + col("gain") + zeroifnull("rare_gain")).alias("base_score"),
    )
