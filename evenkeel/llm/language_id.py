"""Language identification using averaged hashed subword embeddings and a linear softmax.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification", 2017.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from evenkeel.llm.batches import add_struct_fields, make_text_udf, slice_text_batches
from evenkeel.llm.sampling import split_sample
from evenkeel.llm.words import (
    GOLDEN_GAMMA,
    NON_LETTERS,
    Words,
    sizes_to_offsets,
    segment_sums,
    segment_indices,
)
from evenkeel.sources.folders import materialize

UNDETERMINED = "und"

BUCKET_BITS = 17
DIMENSIONS = 16
MAX_SUBWORD_LENGTH = 4

_STEPS = 600
_TRAIN_BATCH_SIZE = 48
_MAX_EXAMPLE_WORDS = 16
# Approximate number of passages to sample for SGD, more than its steps can consume.
_SAMPLE_PASSAGES = 64_000
_LEARNING_RATE = 1.0
_POSITIONS_PER_CHUNK = 1 << 13

# Logits are scaled by factor * word_count ** power, since a mean over more words is more reliable.
_SCALINGS = tuple(itertools.product((0.25, 0.5, 1.0, 2.0), (0.0, 0.25, 0.5)))
_CONFIDENCE_BINS = 100


@dataclass(frozen=True)
class _Subwords:
    """Hashed character n-grams for each distinct word in a batch of texts.

    Text ``i`` has the words ``ids[offsets[i]:offsets[i+1]]``, excluding words with no letters.
    Word ``w`` spans columns ``bounds[w]`` to ``bounds[w+1]`` of ``buckets``, where row ``n``
    holds the n-grams of ``n + 1`` characters. Bucket 0 is reserved for padding.
    """

    ids: np.ndarray
    offsets: np.ndarray
    buckets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Subwords:
        words = Words.split(texts, NON_LETTERS)
        ids, vocabulary = words.encode()
        joined = (
            b" ".join([b"", *vocabulary.to_pylist(), b""])
            .decode(errors="replace")
            .lower()
        )
        chars = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        is_boundary = chars == ord(" ")
        bounds = np.flatnonzero(is_boundary)
        is_letter = np.strings.isalpha(chars.view("<U1")).astype(np.int64)
        has_letter = (segment_sums(is_letter, bounds) > 0)[ids]

        buckets = np.zeros((MAX_SUBWORD_LENGTH, len(chars)), np.int32)
        hashes = np.zeros(len(chars), np.uint64)
        within_word = np.ones(len(chars), bool)
        for n in range(MAX_SUBWORD_LENGTH):
            hashes = (hashes + np.roll(chars, -n)) * GOLDEN_GAMMA
            if n > 1:
                within_word &= ~np.roll(is_boundary, 1 - n)
            buckets[n] = ((hashes >> (64 - BUCKET_BITS)) + 1) * (
                within_word if n else ~is_boundary
            )
        return cls(
            ids[has_letter],
            sizes_to_offsets(has_letter)[words.offsets],
            buckets[:, :-1],
            bounds,
        )

    def means(self, table: np.ndarray) -> np.ndarray:
        """Mean-pool the subword embeddings of each text. Row 0 of ``table`` must be zero."""
        word_sums = np.zeros((len(self.bounds) - 1, table.shape[1]), np.float32)
        for start in range(0, self.buckets.shape[1], _POSITIONS_PER_CHUNK):
            rows = table.take(
                self.buckets[:, start : start + _POSITIONS_PER_CHUNK], axis=0
            ).sum(0)
            first, last = np.searchsorted(self.bounds, [start + 1, start + len(rows)])
            bounds = (self.bounds[first - 1 : last + 1] - start).clip(0, len(rows))
            word_sums[first - 1 : last] += segment_sums(rows, bounds)
        subword_counts = segment_sums(
            np.count_nonzero(self.buckets, axis=0), self.bounds
        )
        text_sums = segment_sums(word_sums.take(self.ids, axis=0), self.offsets)
        return (
            text_sums
            / np.maximum(segment_sums(subword_counts[self.ids], self.offsets), 1)[
                :, None
            ]
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageClassifier:
    """The model returned by `train_language_classifier`. Uses 8 MB regardless of corpus size.

    ``seen`` marks the hash buckets of the subwords that occurred in training.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    seen: np.ndarray
    scaling: tuple[float, float] = (1.0, 0.0)
    min_confidence: float = 0.5

    @property
    def is_trained(self) -> bool:
        """Whether the training data contained at least one labelled word."""
        return bool(self.seen.any())

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's logits, word count, and fraction of subwords seen in training."""
        subwords = _Subwords.of(texts)
        means = subwords.means(np.column_stack([self.embeddings, self.seen]))
        return means[:, :-1] @ self.weights, np.diff(subwords.offsets), means[:, -1]

    def probabilities(self, logits: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of each language."""
        factor, power = self.scaling
        return _softmax(logits * factor * word_counts[:, None] ** power)


def train_language_classifier(
    labelled_df: DataFrame, max_rows: int = 8_000, rejection_cost: float = 0.3
) -> LanguageClassifier:
    """Train a classifier on the ``lang`` labels, ignoring rows with no language or text.

    The weights are fitted on the full text of at most ``max_rows`` documents. Confidence and the
    rejection threshold are then calibrated on all remaining documents, with a rejection costing
    ``rejection_cost`` times as much as a misclassification. Rows are not deduplicated. With no
    labelled text (e.g. an empty DataFrame), the classifier rejects everything as undetermined.
    """
    non_empty_df = labelled_df.select("doc_id", "lang", "text").where(col("text") != "")
    train_df, calibration_df = split_sample(
        non_empty_df, "lang", struct("doc_id", "text"), max_rows
    )
    classifier = _fit_sgd(*_read_sample(train_df.select("lang", "text")))
    return _calibrate(classifier, calibration_df.select("lang", "text"), rejection_cost)


def _read_sample(sample_df: DataFrame) -> tuple[list[str], list[str], np.ndarray]:
    """Collect evenly spaced training passages from each text.

    Returns the language labels, the passages, and a mask of the buckets seen in the full texts.
    """
    sample_df = materialize(
        sample_df.repartition(sample_df.sparkSession.sparkContext.defaultParallelism)
    )
    passages_per_text = math.ceil(_SAMPLE_PASSAGES / max(sample_df.count(), 1))

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = Words.split(batch["text"], NON_LETTERS)
            counts = np.minimum(
                -(-2 * words.counts // _MAX_EXAMPLE_WORDS), passages_per_text
            )
            text_indices, positions = segment_indices(counts)
            sizes = np.minimum(words.counts, _MAX_EXAMPLE_WORDS)[text_indices]
            shifts = (
                (words.counts[text_indices] - sizes + 1)
                * (2 * positions + 1)
                // (2 * counts[text_indices])
            )
            passage_starts = words.offsets[text_indices] + shifts
            spans = zip(
                words.starts[passage_starts], words.ends[passage_starts + sizes - 1]
            )
            seen_buckets = np.zeros((1 << BUCKET_BITS) + 1, bool)
            seen_buckets[_Subwords.of(batch["text"]).buckets] = True
            record = {
                "langs": batch["lang"].take(text_indices).to_pylist(),
                "runs": [
                    words.data[start:stop].decode(errors="replace")
                    for start, stop in spans
                ],
                "seen": np.packbits(seen_buckets[1:]).tobytes(),
            }
            if len(text_indices):
                yield pa.RecordBatch.from_pylist([record])

    passages, seen_buckets = [], np.zeros((1 << BUCKET_BITS) + 1, bool)
    schema = "langs array<string>, runs array<string>, seen binary"
    for row in sample_df.mapInArrow(extract_passages, schema).collect():
        passages += zip(row.langs, row.runs)
        seen_buckets[1:] |= np.unpackbits(np.frombuffer(row.seen, np.uint8)).view(bool)
    passages.sort()
    return (
        [lang for lang, _ in passages],
        [passage for _, passage in passages],
        seen_buckets,
    )


def _fit_sgd(
    langs: list[str], passages: list[str], seen_buckets: np.ndarray
) -> LanguageClassifier:
    """Fit the model with mini-batch SGD on short word spans, using class-balanced sampling."""
    rng = np.random.default_rng(0)
    languages, labels = np.unique(
        np.array(langs or [UNDETERMINED], object), return_inverse=True
    )
    embeddings = np.zeros(((1 << BUCKET_BITS) + 1, DIMENSIONS), np.float32)
    weights = rng.normal(0, 1, (DIMENSIONS, len(languages))).astype(np.float32)
    subwords = _Subwords.of(pa.array(passages, pa.string()))
    word_counts = np.diff(subwords.offsets)
    word_widths = np.diff(subwords.bounds)
    non_empty = np.flatnonzero(word_counts)
    sample_weights = 1 / np.bincount(labels[non_empty])[labels[non_empty]]
    num_steps = _STEPS * max(1, len(languages) // 8) if len(non_empty) else 0
    for step in range(num_steps):
        batch = rng.choice(
            non_empty, _TRAIN_BATCH_SIZE, p=sample_weights / sample_weights.sum()
        )
        sizes = np.minimum(
            rng.integers(1, _MAX_EXAMPLE_WORDS, len(batch)), word_counts[batch]
        )
        example_starts = subwords.offsets[batch] + rng.integers(
            word_counts[batch] - sizes + 1
        )
        example_indices, positions = segment_indices(sizes)
        word_ids = subwords.ids[example_starts[example_indices] + positions]
        word_indices, positions = segment_indices(word_widths[word_ids])
        buckets, columns = np.unique(
            subwords.buckets[:, subwords.bounds[word_ids[word_indices]] + positions],
            return_inverse=True,
        )
        flat_indices = (example_indices[word_indices] * len(buckets) + columns).ravel()
        features = np.bincount(
            flat_indices, minlength=len(batch) * len(buckets)
        ).reshape(len(batch), -1)
        features = features[:, buckets > 0].astype(np.float32)
        buckets = buckets[buckets > 0]
        features /= features.sum(axis=1, keepdims=True)

        hidden = features @ embeddings[buckets]
        logit_grads = _softmax(hidden @ weights)
        logit_grads[np.arange(len(batch)), labels[batch]] -= 1
        learning_rate = _LEARNING_RATE * (1 - step / num_steps)
        embeddings[buckets] -= learning_rate * (features.T @ (logit_grads @ weights.T))
        weights -= learning_rate * (hidden.T @ logit_grads) / len(batch)
    return LanguageClassifier(
        tuple(languages), embeddings, weights, seen_buckets & (num_steps > 0)
    )


def _calibrate(
    classifier: LanguageClassifier, labelled_df: DataFrame, rejection_cost: float
) -> LanguageClassifier:
    """Select the logit scaling that minimizes log loss, then the threshold that minimizes cost."""

    def compute_bin_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            logits, word_counts, _ = classifier.read(batch["text"])
            labels = pd.Index(classifier.languages).get_indexer(
                batch["lang"].to_pylist()
            )
            logits = logits[word_counts > 0]
            labels = labels[word_counts > 0]
            word_counts = word_counts[word_counts > 0]
            for index, scaling in enumerate(_SCALINGS):
                probs = replace(classifier, scaling=scaling).probabilities(
                    logits, word_counts
                )
                bins = (probs.max(axis=1) * _CONFIDENCE_BINS).astype(np.int64)
                bins, bin_indices = np.unique(
                    bins.clip(0, _CONFIDENCE_BINS - 1), return_inverse=True
                )
                # Clip probabilities so a few mislabelled documents cannot determine the scaling.
                loss = -np.log(np.maximum(probs[np.arange(len(labels)), labels], 1e-3))
                metrics = np.ones(len(labels)), probs.argmax(axis=1) != labels, loss
                sums = [
                    np.bincount(bin_indices, metric).astype(float) for metric in metrics
                ]
                yield pa.record_batch(
                    [np.full(len(bins), index), bins, *sums],
                    ["scaling", "bin", "texts", "wrong", "loss"],
                )

    schema = "scaling long, bin long, texts double, wrong double, loss double"
    bin_stats = (
        labelled_df.mapInArrow(compute_bin_stats, schema)
        .groupBy("scaling", "bin")
        .agg(*(F.sum(name).alias(name) for name in ("texts", "wrong", "loss")))
        .toPandas()
    )
    if bin_stats.empty:
        return classifier
    best_index = bin_stats.groupby("scaling")["loss"].sum().round(1).idxmin()
    bin_stats = (
        bin_stats[bin_stats["scaling"] == best_index].set_index("bin").sort_index()
    )
    cost_savings = (bin_stats["wrong"] - rejection_cost * bin_stats["texts"]).cumsum()
    threshold = (
        (cost_savings.idxmax() + 1) / _CONFIDENCE_BINS if cost_savings.max() > 0 else 0
    )
    threshold = max(classifier.min_confidence, float(threshold))
    return replace(classifier, scaling=_SCALINGS[best_index], min_confidence=threshold)


def identify_languages(
    docs_df: DataFrame,
    classifier: LanguageClassifier,
    min_subword_coverage: float = 0.4,
) -> DataFrame:
    """Add each document's predicted language ``lang_pred``, its ``score`` and a ``rejected`` flag.

    The score is a calibrated probability. A text is rejected if its score is below the classifier's
    threshold, or if the fraction of its subwords seen in training is below ``min_subword_coverage``
    (e.g. an unknown script). Texts that are null or have no letters are rejected as ``und`` with
    score 0. Ties resolve to the first language in sort order.

    Only ``text`` is read, and it is never truncated. Duplicate rows are preserved, empty input
    gives empty output, and existing columns with the output names are overwritten.
    """

    def predict(texts: pa.Array) -> dict[str, np.ndarray]:
        logits, word_counts, coverage = classifier.read(texts)
        probs = classifier.probabilities(logits, word_counts)
        languages = np.array([*classifier.languages, UNDETERMINED], object)
        scores = np.where(
            (word_counts > 0) & classifier.is_trained, probs.max(axis=1), 0
        )
        return {
            "lang_pred": languages[np.where(word_counts > 0, probs.argmax(axis=1), -1)],
            "score": scores,
            "rejected": (scores < classifier.min_confidence)
            | (coverage < min_subword_coverage),
        }

    predict_udf = make_text_udf(
        predict, "lang_pred string, score double, rejected boolean"
    )
    return add_struct_fields(docs_df, predict_udf("text"))
