"""Vectorized tokenization of text batches into flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from evenkeel.llm.batches import binary_array

WHITESPACE = b" \t\n\v\f\r"
NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
NON_ALPHANUMERICS = bytes(code for code in range(128) if not chr(code).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LANE = 8
_LANE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(_LANE + 1)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each flattened element's segment index and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows between consecutive offsets. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty strings."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


@dataclass(frozen=True)
class Words:
    """Words as byte ranges of ``data``, the concatenated texts with separators replaced by spaces.

    Text ``i`` starts at byte ``origins[i]`` and contains words ``offsets[i]`` to ``offsets[i+1]``.
    """

    data: bytes
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = True
    ) -> Words:
        """Tokenize texts on ASCII ``separators``, lowercasing A-Z if ``lower`` is set.

        ``separators`` must include the space character. A null text has no words.
        """
        table = bytes.maketrans(separators, b" " * len(separators))
        table = table.lower() if lower else table
        encoded = encode_utf8(texts)
        data = b" ".join([b"", *encoded, b" " * _LANE]).translate(table)
        origins = 1 + sizes_to_offsets(np.array([len(text) + 1 for text in encoded]))
        in_word = np.frombuffer(data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[::2] + 1
        ends = boundaries[1::2] + 1
        return cls(data, origins, starts, ends, np.searchsorted(starts, origins))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the vocabulary as bytes."""
        words = binary_array(
            self.data.translate(None, b" "), sizes_to_offsets(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each whole word, reading it in eight-byte lanes."""
        lanes = np.ndarray(len(self.data) - _LANE + 1, "<u8", self.data, strides=1)
        sizes = self.ends - self.starts

        def hash_lanes(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            value = lanes[starts] & _LANE_MASKS.take(np.minimum(remaining_bytes, _LANE))
            return mix64(value + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)

        hashes = hash_lanes(self.starts, sizes)
        long_words = np.flatnonzero(sizes > _LANE)
        extra_lane_counts = (sizes[long_words] - 1) // _LANE
        word_indices, positions = segment_indices(extra_lane_counts)
        word_indices = long_words[word_indices]
        byte_offsets = (positions + 1) * _LANE
        tail_hashes = hash_lanes(
            self.starts[word_indices] + byte_offsets, sizes[word_indices] - byte_offsets
        )
        hashes[long_words] += segment_sums(
            tail_hashes, sizes_to_offsets(extra_lane_counts)
        )
        return hashes

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first word index and length of each ``size``-word shingle, and per-text offsets.

        A text with at least one word but fewer than ``size`` produces a single shingle.
        """
        lengths = np.minimum(self.counts, size)
        shingle_counts = np.where(lengths > 0, self.counts - lengths + 1, 0)
        text_indices, positions = segment_indices(shingle_counts)
        return (
            self.offsets[text_indices] + positions,
            lengths[text_indices],
            sizes_to_offsets(shingle_counts),
        )
