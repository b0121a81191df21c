"""A log-frequency Bloom filter that stores approximate counts in a few bits per key.

Each count is quantised to a level, and its key is inserted once per level up to that one. A lookup
probes successive levels until the first miss, so it can overestimate the level but never
underestimate it (Talbot and Osborne, "Randomised Language Modelling for Statistical Machine
Translation", 2007).

Each insertion sets bits in a single 64-bit word, so a membership probe is one memory access (Putze,
Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007).
"""

import math
from dataclasses import dataclass

import numpy as np

from evenkeel.llm.words import GOLDEN_GAMMA, mix64

# Sized so that a probe's temporary arrays fit in the CPU cache.
_KEYS_PER_CHUNK = 1 << 15


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each key to a shard by its upper 32 bits. The lower 32 bits are its tag in that shard."""
    return ((keys >> 32) * np.uint64(num_shards) >> 32).view(np.int64)


@dataclass(frozen=True)
class LogFrequencyBloom:
    """Configuration of a sharded filter, where each shard can be built by a single task.

    ``base`` is the growth factor between level thresholds. Each insertion sets ``hashes`` bits and
    is allocated ``bits`` bits of space. The defaults give a false positive rate below 1% per probe.
    """

    base: float = 1.5
    hashes: int = 6
    bits: int = 14

    def __post_init__(self) -> None:
        if self.base <= 1 or not 1 <= self.hashes <= 10:
            raise ValueError("a filter needs a base above 1, and 1 to 10 hashes")

    def thresholds(self) -> np.ndarray:
        """Return the minimum count for each level, starting at level 1."""
        min_counts = [1]
        while min_counts[-1] < 1 << 52:
            min_counts.append(math.ceil(min_counts[-1] * self.base))
        return np.array(min_counts)

    def quantise(self, counts: np.ndarray) -> np.ndarray:
        """Map each count to its level. Counts below 1 map to level 0."""
        return np.searchsorted(self.thresholds(), counts, side="right")

    def estimate(self, levels: np.ndarray) -> np.ndarray:
        """Estimate the count for each level as the geometric mean of its bounds."""
        min_counts = self.thresholds().astype(float)
        return np.append(0, np.sqrt(min_counts[:-1] * (min_counts[1:] - 1)))[levels]

    def build(self, tags: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Build one shard's bit array as 64-bit words."""
        levels = self.quantise(counts)
        words = np.zeros(1 + int(levels.sum()) * self.bits // 64, "<u8")
        for level in range(1, levels.max(initial=0) + 1):
            tags = tags[levels >= level]
            levels = levels[levels >= level]
            np.bitwise_or.at(
                words, *self._locate(tags.view(np.uint64), level, len(words))
            )
        return words

    def probe(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        keys: np.ndarray,
        shard_ids: np.ndarray | None = None,
    ) -> np.ndarray:
        """Look up the level of each key. ``offsets`` marks the shard boundaries in ``words``.

        If ``words`` holds only a subset of the shards, ``shard_ids`` gives each key's shard index
        within that subset.
        """
        levels = np.zeros(len(keys), np.int16)
        shard_sizes = np.diff(offsets).astype(np.uint64)
        num_levels = len(self.thresholds())
        shard_ids = (
            assign_shards(keys, len(shard_sizes)) if shard_ids is None else shard_ids
        )
        for start in range(0, len(keys), _KEYS_PER_CHUNK):
            active = np.arange(start, min(start + _KEYS_PER_CHUNK, len(keys)))
            shards = shard_ids[active]
            tags, starts, sizes = (
                keys[active] & 0xFFFFFFFF,
                offsets[shards],
                shard_sizes[shards],
            )
            for level in range(1, num_levels):
                word_indices, masks = self._locate(tags, level, sizes)
                hits = np.flatnonzero(
                    words.take(starts + word_indices) & masks == masks
                )
                if not len(hits):
                    break
                active, tags, starts, sizes = (
                    a[hits] for a in (active, tags, starts, sizes)
                )
                levels[active] = level
        return levels

    def _locate(
        self, tags: np.ndarray, level: int, shard_sizes: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each tag's word index within its shard and its bit mask for the given level."""
        hashes = mix64(tags | np.uint64(level << 32))
        bit_hashes = hashes * GOLDEN_GAMMA
        masks = np.zeros(len(tags), np.uint64)
        for i in range(self.hashes):
            masks |= np.uint64(1) << (bit_hashes >> (58 - 6 * i) & 63)
        return ((hashes >> 32) * shard_sizes >> 32).view(np.int64), masks
