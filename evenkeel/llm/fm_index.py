"""An FM-index over a sequence of integer symbols, with batched pattern search.

See Ferragina and Manzini, "Indexing Compressed Text", 2005.
"""

import numpy as np

from evenkeel.llm.words import sizes_to_offsets


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes. The last symbol must be the only 0.

    Suffixes are first sorted by as many leading symbols as fit into a machine word. Prefix doubling
    is then applied only to the remaining ties.
    """
    size = len(symbols)
    symbol_bits = max(1, int(symbols.max()).bit_length())
    prefix_length = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - shift] |= symbols[shift:]
    order = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    while True:
        key_order = np.argsort(keys)
        keys = keys[key_order]
        starts = order[tied][key_order]
        order[tied] = starts
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[starts] = np.maximum.accumulate(tied * is_group_start[:-1])
        still_tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        if not len(still_tied):
            return order
        tied = tied[still_tied]
        starts = starts[still_tied]
        keys = ranks[starts] * size + ranks[starts + prefix_length]
        prefix_length *= 2


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.zeros(8 * (len(bits) // 64 + 1), np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self.words = packed.view("<u8")
        self.earlier = sizes_to_offsets(np.bitwise_count(self.words))
        self.zeros = len(bits) - int(self.earlier[-1])

    def look(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and its rank (the number of set bits before it)."""
        index = positions >> 6
        mask = np.uint64(1) << (positions & 63).view(np.uint64)
        words = self.words.take(index)
        return words & mask != 0, self.earlier.take(index) + np.bitwise_count(
            words & (mask - 1)
        )


class WaveletTree:
    """A sequence stored as one bit vector per symbol bit to support rank queries.

    Each level stores its nodes contiguously with all left children first, so no pointers are needed
    (Claude and Navarro, "The Wavelet Matrix", 2012). Levels run from the least to the most
    significant bit, so the leaves end up sorted by symbol.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int) -> None:
        self.levels = []
        for level in range((alphabet - 1).bit_length()):
            bits = symbols & (1 << level) != 0
            self.levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols in the sequence plus the equal symbols before each position.

        ``symbols`` defaults to the symbol stored at each position.
        """
        for level, vector in enumerate(self.levels):
            bits, ranks = vector.look(positions)
            go_right = bits if symbols is None else symbols & (1 << level) != 0
            positions = np.where(go_right, vector.zeros + ranks, positions - ranks)
        return positions


class FmIndex:
    """An FM-index over a sequence of symbols in the range ``[1, alphabet)``.

    Stores the Burrows-Wheeler transform in a wavelet tree, along with the position of every
    ``sample_rate``-th suffix. A row is an index into the suffix array.
    """

    def __init__(
        self, symbols: np.ndarray, alphabet: int, sample_rate: int = 8
    ) -> None:
        symbols = np.append(symbols, 0).astype(np.min_scalar_type(alphabet - 1))
        starts = suffix_array(symbols)
        is_sampled = np.zeros(len(symbols), bool)
        is_sampled[::sample_rate] = True
        is_sampled = is_sampled.take(starts)
        self.size = len(symbols)
        self.transform = WaveletTree(symbols.take(starts - 1), alphabet)
        self.sampled = BitVector(is_sampled)
        self.samples = starts.compress(is_sampled)

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and match count for each pattern ``symbols[start:end]``.

        Uses backward search. Patterns that are empty or contain a negative symbol never match.
        """
        rows = np.zeros((2, len(starts)), np.int64)
        unknown_counts = sizes_to_offsets(symbols < 0)
        active = np.flatnonzero(
            (unknown_counts[starts] == unknown_counts[ends]) & (starts < ends)
        )
        rows[1, active] = self.size
        positions = ends[active] - 1
        while len(active):
            rows[:, active] = low, high = self.transform.rank(
                rows[:, active], symbols[positions]
            )
            can_extend = (low < high) & (positions > starts[active])
            active = active[can_extend]
            positions = positions[can_extend] - 1
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's suffix position by following the LF mapping to a sampled suffix."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        while len(pending):
            is_sampled, sample_indices = self.sampled.look(rows)
            positions[pending[is_sampled]] += self.samples[sample_indices[is_sampled]]
            pending = pending[~is_sampled]
            rows = self.transform.rank(rows[~is_sampled])
            positions[pending] += 1
        return positions
