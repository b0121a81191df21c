"""Fuzzy hashing with the perfect binary Golay code, which has 4,096 codewords of 23 bits.

Every 23-bit word is within Hamming distance 3 of exactly one codeword. Two words that differ in at
most two bits are both within distance 1 of a third word, and so within distance 4 of its codeword.
Using all codewords within distance 4 (either one or six) as hash keys thus guarantees a shared key
(Berkovich and El-Qawasmeh, "Reversing the Error-Correction Scheme for a Fault-Tolerant Indexing").
"""

import itertools

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
TOLERANCE = 2
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_CHECK_BITS = WORD_BITS - INDEX_BITS
_MAX_NEARBY = 6


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's syndrome: its remainder modulo the generator polynomial."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def build_error_table() -> np.ndarray:
    """Build a lookup table from each syndrome to its error patterns of up to four bits.

    If a syndrome has only one pattern, it is repeated to fill the row.
    """
    patterns = (itertools.combinations(range(WORD_BITS), weight) for weight in range(5))
    errors = np.array(
        [sum(1 << bit for bit in bits) for bits in itertools.chain(*patterns)]
    )
    syndromes = _syndromes(errors)
    counts = np.bincount(syndromes)[:, None]
    indices = np.cumsum(counts)[:, None] - counts + np.arange(_MAX_NEARBY) % counts
    return errors[np.argsort(syndromes, kind="stable")][indices]


def nearby_codewords(words: np.ndarray, error_table: np.ndarray) -> np.ndarray:
    """Return a row of nearby codeword indices per word, using the `build_error_table` result."""
    return (words[:, None] ^ error_table[_syndromes(words)]) >> _CHECK_BITS
