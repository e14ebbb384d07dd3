"""Fuzzy hashing of 23-bit words with the binary Golay code (Berkovich and El-Qawasmeh, 2000).

The code is perfect: every word is within Hamming distance 3 of exactly one of its 4,096 codewords.
A word's hash keys are the indices of all codewords within distance 4, of which there are one or
six. If two words differ in at most one bit, each one's nearest codeword is among the other's keys.
"""

from functools import cache
from itertools import combinations

import numpy as np

WORD_BITS, CHECK_BITS = 23, 11
MAX_CODEWORDS = 6

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for a codeword."""
    for shift in reversed(range(WORD_BITS - CHECK_BITS)):
        words = words ^ (words >> (CHECK_BITS + shift) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


@cache
def error_patterns() -> np.ndarray:
    """Build the lookup table from each syndrome to its error patterns of Hamming weight at most 4.

    Each row is ordered by ascending weight and padded with -1.
    """
    bit_combinations = (
        bits for weight in range(5) for bits in combinations(range(WORD_BITS), weight)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in bit_combinations])
    table = np.full((2**CHECK_BITS, MAX_CODEWORDS), -1)
    for pattern, syndrome in zip(patterns, compute_syndromes(patterns)):
        table[syndrome, table[syndrome].argmin()] = pattern
    return table


def find_nearby_codewords(words: np.ndarray, syndrome_table: np.ndarray) -> np.ndarray:
    """Return the 12-bit indices of the codewords within Hamming distance 4 of each word.

    Each row lists the nearest codeword first and is padded with -1.
    """
    errors = syndrome_table[compute_syndromes(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> CHECK_BITS)
