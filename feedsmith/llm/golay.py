"""Binary Golay code of length 23, used as a fuzzy hash of short bit strings.

Every 23-bit word lies within 3 bits of exactly one of the 4,096 codewords.
Two words that differ in at most 2 bits have a word between them within 1 bit
of both, so the codeword nearest to that one lies within 4 bits of both: the
sets of codewords within 4 bits of two such words always meet. A word has one
or six codewords that near.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np

#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the code.
GENERATOR = 0b101011100011
LENGTH, CHECK_BITS = 23, 11


def remainder(words: np.ndarray) -> np.ndarray:
    """What is left of each word after division by the generator; 0 for codewords."""
    left = words.astype(np.uint32)
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        left = np.where(left >> bit & 1, left ^ (GENERATOR << (bit - CHECK_BITS)), left)
    return left


@lru_cache(maxsize=1)
def nearby_codewords() -> tuple[np.ndarray, np.ndarray]:
    """For each 16-bit word, padded with zeros: indices of the codewords within 4 bits.

    The first index is that of the nearest codeword. Returns a table with six
    columns and how many of them each word fills (1 or 6).
    """
    errors = np.array([sum(1 << i for i in at) for k in range(4) for at in combinations(range(LENGTH), k)], dtype=np.uint32)
    heads = np.arange(1 << (LENGTH - CHECK_BITS), dtype=np.uint32) << CHECK_BITS
    codewords = heads ^ remainder(heads)
    sevens = codewords[np.bitwise_count(codewords) == 7]
    away = np.zeros((len(errors), 6), dtype=np.uint32)
    for row, error in enumerate(errors):
        away[row] = error
        if int(error).bit_count() == 3:
            away[row, 1:] ^= sevens[sevens & error == error]
    by_remainder = np.zeros((1 << CHECK_BITS, 6), dtype=np.uint32)
    by_remainder[remainder(errors)] = away
    filled = np.ones(1 << CHECK_BITS, dtype=np.uint8)
    filled[remainder(errors)] = np.where(np.bitwise_count(errors) == 3, 6, 1)
    words = np.arange(1 << 16, dtype=np.uint32)
    left = remainder(words)
    return (words[:, None] ^ by_remainder[left]) >> CHECK_BITS, filled[left]
