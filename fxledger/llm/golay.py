"""The perfect binary Golay code: 23-bit words, 12 of them data, 3 errors corrected.

Every 23-bit word is at most 3 bits from exactly one codeword.  Words near each other
therefore mostly decode to the same codeword, and always share one if each also takes
the codewords of its direct neighbours.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 divides every codeword.
GENERATOR = 0b101011100011


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


_OF_BIT = [_remainder(1 << bit) for bit in range(23)]


def _remainders(first_bit: int, bits: int) -> np.ndarray:
    """The remainder of every word that uses only the given bits."""
    table = np.zeros(1, np.int32)
    for bit in range(first_bit, first_bit + bits):
        table = np.concatenate([table, table ^ _OF_BIT[bit]])
    return table


_LOW, _HIGH = _remainders(0, 12), _remainders(12, 11)
_ERRORS = np.zeros(2048, np.int32)
for _n in range(1, 4):
    for _bits in combinations(range(23), _n):
        _ERRORS[np.bitwise_xor.reduce([_OF_BIT[b] for b in _bits])] = sum(1 << b for b in _bits)


def decode(words: np.ndarray) -> np.ndarray:
    """The number (0 to 4095) of the codeword nearest to each 23-bit word."""
    words = words.astype(np.int32)
    return (words ^ _ERRORS[_LOW[words & 4095] ^ _HIGH[words >> 12]]) >> 11
