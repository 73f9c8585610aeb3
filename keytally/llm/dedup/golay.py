"""Fuzzy matching keys based on the binary Golay code.

The Golay code is a perfect code: each 23-bit word is within Hamming distance 3 of exactly one of 4,096
codewords. The index of that codeword is a 12-bit key that similar words tend to share.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa

from keytally.llm.support.arrays import lengths_to_offsets

WORD_BITS = 23
_CHECK_BITS = 11
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for codewords."""
    for shift in reversed(range(WORD_BITS - _CHECK_BITS)):
        words = words ^ ((words >> (shift + _CHECK_BITS)) & 1) * (_GENERATOR << shift)
    return words


def _build_syndrome_table() -> np.ndarray:
    error_positions = [
        bits for weight in range(4) for bits in combinations(range(WORD_BITS), weight)
    ]
    error_patterns = np.array(
        [sum(1 << bit for bit in bits) for bits in error_positions], np.int32
    )
    return error_patterns[np.argsort(_syndromes(error_patterns))]


_SYNDROME_TABLE = _build_syndrome_table()


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index of each word's nearest codeword."""
    return (words ^ _SYNDROME_TABLE[_syndromes(words)]) >> _CHECK_BITS


def nearby_codeword_indices(words: np.ndarray, width: int = WORD_BITS) -> pa.ListArray:
    """Return one to six codeword indices for each ``width``-bit word.

    Words within Hamming distance 1 always share an index. Two words that differ by one bit have opposite
    parity: the even-parity word gets only its own index, and the odd-parity word gets the indices of all
    words one bit away.
    """
    flip_masks = np.outer(np.bitwise_count(words) & 1, 1 << np.arange(width)).astype(
        np.int32
    )
    indices = np.sort(decode(words[:, None] ^ flip_masks), axis=1)
    is_first_occurrence = np.diff(indices, axis=1, prepend=-1) != 0
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_first_occurrence.sum(axis=1)),
        indices[is_first_occurrence].astype(np.int32),
    )
