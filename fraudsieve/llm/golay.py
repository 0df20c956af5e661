"""Fuzzy keys from the binary Golay code: 64-bit fingerprints within Hamming distance 3 always share a key.

The Golay code is a perfect code: every 23-bit word is within distance 3 of one of its 4,096 codewords. Two
words at most 2 apart are both within distance 1 of some word, and therefore within 4 of a common codeword.
Each word has one or six codewords within distance 4, and their 12-bit indices are its fuzzy hashes.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np

MAX_DISTANCE = 3

# Generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101
WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11

# A fingerprint is split into three segments of two halves each, given as (bit offset, width).
SEGMENTS = ((0, 22), (22, 21), (43, 21))
SEGMENT_HALVES = [
    ((offset, 11), (offset + 11, width - 11)) for offset, width in SEGMENTS
]

# A key combines one decoded segment, which tolerates two differing bits, with bits that must match exactly.
# If any segment matches exactly, some matching segment is followed by one with at most two differences.
# Otherwise each segment has exactly one, so one half of the second and one half of the third match exactly.
KEY_LAYOUTS = [
    *((SEGMENTS[i], (SEGMENTS[i - 1],)) for i in range(3)),
    *(
        (SEGMENTS[0], halves)
        for halves in product(SEGMENT_HALVES[1], SEGMENT_HALVES[2])
    ),
]


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's syndrome: its remainder modulo the generator polynomial."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ ((words >> bit) & 1) * (
            GENERATOR_POLYNOMIAL << (bit - CHECK_BITS)
        )
    return words


def _build_error_patterns() -> np.ndarray:
    """Build a lookup table from syndrome to error patterns of weight at most 4, padding rows with -1."""
    bit_combinations = (
        bits for weight in range(5) for bits in combinations(range(WORD_BITS), weight)
    )
    patterns = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.int32
    )
    table = np.full((1 << CHECK_BITS, 6), -1, np.int32)
    counts = np.zeros(1 << CHECK_BITS, int)
    for pattern, syndrome in zip(patterns, _compute_syndromes(patterns)):
        table[syndrome, counts[syndrome]] = pattern
        counts[syndrome] += 1
    return table


ERROR_PATTERNS = _build_error_patterns()


def find_nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all codewords within Hamming distance 4 of each word, as (position in ``words``, codeword index)."""
    patterns = ERROR_PATTERNS[_compute_syndromes(words)]
    rows, cols = np.nonzero(patterns >= 0)
    return rows, (words[rows] ^ patterns[rows, cols]) >> CHECK_BITS


def compute_fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return up to 42 keys per fingerprint, as (position in ``fingerprints``, key). Each encodes about 33 bits."""

    def extract_bits(offset: int, width: int) -> np.ndarray:
        return (fingerprints >> offset) & ((1 << width) - 1)

    positions, keys = [], []
    for layout_id, (decoded_segment, exact_segments) in enumerate(KEY_LAYOUTS):
        rows, key = find_nearby_codewords(extract_bits(*decoded_segment))
        for offset, width in exact_segments:
            key = key << width | extract_bits(offset, width)[rows]
        positions.append(rows)
        keys.append(key * len(KEY_LAYOUTS) + layout_id)
    return np.concatenate(positions), np.concatenate(keys)
