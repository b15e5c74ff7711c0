"""Fuzzy join keys for 64-bit fingerprints, based on the extended Golay code.

The code has 4,096 codewords of 24 bits, with a minimum Hamming distance of eight. Every 24-bit value is either within
distance three of one codeword or at distance four from six codewords. Two segments that differ in one bit therefore
always share a nearest codeword, whose 12-bit index can serve as a join key.

If two fingerprints differ in at most three bits, one of their four 16-bit blocks is identical. Of the two remaining
24-bit segments, one differs in at most one bit. Each key therefore combines a block with a codeword index of one
remaining segment. This gives about 25 keys of 28 bits per fingerprint and guarantees that every such pair shares a key.

Other distances use the same scheme, with ``max_distance + 1`` blocks and ``max_distance // 2 + 1`` segments. Larger
distances produce more and shorter keys, so more candidate pairs have to be verified.
"""

from itertools import combinations

import numpy as np

# Above this distance, one in a hundred unrelated fingerprints would share a key.
MAX_HAMMING_DISTANCE = 6

# Generator polynomial of the 23-bit code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1. A parity bit extends it to 24 bits.
_GENERATOR = 0b110001110101
_NONE = -1


def codeword(index: int) -> int:
    """Return the 24-bit codeword whose top 12 bits are ``index``."""
    remainder = index << 11
    while remainder >> 11:
        remainder ^= _GENERATOR << (remainder.bit_length() - 12)
    word = index << 11 | remainder
    return word << 1 | word.bit_count() & 1


def _decoding_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables: check bits by index, and index bits of the minimum-weight error patterns by syndrome."""
    check_bits = np.array([codeword(index) & 0xFFF for index in range(4096)], np.int16)
    corrections = np.full((4096, 6), _NONE, np.int16)
    correction_counts = [0] * 4096
    for weight in range(5):
        for error in map(sum, combinations([1 << bit for bit in range(24)], weight)):
            syndrome = check_bits[error >> 12] ^ error & 0xFFF
            corrections[syndrome, correction_counts[syndrome]] = error >> 12
            correction_counts[syndrome] += 1
    return check_bits, corrections


_CHECKS, _CORRECTIONS = _decoding_tables()


def nearest_codewords(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of positions in ``segments`` and nearest codeword indices, one or six per segment."""
    corrections = _CORRECTIONS[_CHECKS[segments >> 12] ^ segments & 0xFFF]
    positions, correction_indices = np.nonzero(corrections != _NONE)
    return (
        positions,
        segments[positions] >> 12 ^ corrections[positions, correction_indices],
    )


def fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int = 3
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of positions in ``fingerprints`` and their join keys.

    Any two fingerprints within Hamming distance ``max_distance`` share at least one key.
    """
    n_blocks = max(max_distance + 1, 2)
    n_segments = max_distance // 2 + 1
    block_bits = 64 // n_blocks
    segment_bits = min((64 - block_bits) // n_segments, 24)
    bits = fingerprints.view(np.uint64)
    position_arrays, key_arrays = [], []
    for _ in range(n_blocks):
        block = bits >> (64 - block_bits)
        for segment_index in range(n_segments):
            segment = (bits >> segment_index * segment_bits) % 2**segment_bits
            positions, codeword_indices = nearest_codewords(segment.astype(np.int64))
            table_id = len(key_arrays)
            position_arrays.append(positions)
            key_arrays.append(
                (table_id << block_bits | block[positions].astype(np.int64)) << 12
                | codeword_indices
            )
        bits = bits << block_bits | block
    return np.concatenate(position_arrays), np.concatenate(key_arrays)
