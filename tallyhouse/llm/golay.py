"""Fuzzy hash keys from the binary Golay code: 64-bit fingerprints within Hamming distance four share a key.

A fingerprint is split into three segments of up to 23 bits. The code is perfect, so each segment decodes to exactly one
codeword within three bits, whose 12-bit index is the segment's primary index. Flipping one bit yields either the same
codeword or one of five at distance four. Two segments one bit apart can therefore be matched on one of their primary
indices. A fixed rule selects which, so each segment has about three indices.

Four bit errors are distributed over the segments as (0, 0, 4), (0, 1, 3), (1, 1, 2) or (0, 2, 2). In the first three
cases two segments have at most one error each, and a pair of their indices is a common key. In the last case a segment
is identical in both fingerprints, and is a key itself. A fingerprint has about thirty keys.
"""

from functools import cache
from itertools import combinations

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets, get_segment_ids, concat_ranges

MAX_DISTANCE = 4
SEGMENT_BITS = (22, 21, 21)
# The generator polynomial of the (23, 12) Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_CODE_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
_MAX_NEARBY_CODEWORDS = 6


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all keys of the unsigned fingerprints, as parallel arrays of fingerprint index and key."""
    segments = [
        (fingerprints >> int(shift) & (1 << bits) - 1).astype(np.int32)
        for shift, bits in zip(lengths_to_offsets(SEGMENT_BITS), SEGMENT_BITS)
    ]
    tables = [(np.arange(len(fingerprints)), segment) for segment in segments]
    for (left, left_offsets), (right, right_offsets) in combinations(
        map(meeting_indices, segments), 2
    ):
        row_ids = get_segment_ids(left_offsets)
        pair_counts = np.diff(right_offsets)[row_ids]
        pairs = (
            np.repeat(left, pair_counts) << _INDEX_BITS
            | right[concat_ranges(right_offsets[row_ids], pair_counts)]
        )
        tables.append((np.repeat(row_ids, pair_counts), pairs))
    keys = [
        table_id << 2 * _INDEX_BITS | keys for table_id, (_, keys) in enumerate(tables)
    ]
    return np.concatenate([row_ids for row_ids, _ in tables]), np.concatenate(keys)


def meeting_indices(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the codeword indices to match each segment on, as a flat array with per-segment offsets.

    These are its primary index and the nearby indices at most half the index range ahead of it, with wraparound.
    """
    xor_masks, counts = _build_codeword_offsets()
    syndromes = _compute_syndromes(segments)
    indices = segments[:, None] >> _CHECK_BITS ^ xor_masks[syndromes]
    within_half_range = (indices - indices[:, :1]) % 2**_INDEX_BITS <= 2 ** (
        _INDEX_BITS - 1
    )
    is_selected = within_half_range & (
        np.arange(_MAX_NEARBY_CODEWORDS) < counts[syndromes, None]
    )
    return indices[is_selected], lengths_to_offsets(is_selected.sum(axis=1))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial.

    A codeword has syndrome zero, and its upper twelve bits are its index.
    """
    for bit in reversed(range(_CHECK_BITS, _CODE_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


@cache
def _build_codeword_offsets() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of XOR masks and their counts, indexed by syndrome.

    The masks map a word's upper bits to the index of each codeword within four bits, nearest first.
    """
    errors = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(_CODE_BITS), weight)
    ]
    xor_masks = np.zeros((2**_CHECK_BITS, _MAX_NEARBY_CODEWORDS), np.int32)
    counts = np.zeros(2**_CHECK_BITS, np.int32)
    for error, syndrome in zip(errors, _compute_syndromes(np.array(errors))):
        xor_masks[syndrome, counts[syndrome]] = error >> _CHECK_BITS
        counts[syndrome] += 1
    return xor_masks, counts
