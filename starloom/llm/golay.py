"""Fuzzy hash keys for 64-bit fingerprints, based on the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords. Below distance 3,
a single bit flip leaves the decoded codeword unchanged; at distance 3, it can reach only five other
codewords. Two words at most two bits apart are both within one flip of a common word, so their
small sets of codeword indices overlap (Berkovich and El-Qawasmeh, 2000).

Each fingerprint is split into three segments. By the pigeonhole principle, for fingerprints within

- 2 bits, one segment is equal and the other two differ in at most two bits in total;
- 4 bits, some pair of segments differs in at most two bits in total;
- 8 bits, some segment differs in at most two bits.

A key packs any exact-match segment and the fuzzy segments' codeword indices: 45, 24 or 12 bits.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the code. A codeword's index is its top 12 bits.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# Bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


class _Layout(NamedTuple):
    equal: tuple[int, ...]
    fuzzy: tuple[int, ...]


_LAYOUTS_BY_DISTANCE = {
    2: (_Layout((0,), (1, 2)), _Layout((1,), (0, 2)), _Layout((2,), (0, 1))),
    4: (_Layout((), (1, 2)), _Layout((), (0, 2)), _Layout((), (0, 1))),
    8: (_Layout((), (0,)), _Layout((), (1,)), _Layout((), (2,))),
}
MAX_DISTANCE = max(_LAYOUTS_BY_DISTANCE)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> (_CHECK_BITS + shift)) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_index_corrections() -> np.ndarray:
    """Build per-syndrome XOR masks from a word's top bits to six codeword indices, nearest first."""
    bit_masks = [1 << bit for bit in range(_WORD_BITS)]
    errors = np.array(
        [sum(bits) for weight in range(4) for bits in combinations(bit_masks, weight)]
    )
    errors = errors[np.argsort(_compute_syndromes(errors))]
    flip_masks = np.array([0, *bit_masks])
    corrections = (
        flip_masks ^ errors[_compute_syndromes(errors[:, None] ^ flip_masks)]
    ) >> _CHECK_BITS
    return np.array(
        [np.resize(list(dict.fromkeys(row)), 6) for row in corrections.tolist()]
    )


_INDEX_CORRECTIONS = _build_index_corrections()


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices per word, nearest first.

    The other five are those reachable by one bit flip, or repeats of the first if there are none.
    """
    return words[:, None] >> _CHECK_BITS ^ _INDEX_CORRECTIONS[_compute_syndromes(words)]


def fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of fingerprint indices and keys, about 30 keys per fingerprint.

    Any two fingerprints that differ in at most ``max_distance`` bits share a key.
    """
    layouts = _LAYOUTS_BY_DISTANCE[
        min(d for d in _LAYOUTS_BY_DISTANCE if d >= max_distance)
    ]
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    indices = list(map(nearby_indices, segments))
    keys = []
    for layout_id, (exact_segments, fuzzy_segments) in enumerate(layouts):
        base_key = np.full(len(fingerprints), layout_id)
        for segment in exact_segments:
            base_key = base_key << _WORD_BITS | segments[segment]
        for segment in fuzzy_segments:
            base_key = base_key << _INDEX_BITS | indices[segment][:, 0]
        # A single bit flip affects only one segment's codeword index.
        for slot, segment in enumerate(reversed(fuzzy_segments)):
            xor_masks = indices[segment] ^ indices[segment][:, :1]
            keys.append(base_key[:, None] ^ xor_masks << slot * _INDEX_BITS)
    sorted_keys = np.sort(np.hstack(keys), axis=1)
    row_indices, col_indices = np.nonzero(np.diff(sorted_keys, axis=1, prepend=-1))
    return row_indices, sorted_keys[row_indices, col_indices]
