"""Longest previous factors from a suffix array (Crochemore and Ilie, 2008), for text aligned in a matrix."""

from collections.abc import Iterator

import numpy as np


def build_suffix_arrays(
    matrix: np.ndarray, n_columns: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each of the first ``n_columns`` column indices in reverse, with row indices sorted by the suffix there.

    Full suffixes are compared only for the last column. Each earlier order is induced by a stable sort on one byte.
    """
    suffixes = np.ascontiguousarray(matrix[:, n_columns - 1 :])
    order = np.argsort(suffixes.view(f"V{suffixes.shape[1]}").ravel(), kind="stable")
    for column in reversed(range(n_columns)):
        order = order[np.argsort(matrix[order, column], kind="stable")]
        yield column, order


def common_prefix_lengths(suffixes: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in bytes, of each pair of adjacent rows."""
    mismatches = np.ones((max(len(suffixes) - 1, 0), suffixes.shape[1] + 1), bool)
    np.not_equal(suffixes[:-1], suffixes[1:], out=mismatches[:, :-1])
    return mismatches.argmax(axis=1)


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and position of each suffix's longest match at an earlier position.

    ``positions`` is a suffix array and ``lcp`` is its LCP array. The longest earlier match is the nearest smaller
    position on either side in suffix array order. The length is 0 if there is no match.
    """
    left_positions, left_lengths = _previous_smaller(positions, lcp)
    right_positions, right_lengths = (
        values[::-1] for values in _previous_smaller(positions[::-1], lcp[::-1])
    )
    return np.maximum(left_lengths, right_lengths), np.where(
        left_lengths >= right_lengths, left_positions, right_positions
    )


def _previous_smaller(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find each entry's previous smaller position and their LCP length by pointer jumping, stopping at length 0."""
    pointers = np.arange(len(positions)) - 1
    lengths = np.append(0, lcp)[: len(positions)]
    active = np.arange(len(positions))
    while len(
        active := active[
            (lengths[active] > 0) & (positions[pointers[active]] > positions[active])
        ]
    ):
        lengths[active] = np.minimum(lengths[active], lengths[pointers[active]])
        pointers[active] = pointers[pointers[active]]
    return positions[pointers], lengths
