"""Word tokenization, 64-bit hashing of word or byte n-grams, and winnowing, vectorised over batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fraudspark.llm.ragged import ArrowColumn, Ragged, ranges

WHITE_SPACE = b"\t\n\x0b\x0c\r "

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)
_LOW_HALF = np.uint64(2**32 - 1)


class Words(NamedTuple):
    """The words in a batch of texts, ASCII-lowercased. ``starts`` holds their byte offsets, grouped by text."""

    data: np.ndarray
    starts: Ragged
    lengths: np.ndarray

    @classmethod
    def of(cls, column: ArrowColumn, separators: bytes) -> "Words":
        """Lowercase each text, then split it into non-empty words on the ASCII ``separators``."""
        texts = Ragged.of_bytes(column)
        lowercased = texts.values.tobytes().lower()
        in_word = np.frombuffer(
            lowercased.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        prev_in_word = np.append(False, in_word)
        next_in_word = np.append(in_word, False)
        is_boundary = prev_in_word != next_in_word
        is_boundary[texts.offsets] = True
        starts = np.flatnonzero(is_boundary & next_in_word)
        ends = np.flatnonzero(is_boundary & prev_in_word)
        return cls(
            np.frombuffer(lowercased, np.uint8),
            Ragged(starts, starts.searchsorted(texts.offsets)),
            ends - starts,
        )

    def hashes(self) -> np.ndarray:
        """Hash each word by summing the hashes of its 8-byte blocks."""
        blocks = ranges(np.zeros_like(self.lengths), (self.lengths + 7) // 8)
        word_indices = blocks.owners()
        block_offsets = 8 * blocks.values
        uint64_view = np.ndarray(
            len(self.data),
            "<u8",
            np.append(self.data, np.zeros(7, np.uint8)),
            strides=1,
        )
        remaining_bytes = (self.lengths[word_indices] - block_offsets).astype(np.uint64)
        block_values = uint64_view[
            self.starts.values[word_indices] + block_offsets
        ] << (64 - 8 * np.minimum(remaining_bytes, 8))
        return np.add.reduceat(
            mix64(block_values ^ mix64(remaining_bytes)), blocks.offsets[:-1]
        )

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as an Arrow binary array."""
        positions = ranges(self.starts.values[indices], self.lengths[indices])
        return Ragged(self.data[positions.values], positions.offsets).to_bytes()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + _INCREMENT
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def hash_ngrams(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Combine each sliding window of ``window_size`` hashes into a single hash."""
    for step in _doubling_steps(window_size):
        combined = hashes[:-step] * _FIRST_MULTIPLIER
        combined ^= combined >> 29
        combined += hashes[step:]
        hashes = combined
    return hashes


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the minimum hash in each sliding window (Schleimer et al., SIGMOD 2003).

    Selection depends only on the window's contents, so identical windows select the same relative offset.
    """
    sort_keys = (hashes & ~_LOW_HALF) | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(window_size):
        sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
    return (sort_keys & _LOW_HALF).view(np.int64)


def _doubling_steps(window_size: int) -> list[int]:
    """Return the shifts that grow a window from 1 to ``window_size`` by repeatedly merging it with a shifted copy."""
    return [
        min(2**power, window_size - 2**power)
        for power in range((window_size - 1).bit_length())
    ]
