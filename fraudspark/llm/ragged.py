"""Ragged arrays: variable-length sequences in one flat NumPy array, for vectorized processing of text batches."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

ArrowColumn = pa.Array | pa.ChunkedArray


class Ragged(NamedTuple):
    """A ragged array in which sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split a flat array into sequences of the given lengths."""
        return cls(
            values, np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)
        )

    @classmethod
    def of_owners(
        cls, values: np.ndarray, sequence_indices: np.ndarray, n_sequences: int
    ) -> "Ragged":
        """Group values into sequences. The values must already be sorted by sequence index."""
        return cls.of_lengths(
            values, np.bincount(sequence_indices, minlength=n_sequences)
        )

    @classmethod
    def of_bytes(cls, column: ArrowColumn, dtype: type = np.uint8) -> "Ragged":
        """View a string or binary column as sequences of ``dtype``. Nulls become empty sequences."""
        array = _combine_chunks(column).cast(pa.large_binary()).fill_null(b"")
        if not len(array):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: ArrowColumn) -> "Ragged":
        """View a column of numeric lists as sequences. Null lists become empty sequences."""
        array = _combine_chunks(column)
        lengths = array.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(array.flatten().to_numpy(zero_copy_only=False), lengths)

    @property
    def n_sequences(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def sequence(self, index: int) -> np.ndarray:
        """Return the values of the sequence at ``index``."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def owners(self) -> np.ndarray:
        """Return the sequence index of each value."""
        return np.repeat(np.arange(self.n_sequences), self.lengths)

    def owners_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the sequence index for each of the given positions in ``values``."""
        return self.offsets.searchsorted(positions, side="right") - 1

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select sequences by index, in the given order."""
        positions = ranges(
            self.offsets[indices], self.offsets[indices + 1] - self.offsets[indices]
        )
        return Ragged(self.values[positions.values], positions.offsets)

    def between(self, start: int, end: int) -> "Ragged":
        """Slice to ``values[start:end]``, preserving the number of sequences."""
        return Ragged(self.values[start:end], self.offsets.clip(start, end) - start)

    def keep(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of sequences."""
        positions = np.flatnonzero(mask)
        return Ragged(self.values[positions], positions.searchsorted(self.offsets))

    def windows(self, width: int) -> "Ragged":
        """Return the start positions of the sliding windows of ``width`` values in each sequence."""
        return ranges(self.offsets[:-1], np.maximum(self.lengths - width + 1, 0))

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list array with one list per sequence."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_bytes(self) -> pa.Array:
        """Convert to an Arrow binary array with one packed element per sequence."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values.tobytes()),
        ]
        return pa.Array.from_buffers(pa.large_binary(), self.n_sequences, buffers).cast(
            pa.binary()
        )


def ranges(starts: np.ndarray, lengths: np.ndarray) -> Ragged:
    """Build the sequences ``start, start + 1, ...`` with the given starts and lengths."""
    offsets = np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)
    return Ragged(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), offsets
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows across equal-length columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def character_starts(texts: Ragged) -> np.ndarray:
    """Return the byte offset of each character in valid UTF-8 text."""
    return np.flatnonzero((texts.values & 0xC0) != 0x80)


def map_characters(
    texts: Ragged, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Apply ``func`` to every character of valid UTF-8 text, calling it once per distinct character."""
    code_points = np.frombuffer(
        texts.values.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    seen = np.zeros(code_points.max(initial=0) + 1, bool)
    seen[code_points] = True
    lookup = np.zeros(len(seen), dtype)
    lookup[seen] = [func(chr(code_point)) for code_point in np.flatnonzero(seen)]
    return lookup[code_points]


def _combine_chunks(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
