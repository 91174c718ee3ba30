"""Compact storage for the neighbour lists of nearby queries.

Nearby queries share most of their neighbours, so each point is stored once in a lookup table, lists hold only indices
into it, and distances are recomputed on demand. Nearby points have similar indices, so the lists are delta-encoded.
An entry takes about half a byte instead of sixteen.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fraudspark.functions.blocks import downcast_unsigned, pack, unpacked
from fraudspark.functions.geometry import first_k_mask, nearest_first

PACKED_COLUMNS = "points binary, lists binary"
# Sentinel cell for query-only points, which appear in no neighbour list.
NO_CELL = -1
ENTRIES_PER_BATCH = 2**15

_LARGE_DELTA = 255


class Neighborhood(NamedTuple):
    """Neighbour lists backed by a shared lookup table of points.

    ``queries`` and ``places`` index into ``ids``, ``points`` and ``cells``; ``counts`` splits ``places`` into lists.
    Lists are never empty. The farthest neighbour comes last in each list, and the rest are unordered.
    """

    ids: np.ndarray
    points: np.ndarray
    cells: np.ndarray
    queries: np.ndarray
    counts: np.ndarray
    places: np.ndarray

    @classmethod
    def all_in(cls, batch: pa.Table | pa.RecordBatch) -> Iterator["Neighborhood"]:
        """Deserialise one neighbourhood from the ``PACKED_COLUMNS`` of each row."""
        for points, lists in zip(batch["points"], batch["lists"]):
            query_deltas, counts, farthest, deltas, large_deltas = (
                array.astype(np.intp) for array in unpacked(lists)
            )
            deltas[deltas == _LARGE_DELTA] = large_deltas
            neighbor_indices = np.insert(
                deltas.cumsum(), (counts - 1).cumsum(), farthest
            )
            yield cls(
                *unpacked(points), query_deltas.cumsum(), counts, neighbor_indices
            )

    def packed(self) -> dict[str, bytes]:
        """Serialise the neighbourhood into the values of ``PACKED_COLUMNS``."""
        ends = self.counts.cumsum() - 1
        offsets = (np.arange(len(self.counts)) * len(self.ids)).repeat(self.counts - 1)
        deltas = _delta_encode(
            np.sort(np.delete(self.places, ends) + offsets) - offsets
        )
        is_overflow = (deltas < 0) | (deltas >= _LARGE_DELTA)
        header = (
            _delta_encode(self.queries),
            downcast_unsigned(self.counts),
            downcast_unsigned(self.places[ends]),
        )
        lists = pack(
            *header,
            np.where(is_overflow, _LARGE_DELTA, deltas).astype(np.uint8),
            deltas[is_overflow]
        )
        return {"points": pack(self.ids, self.points, self.cells), "lists": lists}

    def ordered(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the neighbour indices and squared distances, with each list sorted by distance and id."""
        query_indices = np.arange(len(self.queries)).repeat(self.counts)
        squared = self._squared_between(self.queries.repeat(self.counts), self.places)
        order = nearest_first(query_indices, squared, self.ids[self.places])
        return self.places[order], squared[order]

    def limits(self, k: int) -> np.ndarray:
        """Return each query's squared distance to its farthest neighbour, or infinity if it has fewer than ``k``."""
        farthest = self._squared_between(
            self.queries, self.places[self.counts.cumsum() - 1]
        )
        return np.where(self.counts >= k, farthest, np.inf)

    def trimmed(self) -> "Neighborhood":
        """Return a copy without the points that are neither queries nor neighbours."""
        is_used = np.zeros(len(self.ids), dtype=bool)
        is_used[self.queries] = is_used[self.places] = True
        new_indices = is_used.cumsum() - 1
        used = self.ids[is_used], self.points[is_used], self.cells[is_used]
        return Neighborhood(
            *used, new_indices[self.queries], self.counts, new_indices[self.places]
        )

    def merged(self, others: Sequence["Neighborhood"], k: int) -> "Neighborhood":
        """Merge with ``others``, keeping the ``k`` nearest neighbours per query.

        The ``queries`` of ``others`` must be indices of this neighbourhood's lists.
        """
        parts = [self._replace(queries=np.arange(len(self.queries))), *others]
        offsets = np.cumsum([0, *(len(part.ids) for part in parts)])
        ids, points, cells = map(
            np.concatenate,
            zip(*((part.ids, part.points, part.cells) for part in parts)),
        )
        combined = self._replace(ids=ids, points=points, cells=cells)
        query_indices = np.concatenate(
            [part.queries.repeat(part.counts) for part in parts]
        )
        neighbors = np.concatenate(
            [part.places + offset for part, offset in zip(parts, offsets)]
        )

        order = query_indices.argsort(stable=True)
        counts = np.bincount(query_indices, minlength=len(self.queries))
        query_indices = query_indices[order]
        neighbors = neighbors[order]
        is_changed = (counts > self.counts)[query_indices]
        query_indices = query_indices[is_changed]
        candidates = neighbors[is_changed]
        squared = combined._squared_between(self.queries[query_indices], candidates)
        neighbors[is_changed] = candidates[
            nearest_first(query_indices, squared, ids[candidates])
        ]
        return combined._replace(
            counts=np.minimum(counts, k), places=neighbors[first_k_mask(counts, k)]
        ).trimmed()

    def _squared_between(
        self, left_indices: np.ndarray, right_indices: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances of point pairs, summing one dimension at a time to match the search exactly."""
        total = np.zeros(len(left_indices))
        varying_columns = [
            column.copy() for column in self.points.T if (column != column[0]).any()
        ]
        for start in range(0, len(total), ENTRIES_PER_BATCH):
            batch = slice(start, start + ENTRIES_PER_BATCH)
            for coordinates in varying_columns:
                diffs = coordinates.take(left_indices[batch])
                diffs -= coordinates.take(right_indices[batch])
                total[batch] += np.square(diffs, out=diffs)
        return total


def _delta_encode(indices: np.ndarray) -> np.ndarray:
    """Delta-encode ``indices`` so that a cumulative sum restores them."""
    return np.diff(indices, prepend=0).astype(
        np.int16 if indices.max(initial=0) < 2**15 else np.int32
    )
