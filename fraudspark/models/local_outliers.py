"""Local Outlier Factor (Breunig et al., SIGMOD 2000), computed with one neighbour search and two joins on cell.

A row's LOF is its neighbours' mean density divided by its own: about 1 for inliers, and larger for more
isolated rows. All functions take DataFrames with ``txn_id`` and finite ``inputs``, and return an empty
result if there are fewer than two training rows.
"""

from collections.abc import Callable
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from fraudspark.functions.blocks import pack, unpacked
from fraudspark.functions.neighborhoods import NO_CELL, Neighborhood
from fraudspark.operators import lookups
from fraudspark.operators.cells import CELL, UNIT, Batches, RoutedRows, cogroup_by_unit
from fraudspark.operators.neighbors import NeighborIndex
from fraudspark.runtime import materialize
from fraudspark.schema import ID

DEFAULT_NEIGHBORS = 35

# Keeps the density finite when all of a row's neighbours are duplicates of it.
REACHABILITY_EPSILON = 1e-10
# Approximate number of lookup requests to a cell (one per work unit) handled in a single group.
REQUESTS_AT_ONCE = 128

_DENSITY_BYTES = 24
_FITTED_STATS_SCHEMA = f"{CELL} bigint, known binary"
_REQUEST_SCHEMA = f"{CELL} bigint, {ID} bigint, wanted binary"
_LOF_SCHEMA = f"{ID} bigint, k_distance double, lrd double, lof double"


def outlier_factors(
    rows: DataFrame, n_neighbors: int = DEFAULT_NEIGHBORS, slack: float = 0.0
) -> DataFrame:
    """Compute ``(txn_id, k_distance, lrd, lof)`` for each row against the others. ``slack`` is passed to the search."""
    lof = _LofFit(rows, n_neighbors, slack)
    neighbor_lists = lof.search()
    return lof.factors(neighbor_lists, lof.densities(neighbor_lists), exclude_self=True)


def compute_novelty_factors(
    query_df: DataFrame, train_df: DataFrame, n_neighbors: int = DEFAULT_NEIGHBORS
) -> DataFrame:
    """Compute ``(txn_id, k_distance, lrd, lof)`` for ``query_df``, using only neighbours from ``train_df``."""
    lof = _LofFit(train_df, n_neighbors)
    # Run the searches sequentially: the second reuses the stored cells, and shuffle files do not accumulate.
    densities = lof.densities(lof.search(), store=True)
    return lof.factors(lof.search(query_df), densities, exclude_self=False)


def compute_novelty_factors_within(
    rows: DataFrame, is_train: Column, n_neighbors: int = DEFAULT_NEIGHBORS
) -> DataFrame:
    """Score all rows as unseen data against those matching ``is_train``, so a training row can be its own neighbour.

    A single search is used for both fitting and scoring.
    """
    lof = _LofFit(rows.filter(is_train), n_neighbors)
    neighbor_lists = lof.search(rows)
    # Only training rows can be neighbours, so the densities of other rows are never looked up.
    return lof.factors(
        neighbor_lists, lof.densities(neighbor_lists), exclude_self=False
    )


class _NeighborLists:
    """The packed neighbour lists from one search, grouped into work ``units``."""

    def __init__(self, units: DataFrame, n_tasks: int):
        self.units, self.n_tasks = units, n_tasks

    @cached_property
    def requests(self) -> RoutedRows:
        """Each unit's lookup requests, shared by the k-distance and density lookups as both use the same neighbours."""
        return RoutedRows(
            self.units.mapInArrow(_build_lookup_requests, _REQUEST_SCHEMA),
            REQUESTS_AT_ONCE,
        )


class _LofFit:
    """Computes LOF from packed lists of ``k + 1`` neighbours, without exploding them into pairs for a shuffle.

    Training row statistics (ids, k-distances and, once computed, densities) are also packed by ``cell``, in ``known``.
    """

    def __init__(self, train_df: DataFrame, n_neighbors: int, slack: float = 0.0):
        self._index = NeighborIndex(train_df, max(n_neighbors, 0) + 1, slack)
        n_train = self._index.count()
        self.k = max(min(n_neighbors, n_train - 1), 0)
        self._are_few = n_train * _DENSITY_BYTES <= lookups.BROADCAST_BYTES

    def search(self, queries: DataFrame | None = None) -> _NeighborLists:
        """Find the neighbours of ``queries``, which defaults to the training rows."""
        neighborhoods = self._index.neighborhoods(queries)
        return _NeighborLists(
            neighborhoods.rows.filter(lit(self.k > 0)), neighborhoods.n_tasks
        )

    def densities(self, lists: _NeighborLists, store: bool = False) -> DataFrame:
        """Return the packed ids, k-distances and densities of the queries in ``lists`` that are training rows.

        Unless materialized, they share a query plan with the factors of the same lists, so the lists are shuffled once.
        """
        k_distances = lists.units.mapInArrow(
            partial(_compute_k_distances, self.k), _FITTED_STATS_SCHEMA
        )
        densities = self._with_neighbors(
            lists,
            k_distances,
            partial(_compute_densities, self.k),
            _FITTED_STATS_SCHEMA,
        )
        if self._are_few:
            return densities
        return (
            materialize(densities)
            if store or lists.requests.reread_contents
            else densities
        )

    def factors(
        self, lists: _NeighborLists, densities: DataFrame, exclude_self: bool
    ) -> DataFrame:
        """Compute ``(txn_id, k_distance, lrd, lof)`` from the densities of all neighbours."""
        return self._with_neighbors(
            lists,
            densities,
            partial(_compute_outlier_factors, self.k, exclude_self),
            _LOF_SCHEMA,
        )

    def _with_neighbors(
        self, lists: _NeighborLists, known: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        """Apply ``func`` to each unit's neighbour lists and those neighbours' statistics from ``known``.

        Small tables are broadcast. Otherwise each unit sends one lookup request to every cell holding its neighbours.
        """
        units = lists.units
        if self._are_few:
            broadcast_stats = units.sparkSession.sparkContext.broadcast(
                _unpack_fitted_stats(known.toArrow())
            )

            def apply_with_broadcast(batches: Batches) -> Batches:
                for batch in batches:
                    for neighborhood in Neighborhood.all_in(batch):
                        yield from func(
                            neighborhood, *broadcast_stats.value
                        ).to_batches()

            return units.mapInArrow(apply_with_broadcast, schema)

        def apply_with_lookup(unit: pa.Table, responses: pa.Table) -> pa.Table:
            return func(*Neighborhood.all_in(unit), *_unpack_fitted_stats(responses))

        responses_df = lists.requests.meet(
            known, _resolve_lookup_requests, f"{UNIT} bigint, known binary"
        )
        return cogroup_by_unit(
            units, responses_df, lists.n_tasks, apply_with_lookup, schema
        )


class _Reach(NamedTuple):
    """Each query's neighbour indices in the fitted stats (``places``), k-distance and mean reachability distance."""

    places: np.ndarray
    k_distance: np.ndarray
    mean: np.ndarray

    @classmethod
    def of(
        cls,
        found: Neighborhood,
        k: int,
        exclude_self: bool,
        ids: np.ndarray,
        radii: np.ndarray,
    ) -> "_Reach":
        neighbors, sq_dists = (
            array.reshape(len(found.queries), k + 1) for array in found.ordered()
        )
        is_self = (
            found.ids[neighbors[:, :k]] == found.ids[found.queries, None]
        ) & exclude_self
        is_after_self = np.logical_or.accumulate(is_self, axis=1)
        neighbors, sq_dists = (
            np.where(is_after_self, array[:, 1:], array[:, :k])
            for array in (neighbors, sq_dists)
        )
        indices = (
            pc.index_in(found.ids, pa.array(ids))
            .fill_null(len(ids))
            .to_numpy()
            .astype(np.intp)[neighbors]
        )
        dists = np.sqrt(sq_dists)
        return cls(
            indices,
            dists[:, -1],
            np.maximum(dists, radii[indices]).mean(axis=1) + REACHABILITY_EPSILON,
        )


def _pack_fitted_stats(found: Neighborhood, *values: np.ndarray) -> pa.Table:
    """Pack the ids and values of queries that belong to their cell, since only those can be neighbours."""
    cells = found.cells[found.queries]
    is_member = cells != NO_CELL
    block = pack(*(array[is_member] for array in (found.ids[found.queries], *values)))
    return pa.table({CELL: [cells.max()], "known": [block]}).slice(
        0, int(is_member.any())
    )


def _unpack_fitted_stats(rows: pa.Table) -> list[np.ndarray]:
    return [np.concatenate(chunks) for chunks in zip(*map(unpacked, rows["known"]))]


def _compute_k_distances(k: int, batches: Batches) -> Batches:
    """Compute k-distances from entry ``k + 1``, since each training row matches itself at distance 0."""
    for batch in batches:
        for neighborhood in Neighborhood.all_in(batch):
            yield from _pack_fitted_stats(
                neighborhood, np.sqrt(neighborhood.limits(k + 1))
            ).to_batches()


def _build_lookup_requests(batches: Batches) -> Batches:
    """Build one lookup request per unit and neighbour cell, using the unit id as the request id."""
    for batch in batches:
        for unit_id, neighborhood in zip(batch[UNIT], Neighborhood.all_in(batch)):
            neighbor_indices = np.flatnonzero(np.bincount(neighborhood.places))
            neighbor_ids, neighbor_cells = (
                neighborhood.ids[neighbor_indices],
                neighborhood.cells[neighbor_indices],
            )
            cells = np.unique(neighbor_cells)
            requested_ids = [
                pack(np.sort(neighbor_ids[neighbor_cells == cell])) for cell in cells
            ]
            yield pa.record_batch(
                {
                    CELL: cells,
                    ID: pa.repeat(unit_id, len(cells)),
                    "wanted": requested_ids,
                }
            )


def _resolve_lookup_requests(requests: pa.Table, cell: pa.Table) -> pa.Table:
    stats = _unpack_fitted_stats(cell)
    id_order = stats[0].argsort(stable=True)
    stats = [values[id_order] for values in stats]
    indices_by_request = (
        stats[0].searchsorted(*unpacked(requested_ids))
        for requested_ids in requests["wanted"]
    )
    blocks = [
        pack(*(values[indices] for values in stats)) for indices in indices_by_request
    ]
    return pa.table({UNIT: requests[ID], "known": pa.array(blocks, pa.binary())})


def _compute_densities(
    k: int, found: Neighborhood, ids: np.ndarray, radii: np.ndarray
) -> pa.Table:
    reachability = _Reach.of(found, k, True, ids, radii)
    return _pack_fitted_stats(found, reachability.k_distance, 1 / reachability.mean)


def _compute_outlier_factors(
    k: int,
    exclude_self: bool,
    found: Neighborhood,
    ids: np.ndarray,
    radii: np.ndarray,
    densities: np.ndarray,
) -> pa.Table:
    reachability = _Reach.of(found, k, exclude_self, ids, radii)
    query_ids = found.ids[found.queries]
    factors = densities[reachability.places].mean(axis=1) * reachability.mean
    return pa.table(
        {
            ID: query_ids,
            "k_distance": reachability.k_distance,
            "lrd": 1 / reachability.mean,
            "lof": factors,
        }
    )
