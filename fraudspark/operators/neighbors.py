"""Euclidean k-nearest-neighbour join that avoids a cross join.

1. The corpus is spatially partitioned into cells of similar size, each stored once as a single row. Among rows with
   identical inputs, only the ``k`` smallest ids can be neighbours, so the excess duplicates need not be indexed.
2. Each query is searched in its home cell, which gives an upper bound on the distance to its neighbours.
3. Queries whose search radius overlaps other cells are also routed to those cells, and the results are merged.

Each task holds at most one cell and a bounded number of queries, and queries are routed only to cells that may
contain a match. Cells depend only on the corpus, so even approximate results are reproducible across clusters.
"""

import math
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    expr,
    get,
    lit,
    posexplode,
    row_number,
    sqrt,
    xxhash64,
)

from fraudspark.functions.blocks import pack, unpacked
from fraudspark.functions.geometry import PointIndex, spatial_order
from fraudspark.functions.neighborhoods import NO_CELL, PACKED_COLUMNS, Neighborhood
from fraudspark.functions.vectors import to_lists, to_matrix, to_vectors
from fraudspark.operators import lookups
from fraudspark.operators.cells import (
    BOUNDING_BOX_COLUMNS,
    CELL,
    COUNT_BYTES,
    UNIT,
    Batches,
    CellIndex,
    Chain,
    Sample,
    SearchSizes,
    by_unit,
    meet_in_cells,
    cogroup_by_unit,
)
from fraudspark.runtime import (
    materialize,
    materialize_and_observe,
    create_local_dataframe,
    get_parallelism,
)
from fraudspark.schema import ID, INPUTS

NEIGHBOR_ID = "neighbor_id"
DEFAULT_SLACK = 0.75

# Rows sampled per cell to detect skew caused by duplicate points.
SKEW_SAMPLE_SIZE = 200
# Work units per task for stages that are cheap relative to the search.
UNITS_PER_TASK = 8

_IS_EXCESS_DUPLICATE = "is_surplus"
_NEIGHBOR_LIST_SCHEMA = (
    f"{ID} bigint, {UNIT} bigint, ids array<bigint>, squared array<double>"
)
_PACKED_SCHEMA = f"{UNIT} bigint, n_queries bigint, {PACKED_COLUMNS}"
_ROUTED_QUERY_SCHEMA = (
    f"{ID} bigint, {INPUTS} array<double>, {CELL} bigint, home bigint, home_unit bigint, list_no bigint, "
    "limit double, reach double"
)


def find_nearest_neighbors(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    exclude_self: bool = True,
    slack: float = 0.0,
    sizes: SearchSizes = SearchSizes(),
) -> DataFrame:
    """Return ``(txn_id, place, neighbor_id, distance)`` for each query's ``k`` nearest corpus rows.

    Both DataFrames must have a unique ``txn_id`` and finite ``inputs``. Ties are broken by the smaller id, and
    ``exclude_self`` skips the corpus row with the query's id. The result is exact unless ``slack`` is positive,
    in which case a neighbour may be up to ``1 + slack`` times as far away as the true one. This prunes most
    other bounding boxes and cells. The corpus is read several times and must be deterministic.
    """
    index = NeighborIndex(corpus, k + 1 if exclude_self else k, slack, sizes)
    return explode_neighbor_lists(
        index.search(None if queries is corpus else queries), k, exclude_self
    )


class Neighborhoods(NamedTuple):
    """Materialised search results, with one packed :class:`Neighborhood` per ``unit`` in ``rows``."""

    rows: DataFrame
    n_queries: int
    n_tasks: int


class NeighborIndex:
    """Reusable index over a corpus partitioned into cells. Searching without ``queries`` performs a self-join."""

    def __init__(
        self,
        corpus: DataFrame,
        k: int,
        slack: float = 0.0,
        sizes: SearchSizes = SearchSizes(),
    ):
        if k < 1 or slack < 0:
            raise ValueError(
                f"k must be positive and slack must not be negative, not {k} and {slack}"
            )
        self._corpus, self._sizes = _points(corpus), sizes
        # Approximate results depend on the partitioning, so with slack use exact counts instead of a sample.
        self._sample = None if slack > 0 else Sample.of(self._corpus, sizes)
        # Identical points cannot be split across cells, and with slack even a few excess duplicates affect the result.
        if slack > 0:
            self._residents = _mark_excess_duplicates(self._corpus, k, sizes)
        else:
            self._residents = (
                None
                if _has_duplicate_skew(self._sample, sizes)
                else _mark_no_excess_duplicates(self._corpus)
            )
        if self._residents is None:
            indexed_df = materialize(_first_copies(self._corpus, k))
            self._cells = CellIndex(
                indexed_df, sizes, None if slack > 0 else Sample.of(indexed_df, sizes)
            )
        else:
            self._cells = CellIndex(
                self._residents.filter(~col(_IS_EXCESS_DUPLICATE)).drop(
                    _IS_EXCESS_DUPLICATE
                ),
                sizes,
                self._sample,
            )
            # Cell sizes exclude excess duplicates. If those would overflow a cell, route all rows as external queries.
            if slack > 0 and self._overfill_a_cell(
                self._residents.filter(_IS_EXCESS_DUPLICATE)
            ):
                self._residents = None
        self._search = _CellSearch(min(k, self._cells.n_rows), (1 + slack) ** -2)

    def count(self) -> int:
        """Return the number of corpus rows, including excess duplicates."""
        return self._sample.n_rows if self._sample else self._corpus.count()

    def search(self, queries: DataFrame | None = None) -> DataFrame:
        """Return one row per query with its ``unit``, neighbour ``ids`` and ``squared`` distances, nearest first.

        The search is materialised, so reading the result again does not rerun it.
        """
        return self.neighborhoods(queries).rows.mapInArrow(
            _unpack_neighbor_lists, _NEIGHBOR_LIST_SCHEMA
        )

    def neighborhoods(self, queries: DataFrame | None = None) -> Neighborhoods:
        """Return the neighbour lists packed by work unit, a bounded batch of queries from one cell."""
        spark = self._corpus.sparkSession
        search = self._search
        max_unit_rows = self._sizes.slice_rows
        if not self._cells.n_rows:
            return Neighborhoods(
                create_local_dataframe(spark, [], _PACKED_SCHEMA), 0, 1
            )
        # Rows that serve as both queries and cell contents are shuffled and stored only once.
        reuse_corpus_rows = queries is None and self._residents is not None
        schema = f"{_PACKED_SCHEMA}, {CELL} bigint"
        if reuse_corpus_rows:
            by_cell = self._by_cell(self._cells.homes(self._residents))
            home_results = by_cell.applyInArrow(
                lambda rows: search.among(rows), f"{schema}, {BOUNDING_BOX_COLUMNS}"
            )
        else:
            assigned_queries = self._cells.homes(
                self._corpus if queries is None else _points(queries)
            )
            home_results = meet_in_cells(
                assigned_queries, self._contents, search.at_home, schema, max_unit_rows
            )
        home_results, (n_units, n_queries) = materialize_and_observe(
            home_results, F.count("*"), F.sum("n_queries")
        )
        if reuse_corpus_rows:
            self._contents, home_results = home_results.select(
                CELL, "points", "lower", "upper"
            ), home_results.drop("lower", "upper")
        result = Neighborhoods(
            home_results.drop(CELL), n_queries or 0, self._n_light_tasks(n_units)
        )
        if self._cells.is_single:
            return result

        if not self._cells.has_boxes:
            self._cells.set_boxes(
                self._contents.coalesce(self._n_light_tasks(self._n_cells))
            )
        bounded_queries = Chain.of(home_results.coalesce(result.n_tasks)).then(
            search.travellers, _ROUTED_QUERY_SCHEMA
        )
        routed_queries = (
            self._cells.in_reach(bounded_queries)
            .then(_drop_home_cell_rows)
            .table()
            .drop("home", "reach")
        )
        remote_results = meet_in_cells(
            routed_queries,
            self._contents,
            search.elsewhere,
            _PACKED_SCHEMA,
            max_unit_rows,
        )
        merged = cogroup_by_unit(
            result.rows,
            remote_results,
            result.n_tasks,
            partial(_merge_neighbor_lists, search.k),
            _PACKED_SCHEMA,
        )
        return result._replace(rows=materialize(merged))

    @cached_property
    def _contents(self) -> DataFrame:
        schema = f"{CELL} bigint, points binary, {BOUNDING_BOX_COLUMNS}"
        return materialize(
            self._by_cell(self._cells.rows).applyInArrow(_pack_cell, schema)
        )

    @property
    def _n_cells(self) -> int:
        return math.ceil(self._cells.n_rows / self._sizes.cell_rows)

    def _n_light_tasks(self, n_units: int) -> int:
        return max(
            get_parallelism(self._corpus.sparkSession), n_units // UNITS_PER_TASK
        )

    def _overfill_a_cell(self, rows: DataFrame) -> bool:
        cell_counts = self._cells.homes(rows).groupBy(CELL).count()
        return not cell_counts.filter(col("count") > self._sizes.slice_rows).isEmpty()

    def _by_cell(self, rows: DataFrame) -> GroupedData:
        return by_unit(rows.withColumnRenamed(CELL, UNIT), self._n_cells)


class _CellSearch(NamedTuple):
    """Executor-side steps of the neighbour search."""

    k: int
    shrink: float

    def among(self, rows: pa.Table) -> pa.Table:
        """Return neighbour lists and a bounding box for a cell's own rows. Excess duplicates act only as queries."""
        rows, cell_id = _sort_spatially(rows), rows[UNIT][0].as_py()
        (ids, points), is_excess = (
            _to_ids_and_points(rows),
            rows[_IS_EXCESS_DUPLICATE].to_numpy(),
        )
        candidate_indices = np.flatnonzero(~is_excess)
        cell_ids = np.where(is_excess, NO_CELL, cell_id)
        counts, indices = self._nearest(
            ids[candidate_indices], points[candidate_indices], points
        )
        neighborhood = Neighborhood(
            ids,
            points,
            cell_ids,
            np.arange(len(ids)),
            counts,
            candidate_indices[indices],
        )
        return pa.Table.from_pylist(
            [
                _pack_neighborhood(cell_id, neighborhood)
                | {CELL: cell_id}
                | _bounding_box(points[candidate_indices])
            ]
        )

    def at_home(self, queries: pa.Table, cell: pa.Table) -> pa.Table:
        """Search a unit of queries in their home cell. Queries already stored in the cell reuse its points."""
        ids, points, cell_ids = _members(cell)
        (query_ids, query_points), id_order = _to_ids_and_points(
            _sort_spatially(queries)
        ), ids.argsort(stable=True)
        match_indices = id_order.take(
            ids.searchsorted(query_ids, sorter=id_order), mode="clip"
        )
        has_match = (ids[match_indices] == query_ids) & (
            points[match_indices] == query_points
        ).all(axis=1)
        neighborhood = Neighborhood(
            np.concatenate([ids, query_ids]),
            np.concatenate([points, query_points]),
            np.concatenate([cell_ids, np.full(len(queries), NO_CELL)]),
            np.where(has_match, match_indices, len(ids) + np.arange(len(queries))),
            *self._nearest(ids, points, query_points),
        ).trimmed()
        return pa.Table.from_pylist(
            [
                _pack_neighborhood(queries[UNIT][0].as_py(), neighborhood)
                | {CELL: cell[CELL][0].as_py()}
            ]
        )

    def travellers(self, batches: Batches) -> Batches:
        """Yield every query with the distance bound from its home-cell search."""
        for batch in batches:
            for unit, home_cell, neighborhood in zip(
                batch[UNIT], batch[CELL], Neighborhood.all_in(batch)
            ):
                distance_bounds = neighborhood.limits(self.k)
                yield pa.record_batch(
                    {
                        ID: neighborhood.ids[neighborhood.queries],
                        INPUTS: to_vectors(neighborhood.points[neighborhood.queries]),
                        CELL: pa.repeat(0, len(distance_bounds)),
                        "home": pa.repeat(home_cell, len(distance_bounds)),
                        "home_unit": pa.repeat(unit, len(distance_bounds)),
                        "list_no": np.arange(len(distance_bounds)),
                        "limit": distance_bounds,
                        "reach": distance_bounds * self.shrink,
                    }
                )

    def elsewhere(self, routed_queries: pa.Table, cell: pa.Table) -> pa.Table:
        """Search a cell within each routed query's distance bound. Return one row per source unit with matches."""
        (ids, points, cell_ids), routed_queries = _members(
            cell
        ), routed_queries.sort_by("home_unit")
        counts, indices = self._nearest(
            ids,
            points,
            to_matrix(routed_queries[INPUTS]),
            routed_queries["limit"].to_numpy(),
        )
        routed_queries = routed_queries.filter(counts > 0)
        counts = counts[counts > 0]
        list_indices = routed_queries["list_no"].to_numpy()
        offsets = np.append(0, counts.cumsum())
        rows = []
        for unit, start, size in zip(
            *np.unique(
                routed_queries["home_unit"], return_index=True, return_counts=True
            )
        ):
            unit_slice = slice(start, start + size)
            neighbor_indices = indices[
                offsets[unit_slice.start] : offsets[unit_slice.stop]
            ]
            is_used = np.bincount(neighbor_indices, minlength=len(ids)) > 0
            used_arrays = (ids[is_used], points[is_used], cell_ids[is_used])
            neighbor_indices = (is_used.cumsum() - 1)[neighbor_indices]
            rows.append(
                _pack_neighborhood(
                    unit,
                    Neighborhood(
                        *used_arrays,
                        list_indices[unit_slice],
                        counts[unit_slice],
                        neighbor_indices,
                    ),
                )
            )
        schema = pa.schema(
            {
                UNIT: pa.int64(),
                "n_queries": pa.int64(),
                "points": pa.binary(),
                "lists": pa.binary(),
            }
        )
        return pa.Table.from_pylist(rows, schema)

    def _nearest(
        self,
        ids: np.ndarray,
        points: np.ndarray,
        queries: np.ndarray,
        distance_bounds: np.ndarray | float = np.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the neighbour count for each query and the neighbours' indices into ``points``."""
        id_order = ids.argsort(stable=True)
        index = PointIndex(np.arange(len(points)), points[id_order], self.k)
        matches = index.search(
            queries, np.broadcast_to(distance_bounds, len(queries)), self.shrink
        )
        return matches.counts, id_order[matches.ids]


def explode_neighbor_lists(lists: DataFrame, k: int, exclude_self: bool) -> DataFrame:
    """Flatten the first ``k`` entries of neighbour lists into ``(txn_id, place, neighbor_id, distance)``."""
    self_position = array_position("ids", col(ID)) if exclude_self else lit(0)
    exploded_df = lists.withColumn("own_place", self_position).select(
        ID, "own_place", "squared", posexplode("ids").alias("index", NEIGHBOR_ID)
    )
    return (
        exploded_df.filter("index + 1 != own_place")
        .select(
            ID,
            expr("index + IF(own_place BETWEEN 1 AND index, 0, 1)").alias("place"),
            NEIGHBOR_ID,
            sqrt(get("squared", "index")).alias("distance"),
        )
        .filter(col("place") <= k)
    )


def _points(rows: DataFrame) -> DataFrame:
    return rows.select(col(ID).cast("bigint"), col(INPUTS).cast("array<double>"))


def _has_duplicate_skew(sample: Sample, sizes: SearchSizes) -> bool:
    """Estimate whether duplicates of any point would fill over half a cell. This affects only the execution plan."""
    fraction = min(SKEW_SAMPLE_SIZE / sizes.cell_rows, sample.share)
    point_counts = (
        sample.rows.filter(sample.draw < fraction).groupBy(xxhash64(INPUTS)).count()
    )
    return not point_counts.filter(
        col("count") > fraction * sizes.cell_rows / 2
    ).isEmpty()


def _mark_no_excess_duplicates(corpus: DataFrame) -> DataFrame:
    return corpus.select(ID, INPUTS, lit(False).alias(_IS_EXCESS_DUPLICATE))


def _mark_excess_duplicates(
    corpus: DataFrame, k: int, sizes: SearchSizes
) -> DataFrame | None:
    """Flag all but the ``k`` smallest ids of each point, or return ``None`` if there are too many duplicates.

    Only hashes and the rows of frequent points are shuffled.
    """
    hashed_df = corpus.withColumn("point", xxhash64(INPUTS))
    hot_keys = hashed_df.groupBy("point").count().filter(col("count") > k)
    hot_keys, (n_hot_keys, max_count) = materialize_and_observe(
        hot_keys, F.count("*"), F.max("count")
    )
    if not n_hot_keys:
        return _mark_no_excess_duplicates(corpus)
    if (
        max_count > sizes.cell_rows / 2
        or n_hot_keys * COUNT_BYTES > lookups.BROADCAST_BYTES
    ):
        return None
    duplicates_df, remaining_df = (
        hashed_df.join(broadcast(hot_keys), "point", how) for how in ("semi", "anti")
    )
    return _mark_no_excess_duplicates(remaining_df).union(
        materialize(
            duplicates_df.select(
                ID, INPUTS, (_duplicate_row_number() > k).alias(_IS_EXCESS_DUPLICATE)
            )
        )
    )


def _first_copies(corpus: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` smallest ids of each point. Spark also applies the limit before the shuffle."""
    return (
        corpus.select(ID, INPUTS, _duplicate_row_number().alias("copy"))
        .filter(col("copy") <= k)
        .drop("copy")
    )


def _duplicate_row_number() -> Column:
    return row_number().over(Window.partitionBy(xxhash64(INPUTS), INPUTS).orderBy(ID))


def _sort_spatially(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by(ID)
    return rows.take(spatial_order(to_matrix(rows[INPUTS])))


def _to_ids_and_points(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return rows[ID].to_numpy(), to_matrix(rows[INPUTS])


def _pack_cell(rows: pa.Table) -> pa.Table:
    (ids, points), cell_ids = (
        _to_ids_and_points(_sort_spatially(rows)),
        rows[UNIT].to_numpy(),
    )
    return pa.Table.from_pylist(
        [
            {CELL: cell_ids[0], "points": pack(ids, points, cell_ids)}
            | _bounding_box(points)
        ]
    )


def _bounding_box(points: np.ndarray) -> dict:
    return {"lower": points.min(axis=0), "upper": points.max(axis=0)}


def _members(cell: pa.Table) -> list[np.ndarray]:
    """Return the ids, points and cell ids of the searchable rows in a packed cell."""
    ids, points, cell_ids = unpacked(cell["points"][0])
    return [values[cell_ids != NO_CELL] for values in (ids, points, cell_ids)]


def _pack_neighborhood(unit: int, neighborhood: Neighborhood) -> dict:
    return {UNIT: unit, "n_queries": len(neighborhood.queries), **neighborhood.packed()}


def _drop_home_cell_rows(batches: Batches) -> Batches:
    return (batch.filter(pc.not_equal(batch[CELL], batch["home"])) for batch in batches)


def _merge_neighbor_lists(k: int, at_home: pa.Table, elsewhere: pa.Table) -> pa.Table:
    """Merge a unit's home-cell neighbour lists with its matches from other cells."""
    (neighborhood,) = Neighborhood.all_in(at_home)
    return pa.Table.from_pylist(
        [
            _pack_neighborhood(
                at_home[UNIT][0].as_py(),
                neighborhood.merged([*Neighborhood.all_in(elsewhere)], k),
            )
        ]
    )


def _unpack_neighbor_lists(batches: Batches) -> Batches:
    for batch in batches:
        for unit, neighborhood in zip(batch[UNIT], Neighborhood.all_in(batch)):
            indices, squared_distances = neighborhood.ordered()
            ids = to_lists(neighborhood.ids[indices], neighborhood.counts)
            squared_distances = to_lists(squared_distances, neighborhood.counts)
            columns = {
                ID: neighborhood.ids[neighborhood.queries],
                UNIT: pa.repeat(unit, len(ids)),
                "ids": ids,
                "squared": squared_distances,
            }
            yield pa.record_batch(columns)
