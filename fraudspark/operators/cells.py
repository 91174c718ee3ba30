"""Partition the ``inputs`` vector space into cells with similar row counts, and route rows to cells.

Oversized cells are split level by level, each with a k-d tree built on a sample of its rows. Trees and their leaf
bounding boxes are stored as DataFrames, so there may be any number of cells. Rows are sampled by a hash of their id,
so the cells depend only on the data.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    get,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from fraudspark.functions.draws import DEFAULT_SEED, random_below, random_fraction
from fraudspark.functions.geometry import BoxTree, build_kd_tree
from fraudspark.functions.trees import SplitTree
from fraudspark.functions.vectors import to_matrix, to_vectors
from fraudspark.operators import lookups
from fraudspark.runtime import (
    materialize,
    materialize_and_observe,
    create_local_dataframe,
    get_parallelism,
)
from fraudspark.schema import ID, INPUTS

CELL = "cell"
UNIT = "unit"

# A tree node is only split once its sample exceeds the target size by this factor.
SLACK_FACTOR = 1.3
# A cell is split again once it exceeds the target size by this factor, which sampling noise alone rarely causes.
OVERSIZE_FACTOR = 2
# Standard deviations added to a row count estimated from a sample, so that no oversized cell is missed.
SAFETY_MARGIN_STDDEVS = 4
# Each work unit gets its own task, up to this many tasks per core.
TASK_WAVES = 16
# Exclusive upper bound on a tree's leaves per requested partition.
LEAVES_PER_PART = 8
# Size in bytes of a (cell, count) row.
COUNT_BYTES = 16
# Approximate number of rows a task routes per batch, regardless of the number of target cells.
ROUTED_ROWS = 30_000

BOUNDING_BOX_COLUMNS = "lower array<double>, upper array<double>"

_TREE_SCHEMA = f"{CELL} bigint, feature array<bigint>, threshold array<double>, low array<bigint>, high array<bigint>"
_BOX_SCHEMA = f"child bigint, n_rows bigint, {BOUNDING_BOX_COLUMNS}"

Batches = Iterator[pa.RecordBatch]
CogroupFunc = Callable[[pa.Table, pa.Table], pa.Table]
# Takes a cell's bounding box tree and a batch of its rows, and returns row indices with their target leaves.
RouteFunc = Callable[[BoxTree, pa.Table], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class SearchSizes:
    """Size parameters for tuning a search. They affect its cost but never change an exact result."""

    cell_rows: int = 20_000
    parts_per_split: int = 512
    sample_per_part: int = 512
    slice_rows: int = 30_000


class Chain(NamedTuple):
    """A DataFrame with a lazy pipeline of Arrow batch transformations.

    The steps are fused to share one Python worker; a ``mapInArrow`` per step would start a worker per step in every task.
    """

    source: DataFrame
    schema: StructType | str
    steps: tuple[Callable[[Batches], Batches], ...] = ()

    @classmethod
    def of(cls, rows: DataFrame) -> "Chain":
        """Create a chain with no steps."""
        return cls(rows, rows.schema.toNullable())

    def then(
        self, step: Callable[[Batches], Batches], schema: str | None = None
    ) -> "Chain":
        """Append a step. Pass its output ``schema`` if it changes the columns."""
        return Chain(
            self.source, schema or self.schema, (*self.steps, step, _coalesce_batches)
        )

    def table(self) -> DataFrame:
        """Return the DataFrame with all steps applied."""
        return (
            self.source.mapInArrow(partial(_apply_steps, self.steps), self.schema)
            if self.steps
            else self.source
        )


class Sample(NamedTuple):
    """The corpus ``rows`` whose sampling key ``draw`` is below the sampling fraction ``share``.

    ``n_rows`` and ``width`` are the row count and vector dimension of the full corpus.
    """

    rows: DataFrame
    draw: Column
    share: float
    n_rows: int
    width: int | None

    @classmethod
    def of(cls, corpus: DataFrame, sizes: SearchSizes) -> "Sample":
        """Compute the corpus size and materialize a sample large enough for all tree levels, in one pass."""
        # Partition counts are rounded up, so the smallest cell that is split needs the largest sampling fraction.
        fraction = min(
            (OVERSIZE_FACTOR + 1)
            * sizes.sample_per_part
            / (OVERSIZE_FACTOR * sizes.cell_rows),
            1,
        )
        sampling_key = _sampling_key(lit(0).cast("bigint"))
        observation = Observation()
        sample_df = materialize(
            corpus.observe(observation, *_size_aggregates()).filter(
                sampling_key < fraction
            )
        )
        return cls(sample_df, sampling_key, fraction, **observation.get)

    @classmethod
    def whole(cls, corpus: DataFrame) -> "Sample":
        """Use the full corpus, sampling independently for each cell."""
        return cls(
            corpus, _sampling_key(CELL), 1, *corpus.agg(*_size_aggregates()).first()
        )

    def most_rows(self, n_sampled: Column) -> Column:
        """Estimate an upper bound on the corpus rows that ``n_sampled`` rows represent; exact for a full sample."""
        return ceil(
            (n_sampled + SAFETY_MARGIN_STDDEVS * sqrt(n_sampled * (1 - self.share)))
            / self.share
        )


class CellIndex:
    """A hierarchical spatial index over a corpus; the root, cell 0, covers the whole space.

    Building it scans ``sample`` twice per level, or the corpus if no sample is given. The corpus is never copied.
    A partial sample cannot provide bounding boxes for all rows, so in that case pass them to :meth:`set_boxes`
    before calling :meth:`in_reach`.
    """

    def __init__(
        self, corpus: DataFrame, sizes: SearchSizes, sample: Sample | None = None
    ):
        sample = sample or Sample.whole(corpus)
        self._corpus = corpus
        self._sizes = sizes
        self._width = sample.width
        self._levels: list[_Level] = []
        self.n_rows, self.has_boxes = sample.n_rows, False
        is_oversized = col("n_rows") > OVERSIZE_FACTOR * sizes.cell_rows
        oversized_df = create_local_dataframe(
            corpus.sparkSession, [(0, self.n_rows)], f"{CELL} bigint, n_rows bigint"
        )
        n_to_split = int(self.n_rows > OVERSIZE_FACTOR * sizes.cell_rows)
        while n_to_split:
            sized_df = lookups.join_lookup(
                self.homes(sample.rows),
                oversized_df,
                [CELL],
                n_bytes=n_to_split * COUNT_BYTES,
            )
            trees = _build_trees(sized_df, sample.draw, sizes)
            # Each leaf takes two nodes of four values, plus a bounding box of two corners and three more values.
            n_leaves = min(
                n_to_split * _cell_id_stride(sizes),
                LEAVES_PER_PART * (self.n_rows // sizes.cell_rows + n_to_split),
            )
            self._levels.append(
                _Level(trees, n_leaves * 8 * (2 * 4 + 2 * self._width + 3), sizes)
            )
            by_child = (
                self._to_homes(sample.rows)
                .then(_boxes, _BOX_SCHEMA)
                .table()
                .groupBy("child")
            )
            boxes = by_child.agg(
                sample.most_rows(F.sum("n_rows")).alias("n_rows"),
                *_bounding_box_aggregates(self._width),
            )
            boxes = boxes.withColumn(CELL, _parent_cell_id(col("child"), sizes))
            boxes, (n_oversized,) = materialize_and_observe(
                boxes, count_if(is_oversized)
            )

            # Skip cells whose sample could not be split.
            children_df = boxes.join(
                trees.filter("size(low) > 1"), CELL, "semi"
            ).selectExpr(f"child AS {CELL}", "n_rows")
            oversized_df = children_df.filter(is_oversized)
            n_to_split = oversized_df.count() if n_oversized else 0
        if self._levels and sample.share == 1:
            self.set_boxes(boxes.withColumn(CELL, col("child")))

    @property
    def is_single(self) -> bool:
        return not self._levels

    @property
    def rows(self) -> DataFrame:
        """The corpus with each row's ``cell``."""
        return self.homes(self._corpus)

    def homes(self, rows: DataFrame) -> DataFrame:
        """Add the ``cell`` that contains each row's ``inputs`` vector."""
        return self._to_homes(rows).table()

    def set_boxes(self, boxes: DataFrame) -> None:
        """Set the ``BOUNDING_BOX_COLUMNS`` of each non-empty ``cell``. A parent's box encloses those of its children."""
        lineage = [col(CELL)]
        for _ in self._levels[1:]:
            lineage.append(_parent_cell_id(lineage[-1], self._sizes))
        exploded_df = boxes.select(
            explode(array(*lineage)).alias("child"), "lower", "upper"
        ).filter("child > 0")
        boxes = materialize(
            exploded_df.groupBy("child").agg(*_bounding_box_aggregates(self._width))
        )
        by_parent = boxes.groupBy(
            _parent_cell_id(col("child"), self._sizes).alias(CELL)
        )
        child_boxes = by_parent.agg(
            sort_array(collect_list(struct(*boxes.columns))).alias("boxes")
        )
        self._levels, self.has_boxes = [
            level.with_boxes(child_boxes) for level in self._levels
        ], True

    def in_reach(self, rows: Chain) -> Chain:
        """Replicate each row of ``cell`` 0 to every cell whose bounding box is within its squared radius ``reach``."""
        return self._descend(rows, _route_to_leaves_in_radius)

    def _to_homes(self, rows: DataFrame) -> Chain:
        return self._descend(
            Chain.of(rows.withColumn(CELL, lit(0).cast("bigint"))),
            _route_to_containing_leaf,
        )

    def _descend(self, rows: Chain, move: RouteFunc) -> Chain:
        for level in self._levels:
            rows = level.route(rows, move)
        return rows


class RoutedRows:
    """Rows routed to a ``cell``, materialized and assigned a work ``unit`` once for reuse across cogroups.

    A cell with more than ``limit`` rows is salted into several units.
    """

    def __init__(self, rows: DataFrame, limit: int):
        rows = materialize(rows)
        counts_df = rows.groupBy(CELL).agg(ceil(F.count("*") / limit).alias("n_slices"))
        metrics = (
            F.count("*"),
            expr("count_if(n_slices > 1)"),
            F.sum("n_slices"),
            F.max(CELL),
        )
        counts_df, (n_cells, n_hot_cells, n_units, max_cell_id) = (
            materialize_and_observe(counts_df, *metrics)
        )
        self._counts = counts_df
        self._n_bytes = n_cells * COUNT_BYTES
        self._n_units = n_units or 1
        self._unit = col(CELL) + col("slice") * ((max_cell_id or 0) + 1)

        if n_hot_cells:
            salt = zeroifnull(random_below(col("n_slices"), DEFAULT_SEED, "slice", ID))
            rows = lookups.join_lookup(
                rows,
                counts_df.filter("n_slices > 1"),
                [CELL],
                n_bytes=n_hot_cells * COUNT_BYTES,
            )
            rows = rows.withColumn("slice", salt)
        else:
            rows = rows.withColumn("slice", lit(0))
        self._rows = rows.withColumn(UNIT, self._unit)

    @property
    def reread_contents(self) -> bool:
        """Whether there are too many cells to broadcast, so :meth:`meet` also scans its input to detect hot keys."""
        return self._n_bytes > lookups.BROADCAST_BYTES

    def meet(
        self, cell_data_df: DataFrame, func: CogroupFunc, schema: str
    ) -> DataFrame:
        """Cogroup each unit's rows with a copy of their cell's row in ``cell_data_df`` and apply ``func``."""
        # A plain join would shuffle all cell data again, as the optimizer estimates the counts' size from the routed rows.
        matched_df = lookups.join_lookup(
            cell_data_df,
            self._counts,
            [CELL],
            spread_by=CELL,
            n_bytes=self._n_bytes,
            how="inner",
        )
        replicated_df = matched_df.withColumn(
            "slice", explode(sequence(lit(0), col("n_slices") - 1))
        )
        return cogroup_by_unit(
            self._rows,
            replicated_df.withColumn(UNIT, self._unit),
            self._n_units,
            func,
            schema,
        )


def meet_in_cells(
    routed_df: DataFrame,
    cell_data_df: DataFrame,
    func: CogroupFunc,
    schema: str,
    limit: int,
) -> DataFrame:
    """Assign routed rows a ``unit``, cogroup them with their cell's row in ``cell_data_df`` and apply ``func``.

    A cell with more than ``limit`` routed rows is salted into several units, each with a copy of the cell's data.
    """
    return RoutedRows(routed_df, limit).meet(cell_data_df, func, schema)


def cogroup_by_unit(
    left: DataFrame, right: DataFrame, n_units: int, func: CogroupFunc, schema: str
) -> DataFrame:
    """Cogroup two DataFrames by ``unit`` and apply ``func`` to each pair of groups."""
    cogrouped = by_unit(left, n_units).cogroup(by_unit(right, n_units))
    return cogrouped.applyInArrow(
        lambda left_table, right_table: func(left_table, right_table), schema
    )


def by_unit(rows: DataFrame, n_units: int) -> GroupedData:
    """Group rows by ``unit``, assigning units to tasks round-robin to avoid skew from hash partitioning."""
    n_tasks = min(n_units, TASK_WAVES * get_parallelism(rows.sparkSession))
    # Both sides of a cogroup may derive from the same DataFrame; fresh aliases let the analyzer disambiguate them.
    rows = rows.select(*(col(name).alias(name) for name in rows.columns))
    rows = rows.withColumn("task", pmod(UNIT, n_tasks).cast("int"))
    return rows.repartitionById(n_tasks, "task").groupBy("task", UNIT)


class _Level:
    """The trees of the cells split at one index level, broadcast if ``max_bytes`` is within the broadcast threshold."""

    def __init__(self, trees: DataFrame, max_bytes: int, sizes: SearchSizes):
        self._sizes = sizes
        self._max_bytes = max_bytes
        self._shared = None
        self._trees = trees
        if max_bytes <= lookups.BROADCAST_BYTES:
            self._shared = trees.sparkSession.sparkContext.broadcast(
                trees.toArrow().sort_by(CELL)
            )
        else:
            self._trees = materialize(trees)

    def with_boxes(self, child_boxes: DataFrame) -> "_Level":
        """Return a copy of this level with the bounding ``boxes`` of each cell's children attached."""
        trees = broadcast(self._trees) if self._shared else self._trees
        return _Level(trees.join(child_boxes, CELL), self._max_bytes, self._sizes)

    def route(self, rows: Chain, move: RouteFunc) -> Chain:
        """Route the rows of split cells to their child cells; other rows pass through unchanged."""
        step = partial(_route_to_children, move, _cell_id_stride(self._sizes))
        if self._shared:
            return rows.then(partial(_route_batches, step, self._shared))
        routed_df = rows.table()
        func = partial(_route_cell_rows, step, routed_df.columns)
        schema = routed_df.schema.toNullable().toDDL()
        return Chain.of(
            meet_in_cells(routed_df, self._trees, func, schema, self._sizes.slice_rows)
        )


def _cell_id_stride(sizes: SearchSizes) -> int:
    """Return the cell id stride: the children of cell ``c`` are numbered from ``c * stride + 1``."""
    return LEAVES_PER_PART * sizes.parts_per_split


def _parent_cell_id(cell: Column, sizes: SearchSizes) -> Column:
    return call_function("div", cell - 1, lit(_cell_id_stride(sizes)))


def _sampling_key(cell: Column | str) -> Column:
    return random_fraction(DEFAULT_SEED, "cells", cell, ID)


def _size_aggregates() -> list[Column]:
    return [F.count("*").alias("n_rows"), F.max(size(INPUTS)).alias("width")]


def _bounding_box_aggregates(width: int) -> list[Column]:
    """Return aggregates for the bounding box that encloses a group of boxes."""
    return [
        array(*(agg_func(get(corner, axis)) for axis in range(width))).alias(corner)
        for agg_func, corner in ((F.min, "lower"), (F.max, "upper"))
    ]


def _build_trees(
    rows: DataFrame, sampling_key: Column, sizes: SearchSizes
) -> DataFrame:
    """Build one k-d tree for each cell whose rows have the cell size set in ``n_rows``."""
    n_parts = least(ceil(col("n_rows") / sizes.cell_rows), lit(sizes.parts_per_split))
    is_sampled = sampling_key < n_parts * sizes.sample_per_part / col("n_rows")
    sample_df = rows.filter(is_sampled).withColumn("n_parts", n_parts)
    return materialize(sample_df.groupBy(CELL).applyInArrow(_build_tree, _TREE_SCHEMA))


def _build_tree(sample: pa.Table) -> pa.Table:
    leaf_size = math.ceil(SLACK_FACTOR * len(sample) / sample["n_parts"][0].as_py())
    tree, _ = build_kd_tree(to_matrix(sample.sort_by(ID)[INPUTS]), leaf_size)
    return pa.table(
        {
            CELL: sample[CELL][:1],
            **{name: [values] for name, values in vars(tree).items()},
        }
    )


def _apply_steps(
    steps: tuple[Callable[[Batches], Batches], ...], batches: Batches
) -> Batches:
    return reduce(lambda acc, step: step(acc), steps, _coalesce_batches(batches))


def _coalesce_batches(batches: Batches) -> Batches:
    """Concatenate small batches until they reach ``ROUTED_ROWS`` rows, and drop empty ones."""
    buffer, n_rows = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= ROUTED_ROWS:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, n_rows = [], 0
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _boxes(batches: Batches) -> Batches:
    for batch in batches:
        rows = batch.sort_by(CELL)
        cells, offsets, counts = np.unique(
            rows[CELL], return_index=True, return_counts=True
        )
        corners = (
            to_vectors(ufunc.reduceat(to_matrix(rows[INPUTS]), offsets))
            for ufunc in (np.minimum, np.maximum)
        )
        yield pa.record_batch(
            [cells, counts, *corners], ["child", "n_rows", "lower", "upper"]
        )


def _route_to_children(
    move: RouteFunc, stride: int, rows: pa.Table, split: pa.Table
) -> Iterator[pa.Table]:
    tree = SplitTree(
        *(
            split[name][0].values.to_numpy()
            for name in ("feature", "threshold", "low", "high")
        )
    )
    boxes = BoxTree(tree, None, None)
    first_child_id = split[CELL][0].as_py() * stride + 1
    if "boxes" in split.column_names:
        child_ids, lower, upper = map(
            split["boxes"][0].values.field, ("child", "lower", "upper")
        )
        boxes = BoxTree.around(
            tree,
            tree.leaves[child_ids.to_numpy() - first_child_id],
            to_matrix(lower),
            to_matrix(upper),
        )
    row_indices, leaves = move(boxes, rows)
    child_ids = first_child_id + tree.leaves.searchsorted(leaves)
    field_index = rows.schema.get_field_index(CELL)
    for start in range(0, len(row_indices), ROUTED_ROWS):
        chunk = slice(start, start + ROUTED_ROWS)
        yield rows.take(row_indices[chunk]).set_column(
            field_index, rows.field(field_index), [child_ids[chunk]]
        )


def _route_cell_rows(
    step: Callable, columns: list[str], rows: pa.Table, split: pa.Table
) -> pa.Table:
    rows = rows.select(columns)
    return (
        pa.concat_tables([rows.slice(0, 0), *step(rows, split)])
        if len(split) and len(rows)
        else rows
    )


def _route_batches(step: Callable, splits: Broadcast, batches: Batches) -> Batches:
    split_cells = splits.value[CELL].to_numpy()
    for batch in batches:
        is_split = np.isin(batch[CELL], split_cells)
        yield batch.filter(~is_split)
        rows = pa.table(batch.filter(is_split)).sort_by(CELL)
        for cell, offset, count in zip(
            *np.unique(rows[CELL], return_index=True, return_counts=True)
        ):
            for routed_table in step(
                rows.slice(offset, count),
                splits.value.slice(split_cells.searchsorted(cell), 1),
            ):
                yield from routed_table.to_batches()


def _route_to_containing_leaf(
    boxes: BoxTree, rows: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    return np.arange(len(rows)), boxes.tree.leaf_of(to_matrix(rows[INPUTS]))


def _route_to_leaves_in_radius(
    boxes: BoxTree, rows: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    indices_by_leaf = dict(
        boxes.leaves_in_reach(to_matrix(rows[INPUTS]), rows["reach"].to_numpy())
    )
    row_indices = np.concatenate([np.empty(0, int), *indices_by_leaf.values()])
    return row_indices, np.repeat(
        np.fromiter(indices_by_leaf, int),
        [len(indices) for indices in indices_by_leaf.values()],
    )
