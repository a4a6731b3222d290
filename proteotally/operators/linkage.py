"""Average-linkage clustering on a table of pairwise distances.

A group is named after its smallest member. The two closest groups merge first; distances are
compared at 6 decimal places, and ties go to the smallest names. Average linkage never brings a
merged group closer to a third than the closer of its parts was, so mutual nearest neighbours can be
merged independently of other merges (Murtagh, 1983).

The distance matrix is a table with one row per group. Each pass partitions the candidate rows into
bounded blocks, keeping neighbours together, and each block repeatedly applies every merge that its
own rows prove safe (Dhulipala et al., 2023). Only the rows of groups that grew are written, as a
new layer. Other rows are left unchanged and their columns are averaged on read, until so few groups
remain that compaction shrinks the matrix to a quarter of its size. Each group's nearest neighbour
and distance are collected to the driver to plan the next pass.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, sort_array, struct

from proteotally.functions.kernels import register_pickle_by_value
from proteotally.session import get_parallelism
from proteotally.sources.tables import create_local_df
from proteotally.workspace import release_materialized, materialize

register_pickle_by_value(__name__)

GROUPS_PER_BLOCK = 512
DISTANCES_PER_BLOCK = 8_000_000
STEPS_PER_UNIT = 1e6

# Layers are compacted after at most this many passes, which bounds the size of the query plan.
MAX_LAYERS = 32

# A stored row's ``column`` is that of its group's first leaf. A group's ``number`` is its index
# among the remaining groups, ordered by name.
DISTANCE_ROW_SCHEMA = "axis string, name string, column bigint, distances array<double>"
# The result of a pass for one group, whose leaves now start at ``offset`` within group ``root``.
MERGE_RESULT_SCHEMA = (
    "number bigint, size bigint, root bigint, root_name string, offset bigint, left_name string,"
    " height double"
)


@dataclass(frozen=True)
class Dendrograms:
    """One dendrogram per axis, stored as its root and the groups absorbed in each pass."""

    roots: DataFrame
    passes: Sequence[DataFrame]

    def merges(self) -> DataFrame:
        """Return one row per merge: the smaller and larger name, distance and merged size."""
        return reduce(DataFrame.unionByName, self.passes).selectExpr(
            "axis", "left_name", "name AS right_name", "height", "size AS n_leaves"
        )

    def leaf_positions(self) -> DataFrame:
        """Return the leaf order as ``axis, name, position``, with each merge's left group first."""
        positions = self.roots.selectExpr("axis", "name", "0L AS position")
        for absorbed in reversed(self.passes):
            root_positions = positions.withColumnRenamed("name", "root_name")
            child_positions = absorbed.join(root_positions, ["axis", "root_name"])
            child_positions = child_positions.selectExpr(
                "axis", "name", "position + offset"
            )
            previous = positions
            positions = materialize(positions.union(child_positions))
            release_materialized(previous)
        return positions


@dataclass(frozen=True)
class _Grouping:
    """The leaf count and group of each stored column, and the latest layer of each group."""

    leaves: np.ndarray
    groups: np.ndarray
    layers: np.ndarray

    @classmethod
    def one_column_each(cls, sizes: np.ndarray) -> "_Grouping":
        return cls(sizes, np.arange(len(sizes)), np.zeros(len(sizes), np.int64))

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.bincount(self.groups, self.leaves).astype(np.int64)

    def fold(self, rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Return the distance from each stored row to each group, with infinity for its own."""
        weights = self.leaves / self.sizes[self.groups]
        matrix = np.array(
            [
                np.bincount(self.groups, row * weights)
                for row in _to_distance_matrix(rows)
            ]
        )
        matrix[np.arange(len(rows)), rows["number"].to_numpy()] = np.inf
        return matrix

    def after(self, merge_results: pa.Table, layer: int) -> "_Grouping":
        """Apply a pass's ``number, root`` rows. Groups that are their own root move to ``layer``."""
        number = merge_results["number"].to_numpy()
        root = merge_results["root"].to_numpy()
        roots = np.arange(len(self.sizes))
        layers = self.layers.copy()
        roots[number], layers[number[number == root]] = root, layer
        remaining, renumbered = np.unique(roots, return_inverse=True)
        return _Grouping(self.leaves, renumbered[self.groups], layers[remaining])


@dataclass(frozen=True)
class _NearestNeighbors:
    """Each group's nearest neighbour and the distance to it, indexed by group number."""

    nearest: np.ndarray
    heights: np.ndarray

    def closest_pair(self) -> list[int]:
        first = _steps(self.heights).argmin()
        return sorted([first, self.nearest[first]])

    def copies(self) -> list[tuple[int, int]]:
        """Pair each duplicate group with the first earlier group at distance zero from it."""
        numbers = np.flatnonzero(
            (self.heights == 0) & (self.nearest < range(len(self.nearest)))
        )
        return list(zip(numbers, self.nearest[numbers]))

    def blocks(self) -> list[tuple[int, int]]:
        """Sort the groups by expected merge order and partition them into blocks.

        Returns ``(number, block)`` pairs, omitting blocks that have no initial merge to make.
        """
        indices = np.arange(len(self.nearest))
        is_not_closest = ~np.isin(indices, self.closest_pair())
        order = np.lexsort(
            (np.minimum(indices, self.nearest), _steps(self.heights), is_not_closest)
        )
        blocks = order.argsort() // np.clip(
            DISTANCES_PER_BLOCK // len(indices), 2, GROUPS_PER_BLOCK
        )
        is_paired = (self.nearest[self.nearest] == indices) & (
            blocks[self.nearest] == blocks
        )
        numbers = np.flatnonzero(np.isin(blocks, [0, *blocks[is_paired]]))
        return list(zip(numbers, blocks[numbers]))


def average_linkage(leaves: DataFrame, distances: DataFrame) -> Dendrograms:
    """Cluster ``axis, name`` leaves, given ``axis, name_a, name_b, distance`` for all pairs."""
    layers, passes = [materialize(_build_distance_rows(leaves, distances))], []
    groupings = {
        axis: _Grouping.one_column_each(np.ones(n_leaves))
        for axis, n_leaves in layers[0].groupBy("axis").count().collect()
    }
    while not passes or any(len(grouping.sizes) > 1 for grouping in groupings.values()):
        compaction_gain = sum(
            len(grouping.groups) ** 2 - 4 * len(grouping.sizes) ** 2
            for grouping in groupings.values()
        )
        if compaction_gain > 0 or len(layers) > MAX_LAYERS:
            compacted = _get_latest_rows(layers, groupings).mapInArrow(
                partial(_merge_distance_columns, groupings), DISTANCE_ROW_SCHEMA
            )
            previous, layers = layers[0], [materialize(compacted)]
            groupings = {
                axis: grouping.one_column_each(grouping.sizes)
                for axis, grouping in groupings.items()
            }
            release_materialized(previous)
        rows = _get_latest_rows(layers, groupings)
        neighbors_by_axis = _collect_nearest_neighbors(rows, groupings)
        if not passes and any(
            neighbors.copies() for neighbors in neighbors_by_axis.values()
        ):
            merged = materialize(_merge_duplicates(rows, neighbors_by_axis))
        else:
            layers.append(
                merged := materialize(_merge_blocks(rows, groupings, neighbors_by_axis))
            )
        passes.append(merged.where("number != root").drop("column", "distances"))
        merge_results = merged.select("axis", "number", "root").toArrow()
        groupings = {
            axis: grouping.after(
                merge_results.filter(pc.equal(merge_results["axis"], axis)),
                len(layers) - 1,
            )
            for axis, grouping in groupings.items()
        }
    return Dendrograms(_get_latest_rows(layers, groupings), passes)


def _steps(distances: np.ndarray) -> np.ndarray:
    return np.floor(distances * STEPS_PER_UNIT + 0.5)


def _build_distance_rows(leaves: DataFrame, distances: DataFrame) -> DataFrame:
    cells = distances.selectExpr(
        "axis", "stack(2, name_a, name_b, name_b, name_a) AS (name, other)", "distance"
    ).union(leaves.selectExpr("axis", "name", "name", "0D"))
    return cells.groupBy("axis", "name").agg(
        expr("count_if(other < name) AS column"),
        sort_array(collect_list(struct("other", "distance")))["distance"].alias(
            "distances"
        ),
    )


def _build_group_lookup(
    spark: SparkSession,
    rows_by_axis: Mapping[str, Iterable[tuple]],
    *value_columns: str,
) -> DataFrame:
    rows = [
        (axis, *row) for axis, axis_rows in rows_by_axis.items() for row in axis_rows
    ]
    schema = {"axis": "string"} | dict.fromkeys(["number", *value_columns], "bigint")
    return create_local_df(spark, rows, schema)


def _get_latest_rows(
    layers: Sequence[DataFrame], groupings: Mapping[str, _Grouping]
) -> DataFrame:
    """Return the latest row for each group, with its ``number``."""
    row_locations = {
        axis: zip(
            count(), np.unique(grouping.groups, return_index=True)[1], grouping.layers
        )
        for axis, grouping in groupings.items()
    }
    tagged_layers = [
        rows.selectExpr("axis", "name", "column", "distances", f"{layer}L AS layer")
        for layer, rows in enumerate(layers)
    ]
    latest_keys = _build_group_lookup(
        layers[0].sparkSession, row_locations, "column", "layer"
    )
    return (
        reduce(DataFrame.union, tagged_layers)
        .join(latest_keys, ["axis", "column", "layer"])
        .drop("layer")
    )


def _split_by_axis(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for axis in batch["axis"].unique().to_pylist():
            yield axis, batch.filter(pc.equal(batch["axis"], axis))


def _merge_distance_columns(
    groupings: Mapping[str, _Grouping], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for axis, rows in _split_by_axis(batches):
        keys = rows.select(["axis", "name", "number"]).rename_columns(
            {"number": "column"}
        )
        yield keys.append_column(
            "distances", _to_list_array(groupings[axis].fold(rows))
        )


def _collect_nearest_neighbors(
    rows: DataFrame, groupings: Mapping[str, _Grouping]
) -> dict[str, _NearestNeighbors]:
    def find_nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for axis, axis_rows in _split_by_axis(batches):
            matrix = groupings[axis].fold(axis_rows)
            nearest = _steps(matrix).argmin(axis=1)
            neighbor_columns = {
                "nearest": nearest,
                "height": matrix[np.arange(len(axis_rows)), nearest],
            }
            yield pa.record_batch(
                {
                    "axis": axis_rows["axis"],
                    "number": axis_rows["number"],
                    **neighbor_columns,
                }
            )

    neighbors = rows.mapInArrow(
        find_nearest, "axis string, number long, nearest long, height double"
    )
    return {
        axis: _NearestNeighbors(axis_rows["nearest"].values, axis_rows["height"].values)
        for axis, axis_rows in neighbors.toArrow()
        .to_pandas()
        .sort_values("number")
        .groupby("axis")
    }


def _merge_duplicates(
    rows: DataFrame, neighbors_by_axis: Mapping[str, _NearestNeighbors]
) -> DataFrame:
    """Merge all duplicates of a vector into the first; blocks could only merge a few per pass."""
    duplicates_by_axis = {
        axis: neighbors.copies() for axis, neighbors in neighbors_by_axis.items()
    }
    duplicates = _build_group_lookup(rows.sparkSession, duplicates_by_axis, "root")
    names = rows["axis", "number", "name"]
    duplicate_rank = F.count("*").over(
        Window.partitionBy("axis", "root").orderBy("number")
    )
    return (
        names.join(duplicates, ["axis", "number"])
        .join(names.toDF("axis", "root", "root_name"), ["axis", "root"])
        .withColumns({"offset": duplicate_rank, "size": duplicate_rank + 1})
        .selectExpr("*", "root_name AS left_name", "0D AS height")
    )


def _merge_blocks(
    rows: DataFrame,
    groupings: Mapping[str, _Grouping],
    neighbors_by_axis: Mapping[str, _NearestNeighbors],
) -> DataFrame:
    spark = rows.sparkSession
    block_assignments = _build_group_lookup(
        spark,
        {axis: neighbors.blocks() for axis, neighbors in neighbors_by_axis.items()},
        "block",
    )

    def merge(block: pa.Table) -> pa.Table:
        axis = block["axis"][0].as_py()
        return _merge_block(
            block.sort_by("number"), groupings[axis], neighbors_by_axis[axis]
        )

    return (
        rows.join(block_assignments, ["axis", "number"])
        .repartition(get_parallelism(spark), "axis", "block")
        .groupBy("axis", "block")
        .applyInArrow(merge, f"{DISTANCE_ROW_SCHEMA}, {MERGE_RESULT_SCHEMA}")
    )


def _merge_block(
    block: pa.Table, grouping: _Grouping, neighbors: _NearestNeighbors
) -> pa.Table:
    """Apply all provably safe merges in a block. Return the groups that were absorbed or grew."""
    numbers = block["number"].to_numpy()
    indices = np.arange(len(block))
    rows = _to_distance_matrix(block).copy()
    group_distances = grouping.fold(block)
    size = grouping.sizes[numbers]
    quantized = _steps(group_distances)
    parent = indices.copy()
    offset = np.zeros_like(indices)
    height = np.zeros(len(block))

    closest_pair = neighbors.closest_pair()
    has_closest_pair = len(block) > 1 and np.isin(closest_pair, numbers).all()
    pairs = [numbers.searchsorted(closest_pair)] if has_closest_pair else []
    while pairs := pairs or _find_safe_merges(quantized, numbers, grouping.sizes.sum()):
        left, right = pairs.pop()
        left_group = numbers[left]
        right_group = numbers[right]
        parent[right], offset[right], height[right] = (
            left,
            size[left],
            group_distances[left, right_group],
        )
        merged_size = size[left] + size[right]
        updates = [
            (rows, left, right),
            (group_distances, left, right),
            (group_distances.T, left_group, right_group),
        ]
        for matrix, target, source in updates:
            matrix[target] = (
                matrix[target] * size[left] + matrix[source] * size[right]
            ) / merged_size
            matrix[source] = np.inf
        quantized[[left, right]] = _steps(group_distances[[left, right]])
        quantized[:, [left_group, right_group]] = _steps(
            group_distances[:, [left_group, right_group]]
        )
        size[[left, right]] = merged_size

    root = parent.copy()
    for row in np.flatnonzero(parent != indices):
        root[row] = root[parent[row]]
        offset[row] += offset[parent[row]]
    return pa.table(
        {
            "axis": block["axis"],
            "name": block["name"],
            "column": block["column"],
            "distances": _to_list_array(rows).take(
                pa.array(indices, mask=parent != indices)
            ),
            "number": numbers,
            "size": size,
            "root": numbers[root],
            "root_name": block["name"].take(root),
            "offset": offset,
            "left_name": block["name"].take(pa.array(parent, mask=parent == indices)),
            "height": height,
        }
    ).filter(size > grouping.sizes[numbers])


def _find_safe_merges(
    quantized: np.ndarray, numbers: np.ndarray, n_leaves: int
) -> list[tuple[int, int]]:
    """Return the pairs of rows that will merge with each other regardless of earlier merges.

    A group's nearest neighbour is ambiguous if it is tied and a group with a smaller name is close
    enough to win the tie after later averaging. Ambiguous pairs are deferred until they are known
    to be the closest pair overall.
    """
    indices = np.arange(len(quantized))
    nearest = quantized.argmin(axis=1)
    min_distance = quantized[indices, nearest]
    nearest_row = numbers.searchsorted(nearest).clip(max=len(indices) - 1)
    is_mutual = (
        (numbers[nearest_row] == nearest)
        & (nearest[nearest_row] == numbers)
        & (min_distance < np.inf)
    )
    closest_row = min_distance.argmin() if len(indices) == quantized.shape[1] else None

    def is_ambiguous(row: int) -> bool:
        is_tied = np.count_nonzero(quantized[row] == min_distance[row]) > 1
        return (
            is_tied
            and (quantized[row, : nearest[row]] <= min_distance[row] + n_leaves).any()
        )

    return [
        (row, nearest_row[row])
        for row in np.flatnonzero(is_mutual & (indices < nearest_row))
        if row == closest_row
        or not (is_ambiguous(row) or is_ambiguous(nearest_row[row]))
    ]


def _to_distance_matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return pc.list_flatten(rows["distances"]).to_numpy().reshape(len(rows), -1)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
