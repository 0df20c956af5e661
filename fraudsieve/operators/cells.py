"""Partition feature space into balanced cells, used as the shuffle key for nearest-neighbour search."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudsieve.functions.scores import draw, uniform
from fraudsieve.functions.vectors import to_matrix

# The tree is serialized with every task, so cap it at 2**21 splits (36 MB). Beyond that, cells hold more points.
MAX_DEPTH = 21

# Each pass adds up to this many levels below a cell, using a sample of at most 64 * 2**11 of its points.
LEVELS_PER_PASS = 11
SAMPLE_PER_CELL = 64

MAX_FRONTIER = 20_000


@dataclass(frozen=True)
class KDTree:
    """A k-d tree with median splits. Node ``i`` has children ``2i`` and ``2i + 1``; the root is 1.

    Points equal to a split value are assigned by a random tiebreaker (``lot``), so frequent values can't cause skew.
    """

    axis: np.ndarray
    cut: np.ndarray
    lot: np.ndarray

    @property
    def depth(self) -> int:
        """The number of splits between the root and any leaf cell."""
        return len(self.axis).bit_length() - 1

    @classmethod
    def fit(cls, points: DataFrame, cell_rows: int) -> KDTree:
        """Split the materialized ``points`` until each cell holds about ``cell_rows`` points or fewer."""
        point_count = points.count()
        target_depth = min(
            math.ceil(math.log2(max(point_count / cell_rows, 1))), MAX_DEPTH
        )
        tree = cls(np.zeros(1, np.int16), np.zeros(1), np.zeros(1))
        while tree.depth < target_depth:
            levels = min(LEVELS_PER_PASS, target_depth - tree.depth)
            sample_fraction = SAMPLE_PER_CELL * 2 ** (tree.depth + levels) / point_count
            tree = tree._deepened(
                points.filter(uniform(draw("cuts", "id")) < sample_fraction), levels
            )
        return tree

    def _deepened(self, sample: DataFrame, levels: int) -> KDTree:
        def split_cell(group: pa.Table) -> pa.Table:
            node = group["cell"][0].as_py()
            tiebreakers = group["lot"].to_numpy()
            return pa.Table.from_pylist(
                list(
                    _build_median_splits(
                        to_matrix(group["vector"]), tiebreakers, node, levels
                    )
                )
            )

        grouped = (
            self.locate(sample).withColumn("lot", _random_tiebreaker()).groupBy("cell")
        )
        splits = grouped.applyInArrow(
            split_cell, "node long, axis long, cut double, lot double"
        ).toArrow()
        extended_arrays = {}
        for name in ("axis", "cut", "lot"):
            current_array = getattr(self, name)
            extended_arrays[name] = np.pad(
                current_array, (0, len(current_array) * (2**levels - 1))
            )
            extended_arrays[name][splits["node"].to_numpy()] = splits[name].to_numpy()
        return KDTree(**extended_arrays)

    def locate(self, points: DataFrame) -> DataFrame:
        """Add a ``cell`` column with the ID of the leaf containing each point."""

        @F.arrow_udf("long")
        def find_cell(vectors: pa.Array, tiebreakers: pa.Array) -> pa.Array:
            matrix = to_matrix(vectors)
            tiebreakers = tiebreakers.to_numpy()
            nodes = np.ones(len(matrix), np.int64)
            for _ in range(self.depth):
                offset = (
                    matrix[np.arange(len(matrix)), self.axis[nodes]] - self.cut[nodes]
                )
                nodes = 2 * nodes + (
                    (offset > 0) | ((offset == 0) & (tiebreakers > self.lot[nodes]))
                )
            return pa.array(nodes)

        return points.withColumn("cell", find_cell("vector", _random_tiebreaker()))

    def others_in_reach(
        self, points_with_cells: DataFrame, probes: int | None = None
    ) -> DataFrame:
        """Replicate each point to every other cell within its ``radius``, or to the nearest ``probes`` of them."""

        def replicate_points(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                # Add a tolerance so that floating-point error doesn't exclude cells right at the radius.
                radii = batch["radius"].to_numpy() * (1 + 1e-9)
                for rows, cells in self._within(
                    to_matrix(batch["vector"]), radii, probes
                ):
                    is_other_cell = cells != batch["cell"].to_numpy()[rows]
                    field_index = batch.schema.get_field_index("cell")
                    yield batch.take(rows[is_other_cell]).set_column(
                        field_index, "cell", pa.array(cells[is_other_cell])
                    )

        return points_with_cells.mapInArrow(
            replicate_points, points_with_cells.schema.toNullable()
        )

    def _within(
        self, matrix: np.ndarray, radii: np.ndarray, probes: int | None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run a vectorized radius search for cells, tracking each point's per-axis distance to its node.

        With ``probes``, each point visits its nearest node and at most that many others per level.
        """
        chunks = np.array_split(
            np.arange(len(matrix)),
            math.ceil(len(matrix) * ((probes or 0) + 1) / MAX_FRONTIER),
        )
        stack = [
            (rows, np.ones(len(rows), np.int64), np.zeros_like(matrix[rows]))
            for rows in chunks
            if len(rows)
        ]
        while stack:
            rows, nodes, distances = stack.pop()
            if nodes[0] >= len(self.axis):
                yield rows, nodes
                continue
            offset = matrix[rows, self.axis[nodes]] - self.cut[nodes]
            far_distances = distances.copy()
            far_distances[np.arange(len(rows)), self.axis[nodes]] = offset
            crosses_split = np.linalg.norm(far_distances, axis=1) <= radii[rows]
            rows = np.concatenate([rows, rows[crosses_split]])
            nodes = np.concatenate(
                [2 * nodes + (offset > 0), (2 * nodes + (offset <= 0))[crosses_split]]
            )
            distances = np.concatenate([distances, far_distances[crosses_split]])
            if probes is None:
                chunk_count = math.ceil(len(rows) / MAX_FRONTIER)
                stack += zip(
                    *(
                        np.array_split(array, chunk_count)
                        for array in (rows, nodes, distances)
                    )
                )
            else:
                order = np.lexsort((nodes, np.linalg.norm(distances, axis=1), rows))
                nearest = order[
                    np.arange(len(rows)) - np.searchsorted(rows[order], rows[order])
                    <= probes
                ]
                stack.append((rows[nearest], nodes[nearest], distances[nearest]))


def _random_tiebreaker() -> Column:
    return uniform(draw("cut ties", "id"))


def _build_median_splits(
    matrix: np.ndarray, tiebreakers: np.ndarray, node: int, levels: int
) -> Iterator[dict]:
    """Recursively split a sample at the median of the axis with the largest mean absolute deviation."""
    if not levels or not len(matrix):
        return
    axis = int(np.abs(matrix - matrix.mean(axis=0)).sum(axis=0).argmax())
    lower, upper = np.array_split(np.lexsort((tiebreakers, matrix[:, axis])), 2)
    yield {
        "node": node,
        "axis": axis,
        "cut": matrix[lower[-1], axis],
        "lot": tiebreakers[lower[-1]],
    }
    yield from _build_median_splits(
        matrix[lower], tiebreakers[lower], 2 * node, levels - 1
    )
    yield from _build_median_splits(
        matrix[upper], tiebreakers[upper], 2 * node + 1, levels - 1
    )
