"""Lower bounds on the distance to each cell's points, tighter than those given by cell boundaries.

In high dimensions, almost every cell boundary is close to almost every point, even when the points beyond
it are far away. Each cell's points are therefore grouped into a few *subclusters*. For every pair of
subclusters, we compute how far one extends along the line towards the other. The gap between a query point
and a subcluster along such a line is a lower bound on the distance to any point in that subcluster.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.operators.geometry.cells import (
    FAN_OUT,
    RegionCells,
    SpatialPartitioning,
)
from cohortcast.operators.geometry.leaves import leaf_centres
from cohortcast.operators.geometry.matrices import (
    arrow_table,
    exact_squared_distances,
    record_batch,
    rounding_error_bound,
    row_chunks,
    squared_distances,
    to_matrix,
)

SUBCLUSTER_ROWS = 32
SAMPLES_PER_SUBCLUSTER = 64


def _iter_vectors_by_top_cell(
    batches: Iterator[pa.RecordBatch], cells: RegionCells
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the top-level cell index and the vectors of each packed block."""
    for batch in batches:
        for name, packed in zip(batch["block"].to_pylist(), batch["vectors"]):
            yield cells.holding(name), np.frombuffer(packed.as_py()).reshape(
                -1, cells.pivots.shape[1]
            )


def _select_subcluster_centres(
    blocks: DataFrame, cells: RegionCells, num_tasks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return subcluster centres, fitted per cell on a bounded sample, and each cell's offsets into them."""
    subcluster_rows = max(SUBCLUSTER_ROWS, cells.sizes.sum() / FAN_OUT)

    def sample_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell, vectors in _iter_vectors_by_top_cell(batches, cells):
            sample = vectors[:: math.ceil(subcluster_rows / SAMPLES_PER_SUBCLUSTER)]
            yield record_batch(cell=np.full(len(sample), cell), vector=sample)

    def fit_centres(sample: pa.Table) -> pa.Table:
        cell = sample["cell"][0].as_py()
        centres = leaf_centres(
            np.unique(to_matrix(sample["vector"]), axis=0),
            math.ceil(cells.sizes[cell] / subcluster_rows),
        )
        return arrow_table(cell=np.full(len(centres), cell), vector=centres)

    schema = "cell bigint, vector array<double>"
    samples_by_cell = (
        blocks.mapInArrow(sample_vectors, schema)
        .repartition(num_tasks, "cell")
        .groupBy("cell")
    )
    centre_table = (
        samples_by_cell.applyInArrow(fit_centres, schema).toArrow().sort_by("cell")
    )
    return to_matrix(centre_table["vector"]), np.searchsorted(
        centre_table["cell"].to_numpy(), np.arange(len(cells.sizes) + 1)
    )


def _squared_distances_with_error_bound(
    vectors: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return pairwise squared distances and an error bound for the difference between any two of them."""
    vectors, centres = vectors - vectors[0], centres - vectors[0]
    return squared_distances(vectors, centres), 20 * rounding_error_bound(
        vectors, centres
    )


@dataclass(frozen=True)
class Outlines:
    """Subcluster ``centres`` ordered by cell, with each cell's start offset in ``starts``.

    ``leads[a, b]`` is the minimum margin over the points of subcluster ``b``: the squared distance to the centre
    of ``a`` minus that to the centre of ``b``. The margin is linear along the line between the two centres.
    """

    centres: np.ndarray
    starts: np.ndarray
    leads: np.ndarray

    @classmethod
    def measure(
        cls, blocks: DataFrame, partitioning: SpatialPartitioning
    ) -> "Outlines":
        """Compute bounds for the top-level cells from all their ``blocks``, using up to ``2 * FAN_OUT`` subclusters."""
        cells = partitioning.top
        centres, cell_offsets = _select_subcluster_centres(
            blocks, cells, partitioning.tasks
        )

        def compute_min_margins(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for cell, vectors in _iter_vectors_by_top_cell(batches, cells):
                subclusters = np.arange(cell_offsets[cell], cell_offsets[cell + 1])
                margins = np.full((len(subclusters), len(centres)), np.inf)
                for chunk in row_chunks(len(vectors), len(centres)):
                    sq_distances, error_bound = _squared_distances_with_error_bound(
                        vectors[chunk], centres
                    )
                    cell_sq_distances = sq_distances[:, subclusters]
                    sq_distances -= (
                        cell_sq_distances.min(axis=1, keepdims=True) + error_bound
                    )
                    for label in np.unique(labels := cell_sq_distances.argmin(axis=1)):
                        margins[label] = np.minimum(
                            margins[label], sq_distances[labels == label].min(axis=0)
                        )
                yield record_batch(clump=subclusters, leads=margins).filter(
                    margins[:, 0] < np.inf
                )

        block_margins = blocks.mapInArrow(
            compute_min_margins, "clump bigint, leads array<double>"
        )
        pairs = block_margins.select(
            "clump", F.posexplode("leads").alias("other", "lead")
        ).groupBy("other", "clump")
        min_margins = pairs.agg(F.min("lead").alias("lead")).toArrow()
        margins = np.full((len(centres), len(centres)), np.inf)
        margins[min_margins["other"].to_numpy(), min_margins["clump"].to_numpy()] = (
            min_margins["lead"].to_numpy()
        )
        return cls(centres, cell_offsets[:-1], margins)

    def least_distances(self, vectors: np.ndarray) -> np.ndarray:
        """Return a lower bound on the distance from each vector to the points of each cell."""
        sq_distances, error_bound = _squared_distances_with_error_bound(
            vectors, self.centres
        )
        nearest_subclusters, inverse = np.unique(
            sq_distances.argmin(axis=1), return_inverse=True
        )
        centre_distances = np.sqrt(
            exact_squared_distances(self.centres[nearest_subclusters], self.centres)
        )[inverse]
        margins = (
            sq_distances
            - sq_distances.min(axis=1, keepdims=True)
            - error_bound
            + self.leads[nearest_subclusters][inverse]
        )
        lower_bounds = np.divide(
            margins,
            2 * centre_distances,
            out=np.zeros_like(margins),
            where=centre_distances > 0,
        )
        return np.minimum.reduceat(lower_bounds, self.starts, axis=1)
