"""Utilities for running NumPy kernels on DataFrames of vectors inside Spark tasks."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.draws import uniform
from cohortcast.runtime import task_count

# Maximum number of matrix entries that a kernel allocates at a time.
CHUNK_ENTRIES = 1 << 20
PARTIAL_SUMS_PER_TASK = 32
MIN_VALUES_PER_TASK = 200_000


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def _to_arrow(values) -> pa.Array:
    if isinstance(values, dict):
        return pa.StructArray.from_arrays(
            [_to_arrow(field) for field in values.values()], list(values)
        )
    if isinstance(values, np.ndarray) and values.ndim == 2:
        return to_list_array(values.ravel(), np.full(len(values), values.shape[1]))
    return values if isinstance(values, pa.Array) else pa.array(values)


def record_batch(**columns) -> pa.RecordBatch:
    """Build a record batch from arrays, converting matrices to list columns."""
    return pa.record_batch(
        {name: _to_arrow(values) for name, values in columns.items()}
    )


def arrow_table(**columns) -> pa.Table:
    return pa.Table.from_batches([record_batch(**columns)])


def map_vectors(
    vectors: Column | str,
    kernel: Callable[[np.ndarray], np.ndarray | dict],
    result_type: str,
) -> Column:
    """Apply ``kernel`` to a vector column, passing each batch as a matrix. A dict result becomes a struct."""

    def apply(batch: pa.Array) -> pa.Array:
        return _to_arrow(kernel(to_matrix(batch)))

    return F.arrow_udf(apply, result_type)(vectors)


def row_chunks(rows: int, entries_per_row: int) -> Iterator[slice]:
    """Return row slices that limit the size of intermediate matrices."""
    step = max(1, CHUNK_ENTRIES // max(entries_per_row, 1))
    return (slice(start, min(start + step, rows)) for start in range(0, rows, step))


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product, accurate to :func:`rounding_error_bound`."""
    sq_distances = left @ (-2 * right.T)
    sq_distances += squared_norms(left)[:, None]
    sq_distances += squared_norms(right)
    return np.maximum(sq_distances, 0, out=sq_distances)


def rounding_error_bound(left: np.ndarray, right: np.ndarray) -> float:
    """Return a conservative bound on the floating-point error of :func:`squared_distances`."""
    return 1e-13 * float(squared_norms(left).max() + squared_norms(right).max())


def exact_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances from coordinate differences. Slower, but accurate for very close points."""
    sq_distances = np.zeros((len(left), len(right)))
    for a, b in zip(left.T, np.ascontiguousarray(right.T)):
        diffs = np.subtract.outer(a, b)
        sq_distances += np.square(diffs, out=diffs)
    return sq_distances


def paired_squared_distances(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute exact squared distances for the given index pairs."""
    sq_distances = np.empty(len(rows))
    for chunk in row_chunks(len(rows), 16 * left.shape[1]):
        sq_distances[chunk] = squared_norms(left[rows[chunk]] - right[columns[chunk]])
    return sq_distances


def nearest_centre_indices(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centre, breaking ties by lowest index.

    Near ties are recomputed exactly, so identical vectors get the same result regardless of batching.
    """
    nearest = np.empty(len(vectors), dtype=np.int64)
    half_sq_norms = squared_norms(centres) / 2
    tolerance = rounding_error_bound(vectors, centres)
    for chunk in row_chunks(len(vectors), len(centres)):
        scores = half_sq_norms - vectors[chunk] @ centres.T
        best = scores.argmin(axis=1)
        is_candidate = (
            scores <= (scores[np.arange(len(best)), best] + tolerance)[:, None]
        )
        if np.count_nonzero(is_candidate) > len(best):
            is_ambiguous = is_candidate.sum(axis=1) > 1
            best[is_ambiguous] = exact_squared_distances(
                vectors[chunk][is_ambiguous], centres
            ).argmin(axis=1)
        nearest[chunk] = best
    return nearest


def group_sums(groups: np.ndarray, vectors: np.ndarray, count: int) -> np.ndarray:
    """Sum the vectors in each of ``count`` zero-indexed groups."""
    if count <= 16:
        return (groups == np.arange(count)[:, None]).astype(float) @ vectors
    return np.column_stack([np.bincount(groups, column, count) for column in vectors.T])


def normalize_axis_signs(axes: np.ndarray) -> np.ndarray:
    """Choose each row's sign so that its largest-magnitude entry (the first, on ties) is positive."""
    magnitudes = np.abs(axes)
    max_indices = (
        magnitudes >= magnitudes.max(axis=1, keepdims=True) * (1 - 1e-12)
    ).argmax(axis=1)
    return (
        axes * np.where(axes[np.arange(len(axes)), max_indices] < 0, -1.0, 1.0)[:, None]
    )


def sum_batches(
    df: DataFrame,
    statistic: Callable[[pa.RecordBatch], np.ndarray],
    num_partitions: int | None = None,
) -> np.ndarray | None:
    """Return the flattened sum of a fixed-size ``statistic`` over all batches, or None if ``df`` is empty.

    Uses tree aggregation, so the driver collects only a few partial sums regardless of the number of tasks.
    """

    def make_aggregator(batch_fn: Callable[[pa.RecordBatch], np.ndarray]):
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = sum(batch_fn(batch) for batch in batches if batch.num_rows)
            if isinstance(total, np.ndarray):
                yield record_batch(total=[total.astype(float).tobytes()])

        return sum_partition

    def merge_partials(batch: pa.RecordBatch) -> np.ndarray:
        return sum(np.frombuffer(total.as_buffer()) for total in batch["total"])

    num_partitions = num_partitions or df.rdd.getNumPartitions()
    partials = df.mapInArrow(make_aggregator(statistic), "total binary")
    while num_partitions > PARTIAL_SUMS_PER_TASK:
        num_partitions = math.ceil(num_partitions / PARTIAL_SUMS_PER_TASK)
        partials = partials.repartition(num_partitions).mapInArrow(
            make_aggregator(merge_partials), "total binary"
        )
    totals = [np.frombuffer(row.total) for row in partials.collect()]
    return sum(totals) if totals else None


def get_points_shape(points: DataFrame) -> tuple[int, int]:
    """Return the number of points and the number of features."""
    count, num_features = points.selectExpr("count(*)", "max(size(features))").first()
    return count, num_features or 0


def sample_points(
    points: DataFrame, size: int, count: int, seed: int | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and vectors of a deterministic uniform sample of ``size`` out of ``count`` points."""
    sample_key = uniform("id", seed)
    oversampled_fraction = (size + 8 * math.sqrt(size) + 32) / max(count, 1)
    sample = (
        points.filter(sample_key <= oversampled_fraction)
        .orderBy(sample_key, "id")
        .select("id", "features")
        .limit(size)
        .toArrow()
    )
    return sample["id"].to_numpy(), to_matrix(sample["features"])


class PointBlocks:
    """Points cached as packed matrices for iterative model fitting.

    Use as a context manager to unpersist the cache on exit. If an executor is lost, its blocks are
    recomputed from ``points``, which should therefore be a stored table or a cheap view of one.
    """

    def __init__(self, points: DataFrame):
        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield record_batch(vectors=[to_matrix(batch["features"]).tobytes()])

        self.points = points
        self.count, self.width = get_points_shape(points)
        if not self.count:
            raise ValueError("there are no points to fit a model to")
        spark = points.sparkSession
        self.partitions = task_count(
            spark, self.count * (self.width + 16), MIN_VALUES_PER_TASK
        )
        if self.partitions <= spark.sparkContext.defaultParallelism:
            points = points.repartition(self.partitions, "id").sortWithinPartitions(
                "id"
            )
        else:
            # A large table already has enough partitions, so avoid the cost of a shuffle.
            self.partitions = points.rdd.getNumPartitions()
        self._packed = (
            points.select("features")
            .mapInArrow(pack_batches, "vectors binary")
            .persist()
        )

    def total(self, statistic: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Compute the flattened sum of ``statistic`` over all blocks in a single pass."""
        num_features = self.width

        def sum_blocks(batch: pa.RecordBatch) -> np.ndarray:
            return sum(
                statistic(np.frombuffer(block.as_py()).reshape(-1, num_features))
                for block in batch["vectors"]
            )

        return sum_batches(self._packed, sum_blocks, self.partitions)

    def __enter__(self) -> "PointBlocks":
        return self

    def __exit__(self, *_) -> None:
        self._packed.unpersist()
