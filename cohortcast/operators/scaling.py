"""Scale the ``features`` column of points, per feature or per row."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.arrays import literal_vector, norm
from cohortcast.operators.geometry.matrices import sum_batches, to_matrix


@dataclass(frozen=True)
class Moments:
    """Count, mean and population covariance of a set of vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @property
    def scale(self) -> np.ndarray:
        """Per-feature standard deviations, with 1 for zero-variance features."""
        variances = np.diag(self.covariance)
        return np.sqrt(np.where(variances > 0, variances, 1.0))


def compute_moments(points: DataFrame) -> Moments:
    """Compute the count, mean and covariance in a single pass.

    The data is shifted by the first point before summing, which avoids catastrophic cancellation
    and gives constant features a variance of exactly zero.
    """
    vectors = points.select("features")
    first_row = vectors.first()
    if first_row is None:
        return Moments(0, np.zeros(0), np.zeros((0, 0)))
    origin = np.array(first_row.features)

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.column_stack(
            [np.ones(batch.num_rows), to_matrix(batch["features"]) - origin]
        )
        return augmented.T @ augmented

    sums = sum_batches(vectors, compute_gram_matrix).reshape(len(origin) + 1, -1)
    count = sums[0, 0]
    offset = sums[0, 1:] / count
    return Moments(
        int(count), origin + offset, sums[1:, 1:] / count - np.outer(offset, offset)
    )


def _rescale(points: DataFrame, offset, scale) -> DataFrame:
    offset, scale = (
        literal_vector(values).cast("array<double>") for values in (offset, scale)
    )
    return points.withColumn(
        "features",
        F.transform("features", lambda x, i: F.try_divide(x - offset[i], scale[i])),
    )


def standardize(points: DataFrame, moments: Moments | None = None) -> DataFrame:
    """Scale each feature to zero mean and unit population variance; constant features become 0."""
    moments = moments or compute_moments(points)
    return _rescale(points, moments.mean, moments.scale)


def value_ranges(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum of each feature."""
    exploded = points.select(F.posexplode("features"))
    ranges = (
        exploded.groupBy("pos")
        .agg(F.min("col").alias("low"), F.max("col").alias("high"))
        .toArrow()
        .sort_by("pos")
    )
    return ranges["low"].to_numpy(), ranges["high"].to_numpy()


def minmax_scale(points: DataFrame) -> DataFrame:
    """Scale each feature to the range [0, 1]; constant features become null."""
    mins, maxs = value_ranges(points)
    return _rescale(points, mins, maxs - mins)


def l2_normalize(points: DataFrame, epsilon: float = 0.0) -> DataFrame:
    """Add each row's L2 ``norm`` and divide by it; vectors with a norm of at most ``epsilon`` become zeros."""
    l2_norm = F.col("norm")
    scaled = F.transform(
        "features", lambda x: F.when(l2_norm > epsilon, x / l2_norm).otherwise(0.0)
    )
    return points.withColumn("norm", norm("features")).withColumn("features", scaled)
