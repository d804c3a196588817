"""Principal component analysis from precomputed moments (mean and covariance)."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from cohortcast.operators.geometry.matrices import map_vectors, normalize_axis_signs
from cohortcast.operators.scaling import Moments


@dataclass(frozen=True)
class PrincipalAxes:
    """A fitted PCA model: the input scaling, and unit-length ``axes`` as rows in order of descending sample variance."""

    mean: np.ndarray
    scale: np.ndarray
    axes: np.ndarray
    variances: np.ndarray


def fit_pca(moments: Moments, standardized: bool = True) -> PrincipalAxes:
    """Fit PCA on centred or standardized features from their ``moments``, without another pass over the data."""
    if not moments.count:
        return PrincipalAxes(np.zeros(0), np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    scale = moments.scale if standardized else np.ones_like(moments.mean)
    sample_covariance = (
        moments.covariance
        / np.outer(scale, scale)
        * moments.count
        / max(moments.count - 1, 1)
    )
    variances, eigenvectors = np.linalg.eigh(sample_covariance)
    return PrincipalAxes(
        moments.mean,
        scale,
        normalize_axis_signs(eigenvectors.T[::-1]),
        np.maximum(variances[::-1], 0),
    )


def project(points: DataFrame, model: PrincipalAxes, n_components: int) -> DataFrame:
    """Replace ``features`` with its projection onto the first ``n_components`` principal components."""

    def project_batch(vectors: np.ndarray) -> np.ndarray:
        # Unlike a BLAS product, einsum rounds every row the same way, so duplicate points stay exactly equal.
        return np.einsum(
            "ij,kj->ik", (vectors - model.mean) / model.scale, model.axes[:n_components]
        )

    return points.withColumn(
        "features", map_vectors("features", project_batch, "array<double>")
    )
