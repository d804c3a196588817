"""Correctness checks for clustering and embedding results. DataFrames and vectors must be sorted by id."""

import numpy as np
import pandas as pd
import pytest

from cohortcast.plans import images_sql
from tests import exact
from tests.compare import run_sql


def to_matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist())


def load_usable_images(data_dir: str) -> pd.DataFrame:
    return run_sql(
        f"{images_sql.USABLE_IMAGES} ORDER BY image_id", data_dir
    ).to_pandas()


def label_nmi(result: pd.DataFrame) -> float:
    labelled = result.dropna(subset="label")
    return exact.nmi(labelled.label, labelled.cluster)


def check_kmeans(result: pd.DataFrame, vectors: np.ndarray) -> None:
    clusters = np.unique(result.cluster)
    sq_distances = exact.squared_distances(
        np.array([vectors[result.cluster == c].mean(axis=0) for c in clusters]), vectors
    )
    assert np.mean(clusters[sq_distances.argmin(axis=0)] == result.cluster) >= 0.99
    assert result.sq_distance.sum() == pytest.approx(
        sq_distances.min(axis=0).sum(), rel=0.01
    )


def check_exemplars(
    result: pd.DataFrame, ids: pd.Series, vectors: np.ndarray, penalty: float
) -> None:
    exemplars = np.unique(result.exemplar_id)
    sq_distances = exact.squared_distances(
        vectors[np.searchsorted(ids, exemplars)], vectors
    )
    assert (
        result.exemplar_id.tolist() == exemplars[sq_distances.argmin(axis=0)].tolist()
    )
    np.testing.assert_allclose(result.sq_distance, sq_distances.min(axis=0), atol=1e-6)
    cost = result.sq_distance.sum() + penalty * len(exemplars)
    assert cost <= 1.15 * exact.exemplar_cost_lower_bound(vectors, penalty, cost)


def check_mean_shift(
    result: pd.DataFrame, vectors: np.ndarray, assigned_modes: np.ndarray
) -> None:
    (bandwidth,) = set(result.bandwidth)
    modes = np.unique(assigned_modes, axis=0)
    np.testing.assert_array_equal(
        assigned_modes, modes[exact.squared_distances(modes, vectors).argmin(axis=0)]
    )
    assert (exact.squared_distances(modes, modes) <= bandwidth**2).sum() == len(modes)
    for mode, window in zip(
        modes, exact.squared_distances(modes, vectors) <= bandwidth**2
    ):
        assert np.linalg.norm(vectors[window].mean(axis=0) - mode) <= 0.02 * bandwidth
    assert exact.nmi(result.cluster, exact.mean_shift(vectors, bandwidth)) >= 0.9


def check_spectral(
    result: pd.DataFrame, vectors: np.ndarray, k: int, least_nmi: float
) -> None:
    assert set(result.cluster) == set(range(k))
    assert (
        exact.nmi(
            result.cluster,
            exact.best_kmeans(exact.affinity_eigenvectors(vectors, k), k)[0],
        )
        >= least_nmi
    )


def check_dbscan(
    result: pd.DataFrame, vectors: np.ndarray, radius: float, min_points: int = 4
) -> None:
    clusters, is_core = exact.dbscan(vectors, radius, min_points)
    assert result.is_core.tolist() == is_core.tolist()
    assert result.cluster.tolist() == clusters.tolist()


def check_eigenmap(coords: np.ndarray, vectors: np.ndarray) -> None:
    weights = exact.neighbour_graph(vectors, min(max(len(vectors) // 10, 2), 100) - 1)
    degrees = weights.sum(axis=1)
    n_components = coords.shape[1]
    with_constant = np.column_stack(
        [np.full(len(coords), degrees.sum() ** -0.5), coords]
    )
    np.testing.assert_allclose(
        (with_constant.T * degrees) @ with_constant, np.eye(n_components + 1), atol=1e-6
    )
    rayleigh_quotients = 1 - np.diag(coords.T @ weights @ coords)
    eigenvalues = (
        1
        - np.linalg.eigvalsh(weights / np.sqrt(np.outer(degrees, degrees)))[
            -n_components - 1 : -1
        ]
    )
    assert np.diff(rayleigh_quotients).min() >= -1e-9
    assert rayleigh_quotients.sum() <= 1.02 * eigenvalues.sum() + 0.002


def check_comparison(
    comparison: pd.DataFrame, assignments: dict[str, pd.DataFrame]
) -> None:
    assert sorted(comparison.algorithm) == sorted(assignments)
    for row in comparison.itertuples():
        labelled = assignments[row.algorithm].dropna(subset="label")
        contingency = {
            (cell["label"], cell["cluster"]): cell["n"] for cell in row.cells
        }
        assert contingency == labelled.groupby(["label", "cluster"]).size().to_dict()
        assert (row.n_rows, row.n_clusters) == (
            len(labelled),
            len(set(labelled.cluster) - {-1}),
        )
        assert row.nmi == pytest.approx(label_nmi(labelled), abs=1e-9)
