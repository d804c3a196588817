"""Unoptimised reference implementations of the numerical methods, written from their definitions."""

from collections.abc import Iterator
from itertools import islice

import numpy as np


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.array([((b - row) ** 2).sum(axis=1) for row in a])


def standardize(vectors: np.ndarray) -> np.ndarray:
    stds = vectors.std(axis=0)
    return (vectors - vectors.mean(axis=0)) / np.where(stds > 0, stds, 1)


def normalize_signs(rows: np.ndarray) -> np.ndarray:
    return np.array([row * np.sign(row[np.abs(row).argmax()]) for row in rows])


def pca_project(vectors: np.ndarray, n_components: int) -> np.ndarray:
    centred = vectors - vectors.mean(axis=0)
    return (
        centred
        @ normalize_signs(
            np.linalg.svd(centred, full_matrices=False)[2][:n_components]
        ).T
    )


def entropy(*columns) -> float:
    probs = np.unique(np.column_stack(columns), axis=0, return_counts=True)[1] / len(
        columns[0]
    )
    return float(-(probs * np.log(probs)).sum())


def nmi(a, b) -> float:
    entropy_sum = entropy(a) + entropy(b)
    return 2 * (entropy_sum - entropy(a, b)) / entropy_sum if entropy_sum else 1.0


def auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positive = scores[labels == 1]
    negative = np.sort(scores[labels == 0])
    doubled_ranks = np.searchsorted(negative, positive, "left") + np.searchsorted(
        negative, positive, "right"
    )
    return doubled_ranks.sum() / 2 / len(positive) / len(negative)


def relabel_by_first_appearance(labels) -> list[int]:
    label_ids = {}
    return [label_ids.setdefault(label, len(label_ids)) for label in labels]


def lloyd(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return cluster assignments and squared distances to the nearest centroid."""
    clusters, centroids = None, centroids.copy()
    for _ in range(300):
        previous = clusters
        clusters = squared_distances(centroids, vectors).argmin(axis=0)
        if np.array_equal(previous, clusters):
            break
        for cluster in np.unique(clusters):
            centroids[cluster] = vectors[clusters == cluster].mean(axis=0)
    return clusters, squared_distances(centroids, vectors).min(axis=0)


def best_kmeans(
    vectors: np.ndarray, k: int, n_init: int = 30
) -> tuple[np.ndarray, np.ndarray]:
    rng, runs = np.random.default_rng(1), []
    for _ in range(n_init):
        centroids = rng.choice(vectors, 1)
        while len(centroids) < k:
            weights = squared_distances(centroids, vectors).min(axis=0)
            centroids = np.vstack(
                [centroids, rng.choice(vectors, 1, p=weights / weights.sum())]
            )
        runs.append(lloyd(vectors, centroids))
    return min(runs, key=lambda run: run[1].sum())


def dbscan(
    vectors: np.ndarray, radius: float, min_points: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return cluster assignments and core point flags. Vectors must be sorted by id."""
    adjacency = np.sqrt(squared_distances(vectors, vectors)) <= radius
    is_core = adjacency.sum(axis=1) >= min_points
    clusters = np.full(len(vectors), -1)
    cluster_id = 0
    for start in np.flatnonzero(is_core):
        if clusters[start] < 0:
            frontier = [start]
            while len(frontier):
                reached = adjacency[frontier].any(axis=0) & (clusters < 0)
                clusters[reached] = cluster_id
                frontier = np.flatnonzero(reached & is_core)
            cluster_id += 1
    return clusters, is_core


def mst_edge_lengths(vectors: np.ndarray) -> np.ndarray:
    unvisited = vectors[1:]
    min_sq_distances = squared_distances(vectors[:1], vectors[1:])[0]
    sq_lengths = []
    while len(unvisited):
        nearest = min_sq_distances.argmin()
        sq_lengths.append(min_sq_distances[nearest])
        min_sq_distances = np.delete(
            np.minimum(
                min_sq_distances, squared_distances(unvisited[[nearest]], unvisited)[0]
            ),
            nearest,
        )
        unvisited = np.delete(unvisited, nearest, axis=0)
    return np.sqrt(np.sort(sq_lengths))


def agglomerative_merges(
    vectors: np.ndarray, linkage: str
) -> Iterator[tuple[int, int, float, int]]:
    """Repeatedly merge the two closest clusters, yielding their lowest row indices, distance and merged size."""
    n_samples = len(vectors)
    distances = (
        squared_distances(vectors, vectors) / 2
        if linkage == "ward"
        else np.sqrt(squared_distances(vectors, vectors))
    )
    np.fill_diagonal(distances, np.inf)
    sizes, means = np.ones(n_samples), vectors.copy()
    nearest = distances.argmin(axis=1)
    min_distances = distances.min(axis=1)
    for _ in range(n_samples - 1):
        a = min_distances.argmin()
        b = nearest[a]
        size = sizes[a] + sizes[b]
        yield a, b, min_distances[a], int(size)
        means[a] += sizes[b] / size * (means[b] - means[a])
        if linkage == "ward":
            row = (
                size * sizes / (size + sizes) * squared_distances(means[[a]], means)[0]
            )
        elif linkage == "average":
            row = (sizes[a] * distances[a] + sizes[b] * distances[b]) / size
        else:
            row = {"single": np.minimum, "complete": np.maximum}[linkage](
                distances[a], distances[b]
            )
        sizes[a], sizes[b], min_distances[b] = size, 0, np.inf
        row[sizes == 0] = row[a] = np.inf
        distances[a], distances[:, a], distances[:, b] = row, row, np.inf
        for stale in {
            a,
            *np.flatnonzero(((nearest == a) | (nearest == b)) & (sizes > 0)),
        }:
            nearest[stale], min_distances[stale] = (
                distances[stale].argmin(),
                distances[stale].min(),
            )


def agglomerate(vectors: np.ndarray, k: int, linkage: str) -> list[int]:
    """Return cluster assignments after merging down to ``k`` clusters."""
    clusters = np.arange(len(vectors))
    for a, b, _, _ in islice(agglomerative_merges(vectors, linkage), len(vectors) - k):
        clusters[clusters == b] = a
    return relabel_by_first_appearance(clusters)


def mean_shift(vectors: np.ndarray, bandwidth: float) -> np.ndarray:
    mode_cache = {}

    def find_mode(point: tuple) -> tuple:
        if point not in mode_cache:
            window = vectors[
                squared_distances(np.array([point]), vectors)[0] <= bandwidth**2
            ]
            mean = window.mean(axis=0)
            converged = np.linalg.norm(mean - point) <= 1e-3 * bandwidth
            mode_cache[point] = (
                (len(window), *mean) if converged else find_mode(tuple(mean))
            )
        return mode_cache[point]

    modes = []
    for _, *point in sorted(
        {find_mode(tuple(vector)) for vector in vectors}, reverse=True
    ):
        if all(np.linalg.norm(mode - point) > bandwidth for mode in modes):
            modes.append(np.array(point))
    return squared_distances(np.array(modes), vectors).argmin(axis=0)


def affinity_eigenvectors(vectors: np.ndarray, k: int) -> np.ndarray:
    affinities = np.exp(-squared_distances(vectors, vectors))
    np.fill_diagonal(affinities, 0)
    sqrt_degrees = np.sqrt(affinities.sum(axis=1))
    return (
        np.linalg.eigh(affinities / np.outer(sqrt_degrees, sqrt_degrees))[1][:, -k:]
        / sqrt_degrees[:, None]
    )


def neighbour_graph(vectors: np.ndarray, n_neighbours: int) -> np.ndarray:
    sq_distances = squared_distances(vectors, vectors)
    np.fill_diagonal(sq_distances, np.inf)
    adjacency = np.zeros_like(sq_distances)
    np.put_along_axis(
        adjacency,
        np.argsort(sq_distances, axis=1, kind="stable")[:, :n_neighbours],
        0.5,
        axis=1,
    )
    return adjacency + adjacency.T


def joint_affinities(vectors: np.ndarray, perplexity: float = 30.0) -> np.ndarray:
    n_samples = len(vectors)
    off_diagonal = ~np.eye(n_samples, dtype=bool)
    conditional = np.zeros((n_samples, n_samples))
    for row, sq_distances, mask in zip(
        conditional, squared_distances(vectors, vectors), off_diagonal
    ):
        low, high = 1e-4, 10.0
        for _ in range(30):
            weights = (
                np.exp(
                    -(beta := np.sqrt(low * high))
                    * (sq_distances[mask] - sq_distances[mask].min())
                )
                + 1e-300
            )
            row[mask] = probs = weights / weights.sum()
            low, high = (
                (beta, high)
                if -probs @ np.log(probs) > np.log(perplexity)
                else (low, beta)
            )
    return (conditional + conditional.T) / (2 * n_samples)


def kl_divergence(joint: np.ndarray, embedding: np.ndarray) -> float:
    """Return the Kullback-Leibler divergence that t-SNE minimises."""
    kernel = 1 / (1 + squared_distances(embedding, embedding))
    nonzero = joint > 0
    return float(
        joint[nonzero]
        @ np.log(joint[nonzero] / kernel[nonzero] * (kernel.sum() - len(embedding)))
    )


def tsne(vectors: np.ndarray, perplexity: float = 30.0) -> np.ndarray:
    n_samples = len(vectors)
    joint = joint_affinities(vectors, perplexity)
    off_diagonal = ~np.eye(n_samples, dtype=bool)
    embedding = 0.01 * np.random.default_rng(0).standard_normal((n_samples, 2))
    velocity = 0
    for exaggeration in [4] * 250 + [1] * 750:
        kernel = off_diagonal / (1 + squared_distances(embedding, embedding))
        forces = (joint - kernel / kernel.sum() / exaggeration) * kernel
        velocity = 0.8 * velocity + n_samples / 2 * (
            forces @ embedding - forces.sum(axis=1, keepdims=True) * embedding
        )
        embedding = embedding + velocity
    return embedding


def trustworthiness(vectors: np.ndarray, embedding: np.ndarray) -> float:
    n_samples, rank_penalty = len(vectors), 0
    for index in range(n_samples):
        original, embedded = (
            squared_distances(space[[index]], space)[0]
            for space in (vectors, embedding)
        )
        original[index] = embedded[index] = np.inf
        ranks = (original < original[np.argpartition(embedded, 10)[:10], None]).sum(
            axis=1
        ) + 1
        rank_penalty += np.maximum(ranks - 10, 0).sum()
    return 1 - rank_penalty / (5 * n_samples * (2 * n_samples - 31))


def exemplar_cost_lower_bound(
    vectors: np.ndarray, penalty: float, upper_bound: float
) -> float:
    """Return a Lagrangian lower bound on the cost of any set of exemplars."""
    costs = squared_distances(vectors, vectors).astype(np.float32)
    multipliers = np.full(len(vectors), upper_bound / len(vectors), np.float32)
    best_bound = 0.0
    step_scale = 1.0
    for _ in range(150):
        gains = np.maximum(multipliers - costs, 0).sum(axis=1)
        selected = gains > penalty
        bound = float(multipliers.sum() + (penalty - gains[selected]).sum())
        subgradient = 1 - (multipliers > costs[selected]).sum(axis=0)
        best_bound, step_scale = max(best_bound, bound), (
            step_scale if bound > best_bound else step_scale * 0.96
        )
        if not subgradient.any():
            break
        multipliers += (
            step_scale
            * (upper_bound - bound)
            / (subgradient @ subgradient)
            * subgradient
        )
    return best_bound


def fit_gaussian_mixture(
    vectors: np.ndarray, means: np.ndarray, covariance_type: str, iterations: int
):
    """Run EM from identity covariances and return the weights, means, covariances and mean log likelihood."""
    k, n_features = means.shape
    weights, covariances = np.full(k, 1 / k), [np.eye(n_features)] * k
    for iteration in range(iterations + 1):
        densities = np.array(
            [
                weight
                * np.exp(
                    -0.5
                    * (
                        (vectors - mean) @ np.linalg.inv(covariance) * (vectors - mean)
                    ).sum(axis=1)
                )
                / np.sqrt(np.linalg.det(2 * np.pi * covariance))
                for weight, mean, covariance in zip(weights, means, covariances)
            ]
        )
        if iteration == iterations:
            return (
                weights,
                means,
                np.array(covariances),
                np.log(densities.sum(axis=0)).mean(),
            )
        responsibilities = densities / densities.sum(axis=0)
        weights = responsibilities.mean(axis=1)
        means = np.array(
            [np.average(vectors, axis=0, weights=resp) for resp in responsibilities]
        )
        full = [np.cov(vectors.T, aweights=resp, ddof=0) for resp in responsibilities]
        covariances_by_type = {
            "full": full,
            "tied": [np.average(full, axis=0, weights=weights)] * k,
            "diag": [np.diag(np.diag(matrix)) for matrix in full],
            "spherical": [
                np.diag(matrix).mean() * np.eye(n_features) for matrix in full
            ],
        }
        covariances = [
            matrix + 1e-6 * np.eye(n_features)
            for matrix in covariances_by_type[covariance_type]
        ]


def shifted_line(values: np.ndarray, offset: float) -> np.ndarray:
    """Shift ``values`` by ``offset`` using a cubic spline with zero end slopes (mirror boundary conditions)."""
    size = len(values)
    system = 4 * np.eye(size - 2) + np.eye(size - 2, k=1) + np.eye(size - 2, k=-1)
    slopes = np.concatenate(
        [[0], np.linalg.solve(system, 3 * (values[2:] - values[:-2])), [0]]
    )
    result = np.zeros(size)
    for pixel in range(size):
        if 0 <= (source := pixel - offset) <= size - 1:
            left = min(int(source), size - 2)
            t = source - left
            result[pixel] = (1 - t) ** 2 * (
                (1 + 2 * t) * values[left] + t * slopes[left]
            )
            result[pixel] += t**2 * (
                (3 - 2 * t) * values[left + 1] + (t - 1) * slopes[left + 1]
            )
    return result
