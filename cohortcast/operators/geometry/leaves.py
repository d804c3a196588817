"""Split blocks of points into small leaves and prune leaves using projection bounds.

A block is split along principal axes into compact leaves. When two blocks are joined, their points are projected onto
the line between their leaf centres. Projection never increases a distance, so a query point can skip any leaf whose
projection lies outside its search radius. The bounds are computed for each pair of joined blocks, so they hold at
every level of the cell hierarchy.
"""

import heapq

import numpy as np

from cohortcast.operators.geometry.matrices import (
    group_sums,
    nearest_centre_indices,
    rounding_error_bound,
    squared_distances,
    squared_norms,
)

POWER_ITERATIONS = 3
KMEANS_ITERATIONS = 2


def _leaf_means(vectors: np.ndarray, leaf_labels: np.ndarray) -> np.ndarray:
    sizes = np.bincount(leaf_labels)
    return group_sums(leaf_labels, vectors, len(sizes)) / sizes[:, None]


def _split_on_principal_axis(centred: np.ndarray) -> np.ndarray:
    """Return a mask of the centred points above the minimum-variance split along their principal axis."""
    axis = centred[squared_norms(centred).argmax()]
    for _ in range(POWER_ITERATIONS):
        axis = (centred @ axis) @ centred
        axis /= np.abs(axis).max() or 1
    order = np.argsort(projections := centred @ axis)
    left_sizes = np.arange(1, len(projections))
    explained_variance = np.cumsum(projections[order])[:-1] ** 2 / (
        left_sizes * left_sizes[::-1]
    )
    return np.argsort(order) > explained_variance.argmax()


def spatial_order(vectors: np.ndarray) -> np.ndarray:
    """Return vector indices ordered so that each side of every principal-axis split is contiguous."""
    order, stack = [], [np.arange(len(vectors))]
    while stack:
        members = stack.pop()
        if len(members) <= 2:
            order.extend(members)
        else:
            above_split = _split_on_principal_axis(
                vectors[members] - vectors[members].mean(axis=0)
            )
            stack += [members[above_split], members[~above_split]]
    return np.array(order)


def leaf_centres(vectors: np.ndarray, max_leaves: int) -> np.ndarray:
    """Return up to ``max_leaves`` centres, splitting the most dispersed leaf first and refining with k-means."""

    def make_heap_entry(
        members: np.ndarray,
    ) -> tuple[float, int, np.ndarray, np.ndarray]:
        centred = vectors[members] - vectors[members].mean(axis=0)
        return -squared_norms(centred).sum(), members[0], members, centred

    heap = [make_heap_entry(np.arange(len(vectors)))]
    while len(heap) < max_leaves and heap[0][0] < 0:
        *_, members, centred = heap[0]
        above_split = _split_on_principal_axis(centred)
        heapq.heapreplace(heap, make_heap_entry(members[above_split]))
        heapq.heappush(heap, make_heap_entry(members[~above_split]))
    centres = np.array([vectors[members].mean(axis=0) for *_, members, _ in heap])
    for _ in range(KMEANS_ITERATIONS):
        centres = _leaf_means(
            vectors,
            np.unique(nearest_centre_indices(vectors, centres), return_inverse=True)[1],
        )
    return centres


def find_candidate_leaves(
    queries: np.ndarray,
    query_leaves: np.ndarray,
    radii: np.ndarray,
    targets: np.ndarray,
    target_leaves: np.ndarray,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (query indices, member indices) for each target leaf that may have a point within those queries' radii."""
    queries = queries - targets[0]
    targets = targets - targets[0]
    query_labels, target_labels = (
        np.unique(labels, return_inverse=True)[1]
        for labels in (query_leaves, target_leaves)
    )
    query_centres = _leaf_means(queries, query_labels)
    target_centres = _leaf_means(targets, target_labels)
    # Project onto the line from each query centre to each target centre, scaled by the distance between them.
    query_projections = (
        queries @ target_centres.T
        - np.einsum("ij,ij->i", queries, query_centres[query_labels])[:, None]
    )
    target_projections = (
        np.einsum("ij,ij->i", targets, target_centres[target_labels])
        - query_centres @ targets.T
    )
    leaf_order = np.argsort(target_labels, kind="stable")
    leaf_starts = np.searchsorted(
        target_labels[leaf_order], np.arange(len(target_centres))
    )
    lower_bounds = np.minimum.reduceat(
        target_projections[:, leaf_order], leaf_starts, axis=1
    ) - 20 * rounding_error_bound(queries, targets)
    centre_distances = (
        np.sqrt(
            squared_distances(query_centres, target_centres)
            + rounding_error_bound(query_centres, target_centres)
        )
        + np.finfo(float).tiny
    )
    is_candidate = (
        lower_bounds[query_labels] - query_projections
        <= radii[:, None] * centre_distances[query_labels]
    )
    members = np.split(leaf_order, leaf_starts[1:])
    return [
        (np.flatnonzero(is_candidate[:, leaf]), members[leaf])
        for leaf in np.flatnonzero(is_candidate.any(axis=0))
    ]
