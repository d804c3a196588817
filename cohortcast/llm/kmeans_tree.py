"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009)."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

from cohortcast.operators.geometry.matrices import nearest_centre_indices, squared_norms

LLOYD_ROUNDS = 8


@dataclass(frozen=True)
class Node:
    """Parent of nodes or leaf ids. ``promise`` estimates the score gain of each child's best leaf over its centre."""

    centres: np.ndarray
    promise: np.ndarray
    children: list["Node | int"]


def _kmeans(vectors: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centres = vectors[rng.choice(len(vectors), k, replace=False)]
    for _ in range(LLOYD_ROUNDS):
        assignments = nearest_centre_indices(vectors, centres)
        centres = np.array(
            [
                vectors[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return centres[np.unique(nearest_centre_indices(vectors, centres))]


class KMeansTree:
    """Splits ``sample`` up to ``branching`` ways per level until each leaf has at most ``leaf_size`` distinct vectors.

    Leaves are numbered in depth-first order, so leaves with nearby ids are close in the tree.
    """

    def __init__(
        self, sample: np.ndarray, branching: int, leaf_size: int, seed: int = 0
    ):
        rng = np.random.default_rng(seed)
        leaf_centres = []

        def build_subtree(vectors: np.ndarray) -> Node:
            centres = _kmeans(
                vectors, min(branching, -(-2 * len(vectors) // (leaf_size + 1))), rng
            )
            assignments = nearest_centre_indices(vectors, centres)
            expected_gains = []
            children = []
            for cluster, centre in enumerate(centres):
                members = vectors[assignments == cluster]
                first_leaf_id = len(leaf_centres)
                if leaf_size < len(members) < len(vectors):
                    children.append(build_subtree(members))
                else:
                    children.append(first_leaf_id)
                    leaf_centres.append(centre)
                # Estimate the expected maximum of the leaf offsets projected onto a random direction.
                offsets = np.array(leaf_centres[first_leaf_id:]) - centre
                expected_gains.append(
                    np.sqrt(
                        2
                        * np.log(len(offsets))
                        * squared_norms(offsets).mean()
                        / len(centre)
                    )
                )
            return Node(centres, np.array(expected_gains), children)

        self.root = build_subtree(np.unique(sample, axis=0))
        self.n_leaves = len(leaf_centres)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector by descending to the nearest child at every level."""
        leaf_ids = np.empty(len(vectors), np.int32)
        stack = [(self.root, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            if isinstance(node, int):
                leaf_ids[indices] = node
            elif len(indices):
                assignments = nearest_centre_indices(vectors[indices], node.centres)
                stack += [
                    (child, indices[assignments == cluster])
                    for cluster, child in enumerate(node.children)
                ]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids best-bin-first, using a heap of unexplored branches ordered by estimated inner product."""
        query_norm = np.linalg.norm(query)
        tiebreaker = count()
        heap = [(0.0, next(tiebreaker), self.root)]
        while heap:
            node = heapq.heappop(heap)[-1]
            if isinstance(node, int):
                yield node
            else:
                for entry in zip(
                    (-node.centres @ query - query_norm * node.promise).tolist(),
                    tiebreaker,
                    node.children,
                ):
                    heapq.heappush(heap, entry)
