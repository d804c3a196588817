"""Retrieve the top-k documents in a shard by grouping documents by the query terms they contain.

Each term has a bitmap of its documents. Transposing the bitmaps of the query terms gives each document a
*presence mask*. The sum of the maximum scores of a mask's terms is an upper bound on its documents' scores, so masks
are evaluated in descending order of that bound, stopping when the next one cannot reach the ``k``-th best score.
"""

from typing import NamedTuple

import numpy as np

from cohortcast.llm.batches import find_run_offsets

# Maximum number of bits unpacked at once; queries with very many terms scan the shard in chunks.
MASK_BITS = 1 << 21


class Matches(NamedTuple):
    """Shard-local indices and scores of the matching documents, and the number of documents evaluated."""

    documents: np.ndarray
    scores: np.ndarray
    n_evaluated: int


class IndexShard:
    """An inverted index over a few thousand documents, with a bitmap, posting impacts and maximum impact per term."""

    def __init__(
        self,
        n_documents: int,
        documents: np.ndarray,
        terms: np.ndarray,
        impacts: np.ndarray,
    ):
        order = np.argsort(terms.astype(np.int64) * n_documents + documents)
        documents = documents[order]
        terms = terms[order]
        self.impacts = impacts[order]
        term_offsets = find_run_offsets(terms)
        self.terms, self.peaks = terms[term_offsets[:-1]], np.maximum.reduceat(
            self.impacts, term_offsets[:-1]
        )
        self.bitmaps = np.zeros((len(self.terms), -(-n_documents // 8)), dtype=np.uint8)
        # Each posting's bit position in the flattened bitmaps. These are sorted, so binary search finds its impact.
        self.bits = (
            np.repeat(np.arange(len(self.terms)) * self.width, np.diff(term_offsets))
            + documents
        )
        byte_starts = find_run_offsets(self.bits >> 3)[:-1]
        self.bitmaps.flat[self.bits[byte_starts] >> 3] = np.bitwise_or.reduceat(
            0x80 >> (self.bits & 7), byte_starts
        )

    @property
    def width(self) -> int:
        return 8 * self.bitmaps.shape[1]

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int, min_score: int = 1
    ) -> Matches:
        """Return the top ``k`` documents, including ties, that score at least ``min_score``.

        A score is the sum of weight times impact over ``terms``. Terms must be distinct and ``weights`` non-negative.
        """
        rows = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        in_shard = self.terms[rows] == terms
        rows, weights = rows[in_shard], weights[in_shard]
        found = Matches(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), 0)
        chunk_bytes = max(MASK_BITS // (8 * max(len(rows), 1)), 1)
        for start in range(0, self.bitmaps.shape[1], chunk_bytes):
            found = self._search_part(
                rows, weights, slice(start, start + chunk_bytes), k, min_score, found
            )
        return found

    def _search_part(
        self,
        rows: np.ndarray,
        weights: np.ndarray,
        chunk: slice,
        k: int,
        min_score: int,
        found: Matches,
    ) -> Matches:
        bitmaps = self.bitmaps[rows, chunk]
        max_scores = weights * self.peaks[rows]
        min_score = _kth_best_score(found.scores, k, min_score)
        # MaxScore pruning: the lowest-scoring terms cannot reach the threshold even when combined,
        # so only build masks for documents that contain at least one essential term.
        term_order = np.argsort(max_scores)
        essential_terms = term_order[np.cumsum(max_scores[term_order]) >= min_score]
        candidates = np.flatnonzero(
            np.unpackbits(np.bitwise_or.reduce(bitmaps[essential_terms], axis=0))
        )
        if not len(candidates):
            return found
        presence = np.unpackbits(bitmaps, axis=1)[:, candidates]
        queue, upper_bounds = _group_masks_by_upper_bound(presence, max_scores)

        start, batch_size = 0, k
        while start < (
            n_eligible := np.searchsorted(-upper_bounds, -min_score, "right")
        ):
            # Extend the batch to cover whole mask groups; the batch size doubles on each iteration.
            end = np.searchsorted(
                -upper_bounds,
                -upper_bounds[min(start + batch_size, n_eligible) - 1],
                "right",
            )
            documents = 8 * chunk.start + candidates[queue[start:end]]
            doc_idx, term_idx = np.nonzero(presence[:, queue[start:end]].T)
            term_scores = (
                weights[term_idx]
                * self.impacts[
                    np.searchsorted(
                        self.bits, rows[term_idx] * self.width + documents[doc_idx]
                    )
                ]
            )
            scores = np.append(
                found.scores,
                np.add.reduceat(term_scores, find_run_offsets(doc_idx)[:-1]),
            )
            min_score = _kth_best_score(scores, k, min_score)
            in_top_k = scores >= min_score
            found = Matches(
                np.append(found.documents, documents)[in_top_k],
                scores[in_top_k],
                found.n_evaluated + end - start,
            )
            start, batch_size = end, 2 * batch_size
        return found


def _kth_best_score(scores: np.ndarray, k: int, min_score: int) -> int:
    return (
        max(min_score, int(np.partition(scores, -k)[-k]))
        if len(scores) >= k
        else min_score
    )


def _group_masks_by_upper_bound(
    presence: np.ndarray, max_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group the columns of a term-by-document bit matrix by mask, in descending order of score upper bound.

    Returns the ordered column indices and the upper bound of each.
    """
    masks = np.packbits(presence, axis=0)
    mask_order = np.lexsort(masks)
    group_offsets = find_run_offsets(*masks[:, mask_order])
    upper_bounds = np.repeat(
        max_scores @ presence[:, mask_order[group_offsets[:-1]]], np.diff(group_offsets)
    )
    descending_order = np.argsort(-upper_bounds, kind="stable")
    return mask_order[descending_order], upper_bounds[descending_order]
