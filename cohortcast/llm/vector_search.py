"""Approximate nearest neighbour search by inner product, using a k-means tree index.

The tree is fitted on a bounded sample, and every vector is assigned to a leaf. Exact search on a sample of the
queries calibrates how many leaves a best-bin-first traversal must probe to reach the target recall. All queries
are then shuffled to the leaves they probe. Adjacent leaves are grouped into a shard (the ``shelf`` column), and
a shard with many vectors or many queries is salted into a grid of bounded-size tasks.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from cohortcast.llm.batches import (
    lengths_to_offsets,
    lists,
    concat_ranges,
    find_run_offsets,
)
from cohortcast.llm.corpus import bounded_sample
from cohortcast.llm.kmeans_tree import KMeansTree
from cohortcast.operators.geometry.matrices import (
    map_vectors,
    record_batch,
    row_chunks,
    to_matrix,
)
from cohortcast.runtime import create_local_df, materialize

log = logging.getLogger(__name__)

PROBE_SCHEMA = "vec_id long, embedding array<double>, shelf long, leaves array<int>"
MATCH_SCHEMA = "query_id long, vec_id long, leaf int, score double"
MATCH_ARROW_SCHEMA = pa.schema(
    {"query_id": "int64", "vec_id": "int64", "leaf": "int32", "score": "float64"}
)
RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``vec_id`` and a finite, non-zero ``embedding`` without nulls, cast to doubles."""
    typed_df = vectors.selectExpr(
        "CAST(vec_id AS long) AS vec_id",
        "CAST(embedding AS array<double>) AS embedding",
    )
    is_valid = "forall(embedding, x -> abs(x) < double('infinity')) AND exists(embedding, x -> x <> 0)"
    return typed_df.filter(f"vec_id IS NOT NULL AND {is_valid}")


def _deduplicate_candidates(candidates: pa.Table, k: int) -> pa.Table:
    """Sort candidates by leaf and drop duplicate rows.

    Ties are broken by id, so only the ``k + 1`` smallest ids of identical vectors need to be kept.
    """
    vectors = np.ascontiguousarray(to_matrix(candidates["embedding"]))
    ids = candidates["vec_id"].to_numpy()
    vector_codes = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )[1]
    order = np.lexsort((ids, vector_codes, candidates["leaf"].to_numpy()))
    order = order[find_run_offsets(vector_codes[order], ids[order])[:-1]]
    return candidates.take(
        order[concat_ranges(0, np.diff(find_run_offsets(vector_codes[order]))) <= k]
    )


def _search_top_k(
    candidates: pa.Table, queries: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` candidates for each query, restricted to its ``leaves`` if that column is present."""
    candidates = _deduplicate_candidates(candidates, k)
    vectors = to_matrix(candidates["embedding"])
    ids = candidates["vec_id"].to_numpy()
    leaf_ids = candidates["leaf"].to_numpy()
    max_norm = np.linalg.norm(vectors, axis=1).max()
    for chunk in row_chunks(len(queries), len(candidates) // 2):
        query_batch = queries[chunk].combine_chunks()
        query_vectors = to_matrix(query_batch["embedding"])
        query_ids = query_batch["vec_id"].to_numpy()
        if "leaves" in query_batch.column_names:
            scores = np.full((len(query_batch), len(candidates)), -np.inf)
            probes = query_batch["leaves"].chunk(0)
            probe_query_idx = probes.value_parent_indices().to_numpy()
            probe_leaves = probes.flatten().to_numpy()
            for start, end in pairwise(find_run_offsets(leaf_ids)):
                leaf_query_idx = probe_query_idx[probe_leaves == leaf_ids[start]]
                scores[leaf_query_idx, start:end] = (
                    query_vectors[leaf_query_idx] @ vectors[start:end].T
                )
        else:
            scores = query_vectors @ vectors.T
        scores[query_ids[:, None] == ids] = -np.inf
        # Matrix multiplication rounds inconsistently, so rescore everything in or near the top k with a sequential sum.
        kth_score = np.partition(scores, -min(k, len(candidates)), axis=1)[
            :, -min(k, len(candidates))
        ]
        query_idx, row_idx = np.nonzero(
            scores
            > (kth_score - 1e-12 * max_norm * np.linalg.norm(query_vectors, axis=1))[
                :, None
            ]
        )
        exact_scores = np.cumsum(query_vectors[query_idx] * vectors[row_idx], axis=1)[
            :, -1
        ]
        order = np.lexsort((ids[row_idx], -exact_scores, query_idx))[
            concat_ranges(0, np.diff(find_run_offsets(query_idx))) < k
        ]
        query_idx = query_idx[order]
        row_idx = row_idx[order]
        yield record_batch(
            query_id=query_ids[query_idx],
            vec_id=ids[row_idx],
            leaf=leaf_ids[row_idx],
            score=exact_scores[order],
        )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).filter(F.col("rank") <= k)


@dataclass(frozen=True)
class VectorIndex:
    """A broadcast k-means ``tree``, the indexed ``rows`` with their ``leaf``, and the row count per leaf."""

    tree: Broadcast
    rows: DataFrame
    leaf_rows: np.ndarray

    @classmethod
    def build(
        cls, vectors: DataFrame, sample_rows: int, branching: int, leaf_size: int
    ) -> "VectorIndex":
        sample = bounded_sample(vectors, "vec_id", sample_rows).toArrow()
        fitted_tree = KMeansTree(to_matrix(sample["embedding"]), branching, leaf_size)
        tree = vectors.sparkSession.sparkContext.broadcast(fitted_tree)
        leaf = map_vectors(
            "embedding", lambda matrix: tree.value.leaves_of(matrix), "int"
        )
        indexed_df = materialize(vectors.withColumn("leaf", leaf))
        leaf_rows = np.zeros(fitted_tree.n_leaves, np.int64)
        counts = indexed_df.groupBy("leaf").count().toArrow()
        leaf_rows[counts["leaf"].to_numpy()] = counts["count"].to_numpy()
        return cls(tree, indexed_df, leaf_rows)

    def calibrate(self, query_sample: pa.Table, k: int, recall: float) -> int:
        """Return how many leaves to probe for ``query_sample`` to reach ``recall``, with a two-standard-error margin."""

        def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _search_top_k(pa.table(batch), query_sample, k)

        ground_truth = (
            _rank_top_k(self.rows.mapInArrow(search_exact, MATCH_SCHEMA), k)
            .groupBy("query_id")
            .agg(F.collect_list("leaf"))
        )
        vectors_by_id = dict(
            zip(
                query_sample["vec_id"].to_pylist(), to_matrix(query_sample["embedding"])
            )
        )
        tree, n_probes = self.tree.value, 1
        leaf_ranks = [
            np.argsort(list(tree.best_bins(vectors_by_id[query_id])))[leaves]
            for query_id, leaves in ground_truth.collect()
        ]
        while leaf_ranks and n_probes < len(self.leaf_rows):
            recalls = np.array([np.mean(ranks < n_probes) for ranks in leaf_ranks])
            if recalls.mean() - 2 * recalls.std() / np.sqrt(len(recalls)) >= recall:
                log.info(
                    "visiting %d of %d leaves gives a recall of %.3f",
                    n_probes,
                    len(self.leaf_rows),
                    recalls.mean(),
                )
                break
            n_probes += 1 + n_probes // 20
        return n_probes

    def search(
        self, queries: DataFrame, k: int, n_probes: int, task_rows: int
    ) -> DataFrame:
        """Return each query's top ``k`` in its first ``n_probes`` leaves, probing more if those have too few rows."""
        tree, leaf_rows = self.tree, self.leaf_rows
        leaf_to_shard = (lengths_to_offsets(leaf_rows)[:-1] // task_rows).astype(
            np.int64
        )

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for query_batch in (
                batch[chunk]
                for batch in batches
                for chunk in row_chunks(len(batch), 16 * n_probes)
            ):
                probe_lists = []
                for query_vector in to_matrix(query_batch["embedding"]):
                    bins = tree.value.best_bins(query_vector)
                    probe_lists.append(list(islice(bins, n_probes)))
                    while leaf_rows[probe_lists[-1]].sum() <= k and len(
                        probe_lists[-1]
                    ) < len(leaf_rows):
                        probe_lists[-1].append(next(bins))
                leaves = np.concatenate(
                    [sorted(probes) for probes in probe_lists]
                ).astype(np.int32)
                query_vector = np.repeat(
                    np.arange(len(probe_lists)), [len(probes) for probes in probe_lists]
                )  # Query index per probe.
                offsets = find_run_offsets(query_vector, leaf_to_shard[leaves])
                routed = query_batch.take(query_vector[offsets[:-1]]).append_column(
                    "shelf", pa.array(leaf_to_shard[leaves[offsets[:-1]]])
                )
                yield routed.append_column("leaves", lists(leaves, offsets))

        def search_group(candidates: pa.Table, probes: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                _search_top_k(candidates, probes, k) if len(candidates) else [],
                MATCH_ARROW_SCHEMA,
            )

        probes_df = materialize(queries.mapInArrow(route_queries, PROBE_SCHEMA))
        # Both broadcast tables have at most one row per leaf.
        shards = pa.table(
            {
                "leaf": np.arange(len(leaf_rows), dtype=np.int32),
                "shelf": leaf_to_shard,
                "rows": leaf_rows,
            }
        )
        shards = queries.sparkSession.createDataFrame(shards)
        vector_buckets = (
            shards.groupBy("shelf")
            .agg(F.ceil(F.sum("rows") / (2 * task_rows)).alias("parts"))
            .filter("parts > 0")
        )
        query_buckets = probes_df.groupBy("shelf").agg(
            F.ceil(F.count("*") / task_rows).alias("lanes")
        )
        grid = F.broadcast(materialize(vector_buckets.join(query_buckets, "shelf")))

        def salt_and_group(
            df: DataFrame, salt_col: str, replica_col: str
        ) -> GroupedData:
            salt_expr = f"pmod(xxhash64(vec_id), {salt_col}s) AS {salt_col}"
            replica_expr = f"explode(sequence(0, {replica_col}s - 1)) AS {replica_col}"
            return (
                df.join(grid, "shelf")
                .selectExpr(*df.columns, salt_expr, replica_expr)
                .groupBy("shelf", "part", "lane")
            )

        vector_groups = salt_and_group(
            self.rows.join(F.broadcast(shards.drop("rows")), "leaf"), "part", "lane"
        )
        return _rank_top_k(
            vector_groups.cogroup(
                salt_and_group(probes_df, "lane", "part")
            ).applyInArrow(search_group, MATCH_SCHEMA),
            k,
        )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    sample_rows: int = 65_536,
    trial_queries: int = 256,
    branching: int = 16,
    leaf_size: int = 64,
    task_rows: int = 8192,
) -> DataFrame:
    """Return each query's approximate top ``k`` by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are dropped. A query never matches its own id,
    and ties go to the smaller id. Rows are ignored if they fail :func:`filter_valid_vectors` or do not have the
    most common dimension. Duplicate rows count once, and if queries share an id, only the lexicographically
    smallest embedding is used. The tree is fitted on at most ``sample_rows`` vectors, and ``recall`` is
    calibrated on at most ``trial_queries`` queries.
    """
    vectors = filter_valid_vectors(vectors)
    has_expected_dim = F.size("embedding") == F.lit(
        vectors.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0]
    )
    queries = (
        filter_valid_vectors(queries)
        .filter(has_expected_dim)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    query_sample = bounded_sample(queries, "vec_id", trial_queries, seed=1).toArrow()
    if not len(query_sample):
        return _rank_top_k(
            create_local_df(vectors.sparkSession, [], MATCH_SCHEMA), k
        ).select(*RESULT_COLUMNS)
    index = VectorIndex.build(
        vectors.filter(has_expected_dim), sample_rows, branching, leaf_size
    )
    return index.search(
        queries, k, index.calibrate(query_sample, k, recall), task_rows
    ).select(*RESULT_COLUMNS)
