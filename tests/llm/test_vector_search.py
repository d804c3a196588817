import numpy as np
import pyarrow.parquet as pq
import pytest

from cohortcast.llm import jobs
from cohortcast.llm.kmeans_tree import KMeansTree
from cohortcast.llm.vector_search import nearest_neighbours
from cohortcast.runtime import create_local_df
from tests.llm.corpora import collect_sorted_rows


def make_vectors_df(spark, rows):
    schema = "vec_id long, embedding array<float>, leaf string, rank string"
    return create_local_df(spark, [(*row, "x", "y") for row in rows], schema)


def recall(result_df, vectors: np.ndarray, k: int) -> float:
    """Validate ranks and scores, then return the mean recall@k over the queries (every 20th vector)."""
    actual = result_df.toPandas().sort_values(["query_id", "rank"])
    recalls = []
    assert set(actual.query_id) == set(range(0, len(vectors), 20))
    for query_id, rows in actual.groupby("query_id"):
        scores = np.cumsum(vectors.astype(float) * vectors[query_id], axis=1)[:, -1]
        scores[query_id] = -np.inf
        assert list(rows["rank"]) == list(range(1, k + 1)) and list(rows.score) == list(
            scores[rows.vec_id]
        )
        assert list(rows.vec_id) == sorted(
            set(rows.vec_id), key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        recalls.append(
            np.isin(rows.vec_id, np.argsort(-scores, kind="stable")[:k]).mean()
        )
    return np.mean(recalls)


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 16))[rng.integers(40, size=count)]
    return (centres + 0.3 * rng.normal(size=(count, 16))).astype("f4")


def test_traversal_visits_every_leaf_and_true_neighbour_leaves_early():
    vectors = make_clustered_vectors(4000).astype(float)
    tree = KMeansTree(vectors, branching=8, leaf_size=32)
    leaves, visit_ranks = tree.leaves_of(vectors), []
    for query in vectors[:50]:
        visit_order = list(tree.best_bins(query))
        assert sorted(visit_order) == list(range(tree.n_leaves))
        visit_ranks += [
            visit_order.index(leaf)
            for leaf in leaves[np.argsort(-vectors @ query)[:10]]
        ]
    assert np.quantile(visit_ranks, 0.9) < tree.n_leaves / 10


def test_out_of_sample_recall_with_one_third_duplicate_vectors(spark):
    vectors = make_clustered_vectors(6000) * np.random.default_rng(1).uniform(
        0.5, 2, (6000, 1)
    ).astype("f4")
    vectors[::3] = 3 * vectors[0]
    corpus_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    settings = {
        "sample_rows": 2000,
        "trial_queries": 100,
        "leaf_size": 16,
        "task_rows": 64,
    }
    assert (
        recall(
            nearest_neighbours(
                corpus_df, corpus_df.where("vec_id % 20 = 0"), 10, **settings
            ),
            vectors,
            10,
        )
        >= 0.9
    )


def test_ignores_invalid_and_duplicate_rows_and_breaks_ties_by_id(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [np.nan, 1], [np.inf, 1], [9, 9, 9]]
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (3, [2, 1]),
        (2, [2, 5]),
        (2, [2, 5]),
        (1, [-1, 0]),
        (None, [5, 5]),
    ]
    corpus_df = make_vectors_df(spark, [*rows, *enumerate(invalid_vectors, 10)])
    result_df = nearest_neighbours(
        corpus_df, corpus_df.where("vec_id NOT BETWEEN 1 AND 3")
    )
    assert collect_sorted_rows(result_df, "*") == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(0, None)]], ids=["empty", "alone", "unusable"]
)
def test_returns_no_rows_without_candidates(spark, rows):
    assert (
        nearest_neighbours(
            make_vectors_df(spark, rows), make_vectors_df(spark, rows)
        ).collect()
        == []
    )


def test_job_meets_recall_target(spark, large_dir):
    vectors = np.array(
        pq.read_table(f"{large_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert recall(jobs.embedding_neighbours(spark, large_dir), vectors, 20) >= 0.9
