import logging
import re
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortcast.llm import jobs
from cohortcast.llm.cores import is_in_core
from cohortcast.llm.jaccard_join import JaccardJoin
from cohortcast.llm.lsh_forest import LshForest
from cohortcast.llm.words import mix64
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    id_order,
    sort_rows,
    prose,
    collect_sorted_rows,
)

NEAR_DUPLICATE_ROWS = [
    (100 + n, apply_random_edits(prose(0, 150), n, n % 4)) for n in range(70)
]
BORDERLINE_ROWS = list(
    enumerate(
        [prose(20, 14), prose(20, 12), prose(22, 103), prose(22, 83), "a b", "A, b!"],
        20,
    )
)


def brute_force_similar_pairs(rows) -> dict[tuple[int, int], float]:
    def hash_shingles(text):
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
        return {
            hash(tuple(words[start : start + 5]))
            for start in range(max(len(words) - 4, 1))
        }

    pairs = combinations(enumerate(hash_shingles(text) for _, text in rows), 2)
    similarities = {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in pairs
        if 0.7 < len(a) / len(b) < 1.3 and a & b
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def brute_force_clusters(rows):
    edges = brute_force_similar_pairs(rows)
    clusters = [{n} for n in range(len(rows))]
    for a, b in edges:
        merged = clusters[a] | clusters[b]
        for member in merged:
            clusters[member] = merged
    for n, cluster in enumerate(clusters):
        yield rows[n][0], min((rows[m][0] for m in cluster), key=id_order), sum(
            n in pair for pair in edges
        ), len(cluster)


def test_label_collision_rate_matches_jaccard_similarity():
    items = mix64(np.arange(200_000, dtype=np.uint64)).reshape(-1, 100)
    offsets = 90 * np.arange(len(items) + 1)
    forest = LshForest()
    a, b = (
        forest.labels(part.ravel(), offsets) for part in (items[:, :90], items[:, 10:])
    )
    for depth in (1, 5, 8):
        assert np.mean((a ^ b) >> 8 * (8 - depth) == 0) == pytest.approx(
            0.8**depth, abs=0.01
        )


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_ROWS + BORDERLINE_ROWS + NEAR_DUPLICATE_ROWS, []],
    ids=["odd", "empty"],
)
def test_clusters_and_edge_counts_match_brute_force_with_tiled_nodes(
    spark, as_if_large, rows
):
    join = JaccardJoin(forest=LshForest(block_sets=8))
    assert collect_sorted_rows(join.classes(documents(spark, rows)), "*") == sort_rows(
        brute_force_clusters(rows)
    )


@given(
    st.lists(st.sets(st.integers(0, 79), max_size=8), min_size=2, max_size=8),
    st.sampled_from([0.5, 0.8, 1.0]),
)
def test_all_core_pairs_meet_similarity_threshold(changes, threshold):
    consensus = set(range(60))
    sets = [consensus ^ change for change in changes]
    core = [
        items
        for items in sets
        if is_in_core(len(items & consensus), len(items), len(consensus), threshold)
    ]
    assert all(len(a & b) / len(a | b) >= threshold for a, b in combinations(core, 2))


def test_inferred_plus_verified_edges_match_brute_force(spark, as_if_large):
    second_group = [
        (300 + n, apply_random_edits(prose(7, 400), n, 1 + n % 5)) for n in range(50)
    ]
    rows = (
        EDGE_CASE_ROWS
        + BORDERLINE_ROWS
        + NEAR_DUPLICATE_ROWS
        + second_group
        + second_group[:5]
    )
    join = JaccardJoin(forest=LshForest(block_sets=8), crowd_sets=4)
    assert collect_sorted_rows(join.classes(documents(spark, rows)), "*") == sort_rows(
        brute_force_clusters(rows)
    )


def test_large_near_duplicate_group_is_clustered_without_enumerating_pairs(spark):
    n_searched = spark.sparkContext.accumulator(0)
    words = prose(0, 150).split()
    n_docs = 5000

    class CountingForest(LshForest):
        def candidates(self, rows, *args):
            n_searched.add(len(rows))
            return LshForest.candidates(self, rows, *args)

    rows = [
        (n, " ".join([*words[: n % 150], f"edit{n}", *words[n % 150 + 1 :]]))
        for n in range(n_docs)
    ]
    clusters_df = JaccardJoin(forest=CountingForest()).classes(documents(spark, rows))
    assert collect_sorted_rows(clusters_df, "*") == sort_rows(
        (n, 0, n_docs - 1, n_docs) for n in range(n_docs)
    )
    assert n_searched.value == 0


def test_search_input_includes_core_column_without_join(spark, capsys):
    class ExplainingForest(LshForest):
        def nodes(self, members):
            members.explain()
            return LshForest.nodes(self, members)

    clusters_df = JaccardJoin(forest=ExplainingForest(), crowd_sets=4).classes(
        documents(spark, NEAR_DUPLICATE_ROWS)
    )
    assert collect_sorted_rows(clusters_df, "*") == sort_rows(
        brute_force_clusters(NEAR_DUPLICATE_ROWS)
    )
    plans = capsys.readouterr().out
    assert "core" in plans and "Join" not in plans


def test_prefixes_are_shortened_until_each_pair_is_found_exactly_once(spark, caplog):
    rows = [
        (2 * n + edits // 2, apply_random_edits(prose(n, 95), n, edits))
        for n in range(150)
        for edits in (0, 2)
    ]
    with caplog.at_level(logging.INFO):
        pairs_df = JaccardJoin(forest=LshForest(trees=12)).pairs(documents(spark, rows))
    assert collect_sorted_rows(pairs_df, "*") == sort_rows(
        (*pair, value) for pair, value in brute_force_similar_pairs(rows).items()
    )
    depths = [
        record.args[0]
        for record in caplog.records
        if record.name.endswith("jaccard_join")
    ]
    assert depths[0] == 8 and depths[-1] <= 3


def test_rejects_unreachable_recall_target(spark):
    with pytest.raises(ValueError, match="cannot reach"):
        JaccardJoin(forest=LshForest(trees=2)).classes(documents(spark, []))


def test_keeps_one_row_per_cluster(spark):
    docs = documents(spark, EDGE_CASE_ROWS + BORDERLINE_ROWS)
    deduped_df = JaccardJoin().drop_near_copies(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id") == sort_rows(
        (n,) for n in (1, 4, 5, 5, None, -7, 2**62, 9, 10, 11, 20, 22, 23, 24)
    )


def test_job_matches_brute_force(spark, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    expected = brute_force_clusters(list(zip(table["doc_id"], table["text"])))
    assert collect_sorted_rows(
        jobs.near_copy_classes(spark, data_dir), "*"
    ) == sort_rows(expected)
