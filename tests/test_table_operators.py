"""Tests for join, ranking, encoding and metric operators, mainly covering the code paths for large inputs."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortcast.operators import encoding, joins, metrics, profiling, ranking
from cohortcast.runtime import create_local_df
from tests import exact


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows are exact duplicates and some keys are null."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 <> 1 THEN id END"
    return spark.range(0, 3000, numPartitions=12).selectExpr(
        f"{key_expr} AS key", "IF(id % 3 = 0, 0, id) AS payload"
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_equals_plain_join(spark, as_if_large, skewed, how):
    lookup_df = spark.range(0, 3000, 2, 1).selectExpr("id AS key", "-id AS found")
    salted_df = joins.salted_join(skewed, lookup_df, "key", how)
    plain_df = skewed.join(lookup_df, "key", how)
    assert Counter(salted_df.collect()) == Counter(plain_df.collect())


def test_salted_join_distributes_hot_key_across_all_partitions(
    spark, as_if_large, skewed
):
    joined_df = joins.salted_join(
        skewed,
        spark.range(0, 3000, 1, 1).selectExpr("id AS key", "-id AS found"),
        "key",
    )
    rows_per_partition = Counter(
        row.task
        for row in joined_df.withColumn("task", F.spark_partition_id()).collect()
        if row.key == 0
    )
    assert len(rows_per_partition) == 3 and max(rows_per_partition.values()) < 500


def test_upsert_is_idempotent(spark):
    existing_rows = [("a", 1, "kept", None), ("b", 2, "kept", None)]
    target_df = create_local_df(
        spark, existing_rows, "k string, v int, outcome string, at int"
    )
    source_df = create_local_df(
        spark, [("b", 5, 1), ("b", None, 3), ("c", None, 2)], "k string, v int, at int"
    )
    changes_df = joins.latest_per_key(source_df, "k", "at")
    merged_df = joins.upsert(target_df, changes_df, "k", "at")
    expected = [
        ("a", 1, "kept", None),
        ("b", None, "updated", 3),
        ("c", None, "inserted", 2),
    ]
    assert (
        sorted(merged_df.collect())
        == sorted(joins.upsert(merged_df, changes_df, "k", "at").collect())
        == expected
    )


def test_row_numbers_are_consecutive_in_groups_spanning_partitions(spark, as_if_large):
    df = spark.range(0, 900, numPartitions=2).selectExpr(
        "id", "nullif(IF(id % 10 < 8, 0, id % 10), 9) AS part"
    )
    actual = ranking.with_row_number(
        df, [F.desc("id")], "part", size_name="size"
    ).collect()
    for part in (0, 8, None):
        group = sorted((row for row in actual if row.part == part), reverse=True)
        assert [(row.position, row.size) for row in group] == [
            (position, len(group)) for position in range(len(group))
        ]
    assert len(actual) == 900


def test_ordered_folds_assign_remainder_to_first_folds(spark):
    df = create_local_df(
        spark, enumerate([0] * 10 + [1] * 2 + [None]), "id int, label int"
    )
    assignments = sorted(ranking.stratified_folds(df, "id", 4).collect())
    assert [row.fold for row in assignments] == [0, 0, 0, 1, 1, 1, 2, 2, 3, 3, 0, 1]


def test_shuffled_folds_do_not_depend_on_row_order(spark):
    df = spark.range(0, 10_003, numPartitions=2).selectExpr(
        "id", "int(id % 7 = 0) AS label"
    )
    assignments = sorted(ranking.stratified_folds(df, "id", 5, seed=42).collect())
    assert assignments == sorted(
        ranking.stratified_folds(df.repartition(3), "id", 5, seed=42).collect()
    )
    for label in (0, 1):
        sizes = np.bincount([row.fold for row in assignments if row.label == label])
        assert list(sizes) == sorted(sizes, reverse=True) and np.ptp(sizes) <= 1
    assert all(
        150 <= size <= 250
        for size in np.bincount([row.fold for row in assignments[:1000]])
    )


@pytest.mark.parametrize("broadcast_bytes", [encoding.BROADCAST_BYTES_PER_COLUMN, 0])
def test_label_encoding_orders_strings_by_code_point_and_numbers_by_value(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(encoding, "BROADCAST_BYTES_PER_COLUMN", broadcast_bytes)
    df = create_local_df(
        spark,
        [(0, "Q2", 2), (1, "Q10", 10), (2, "Q2", -1), (3, None, None)],
        "id int, q string, t int",
    )
    encoded_df = encoding.label_encode(df, ["q", "t"])
    assert sorted(encoded_df.collect()) == [
        (0, 1, 1),
        (1, 0, 2),
        (2, 1, 0),
        (3, None, None),
    ]


def test_count_encoding_groups_rare_values_before_counting(spark):
    codes = [0, 0, 0, 1, 1, 2, 3, 4, 5]
    df = create_local_df(
        spark, [(n, code, 7) for n, code in enumerate(codes)], "id int, a int, b int"
    )
    actual = sorted(encoding.count_encode(df, {"a": "a", "b": "b"}).collect())
    assert [(row.a, row.a_count) for row in actual] == [(1, 0.5)] * 3 + [
        (2, 0.0)
    ] * 2 + [(0, 1.0)] * 4
    assert {(row.b, row.b_count) for row in actual} == {(8, None)}


def test_downcast_integers_uses_exclusive_type_bounds(spark):
    boundary_rows = [(0, 0, -128, None, 0), (126, 127, 0, None, 2**63 - 1)]
    downcast_df = profiling.downcast_integers(
        create_local_df(spark, boundary_rows, "a int, b int, c long, d int, e long")
    )
    assert [dtype for _, dtype in downcast_df.dtypes] == [
        "tinyint",
        "smallint",
        "smallint",
        "int",
        "bigint",
    ]
    assert downcast_df.collect() == boundary_rows


@pytest.fixture
def scored(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 600)
    base_scores = np.round(rng.random(600) * 0.7 + 0.3 * labels, 2)
    scores = {"spread": base_scores, "narrow": 0.5 + base_scores * 1e-7}
    rows = [
        (name, label, score)
        for name in scores
        for label, score in zip(labels, scores[name])
    ]
    rows += [("one class", 1, 0.5), ("spread", 1, None)]
    df = create_local_df(spark, rows, "name string, label int, score double")
    return df, {
        name: pytest.approx(exact.auc(labels, scores[name])) for name in scores
    } | {"one class": None}


def test_auc_is_exact_across_score_ranges(as_if_large, scored):
    df, expected = scored
    assert {
        row.name: row.auc for row in metrics.roc_auc(df, "score", ["name"]).collect()
    } == expected


def test_approximate_auc_falls_back_to_exact_when_bins_are_too_wide(scored):
    df, expected = scored
    assert {
        row.name: row.auc
        for row in metrics.approximate_roc_auc(df, "score", ["name"]).collect()
    } == expected


def test_agreement_scores_for_degenerate_clusterings(spark):
    cases = {
        "split up": ("0011", "0123", [1, 0.5, 2 / 3, 2 / 3, 0]),
        "lumped": ("0011", "0000", [0, 1, 0, 0, 0]),
        "crossed": ("0011", "0101", [0, 0, 0, 0, -0.5]),
        "one group": ("000", "111", [1] * 5),
        "all alone": ("012", "210", [1] * 5),
        "one row": ("0", "0", [1] * 5),
    }
    rows = [
        (name, *pair)
        for name, (labels, clusters, _) in cases.items()
        for pair in zip(labels, clusters)
    ]
    contingency_df = metrics.contingency_table(
        create_local_df(spark, rows, "name string, label string, cluster string"),
        ["name"],
    )
    actual = {
        row.name: row[-5:]
        for row in metrics.agreement_scores(contingency_df, ["name"]).collect()
    }
    assert actual == {
        name: pytest.approx(case[2], abs=1e-12) for name, case in cases.items()
    }
