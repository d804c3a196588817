"""Tests for joins that reuse a single shuffle across several steps."""

from collections import Counter

import pytest

from cohortcast.operators import features, joins
from tests.traffic import collect_stage_metrics

ROW_COUNT = 3000


@pytest.fixture
def facts(spark):
    """Yield a fact table with duplicate key pairs and null keys, with automatic broadcast joins disabled."""
    original_threshold = spark.conf.get(
        conf_key := "spark.sql.autoBroadcastJoinThreshold"
    )
    spark.conf.set(conf_key, "-1")
    yield spark.range(ROW_COUNT, numPartitions=2).selectExpr(
        "id", "nullif(id % 53, 0) AS uid", "nullif(id % 47, 0) AS qid"
    )
    spark.conf.set(conf_key, original_threshold)


def collect_with_shuffle_count(df):
    rows = []
    stages = collect_stage_metrics(
        df.sparkSession, lambda: rows.extend(df.select(sorted(df.columns)).collect())
    )
    return Counter(rows), sum(stage.shuffleWriteRecords() for stage in stages)


@pytest.mark.parametrize("skewed", [False, True])
def test_lookups_on_shared_join_key_shuffle_facts_once_unless_skewed(
    spark, facts, skewed, monkeypatch, request
):
    if skewed:
        request.getfixturevalue("as_if_large")
    monkeypatch.setattr(joins, "LEAST_BYTES_PER_BUCKET", 20_000)
    members_df = spark.range(60).selectExpr("nullif(id % 40, 0) AS uid", "id AS score")
    lookups = (
        facts.filter("id < 300").withColumnRenamed("id", "overlap"),
        ["uid", "qid"],
    ), (members_df, "uid")
    rows, shuffle_records = collect_with_shuffle_count(
        joins.join_lookups_on_shared_key(facts, "uid", *lookups)
    )
    assert rows == collect_with_shuffle_count(joins.join_lookups(facts, *lookups))[0]
    assert (shuffle_records < 1.2 * ROW_COUNT) == (not skewed)


def test_deduplicating_pairs_adds_no_extra_shuffle(spark, facts):
    members_df = spark.range(50).selectExpr(
        "id AS uid", "array(id) AS follow_topic", "array(-id) AS inter_topic"
    )
    questions_df = spark.range(40).selectExpr("id AS qid", "array(id) AS topic")
    pairs_df = features.pairs_with_topics(facts, members_df, questions_df)
    rows, shuffle_records = collect_with_shuffle_count(
        pairs_df.selectExpr("uid", "qid", "topic[0] + follow_topic[0] AS both")
    )
    assert len(rows) == rows.total() == 53 * 47
    assert shuffle_records < 2 * ROW_COUNT
