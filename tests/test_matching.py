"""Check shortlists and embedding cosine similarities against SQL and hand-computed values."""

import random

import pytest

from cohortcast.operators import shortlists, token_sums
from cohortcast.plans import matching, matching_sql
from cohortcast.runtime import create_local_df
from cohortcast.sources.schemas import SCHEMAS
from tests.compare import assert_matches_sql
from tests.traffic import collect_stage_metrics


def make_input_tables(spark, **table_rows):
    """Create the input DataFrames from partial row dicts, filling missing columns with null."""
    return {
        name: create_local_df(
            spark,
            [
                [row.get(column) for column in schema.names]
                for row in table_rows.get(name, [])
            ],
            schema,
        )
        for name, schema in SCHEMAS.items()
    }


def test_shortlists_match_sql(spark, awkward_dir):
    assert_matches_sql(
        matching.shortlist_members(spark, awkward_dir),
        matching_sql.SHORTLISTS,
        awkward_dir,
    )


def test_cosine_similarities_match_sql(spark, awkward_dir):
    assert_matches_sql(
        matching.embedding_features(spark, awkward_dir),
        matching_sql.EMBEDDING_COSINES,
        awkward_dir,
    )


def test_shortlists_with_hot_topics_long_lists_negative_weights_and_many_invitations(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(shortlists, "WIDE_QUESTION", 3)
    monkeypatch.setattr(shortlists, "WIDE_MEMBER", 4)
    rng = random.Random(0)
    questions = {f"Q{n}": sorted(rng.sample(range(7), n % 6)) for n in range(40)}
    members = {
        f"M{n}": {
            t: rng.randint(-3, 4) / 2 for t in sorted(rng.sample(range(6), n % 6))
        }
        for n in range(300)
    }
    invited = {
        (qid, uid)
        for n, qid in enumerate(questions)
        for uid in members
        if rng.random() < (n % 5 / 4) ** 0.1
    }
    expected = []
    for qid, topics in questions.items():
        shared_weights = {
            uid: [weights[topic] for topic in topics if topic in weights]
            for uid, weights in members.items()
        }
        candidates = sorted(
            (-sum(weights), uid, len(weights))
            for uid, weights in shared_weights.items()
            if weights and (qid, uid) not in invited
        )
        expected += [
            (qid, rank, uid, n, -neg_score)
            for rank, (neg_score, uid, n) in enumerate(candidates[:3], start=1)
        ]
    profiles = [
        (uid, list(weights), list(weights.values())) for uid, weights in members.items()
    ]
    result_df = shortlists.top_members_by_interest(
        create_local_df(spark, questions.items(), "qid string, topics array<int>"),
        create_local_df(
            spark, profiles, "uid string, topics array<int>, weights array<double>"
        ),
        create_local_df(spark, invited, "qid string, uid string"),
        length=3,
    )
    assert sorted(result_df.collect()) == sorted(expected)


def test_members_below_score_threshold_are_pruned_before_question_join(spark):
    questions_df = spark.range(500).selectExpr(
        "string(id) AS qid", "sequence(0, 9) AS topics"
    )
    weights_expr = "array(IF(id % 10 = 0, 1000D + id, 1D)) AS weights"
    members_df = spark.range(200).union(spark.range(200, 400, 10))
    members_df = members_df.selectExpr(
        "string(id) AS uid", "array(int(id % 10)) AS topics", weights_expr
    )
    empty_invites_df = create_local_df(spark, [], "qid string, uid string")
    results = []
    stages = collect_stage_metrics(
        spark,
        lambda: results.append(
            shortlists.top_members_by_interest(
                questions_df, members_df, empty_invites_df, 10
            )
        ),
    )
    expected = [(rank, str(400 - 10 * rank), 500) for rank in range(1, 11)]
    assert sorted(results[0].groupBy("place", "uid").count().collect()) == expected
    assert (
        max(max(stage.outputRecords(), stage.shuffleWriteRecords()) for stage in stages)
        <= 500 * 21
    )


def test_cosine_similarities_match_known_values_above_broadcast_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(token_sums, "BROADCAST_ROWS", 0)
    vectors = {
        "T0": "1 1",
        "T01": "1 0",
        "T1": "0 7",
        "T2": "0 1",
        "T3": "-1 0",
        "W1": "1e-99 0",
        "W2": "0 1e-99",
    }
    answers = [
        ("Q1", 3860, "W1,W1,W1"),
        ("Q2", 3861, "W2,W2,W2,W2"),
        ("Q1", 3809, "W2"),
        ("Q9", 3850, "W2"),
    ]
    pairs = [("Q1", "M1"), ("Q1", "M2"), ("Q1", "M9"), ("Q2", "M1"), ("Q9", "M1")]
    inputs = make_input_tables(
        spark,
        token_vectors=[
            {"id": token, "embed": prefix + " 0" * 62}
            for token, prefix in vectors.items()
        ],
        questions=[
            {"qid": "Q1", "topic": "T1,T8", "title_t2": "W1"},
            {"qid": "Q2", "topic": "-1"},
        ],
        members=[
            {
                "uid": "M1",
                "follow_topic": "T1,T1,T1,T2,T2,T2,T2",
                "inter_topic": "T1:9,T2:3,T1:-4",
            },
            {"uid": "M2", "follow_topic": "T1,T3", "inter_topic": "-1"},
        ],
        answers=[
            {"qid": qid, "uid": "M9", "ans_dt": f"D{day}-H1", "ans_t2": words}
            for qid, day, words in answers
        ],
        invites=[{"row_id": 7, "qid": "Q1", "uid": "M9", "dt": "D3861-H0"}],
        invites_eval=[
            {"row_id": n, "qid": qid, "uid": uid} for n, (qid, uid) in enumerate(pairs)
        ],
    )
    actual = {
        row.row_id: row[4:]
        for row in matching.embedding_features(spark, inputs).collect()
    }
    expected = {
        0: (0.6, -0.8, None, None),
        2: (None, None, None, 0.6),
        7: (None, None, None, 1),
    }
    assert actual == {
        row_id: pytest.approx(expected.get(row_id, (None,) * 4))
        for row_id in (0, 1, 2, 3, 4, 7)
    }


def test_invitations_are_shuffled_with_vectors_only_for_long_token_lists(
    spark, as_if_large
):
    rng = random.Random(0)
    vectors = [
        {"id": f"T{n}", "embed": " ".join(f"{rng.random():.6f}" for _ in range(64))}
        for n in range(30)
    ]
    topics = [
        ",".join(f"T{rng.randrange(30)}" for _ in range(5 if n else 300))
        for n in range(3000)
    ]
    inputs = make_input_tables(
        spark,
        token_vectors=vectors,
        questions=[
            {"qid": f"Q{n}", "topic": topic_list} for n, topic_list in enumerate(topics)
        ],
        members=[{"uid": f"M{n}", "follow_topic": topics[n]} for n in range(2)],
        invites_eval=[
            {"row_id": n, "qid": f"Q{n}", "uid": f"M{n % 2}"} for n in range(3000)
        ],
    )
    actual = []
    stages = collect_stage_metrics(
        spark,
        lambda: actual.extend(matching.embedding_features(spark, inputs).collect()),
    )
    assert len(actual) == 3000 and {
        row.row_id for row in actual if row.follow_cosine > 1 - 1e-9
    } == {0, 1}
    assert max(stage.shuffleWriteBytes() for stage in stages) < 3000 * 64 * 8 / 2
