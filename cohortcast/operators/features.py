"""Features for members, questions and member-question pairs. None of them depends on the label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.functions import coded
from cohortcast.functions.arrays import array_stats
from cohortcast.functions.members import (
    shared_followed_topics,
    shared_interest_weights,
    shared_interest_topics,
    top_interest,
)
from cohortcast.operators.encoding import label_encode
from cohortcast.operators.joins import salted_join, find_hot_keys
from cohortcast.runtime import materialize
from cohortcast.sources.schemas import MEMBER_CATEGORIES, MEMBER_TRAITS, QUESTION_LISTS

MEMBER_TEXT_ATTRIBUTES = ("gender", "freq", *MEMBER_CATEGORIES)
MEMBER_ATTRIBUTES = ("gender", "freq", *MEMBER_TRAITS, *MEMBER_CATEGORIES)
MEMBER_TOPIC_FEATURES = ("num_follow_topic", "num_inter_topic", "top_topic_code")
MEMBER_FEATURES = (
    *MEMBER_ATTRIBUTES,
    "score",
    *MEMBER_TOPIC_FEATURES,
    *("weight_min", "weight_max", "weight_mean", "weight_std"),
)
QUESTION_FEATURES = (*(f"num_{name}" for name in QUESTION_LISTS), "q_hour")
PAIR_FEATURES = (
    "num_follow_shared",
    "num_inter_shared",
    "shared_min",
    "shared_max",
    "shared_mean",
    "shared_std",
)
TOPIC_MODEL_FEATURES = ("hour", *MEMBER_FEATURES, *QUESTION_FEATURES, *PAIR_FEATURES)


def build_member_features(
    members: DataFrame,
    attributes: Sequence[str] = MEMBER_ATTRIBUTES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return label-encoded ``attributes``, reputation score and topic features for each decoded member."""
    features_df = members.select(
        "uid",
        *attributes,
        "score",
        F.array_size("follow_topic").alias("num_follow_topic"),
        F.array_size(F.map_keys("inter_topic")).alias("num_inter_topic"),
        top_interest("inter_topic").alias("top_topic_code"),
        *array_stats(F.map_values("inter_topic"), "weight"),
        *keep,
    )
    categorical_columns = [*attributes, "top_topic_code"]
    encoded_df = label_encode(materialize(features_df), categorical_columns)
    return encoded_df.withColumns(
        {name: F.expr(f"int({name})") for name in categorical_columns}
    )


def build_question_features(
    questions: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the id list lengths and creation hour for each decoded question."""
    return questions.selectExpr(
        "qid",
        *[f"array_size({name}) AS num_{name}" for name in QUESTION_LISTS],
        "int(q_hour) AS q_hour",
        *keep,
    )


def build_raw_question_features(raw: DataFrame) -> DataFrame:
    """Compute the features of :func:`build_question_features` from raw strings, to avoid building the arrays."""
    counts = [
        coded.count_ids(name, prefix).alias(f"num_{name}")
        for name, prefix in QUESTION_LISTS.items()
    ]
    return raw.select("qid", *counts, coded.parse_hour("q_dt").alias("q_hour"))


def pairs_with_topics(
    invitations: DataFrame, members: DataFrame, questions: DataFrame
) -> DataFrame:
    """Join each distinct invited member-question pair to the decoded topics of both; unmatched ids get nulls."""
    pairs = invitations.select("uid", "qid")
    hot_keys = {key: find_hot_keys(invitations, key) for key in ("uid", "qid")}
    # Repartition by qid so that deduplication and the join share one shuffle, unless hot keys would skew it.
    pairs = (pairs if hot_keys["qid"] else pairs.repartition("qid")).distinct()
    # Join questions first so that the much longer member topic lists are shuffled only once.
    with_question_topics = salted_join(
        pairs, questions.select("qid", "topic"), "qid", hot=hot_keys["qid"]
    )
    return salted_join(
        with_question_topics,
        members.select("uid", "follow_topic", "inter_topic"),
        "uid",
        hot=hot_keys["uid"],
    )


def with_shared_topics(pairs: DataFrame) -> DataFrame:
    """Replace the question and member topic columns with arrays of their shared topics and interest weights."""
    shared_columns = {
        "shared_followed": shared_followed_topics("follow_topic", "topic"),
        "shared_interests": shared_interest_topics("inter_topic", "topic"),
        "shared_weights": shared_interest_weights("inter_topic", "topic"),
    }
    return pairs.withColumns(shared_columns).drop(
        "topic", "follow_topic", "inter_topic"
    )


def with_topic_overlap(pairs: DataFrame) -> DataFrame:
    """Replace the question and member topic columns with the six ``PAIR_FEATURES``."""
    features_df = with_shared_topics(pairs).select(
        "*",
        F.array_size("shared_followed").alias("num_follow_shared"),
        F.array_size("shared_weights").alias("num_inter_shared"),
        *array_stats("shared_weights", "shared"),
    )
    return features_df.drop("shared_followed", "shared_interests", "shared_weights")


def build_pair_features(
    invitations: DataFrame, members: DataFrame, questions: DataFrame
) -> DataFrame:
    """Compute topic overlap features for each distinct invited member-question pair."""
    features_df = with_topic_overlap(pairs_with_topics(invitations, members, questions))
    return features_df.select(
        "uid", "qid", F.concat("uid", "qid").alias("pair_key"), *PAIR_FEATURES
    )
