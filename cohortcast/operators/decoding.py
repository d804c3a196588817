"""Decode the site's raw source tables. All rows are preserved; malformed values become null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortcast.functions import coded
from cohortcast.sources.schemas import ANSWER_LISTS, QUESTION_LISTS, TOKEN_VECTOR_WIDTH


def _decode_time(df: DataFrame, column: str, prefix: str = "") -> DataFrame:
    return df.withColumns(
        {
            f"{prefix}day": coded.parse_day(column),
            f"{prefix}hour": coded.parse_hour(column),
        }
    )


def _decode_id_lists(df: DataFrame, prefixes: dict[str, str]) -> DataFrame:
    return df.withColumns(
        {name: coded.parse_id_list(name, prefix) for name, prefix in prefixes.items()}
    )


def invitations(raw: DataFrame) -> DataFrame:
    """Add ``day`` and ``hour``, parsed from ``dt``."""
    return _decode_time(raw, "dt")


def decode_question_times(raw: DataFrame) -> DataFrame:
    """Parse the creation time and return only ``qid``, ``q_day`` and ``q_hour``."""
    return _decode_time(raw, "q_dt", "q_").select("qid", "q_day", "q_hour")


def questions(raw: DataFrame) -> DataFrame:
    """Parse the creation time, and convert the five id lists to arrays."""
    decoded = _decode_id_lists(_decode_time(raw, "q_dt", "q_"), QUESTION_LISTS)
    return decoded.select("qid", "q_day", "q_hour", *QUESTION_LISTS)


def answers(raw: DataFrame) -> DataFrame:
    """Replace ``ans_dt`` with ``a_day`` and ``a_hour``, and parse the content id lists into arrays."""
    return _decode_id_lists(_decode_time(raw, "ans_dt", "a_"), ANSWER_LISTS).drop(
        "ans_dt"
    )


def members(raw: DataFrame) -> DataFrame:
    """Parse followed topics into an array and interests into a topic-to-weight map."""
    return _decode_id_lists(raw, {"follow_topic": "T"}).withColumn(
        "inter_topic", coded.parse_weight_map("inter_topic")
    )


def token_vectors(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse ``id`` into its ``kind`` and ``token`` number, and ``embed`` into an array."""
    return raw.select(
        "id",
        coded.parse_token_kind("id").alias("kind"),
        coded.parse_token_number("id").alias("token"),
        coded.parse_vector("embed", TOKEN_VECTOR_WIDTH).alias("embed"),
        *keep,
    )


DECODERS = {
    "invites": invitations,
    "invites_eval": invitations,
    "invites_eval2": invitations,
    "questions": questions,
    "answers": answers,
    "members": members,
    "token_vectors": token_vectors,
}
