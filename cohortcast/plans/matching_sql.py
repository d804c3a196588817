"""DuckDB reference queries for :mod:`cohortcast.plans.matching`, using the default settings."""

from cohortcast.plans.history_sql import TARGET_INVITATIONS
from cohortcast.plans.ingest_sql import (
    DECODED_ANSWERS,
    DECODED_MEMBERS,
    DECODED_QUESTIONS,
    DECODED_TOKEN_VECTORS,
)
from cohortcast.plans.matching import COSINE_PAIRS

_INTERESTS = f"SELECT uid, unnest(inter_topics) AS token, unnest(inter_weights) AS weight FROM ({DECODED_MEMBERS})"

SHORTLISTS = f"""
WITH asked AS (
  SELECT DISTINCT qid, unnest(topic) AS token FROM ({DECODED_QUESTIONS})
  WHERE qid NOT IN (SELECT qid FROM answers UNION SELECT qid FROM questions WHERE topic = '-1')),
candidates AS (
  SELECT qid, uid, count(*)::INT AS num_inter_shared, round(sum(weight ORDER BY token), 6) AS interest
  FROM asked JOIN ({_INTERESTS}) USING (token) ANTI JOIN invites USING (qid, uid) GROUP BY qid, uid)
SELECT qid, row_number() OVER (PARTITION BY qid ORDER BY interest DESC, uid)::INT AS place, * EXCLUDE (qid)
FROM candidates QUALIFY place <= 10
"""


def _strip_placeholders_sql(table: str, *columns: str) -> str:
    replacements = ", ".join(
        f"nullif({column}, '-1') AS {column}" for column in columns
    )
    return f"{table} AS (SELECT * REPLACE ({replacements}) FROM main.{table})"


def _unnest_tokens_sql(source_sql: str, keys: str, **token_kinds: str) -> str:
    return " UNION ALL ".join(
        f"SELECT {keys}, '{name}' AS bag, '{kind}' AS kind, unnest({name}) AS token, 1.0::DOUBLE AS weight FROM {source_sql}"
        for name, kind in token_kinds.items()
    )


def _vector_sums_sql(keys: str, tokens_sql: str) -> str:
    return f"""SELECT {keys}, bag, list(total ORDER BY axis) AS vector FROM (
      SELECT {keys}, bag, axis, sum(weight * x) AS total FROM ({tokens_sql}) JOIN numbers USING (kind, token) GROUP BY ALL)
    GROUP BY ALL HAVING bool_or(total <> 0)"""


_QUESTION_TOKENS = _unnest_tokens_sql(
    f"({DECODED_QUESTIONS})", "qid", topic="topic", title_t1="char", title_t2="word"
)
_PAST_ANSWERS = f"({DECODED_ANSWERS}) SEMI JOIN questions USING (qid) JOIN splits ON last_day - a_day BETWEEN 0 AND 50"
_MEMBER_TOKENS = f"""{_unnest_tokens_sql(f"({DECODED_MEMBERS}), splits", "split, uid", follow_topic="topic")}
UNION ALL SELECT split, uid, 'inter_topic', 'topic', token, weight FROM ({_INTERESTS}), splits
UNION ALL {_unnest_tokens_sql(_PAST_ANSWERS, "split, uid", ans_t1="char", ans_t2="word")}"""
_COSINES = ", ".join(
    f"max(list_cosine_similarity(m.vector, q.vector)) FILTER ((m.bag, q.bag) = {bag_names}) AS {name}"
    for name, bag_names in COSINE_PAIRS.items()
)

EMBEDDING_COSINES = f"""
WITH {_strip_placeholders_sql("questions", "topic", "title_t1", "title_t2")},
{_strip_placeholders_sql("answers", "ans_t1", "ans_t2")},
{_strip_placeholders_sql("members", "follow_topic")},
splits(split, last_day) AS (VALUES ('train', 3860), ('test', 3867)),
vectors AS (SELECT kind, token, arg_min(embed, id) AS embed FROM ({DECODED_TOKEN_VECTORS}) GROUP BY ALL),
numbers AS (SELECT kind, token, unnest(embed) AS x, generate_subscripts(embed, 1) AS axis FROM vectors)
SELECT split, row_id, qid, uid, {_COSINES}
FROM ({TARGET_INVITATIONS})
LEFT JOIN ({_vector_sums_sql("qid", _QUESTION_TOKENS)}) q USING (qid)
LEFT JOIN ({_vector_sums_sql("split, uid", _MEMBER_TOKENS)}) m USING (split, uid)
GROUP BY ALL
"""
