"""DuckDB reference queries for :mod:`cohortcast.plans.features`, using the default timeline."""

from cohortcast.operators.features import MEMBER_ATTRIBUTES, MEMBER_TEXT_ATTRIBUTES
from cohortcast.plans.features import MAIN_RECIPE
from cohortcast.plans.history_sql import HISTORY_FEATURES, TARGET_INVITATIONS
from cohortcast.plans.ingest_sql import (
    DECODED_INVITES,
    DECODED_MEMBERS,
    DECODED_QUESTIONS,
)
from cohortcast.sources.schemas import MEMBER_TRAITS, QUESTION_LISTS

_INVITATIONS = f"(SELECT * FROM ({DECODED_INVITES}) WHERE split <> 'test2')"


def _label_encode_sql(column: str) -> str:
    return f"(CASE WHEN {column} IS NOT NULL THEN dense_rank() OVER (ORDER BY {column} NULLS LAST) - 1 END)"


def _list_stats_sql(column: str, prefix: str) -> str:
    functions = {
        "min": "list_min",
        "max": "list_max",
        "mean": "list_avg",
        "std": "list_stddev_pop",
    }
    return ", ".join(
        f"CASE WHEN len({column}) = 0 THEN 0 ELSE {function}({column}) END AS {prefix}_{name}"
        for name, function in functions.items()
    )


MEMBER_FEATURE_TABLE = f"""
SELECT uid, {", ".join(f"{_label_encode_sql(name)}::INT AS {name}" for name in MEMBER_ATTRIBUTES)}, score,
  len(d.follow_topic)::INT AS num_follow_topic, len(inter_topics)::INT AS num_inter_topic,
  {_label_encode_sql("top_topic")}::INT AS top_topic_code, {_list_stats_sql("inter_weights", "weight")}
FROM members JOIN ({DECODED_MEMBERS}) d USING (uid)
"""

QUESTION_FEATURE_TABLE = f"""
SELECT qid, {", ".join(f"len({name})::INT AS num_{name}" for name in QUESTION_LISTS)}, q_hour FROM ({DECODED_QUESTIONS})
"""

SHARED_TOPICS = f"""
SELECT uid, qid,
  CASE WHEN follow_topic IS NOT NULL THEN [t FOR t IN topics IF list_contains(follow_topic, t)] END AS shared_followed,
  CASE WHEN inter_topics IS NOT NULL THEN [t FOR t IN topics IF list_contains(inter_topics, t)] END AS shared_interests,
  [inter_weights[list_position(inter_topics, t)] FOR t IN shared_interests] AS shared_weights
FROM (SELECT uid, qid FROM invites UNION SELECT uid, qid FROM invites_eval)
LEFT JOIN ({DECODED_MEMBERS}) USING (uid)
LEFT JOIN (SELECT qid, list_sort(list_distinct(topic)) AS topics FROM ({DECODED_QUESTIONS})) USING (qid)
"""

PAIR_FEATURE_TABLE = f"""
SELECT uid, qid, uid || qid AS pair_key, len(shared_followed)::INT AS num_follow_shared,
  len(shared_interests)::INT AS num_inter_shared, {_list_stats_sql("shared_weights", "shared")}
FROM ({SHARED_TOPICS})
"""

TOPIC_MODEL_MATRIX = f"""
SELECT split, row_id, qid, uid, label, hour, m.* EXCLUDE (uid), q.* EXCLUDE (qid), p.* EXCLUDE (uid, qid, pair_key)
FROM {_INVITATIONS} LEFT JOIN ({MEMBER_FEATURE_TABLE}) m USING (uid)
LEFT JOIN ({QUESTION_FEATURE_TABLE}) q USING (qid) LEFT JOIN ({PAIR_FEATURE_TABLE}) p USING (uid, qid)
"""

CATEGORY_DICTIONARIES = f"""
SELECT *, CASE WHEN n_members = 1 THEN 0 ELSE code + 1 END AS pooled_code FROM (
  SELECT column_name, category, (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS code,
    count(*) AS n_members
  FROM members UNPIVOT (category FOR column_name IN ({", ".join(MEMBER_TEXT_ATTRIBUTES)}))
  GROUP BY column_name, category)
"""

SHARED_ID_CODES = f"""
SELECT split, row_id, qid, uid, {_label_encode_sql("qid")} AS qid_enc, uid_enc
FROM ({TARGET_INVITATIONS}) LEFT JOIN (SELECT uid, {_label_encode_sql("uid")} AS uid_enc FROM members) USING (uid)
"""

_COUNT_ENCODED_COLUMNS = ("uid_enc", "qid_enc", *MEMBER_ATTRIBUTES)


def _count_encode_sql(encoded_query: str) -> str:
    pooled_exprs = ", ".join(
        f"""(CASE WHEN count({name}) OVER (PARTITION BY {name}) = 1 THEN 0 ELSE {name} + 1 END
          )::{"INT" if name in MEMBER_ATTRIBUTES else "BIGINT"} AS {name}"""
        for name in _COUNT_ENCODED_COLUMNS
    )
    count_exprs = ", ".join(
        f"nullif(count({name}) OVER (PARTITION BY {name}), 0) AS {name}_count"
        for name in _COUNT_ENCODED_COLUMNS
    )
    scaled_exprs = ", ".join(
        f"({column} - min({column}) OVER ()) / nullif(max({column}) OVER () - min({column}) OVER (), 0) AS {column}"
        for column in (f"{name}_count" for name in _COUNT_ENCODED_COLUMNS)
    )
    pooled_query = f"SELECT * REPLACE ({pooled_exprs}) FROM ({encoded_query})"
    return f"SELECT * REPLACE ({scaled_exprs}) FROM (SELECT *, {count_exprs} FROM ({pooled_query}))"


_ATTRIBUTE_CODES = ", ".join(
    name if name in MEMBER_TRAITS else f"{_label_encode_sql(name)} AS {name}"
    for name in MEMBER_ATTRIBUTES
)

COUNT_MODEL_MATRIX = _count_encode_sql(f"""
SELECT split, row_id, label, day, hour, q_day, q_hour, score,
  {_label_encode_sql("uid")} AS uid_enc, {_label_encode_sql("qid")} AS qid_enc, {_ATTRIBUTE_CODES}
FROM {_INVITATIONS} LEFT JOIN members USING (uid) LEFT JOIN ({DECODED_QUESTIONS}) USING (qid)
""")

COMPACT_COUNT_MATRIX = f"""
SELECT * REPLACE (score::FLOAT AS score, uid_enc::INT AS uid_enc, qid_enc::INT AS qid_enc,
  {", ".join(f"{name}_count::FLOAT AS {name}_count" for name in _COUNT_ENCODED_COLUMNS)})
FROM ({COUNT_MODEL_MATRIX})
"""

_ENCODED_TARGETS = _count_encode_sql(f"""
SELECT split, row_id, hour, wk, {_label_encode_sql("qid")} AS qid_enc, m.* EXCLUDE (uid)
FROM ({TARGET_INVITATIONS})
LEFT JOIN (SELECT uid, {_label_encode_sql("uid")} AS uid_enc, {_ATTRIBUTE_CODES} FROM members) m USING (uid)
""")

HISTORY_MODEL_MATRIX = f"""
SELECT split, row_id, label, {", ".join(MAIN_RECIPE.features)}
FROM ({HISTORY_FEATURES}) JOIN ({_ENCODED_TARGETS}) USING (split, row_id)
LEFT JOIN (SELECT uid, score, num_follow_topic, num_inter_topic, top_topic_code FROM ({MEMBER_FEATURE_TABLE}))
  USING (uid)
"""
