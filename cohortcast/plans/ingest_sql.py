"""DuckDB reference queries for :mod:`cohortcast.plans.ingest`, run against views named after the source tables."""

from cohortcast.sources.delivery import DELIVERED_FILES
from cohortcast.sources.schemas import ANSWER_LISTS, QUESTION_LISTS, file_schema

_DECIMAL_PATTERN = r"-?[0-9]{1,9}(\.[0-9]+)?([eE][+-]?[0-9]{1,2})?"
_TOPIC_WEIGHT_PATTERN = f"T[0-9]{{1,9}}:{_DECIMAL_PATTERN}"


def _parse_time_sql(column: str, prefix: str = "") -> str:
    return ", ".join(
        f"TRY_CAST(regexp_extract({column}, '^D([0-9]{{1,9}})-H([0-9]{{1,9}})$', {group}) AS INT) AS {prefix}{name}"
        for group, name in enumerate(("day", "hour"), start=1)
    )


def _parse_ids_sql(column: str, prefix: str) -> str:
    id_pattern = prefix + "[0-9]{1,9}"
    return f"""CASE WHEN {column} = '-1' THEN [0]
        WHEN regexp_full_match({column}, '{id_pattern}(,{id_pattern})*') THEN regexp_extract_all({column}, '[0-9]+')::INT[]
        END AS {column}"""


DECODED_INVITES = f"""
SELECT *, day % 7 AS wk FROM (
  SELECT *, {_parse_time_sql("dt")} FROM (
    SELECT 'train' AS split, * FROM invites
    UNION ALL SELECT 'test', *, NULL FROM invites_eval
    UNION ALL SELECT 'test2', *, NULL FROM invites_eval2))
"""

DECODED_QUESTIONS = f"""
SELECT qid, {_parse_time_sql("q_dt", "q_")}, {", ".join(_parse_ids_sql(*pair) for pair in QUESTION_LISTS.items())} FROM questions
"""

DECODED_ANSWERS = f"""
SELECT * EXCLUDE (ans_dt) REPLACE ({", ".join(_parse_ids_sql(*pair) for pair in ANSWER_LISTS.items())}), {_parse_time_sql("ans_dt", "a_")}
FROM answers
"""

DECODED_MEMBERS = f"""
WITH listed AS (
  SELECT uid, string_split(inter_topic, ',') AS entries FROM members
  WHERE regexp_full_match(inter_topic, '{_TOPIC_WEIGHT_PATTERN}(,{_TOPIC_WEIGHT_PATTERN})*')),
entries AS (SELECT uid, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM listed),
topics AS (
  SELECT uid, substr(split_part(entry, ':', 1), 2)::INT AS topic, min(place) AS first_place,
    arg_max(split_part(entry, ':', 2)::DOUBLE, place) AS weight
  FROM entries GROUP BY 1, 2),
interests AS (
  SELECT uid, list(topic ORDER BY first_place) AS inter_topics, list(weight ORDER BY first_place) AS inter_weights,
    first(topic ORDER BY weight DESC, first_place) AS top_topic
  FROM topics GROUP BY uid
  UNION ALL SELECT uid, [], [], -1 FROM members WHERE inter_topic = '-1')
SELECT uid, {_parse_ids_sql("follow_topic", "T")}, inter_topics, inter_weights, top_topic
FROM members LEFT JOIN interests USING (uid)
"""

DECODED_TOKEN_VECTORS = f"""
SELECT id,
  CASE regexp_extract(id, '^(SW|W|T)[0-9]{{1,9}}$', 1)
    WHEN 'SW' THEN 'char' WHEN 'W' THEN 'word' WHEN 'T' THEN 'topic' END AS kind,
  TRY_CAST(regexp_extract(id, '^(SW|W|T)([0-9]{{1,9}})$', 2) AS INT) AS token,
  CASE WHEN len(parts) = 64 AND list_bool_and([regexp_full_match(part, '{_DECIMAL_PATTERN}') FOR part IN parts])
    THEN TRY_CAST(parts AS DOUBLE[]) END AS embed
FROM (SELECT id, [part FOR part IN string_split(embed, ' ') IF part <> ''] AS parts FROM token_vectors)
"""


def _field_rule(file: str, name: str, dtype: str) -> tuple[str, str]:
    if name in ("qid", "uid", "aid"):
        id_pattern = {"qid": "Q", "uid": "M", "aid": "A"}[name] + "[0-9]+"
        return "bad_id", (
            f"({id_pattern})?" if (file, name) == ("answers", "uid") else id_pattern
        )
    return (
        "bad_number",
        {
            "int": "(-?[0-9]{1,9})?",
            "double": f"({_DECIMAL_PATTERN})?",
            "string": "(?s).*",
        }[dtype],
    )


_FIELD_RULES = ", ".join(
    "('{}', {}, '{}', '{}')".format(
        file, position, *_field_rule(file, field.name, field.dataType.simpleString())
    )
    for file in DELIVERED_FILES
    for position, field in enumerate(file_schema(file), start=1)
)

VALIDATED_LINES = f"""
WITH rules(file_name, place, fault, form) AS (VALUES {_FIELD_RULES}),
cut AS (
  SELECT line_id, file_name, string_split(regexp_replace(line, '\\r$', ''), chr(9)) AS fields FROM export_lines),
classified AS (
  SELECT line_id, file_name, fields,
    CASE WHEN fields = [''] THEN 'blank' WHEN len(fields) <> count(*) THEN 'field_count'
      ELSE coalesce(min(fault) FILTER (NOT regexp_full_match(fields[place], form)), 'ok') END AS status
  FROM cut JOIN rules USING (file_name) GROUP BY line_id, file_name, fields)
SELECT line_id, file_name, status, len(fields)::INT AS n_fields,
  CASE WHEN status = 'ok' THEN [nullif(field, '') FOR field IN fields] END AS field_values
FROM classified
"""

_MEMBER_FIELDS = ", ".join(
    f"field_values[{position}]::{field.dataType.simpleString()} AS {field.name}"
    for position, field in enumerate(file_schema("members"), start=1)
)

MERGED_MEMBERS = f"""
WITH winners AS MATERIALIZED (
  SELECT * FROM ({VALIDATED_LINES}) WHERE file_name = 'members' AND status = 'ok'
  QUALIFY line_id = max(line_id) OVER (PARTITION BY field_values[1]))
SELECT {_MEMBER_FIELDS},
  CASE WHEN field_values[1] IN (SELECT uid FROM members) THEN 'updated' ELSE 'inserted' END AS outcome, line_id
FROM winners
UNION ALL SELECT *, 'kept', NULL FROM members WHERE uid NOT IN (SELECT field_values[1] FROM winners)
"""
