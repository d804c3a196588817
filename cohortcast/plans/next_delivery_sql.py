"""DuckDB reference query for :mod:`cohortcast.plans.next_delivery`, excluding the holdout and model scores."""

from cohortcast.plans.ingest_sql import VALIDATED_LINES, MERGED_MEMBERS

_DAY = "TRY_CAST(regexp_extract(dt, '^D([0-9]{1,9})-H[0-9]{1,9}$', 1) AS INT)"


def _accepted_rows_sql(file: str, fields: str) -> str:
    return f"SELECT {fields} FROM accepted WHERE file_name = '{file}'"


def _count_joins_sql(
    log_table: str, window_days: int, count_arg: str, feature_name: str
) -> str:
    return " ".join(
        f"""LEFT JOIN (SELECT split, {key}, count({count_arg}) AS {key[0]}_{feature_name}_count
          FROM {log_table} JOIN splits ON last_day - {_DAY} BETWEEN 0 AND {window_days - 1} GROUP BY ALL) USING (split, {key})"""
        for key in ("qid", "uid")
    )


DELIVERED_INVITATIONS = f"""
WITH accepted AS (SELECT line_id, file_name, field_values AS f FROM ({VALIDATED_LINES}) WHERE status = 'ok'),
splits(split, last_day) AS (VALUES ('train', 3874), ('test', 3881)),
labelled(line_id, split, qid, uid, dt, label) AS (
  {_accepted_rows_sql("invites", "line_id, 'train', f[1], f[2], f[3], TRY_CAST(f[4] AS INT)")}),
targets AS (
  SELECT * FROM labelled WHERE label IS NOT NULL AND {_DAY} > 3874
  UNION ALL {_accepted_rows_sql("invites_eval", "line_id, 'test', f[1], f[2], f[3], NULL")}),
all_invites AS (SELECT qid, uid, dt, label FROM invites UNION ALL SELECT qid, uid, dt, label FROM labelled),
all_answers AS (
  SELECT * FROM (SELECT qid, uid, ans_dt AS dt FROM answers UNION ALL {_accepted_rows_sql("answers", "f[2], f[3], f[4]")})
  WHERE qid IN (SELECT qid FROM questions UNION {_accepted_rows_sql("questions", "f[1]")}))
SELECT * FROM targets LEFT JOIN (SELECT uid, score FROM ({MERGED_MEMBERS})) USING (uid)
{_count_joins_sql("all_invites", 23, "label", "inv")}
{_count_joins_sql("all_answers", 51, "*", "ans")}
"""
