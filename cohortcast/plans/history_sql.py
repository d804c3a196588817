"""DuckDB reference queries for :mod:`cohortcast.plans.history`, using the default timeline."""

from cohortcast.operators.history import ANSWER_MEASURES, LABEL_STATS, answer_stat_names
from cohortcast.plans.ingest_sql import (
    DECODED_ANSWERS,
    DECODED_INVITES,
    DECODED_QUESTIONS,
)

_INVITES = f"(SELECT * FROM ({DECODED_INVITES}) WHERE split = 'train')"
_ANSWERS = f"""(
  SELECT a.*, q_day, q_hour, a_day - q_day AS diff_qa_days
  FROM ({DECODED_ANSWERS}) a JOIN ({DECODED_QUESTIONS}) USING (qid))"""
_ANSWER_STATS = "count(*) AS ans_count, " + ", ".join(
    f"coalesce(sum({name}), 0)::BIGINT AS {name}_sum, max({name}) AS {name}_max, avg({name}) AS {name}_mean"
    for name in ANSWER_MEASURES
)

TARGET_INVITATIONS = f"SELECT * FROM ({DECODED_INVITES}) WHERE split = 'test' OR (split = 'train' AND day > 3860)"


def _label_stats_sql(key: str, last_day: int) -> str:
    return f"""SELECT {key}, avg(label) AS inv_mean, coalesce(sum(label), 0)::BIGINT AS inv_sum,
      stddev_samp(label) AS inv_std, count(label) AS inv_count
    FROM {_INVITES} WHERE day BETWEEN {last_day - 22} AND {last_day} GROUP BY {key}"""


def _answer_stats_sql(key: str, last_day: int) -> str:
    return f"""SELECT {key}, {_ANSWER_STATS} FROM {_ANSWERS}
    WHERE a_day BETWEEN {last_day - 50} AND {last_day} AND {key} IS NOT NULL GROUP BY {key}"""


def _prefixed_columns_sql(table_alias: str, prefix: str, columns) -> str:
    return ", ".join(f"{table_alias}.{name} AS {prefix}_{name}" for name in columns)


WINDOW_EXTENTS = " UNION ALL ".join(
    f"""SELECT '{split}' AS split, '{period}' AS period, count(*) AS n_rows, min({day_column}) AS first_day,
      max({day_column}) AS last_day FROM {source} WHERE {condition}"""
    for split, period, source, day_column, condition in (
        ("train", "target", _INVITES, "day", "day > 3860"),
        ("train", "invite_history", _INVITES, "day", "day BETWEEN 3838 AND 3860"),
        ("train", "answer_history", _ANSWERS, "a_day", "a_day BETWEEN 3810 AND 3860"),
        ("test", "target", f"({DECODED_INVITES}) i", "day", "i.split = 'test'"),
        ("test", "invite_history", _INVITES, "day", "day BETWEEN 3845 AND 3867"),
        ("test", "answer_history", _ANSWERS, "a_day", "a_day BETWEEN 3817 AND 3867"),
    )
)

INVITE_HISTORY_RATES = f"""
SELECT row_id, qid, uid, day, label, {_prefixed_columns_sql("q", "q", LABEL_STATS)}, {_prefixed_columns_sql("u", "u", LABEL_STATS)}
FROM {_INVITES} LEFT JOIN ({_label_stats_sql("qid", 3860)}) q USING (qid)
LEFT JOIN ({_label_stats_sql("uid", 3860)}) u USING (uid)
WHERE day > 3860
"""

ANSWER_DELAYS = (
    f"SELECT aid, qid, uid, a_day, a_hour, q_day, q_hour, diff_qa_days FROM {_ANSWERS}"
)

ANSWER_HISTORY_STATS = f"""
SELECT 'question' AS side, qid AS entity_id, * EXCLUDE (qid) FROM ({_answer_stats_sql("qid", 3860)})
UNION ALL SELECT 'member', * FROM ({_answer_stats_sql("uid", 3860)})
"""

LATEST_MEMBER_ANSWER_STATS = _answer_stats_sql("uid", 3867)


def _per_split_sql(build_stats_sql, key: str) -> str:
    return f"""(
    SELECT 'train' AS split, * FROM ({build_stats_sql(key, 3860)}) UNION ALL SELECT 'test', * FROM ({build_stats_sql(key, 3867)}))"""


HISTORY_FEATURES = f"""
SELECT split, row_id, qid, uid, label,
  {_prefixed_columns_sql("qi", "q", LABEL_STATS)}, {_prefixed_columns_sql("qa", "q", answer_stat_names())},
  {_prefixed_columns_sql("ui", "u", LABEL_STATS)}, {_prefixed_columns_sql("ua", "u", answer_stat_names())}
FROM ({TARGET_INVITATIONS})
LEFT JOIN {_per_split_sql(_label_stats_sql, "qid")} qi USING (split, qid)
LEFT JOIN {_per_split_sql(_answer_stats_sql, "qid")} qa USING (split, qid)
LEFT JOIN {_per_split_sql(_label_stats_sql, "uid")} ui USING (split, uid)
LEFT JOIN {_per_split_sql(_answer_stats_sql, "uid")} ua USING (split, uid)
"""


def _targets_with_rates_sql(cutoffs, upper_bound: str = "true") -> str:
    return " UNION ALL ".join(
        f"""SELECT {cutoff} AS cutoff_day, '{predictor}' AS predictor, day, label, inv_mean AS rate
        FROM {_INVITES} LEFT JOIN ({_label_stats_sql(key, cutoff)}) USING ({key})
        WHERE label IS NOT NULL AND day > {cutoff} AND {upper_bound}"""
        for cutoff in cutoffs
        for predictor, key in (("q_inv_mean", "qid"), ("u_inv_mean", "uid"))
    )


def _rank_sum_auc_sql(rates_query: str, group_keys: str) -> str:
    return f"""
    SELECT {group_keys}, count(*) AS n_targets, count(rate) AS n_rows, count(rate) FILTER (label = 1) AS n_positive,
      (sum(mid_rank) FILTER (label = 1 AND rate IS NOT NULL) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * (n_rows - n_positive), 0) AS auc
    FROM (
      SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY rate NULLS LAST)
        + (count(*) OVER (PARTITION BY {group_keys}, rate) - 1) / 2 AS mid_rank
      FROM ({rates_query}))
    GROUP BY {group_keys}"""


HISTORY_RATE_AUC = f"SELECT * EXCLUDE (n_targets) FROM ({_rank_sum_auc_sql(_targets_with_rates_sql([3860]), 'predictor')})"

DAILY_HISTORY_RATE_AUC = f"""
SELECT * EXCLUDE (n_targets) FROM ({_rank_sum_auc_sql(_targets_with_rates_sql([3860]), "predictor, day")}) WHERE n_rows > 0
"""

DAILY_HISTORY_RATE_LOG_LOSS = f"""
SELECT predictor, day, count(*) AS n_rows,
  avg(-ln(greatest(CASE label WHEN 1 THEN rate ELSE 1 - rate END, 1e-15))) AS log_loss
FROM ({_targets_with_rates_sql([3860])}) WHERE rate IS NOT NULL GROUP BY predictor, day
"""

CUTOFF_BACKTEST = f"""
SELECT cutoff_day, predictor, n_targets, n_rows AS n_scored, auc
FROM ({_rank_sum_auc_sql(_targets_with_rates_sql([3846, 3853, 3860], "day <= cutoff_day + 7"), "cutoff_day, predictor")})
"""
