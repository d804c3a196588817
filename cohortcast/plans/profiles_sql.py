"""DuckDB reference queries for :mod:`cohortcast.plans.profiles`."""

from cohortcast.plans.profiles import FEATURE_JOINS
from cohortcast.sources.schemas import MEMBER_CATEGORIES, SCHEMAS

COLUMN_PROFILES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
      count(DISTINCT {name}) AS n_distinct, count(DISTINCT [{name}]) AS n_distinct_with_null FROM {table}"""
    for table in ("members", "questions")
    for name in SCHEMAS[table].names
)

LABEL_CROSSTABS = """
WITH described AS (
  SELECT label, gender, freq, uf_b1::VARCHAR AS uf_b1,
    (CASE WHEN score <= 0 THEN floor(score)::BIGINT WHEN score < 1 THEN NULL WHEN score <= 10 THEN 1
      WHEN score <= 100 THEN 2 WHEN score <= 200 THEN 3 WHEN score <= 300 THEN 4 WHEN score <= 400 THEN NULL
      WHEN score <= 500 THEN 5 WHEN score <= 600 THEN 6 WHEN score > 600 THEN 7 END)::VARCHAR AS score_bucket
  FROM invites JOIN members USING (uid) WHERE label IS NOT NULL)
SELECT attribute, category, label, count(*) AS n_invites
FROM described UNPIVOT (category FOR attribute IN (gender, freq, uf_b1, score_bucket)) GROUP BY ALL
"""

_INTEGER_RANGES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, min({field.name})::BIGINT AS min_value,
      max({field.name})::BIGINT AS max_value, '{field.dataType.simpleString()}' AS present FROM {table}"""
    for table in ("invites", "answers", "members")
    for field in SCHEMAS[table]
    if field.dataType.simpleString() in ("int", "bigint")
)

NARROW_INTEGER_TYPES = f"""
SELECT * EXCLUDE (present),
  CASE WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
    WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
    WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
    WHEN min_value > -9223372036854775808 AND max_value < 9223372036854775807 THEN 'bigint'
    ELSE present END AS narrow_type
FROM ({_INTEGER_RANGES})
"""

_SINGLE_VALUED = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {index} AS column_index, count(DISTINCT {name}) = 1 AS dropped FROM members"
    for index, name in enumerate(SCHEMAS["members"].names)
)

CONSTANT_COLUMNS = f"""
SELECT *,
  CASE WHEN NOT dropped THEN (row_number() OVER (PARTITION BY dropped ORDER BY column_index) - 1)::INT END AS new_index
FROM ({_SINGLE_VALUED})
"""

JOIN_OUTCOMES = " UNION ALL ".join(
    f"""SELECT '{left}' AS left_table, '{right}' AS right_table, count(*) AS rows_before,
      sum(n_joined)::BIGINT AS rows_after, count(*) FILTER (n_matches = 0) AS rows_unmatched,
      count(DISTINCT {" || chr(9) || ".join(join_keys)}) FILTER (n_matches = 0) AS keys_unmatched,
      count(*) FILTER (n_matches > 1) AS rows_multiplied, sum(n_joined) = count(*) AS preserved
    FROM (
      SELECT serial, {", ".join(join_keys)}, count(*) AS n_joined, count(found) AS n_matches
      FROM (SELECT row_number() OVER () AS serial, {", ".join(join_keys)} FROM {left})
      LEFT JOIN (SELECT 1 AS found, {", ".join(join_keys)} FROM {right}) USING ({", ".join(join_keys)}) GROUP BY ALL)"""
    for left, right, join_keys in FEATURE_JOINS
)

PARTITION_AGREEMENT = f"""
WITH sized AS (
  SELECT *, count(*) OVER (PARTITION BY column_name) AS n,
    count(*) OVER (PARTITION BY column_name, freq) AS in_class,
    count(*) OVER (PARTITION BY column_name, cluster) AS in_cluster,
    count(*) OVER (PARTITION BY column_name, freq, cluster) AS in_both
  FROM members UNPIVOT (cluster FOR column_name IN ({", ".join(MEMBER_CATEGORIES)})) WHERE freq IS NOT NULL),
totals AS (
  SELECT column_name, count(*) AS n_rows, count(DISTINCT freq) AS n_classes, count(DISTINCT cluster) AS n_clusters,
    avg(ln(n / in_class)) AS h_class, avg(ln(n / in_cluster)) AS h_cluster,
    avg(ln(in_both * n / (in_class * in_cluster))) AS information,
    sum(in_class - 1) / 2 AS class_pairs, sum(in_cluster - 1) / 2 AS cluster_pairs,
    sum(in_both - 1) / 2 AS shared_pairs, class_pairs * cluster_pairs / nullif(sum(n - 1) / 2, 0) AS chance
  FROM sized GROUP BY column_name)
SELECT column_name, n_rows, n_classes, n_clusters,
  coalesce(information / nullif(h_class, 0), 1) AS homogeneity,
  coalesce(information / nullif(h_cluster, 0), 1) AS completeness,
  coalesce(2 * information / nullif(h_class + h_cluster, 0), 1) AS nmi,
  coalesce(2 * homogeneity * completeness / nullif(homogeneity + completeness, 0), 0) AS v_measure,
  coalesce((shared_pairs - chance) / nullif((class_pairs + cluster_pairs) / 2 - chance, 0), 1) AS adjusted_rand
FROM totals
"""
