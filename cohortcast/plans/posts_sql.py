"""DuckDB reference queries for :mod:`cohortcast.plans.posts`, using the default boards."""

from cohortcast.plans.posts import BOARDS

_CORPUS = f"""(
  SELECT post_id, (list_position({list(BOARDS)}, category) - 1)::INT AS label, coalesce(body, '') AS body
  FROM forum_posts WHERE portion = 'train' AND category IN {BOARDS})"""

# DuckDB lowercases each character independently, so two Unicode special casing rules are applied explicitly:
# a dotted capital I keeps its dot, and a sigma at the end of a word takes its final form.
_FINAL_SIGMA_PATTERN = r"([\p{Lu}\p{Ll}\p{Lt}][''.:\p{Mn}]*)Σ([''.:\p{Mn}]*($|[^\p{Lu}\p{Ll}\p{Lt}''.:\p{Mn}]))"
_LOWERCASE_BODY = rf"lower(regexp_replace(replace(body, 'İ', 'i' || chr(775)), '{_FINAL_SIGMA_PATTERN}', '\1ς\2', 'g'))"

_TERM_COUNTS = rf"""(
  SELECT post_id, label, term, count(*) AS n
  FROM (SELECT post_id, label, unnest(regexp_split_to_array({_LOWERCASE_BODY}, '[^\p{{L}}\p{{N}}_]+')) AS term FROM {_CORPUS})
  WHERE length(term) >= 2 AND term NOT IN (SELECT word FROM stop_words) GROUP BY ALL)"""

VOCABULARY = f"""
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, doc_freq, total_count,
  ln((1 + (SELECT count(*) FROM {_CORPUS})) / (1 + doc_freq)) + 1 AS idf
FROM (
  SELECT term, count(*) AS doc_freq, sum(n)::BIGINT AS total_count FROM {_TERM_COUNTS} GROUP BY term
  HAVING doc_freq >= 2 AND 2 * doc_freq <= (SELECT count(*) FROM {_CORPUS})
  ORDER BY total_count DESC, term LIMIT 10000)
"""

TERM_WEIGHTS = f"""
SELECT post_id, term, label, n::INT AS term_count,
  n * idf / sqrt(sum((n * idf) ** 2) OVER (PARTITION BY post_id)) AS weight
FROM {_TERM_COUNTS} JOIN ({VOCABULARY}) USING (term)
"""
