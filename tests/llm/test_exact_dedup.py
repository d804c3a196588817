import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortcast.llm import exact_dedup, jobs, jobs_sql
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    id_order,
    sort_rows,
    collect_sorted_rows,
)

ROWS = [
    *EDGE_CASE_ROWS,
    (20, "a b"),
    (21, "ab"),
    (19, "a\tb"),
    (22, "a b"),
    *[(100 + n, "hot") for n in range(30)],
]


def expected_dedup_rows(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append((doc_id, text or ""))
    for normalized_text, members in groups.items():
        members.sort(key=lambda row: (-len(row[1]), id_order(row[0])))
        for rank, (doc_id, text) in enumerate(members):
            yield doc_id, members[0][0], len(members), rank == 0, hashlib.sha256(
                normalized_text.encode()
            ).hexdigest(), text


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_mark_and_drop_duplicates_match_brute_force(spark, as_if_large, rows):
    docs = documents(spark, rows)
    expected = list(expected_dedup_rows(rows))
    assert collect_sorted_rows(
        exact_dedup.mark_exact_duplicates(docs), "*"
    ) == sort_rows(row[:5] for row in expected)
    deduped_df = exact_dedup.drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == sort_rows(
        (row[0], row[5]) for row in expected if row[3]
    )


@pytest.mark.parametrize("max_bytes, most_suspects", [(1 << 20, 2100), (1, 50_000)])
def test_repeat_filter_never_classifies_duplicates_as_unique(
    spark, max_bytes, most_suspects
):
    hashed_df = spark.range(50_000).select(
        "id", F.sha2((F.col("id") % 49_000).cast("string"), 256).alias("text_sha256")
    )
    unique_df, candidates_df = exact_dedup.RepeatFilter.build(
        hashed_df, max_bytes
    ).split(hashed_df)
    assert unique_df.filter("id % 49000 < 1000").isEmpty()
    assert 50_000 - unique_df.count() == candidates_df.count() <= most_suspects
    assert (
        "hashpartitioning"
        not in unique_df._jdf.queryExecution().executedPlan().toString()
    )


def test_job_matches_sql(spark, data_dir):
    assert_matches_sql(
        jobs.exact_copies(spark, data_dir), jobs_sql.EXACT_DUPLICATES, data_dir
    )
