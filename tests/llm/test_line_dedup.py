from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortcast.llm import jobs, jobs_sql
from cohortcast.llm.corpus import fold_ascii_case
from cohortcast.llm.line_dedup import drop_duplicate_lines
from cohortcast.runtime import create_local_df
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
    (20, "shared line one\nshared line one\nÉlan in capitals\nnine char\néééééééééé\n"),
    (21, "  SHARED line one\r\nélan in capitals\nnine char\n\néééééééééé"),
    (22, "\n".join(f"line number {n}" for n in range(20_000))),
    (23, "\n".join(f"line number {n}" for n in range(0, 40_000, 2))),
    *[(100 + n, f"a footer on every page\nown line {n:05}") for n in range(30)],
]


def expected_dedup_rows(rows, min_documents):
    def normalize_line(line):
        return line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    owner_by_line = {
        key: min(ids, key=id_order)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 10 and len(ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        ), "extra"


@pytest.mark.parametrize(
    "rows, min_documents",
    [(ROWS, 2), (ROWS, 3), ([], 2)],
    ids=["two", "three", "empty"],
)
def test_matches_brute_force(spark, as_if_large, rows, min_documents):
    result = drop_duplicate_lines(documents(spark, rows), min_documents=min_documents)
    assert collect_sorted_rows(
        result, "doc_id", "text", "n_lines", "n_dropped", "lines"
    ) == sort_rows(expected_dedup_rows(rows, min_documents))


def test_case_folding_merges_only_ascii_letters(spark):
    characters = [
        (chr(code_point),)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    folded_df = create_local_df(spark, characters, "text string").select(
        fold_ascii_case(F.col("text"))
    )
    assert folded_df.distinct().count() == len(characters) - 26


def test_job_matches_sql(spark, data_dir):
    assert_matches_sql(
        jobs.shared_lines(spark, data_dir), jobs_sql.DUPLICATE_LINES, data_dir
    )
