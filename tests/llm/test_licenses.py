import random
import re
import time

from cohortcast.llm import jobs, jobs_sql
from cohortcast.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate
from cohortcast.llm.licenses import compute_idf, scan_licenses
from cohortcast.runtime import materialize
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    tokenize_words,
    prose,
    collect_sorted_rows,
)

# Synthetic license notices, some deliberately malformed.
EXPECTED_NOTICES = {
    "CC BY-NC": [(0, "cc-by-nc")],
    "cc cc by nc by nc cc_by\nNC": [(1, "cc-by-nc"), (6, "cc-by-nc")],
    "the MIT license under the MIT license": [(3, "mit")],
    "MIT license; under a MIT license; underthe mit license; under the MIT licenseé": [],
    "Apache License, Version 20 or apache license version": [],
    prose(1, 50_000) + " Apache License, Version 2.0": [(50_000, "apache-2")],
    "x Permission is hereby granted, free of charge, to each and any person obtaining a copy of "
    "this software and associated documentation": [(1, "mit")],
    "Permission is hereby refused, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files": [],
}


def test_matches_each_notice_once_and_requires_key_phrases(spark):
    scanned = scan_licenses(
        documents(spark, list(enumerate(EXPECTED_NOTICES)))
    ).collect()
    assert {
        row.text: [(match.start, match.label) for match in row.matches]
        for row in scanned
    } == EXPECTED_NOTICES
    assert 0.7 < min(match.score for row in scanned for match in row.matches) < 1


def test_each_template_fully_matches_its_own_text(spark):
    rows = [
        (index, f"see: {template.wording}.")
        for index, template in enumerate(BASE_PHRASES + NOTICES)
    ]
    for row in scan_licenses(documents(spark, rows)).collect():
        assert [
            (match.template, match.start, match.score) for match in row.matches
        ] == [(row.doc_id, 1, 1.0)]


def test_preserves_columns_and_counts_words_on_edge_cases(spark):
    word_pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    expected = [
        (doc_id, len(word_pattern.findall(text or "")), [], "extra")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    scanned = scan_licenses(documents(spark, EDGE_CASE_ROWS))
    assert collect_sorted_rows(
        scanned, "doc_id", "n_words", "matches", "words"
    ) == sort_rows(expected)
    assert scan_licenses(documents(spark, [])).collect() == []


def test_computes_idf_from_corpus_and_supports_non_ascii_templates(spark):
    docs = documents(spark, [(1, "Licença Pública"), (2, "licença licença")])
    templates = [LicenseTemplate("x", "licença pública")]
    common_idf, rare_idf = compute_idf(docs, templates).values()
    assert rare_idf > common_idf == 1
    assert collect_sorted_rows(
        scan_licenses(docs, templates), "doc_id", "matches.label"
    ) == [(1, ["x"]), (2, [])]


def test_base_phrases_match_brute_force_on_random_texts(spark):
    rng = random.Random(0)
    phrases = [
        [word[0] for word in tokenize_words(phrase.wording)] for phrase in BASE_PHRASES
    ]
    parts = [
        "under the",
        "MIT",
        "license",
        "Apache License",
        "version 2",
        "cc",
        "by",
        "NC",
        "by-nc",
        "mit license",
    ]
    rows = [
        (n, "".join(rng.choice(parts) + rng.choice(["", *"  \n_."]) for _ in range(n)))
        for n in range(300)
    ]

    def find_phrase_matches(text):
        words = [word[0] for word in tokenize_words(text)]
        starts = range(len(words))
        return [
            (start, n)
            for start in starts
            for n, phrase in enumerate(phrases)
            if words[start : start + len(phrase)] == phrase
        ]

    scanned = scan_licenses(documents(spark, rows), BASE_PHRASES).collect()
    assert all(
        [(match.start, match.template) for match in row.matches]
        == find_phrase_matches(row.text)
        for row in scanned
    )
    assert len(scanned) == len(rows) and sum(len(row.matches) for row in scanned) > 500


def test_scans_document_with_many_notices_within_time_limit(spark):
    start_time = time.monotonic()
    docs = materialize(documents(spark, [(1, "under the MIT license " * 100_000)]))
    assert scan_licenses(docs).selectExpr("matches.start").first()[0] == list(
        range(0, 400_000, 4)
    )
    assert time.monotonic() - start_time < 60


def test_job_matches_sql(spark, data_dir):
    result = jobs.license_notices(spark, data_dir)
    assert_matches_sql(
        result.drop("labels", "score"), jobs_sql.BASE_LICENSE_PHRASES, data_dir
    )
    rows = result.collect()
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
    assert all(row.score == bool(row.labels) for row in rows) and any(
        row.labels == "gpl-3" for row in rows
    )
