import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortcast.llm import jobs, jobs_sql
from cohortcast.llm.fill_in_middle import (
    InfillingConfig,
    fill_in_middle,
    restore_original_text,
)
from cohortcast.llm.skip_list import IndexableSkipList
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    collect_sorted_rows,
    sha256,
)

ROWS = [
    *EDGE_CASE_ROWS,
    (20, "holds a <M> marker"),
    *[(100 + n, "<<P<S>"[:5] + "M>é😀 e\u0301\n\n two  words\r\n<") for n in range(60)],
    *[(200 + n, "😀") for n in range(20)],
]
UNIT_SPLITTERS = {
    "code_point": list,
    "word": lambda text: re.split(r"(?<=\s)(?=\S)", text),
    "line": lambda text: re.split(r"(?<=\n)(?!\Z)", text),
}


def expected_fim_output(doc_id, text, config):
    units = UNIT_SPLITTERS[config.unit](text) if text else []
    digest = sha256(f"{config.seed}:{'' if doc_id is None else doc_id}".encode())
    hashes = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if (
        not units
        or any(marker in text for marker in config.markers.values())
        or hashes[2] % 100 >= config.percent
    ):
        return len(units), "plain", None, None, text or ""
    middle_start, middle_end = sorted(value % (len(units) + 1) for value in hashes[:2])
    prefix, middle, suffix = map(
        "".join,
        (units[:middle_start], units[middle_start:middle_end], units[middle_end:]),
    )
    segments = [config.prefix_marker + prefix, config.suffix_marker + suffix]
    form, segments = (
        ("spm", segments[::-1])
        if hashes[3] % 100 < config.suffix_first_percent
        else ("psm", segments)
    )
    return (
        len(units),
        form,
        len(prefix),
        len(middle),
        "".join([*segments, config.middle_marker, middle]),
    )


@given(st.lists(st.integers(0, 40), max_size=400), st.integers(0, 99))
def test_skip_list_returns_prefix_sum_for_every_rank(lengths, seed):
    skip_list = IndexableSkipList(np.array(lengths, dtype=np.int32), seed)
    assert (
        skip_list.code_points_before(np.arange(len(lengths) + 1)).tolist()
        == np.cumsum([0, *lengths]).tolist()
    )
    with pytest.raises(IndexError):
        skip_list.code_points_before(np.array([len(lengths) + 1]))


def test_skip_list_levels_get_sparser_and_span_full_text():
    levels = IndexableSkipList(np.full(100_000, 3)).lanes
    assert 4 <= len(levels) <= 9 and len(levels[1].units) < 15_000
    assert {(level.units.sum(), level.code_points.sum()) for level in levels} == {
        (100_001, 300_000)
    }


@pytest.mark.parametrize(
    "rows, infilling",
    [
        (ROWS, InfillingConfig()),
        (ROWS, InfillingConfig("word", 100, 50, 7, "[pre]", "[suf]", "[mid]")),
        (ROWS, InfillingConfig("line")),
        ([], InfillingConfig()),
    ],
    ids=["code points", "words", "lines", "empty"],
)
def test_matches_brute_force_and_round_trips(spark, rows, infilling):
    result = fill_in_middle(documents(spark, rows), infilling)
    result = result.withColumn(
        "restored", restore_original_text(F.col("output"), F.col("form"), infilling)
    )
    columns = (
        "doc_id",
        "n_units",
        "form",
        "prefix_chars",
        "middle_chars",
        "output",
        "restored",
        "cuts",
    )
    expected = [
        (doc_id, *expected_fim_output(doc_id, text, infilling), text or "", "extra")
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(result, *columns) == sort_rows(expected)


@pytest.mark.parametrize(
    "change", [{"unit": "page"}, {"prefix_marker": "<S>"}, {"middle_marker": "##"}]
)
def test_rejects_invalid_config(change):
    with pytest.raises(ValueError):
        InfillingConfig(**change)


def test_job_matches_sql(spark, data_dir):
    assert_matches_sql(
        jobs.infilling_examples(spark, data_dir), jobs_sql.INFILLING_EXAMPLES, data_dir
    )
