import time
from collections import defaultdict
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortcast.llm import decontamination, jobs, jobs_sql
from cohortcast.llm.corpus import iter_item_blocks, sanitized_text
from cohortcast.llm.decontamination import (
    ItemMatcher,
    ContaminationThresholds,
    decontaminate,
    find_contamination,
)
from cohortcast.llm.suffix_automaton import SuffixAutomaton
from cohortcast.llm.window_screen import might_contain_window
from cohortcast.runtime import materialize
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_benchmark_df,
    documents,
    sort_rows,
    tokenize_words,
    prose,
    collect_sorted_rows,
)

QUESTION = "Which of the twelve harbour towns of Ümea holds the longest winter market?"
ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (10, "Quiz: " + QUESTION),
    (2, " ".join(prose(4).split()[20:45])),
    (2, prose(8, 60_000)[-400:]),
    (3, "ab ab ab"),
    (4, "漢字"),
    (5, None),
    (6, " ,. "),
    (None, prose(6)),
    (7, "one two three four five six seven eight"),
]
ROWS = [
    *EDGE_CASE_ROWS,
    (
        20,
        f"Before. {QUESTION.replace('twelve', 'TWELVE').replace(' holds', ',\nholds')} After.",
    ),
    (21, QUESTION.replace("Ü", "ü")),
    (22, " ".join(QUESTION.split()[:9])),
    (23, " ".join(QUESTION.split()[9:])),
    (24, "two three four five; ab ab, one two three four five six seven eight"),
]


def normalized_words(text):
    return tuple(word[0] for word in tokenize_words(text))


def expected_contamination(text, items, limits):
    """Return the word count, contaminated word count, matched item IDs and clean text by brute-force n-gram lookup."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in (
        (item_id, normalized_words(item)) for item_id, item in items
    ):
        width = limits.window(len(words))
        for start in range(len(words) - width + 1) if words else ():
            item_ids_by_ngram[words[start : start + width]].add(item_id)
    words = normalized_words(text)
    hit_positions = set()
    matched_ids = set()
    for width in set(map(len, item_ids_by_ngram)):
        for start in range(len(words) - width + 1):
            if words[start : start + width] in item_ids_by_ngram:
                hit_positions.update(range(start, start + width))
                matched_ids |= item_ids_by_ngram[words[start : start + width]]
    text_bytes = bytearray((text or "").encode())
    word_matches = tokenize_words(text)
    for is_hit, run in groupby(reversed(range(len(words))), hit_positions.__contains__):
        if is_hit:
            run = list(run)
            del text_bytes[word_matches[run[-1]].start() : word_matches[run[0]].end()]
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids - {None}),
        text_bytes.decode(),
    )


@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=30))
def test_automaton_tracks_longest_match(items, text):
    automaton = SuffixAutomaton(item.encode() for item in items)
    expected = [
        max(
            size
            for size in range(end + 1)
            if any(text[end - size : end] in item for item in ["", *items])
        )
        for end in range(1, len(text) + 1)
    ]
    assert [length for _, length in automaton.stream(text.encode())] == expected
    assert len(automaton.links) <= 2 * sum(map(len, items)) + 1


SENTENCES = st.lists(st.sampled_from(["a", "A", "b", "é"]), max_size=14).map(" ".join)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(SENTENCES, max_size=5),
    SENTENCES,
    st.integers(1, 6),
    st.sampled_from([0.3, 0.7, 1.0]),
)
def test_mixed_width_windows_match_brute_force(
    item_texts, text, min_words, min_coverage
):
    items = list(enumerate(item_texts))
    limits = ContaminationThresholds(min_words, min_coverage)
    table = pa.table(
        {
            "item_id": pa.array(range(len(item_texts)), pa.int64()),
            "text": pa.array(item_texts, pa.string()),
        }
    )
    (result,) = (
        ItemMatcher(table, limits)
        .scan(pa.array([{"text": text, "spans": []}]))
        .to_pylist()
    )
    n_hit = sum(span["end_word"] - span["first_word"] for span in result["spans"])
    assert (
        result["n_words"],
        n_hit,
        sorted(result["item_ids"]),
    ) == expected_contamination(text, items, limits)[:3]


@pytest.mark.parametrize(
    "rows, items, limits, block_bytes",
    [
        (ROWS, ITEMS, ContaminationThresholds(), 1 << 20),
        (ROWS, ITEMS, ContaminationThresholds(13, 0.5), 1200),
        (ROWS, [], ContaminationThresholds(), 1 << 20),
        (ROWS, [(1, None), (2, " ,. ")], ContaminationThresholds(), 1),
        ([], ITEMS, ContaminationThresholds(), 1 << 20),
        ([], ITEMS[:2], ContaminationThresholds(), 1),
    ],
    ids=[
        "odd rows",
        "coverage in blocks",
        "no items",
        "wordless blocks",
        "no documents",
        "no documents for blocks",
    ],
)
def test_matches_brute_force(spark, rows, items, limits, block_bytes):
    result = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items), limits, block_bytes
    )
    expected = [
        (doc_id, *expected_contamination(text, items, limits), "extra")
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        result, "doc_id", "n_words", "n_hit", "item_ids", "clean_text", "found"
    ) == sort_rows(expected)


def test_repetitive_item_is_matched_in_linear_time():
    matcher = ItemMatcher(
        pa.table({"item_id": [1], "text": ["ha " * 20_000]}), ContaminationThresholds()
    )
    start_time = time.process_time()
    (result,) = matcher.scan(
        pa.array([{"text": "ha " * 40_000, "spans": []}])
    ).to_pylist()
    assert time.process_time() - start_time < 10
    assert (
        result["longest_match"],
        [span["end_word"] for span in result["spans"]],
    ) == (20_000, [40_000])


@pytest.mark.parametrize("max_bytes", [8, 1 << 20], ids=["crowded", "roomy"])
def test_prefilter_has_no_false_negatives(spark, max_bytes):
    limits = ContaminationThresholds(6, 0.7)
    is_candidate = might_contain_window(
        sanitized_text(), make_benchmark_df(spark, ITEMS), limits.window, max_bytes
    )
    skipped_texts = [
        row.text
        for row in documents(spark, ROWS).filter(~is_candidate).select("text").collect()
    ]
    assert not any(
        expected_contamination(text, ITEMS, limits)[1] for text in skipped_texts
    )
    assert bool(skipped_texts) == (max_bytes > 8)


def test_later_blocks_skip_most_clean_documents(spark, data_dir, monkeypatch):
    docs, items = (
        spark.read.parquet(f"{data_dir}/{table}.parquet")
        for table in ("documents", "benchmark")
    )
    columns = ("doc_id", "n_hit", "n_words", "longest_match", "item_ids", "clean_text")
    row_counts = []
    single_block_rows = collect_sorted_rows(find_contamination(docs, items), *columns)

    def materialize_and_count(df):
        row_counts.append((materialized_df := materialize(df)).count())
        return materialized_df

    monkeypatch.setattr(decontamination, "materialize", materialize_and_count)
    half_item_bytes = items.selectExpr("sum(octet_length(text)) div 2").first()[0]
    assert (
        collect_sorted_rows(
            find_contamination(docs, items, block_bytes=half_item_bytes), *columns
        )
        == single_block_rows
    )
    n_contaminated = sum(n_hit > 0 for _, n_hit, *_ in single_block_rows)
    assert len(row_counts) > 2 and 0 < n_contaminated <= max(
        row_counts
    ) < n_contaminated + 0.01 * len(single_block_rows)


def test_reports_longest_match_and_string_item_ids(spark):
    items = make_benchmark_df(spark, [("b", QUESTION), ("a", QUESTION[6:])], "string")
    result = find_contamination(documents(spark, ROWS[-5:-3]), items)
    assert collect_sorted_rows(result, "doc_id", "longest_match", "item_ids") == [
        (20, 13, ["a", "b"]),
        (21, 0, []),
    ]


def test_removes_matched_spans_and_drops_mostly_contaminated_documents(spark):
    docs = documents(
        spark, [(1, f"{prose(1)} {QUESTION}"), (2, f"Note: {QUESTION}"), (3, None)]
    )
    clean_df = decontaminate(docs, make_benchmark_df(spark, ITEMS[:1]))
    assert clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text", "spans") == [
        (1, f"{prose(1)} ?", "extra"),
        (3, "", "extra"),
    ]


def test_blocks_respect_size_limit_and_include_all_rows(spark):
    rows = [*[(n % 3, "x" * 68) for n in range(9)], (9, "y" * 5000)]
    blocks = [
        block.to_pylist()
        for block in iter_item_blocks(make_benchmark_df(spark, rows), 400)
    ]
    assert sort_rows(
        tuple(row.values()) for block in blocks for row in block
    ) == sort_rows(rows)
    assert all(
        len(block) == 1 or sum(len(row["text"]) for row in block) <= 400
        for block in blocks
    )


def test_job_matches_sql(spark, data_dir):
    assert_matches_sql(
        jobs.benchmark_contamination(spark, data_dir),
        jobs_sql.BENCHMARK_CONTAMINATION,
        data_dir,
    )
