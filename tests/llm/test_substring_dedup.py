import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from cohortcast.llm import induced_sort, jobs, substring_dedup
from cohortcast.llm.disk_queue import DiskQueue, SpillConfig, SpillableArray
from cohortcast.llm.induced_sort import iter_sorted_suffixes
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    sort_rows,
    prose,
    collect_sorted_rows,
    sha256,
)


def brute_force_substring_dedup(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    substring_counts = Counter(
        text[start : start + min_length]
        for text in texts
        for start in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if substring_counts[text[start : start + min_length]] > 1:
                duplicate_mask[start : start + min_length] = b"x" * min_length
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", duplicate_mask)
        ]
        retained_parts = [
            text[run.start() : run.end()] for run in re.finditer(b"\0+", duplicate_mask)
        ]
        yield doc_id, spans, b"".join(retained_parts), "".join(
            part.decode(errors="ignore") for part in retained_parts
        )


def assert_dedup_matches_brute_force(spark, rows, min_length, **kwargs):
    result = substring_dedup.find_repeated_substrings(
        documents(spark, rows), min_length, **kwargs
    )
    assert collect_sorted_rows(
        result, "doc_id", "spans", "kept", "kept_text"
    ) == sort_rows(brute_force_substring_dedup(rows, min_length))


def test_queue_is_stable_across_memory_and_disk(tmp_path):
    queue = DiskQueue(SpillConfig(str(tmp_path), memory_bytes=200, block=16))
    rng = random.Random(0)
    pushed = []
    for _ in range(200):
        priority, records = rng.randrange(-3, 9), len(pushed) + np.arange(
            rng.randint(1, 40)
        )
        queue.push(priority, records)
        pushed += [(priority, record) for record in records]
        assert queue.held <= 200
    assert [
        (priority, record) for priority, records in queue.drain() for record in records
    ] == sorted(pushed)
    assert not os.listdir(tmp_path)


def test_suffix_order_and_lcp_match_naive_sort(tmp_path):
    rng = random.Random(1)
    for trial in range(120):
        text = bytes(
            rng.choices(
                range(rng.choice([1, 2, 3, 30, 256])),
                k=rng.choice([0, 1, 2, 5, 20, 150]),
            )
        )
        text = text * 3 + text[:5] if trial % 3 == 0 else text
        max_lcp = rng.choice([1, 3, 200])
        spill = SpillConfig(
            str(tmp_path), rng.choice([64, 10**6]), 1 << rng.randint(3, 9)
        )
        order = sorted(range(len(text)), key=lambda start: text[start:], reverse=True)
        lcp = [
            len(os.path.commonprefix([text[a:], text[b:]])[:max_lcp])
            for a, b in zip(order, [len(text), *order])
        ]
        blocks = iter_sorted_suffixes(
            SpillableArray(spill, np.uint8, [np.frombuffer(text, np.uint8)]), max_lcp
        )
        assert [pair for block in blocks for pair in zip(*block)] == list(
            zip(order, lcp)
        )


def test_sorts_runs_longer_than_tuple_symbol_buffer(tmp_path):
    text = b"".join(
        bytes([*range(peak), *range(peak, 0, -1)]) + b"a" * peak
        for peak in (30, 7, 8, 9, 30, 120)
    )
    shard = SpillableArray(
        SpillConfig(str(tmp_path), 64, 16), np.uint8, [np.frombuffer(text, np.uint8)]
    )
    actual = np.concatenate(
        [positions for positions, _ in iter_sorted_suffixes(shard, 200)]
    )
    assert actual.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )


def test_induction_passes_read_symbols_from_tuples():
    words = random.Random(0).choices(
        ["to", "be", "or", "not", "that", "is", "it"], k=400
    )
    text = np.frombuffer(
        " ".join(words).encode() + bytes(induced_sort.PADDING), np.uint8
    )
    level = induced_sort._Level(text, np.arange(256), 0, 200, SpillConfig())
    lms_suffixes, level.text = list(level._sorted_valleys()), None
    actual = np.concatenate(
        [
            tuples["position"]
            for tuples in level._induce(lms_suffixes, with_prefixes=False)
        ]
    )
    assert actual.tolist() == sorted(
        range(level.size), key=lambda start: text[start:].tobytes(), reverse=True
    )


def test_suffix_sort_peak_memory_is_below_shard_size(tmp_path):
    half = np.random.default_rng(0).integers(4, size=1_500_000, dtype=np.uint8)
    shard = SpillableArray(
        SpillConfig(str(tmp_path), memory_bytes=1 << 17, block=1 << 12),
        np.uint8,
        [half, half],
    )
    tracemalloc.start()
    n_repeats = sum(
        np.count_nonzero(lcp == 200) for _, lcp in iter_sorted_suffixes(shard, 200)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_repeats == len(half) - 199
    assert peak_bytes < 2 * len(half)


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [], [(1, prose(1))]], ids=["odd", "empty", "clean"]
)
def test_edge_cases_match_brute_force(spark, rows):
    assert_dedup_matches_brute_force(spark, rows, 200)


def test_min_length_is_inclusive_and_matches_do_not_cross_document_boundaries(spark):
    passage = "".join(random.Random(0).choices("abcdefgh", k=900))
    rows = [
        (1, f"x{passage[:200]}x{passage[200:399]}x"),
        (2, f"y{passage[:200]}y{passage[200:399]}y"),
        (3, passage[400:550]),
        (4, passage[550:700]),
        (5, passage[400:700]),
        (6, f"é{passage[700:]}é ũ{passage[700:]}è"),
        (7, "z" * 200),
        (8, "w" * 201),
    ]
    assert_dedup_matches_brute_force(spark, rows, 200)


@pytest.mark.parametrize("width", [6, 200])
def test_common_passages_are_resharded_and_spilled_without_loss(
    spark, as_if_large, tmp_path, width
):
    footer = prose(0, 50)
    rows = [(n, f"{prose(n, 30)} {footer} {prose(-n, n % 30)}") for n in range(1, 60)]
    rows += [(100 + n, apply_random_edits(prose(99, 200), n, 2)) for n in range(12)]
    assert_dedup_matches_brute_force(
        spark,
        rows,
        width,
        shard_bytes=4000,
        spill=SpillConfig(str(tmp_path), 2000, 1024),
    )


def test_full_queue_without_spill_directory_raises_memory_error():
    with pytest.raises(MemoryError, match="mounted folder"):
        DiskQueue(SpillConfig(memory_bytes=200)).push(0, np.arange(26))


def test_job_spills_to_configured_directory(spark, small_dir, tmp_path):
    spark.conf.set(substring_dedup.SPILL_FOLDER_SETTING, str(tmp_path / "not-mounted"))
    try:
        with pytest.raises(PySparkException, match="not-mounted"):
            jobs.repeated_substrings(
                spark, small_dir, spill=SpillConfig(memory_bytes=4000)
            )
    finally:
        spark.conf.unset(substring_dedup.SPILL_FOLDER_SETTING)


@pytest.mark.parametrize(
    "spill",
    [SpillConfig(), SpillConfig(memory_bytes=4000)],
    ids=["in memory", "on disk"],
)
def test_job_matches_brute_force(spark, small_dir, spill):
    table = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    rows = list(zip(table["doc_id"], table["text"]))
    sizes = [len(text.encode()) for text in table["text"]]
    deduped = zip(sizes, brute_force_substring_dedup(rows, 200))
    expected = [
        (doc_id, size, size - len(retained), len(spans), sha256(retained))
        for size, (doc_id, spans, retained, _) in deduped
    ]
    assert collect_sorted_rows(
        jobs.repeated_substrings(spark, small_dir, spill=spill), "*"
    ) == sort_rows(expected)
