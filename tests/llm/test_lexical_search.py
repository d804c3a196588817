import math
from collections import Counter

import numpy as np
import pytest

from cohortcast.llm import jobs, jobs_sql, lexical_search, presence_masks
from cohortcast.llm.lexical_search import Bm25, search
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_benchmark_df,
    documents,
    id_order,
    sort_rows,
    tokenize_words,
    prose,
    collect_sorted_rows,
)

ROWS = [
    *EDGE_CASE_ROWS,
    *[(100 + n, prose(n % 40, 5 + n % 40)) for n in range(120)],
    *[(300 - n, "tie") for n in range(60)],
]
QUERIES = [
    (1, prose(4, 12)),
    (1, prose(4, 12)),
    (2, prose(5)),
    (None, prose(6, 30).upper()),
    (3, "TIE tie ka"),
    (4, "漢字 ΣΑΣ σας"),
    (5, None),
    (6, "unheard"),
    (7, prose(9, 3000)),
]


def brute_force_ranking(rows, queries, k, scoring):
    """Score every document with BM25 and yield the top k results for each query."""
    doc_stats = [
        (doc_id, Counter(word[0] for word in tokenize_words(text)))
        for doc_id, text in rows
    ]
    doc_stats = [
        (doc_id, term_freqs, term_freqs.total())
        for doc_id, term_freqs in doc_stats
        if term_freqs
    ]
    doc_freqs = Counter(term for _, term_freqs, _ in doc_stats for term in term_freqs)
    n_terms = sum(doc_len for *_, doc_len in doc_stats)
    for item_id, text in queries:
        terms, scores = [word[0] for word in tokenize_words(text)], []
        for doc_id, term_freqs, doc_len in doc_stats:
            length_norm = (
                100
                - scoring.b_percent
                + scoring.b_percent * doc_len * len(doc_stats) // n_terms
            )
            score = sum(
                math.floor(
                    1000
                    * math.log((2 * len(doc_stats) + 2) / (2 * doc_freqs[term] + 1))
                )
                * (
                    10**9
                    * term_freqs[term]
                    // (1000 * term_freqs[term] + scoring.k1_tenths * length_norm)
                )
                for term in terms
                if term in term_freqs
            )
            scores += [(doc_id, score)] if score else []
        top_k = sorted(scores, key=lambda hit: (-hit[1], id_order(hit[0])))[:k]
        yield from ((item_id, rank, *hit) for rank, hit in enumerate(top_k, start=1))


@pytest.mark.parametrize(
    "rows, queries, k, scoring, block_bytes",
    [
        (ROWS, QUERIES, 10, Bm25(), 1 << 20),
        (ROWS, QUERIES, 3, Bm25(12, 100), 2000),
        (ROWS, [], 10, Bm25(), 1 << 20),
        ([], QUERIES, 10, Bm25(), 1 << 20),
    ],
    ids=["odd rows", "other settings in blocks", "no queries", "no documents"],
)
def test_matches_brute_force(
    spark, monkeypatch, rows, queries, k, scoring, block_bytes
):
    monkeypatch.setattr(lexical_search, "SHARD_DOCUMENTS", 16)
    result = search(
        documents(spark, rows).coalesce(2),
        make_benchmark_df(spark, queries),
        k,
        scoring,
        block_bytes,
    )
    assert collect_sorted_rows(result, "*") == sort_rows(
        brute_force_ranking(rows, queries, k, scoring)
    )


@pytest.fixture(scope="module")
def impacts():
    """Return a document-term impact matrix with a few very common terms, many rare terms and frequent ties."""
    rng = np.random.default_rng(0)
    return (rng.random((3001, 150)) < 0.9 / np.arange(1, 151)) * rng.integers(
        5, 9, (3001, 150)
    )


@pytest.mark.parametrize(
    "n_terms, mask_bits", [(1, 1 << 21), (12, 1 << 21), (150, 1 << 21), (150, 20_000)]
)
def test_shard_search_returns_top_k_with_ties(impacts, monkeypatch, n_terms, mask_bits):
    monkeypatch.setattr(presence_masks, "MASK_BITS", mask_bits)
    shard = presence_masks.IndexShard(
        len(impacts), *np.nonzero(impacts), impacts[impacts > 0]
    )
    terms = np.linspace(0, 149, n_terms).astype(int)
    result = shard.search(terms, terms + 1, 10)
    scores = impacts[:, terms] @ (terms + 1)
    assert (
        sorted(result.documents)
        == np.flatnonzero(scores >= np.sort(scores)[-10]).tolist()
    )
    assert result.scores.tolist() == scores[result.documents].tolist()


def test_shard_search_prunes_most_matching_documents(impacts):
    shard = presence_masks.IndexShard(
        len(impacts), *np.nonzero(impacts), impacts[impacts > 0]
    )
    terms = np.arange(0, 150, 7)
    assert (
        shard.search(terms, terms + 1, 10).n_evaluated
        < 0.05 * impacts[:, terms].any(axis=1).sum()
    )


def test_length_norms_do_not_overflow_on_large_corpus():
    assert Bm25().impacts(
        np.array([1]), np.array([10**7]), 10**12, 10**19 // 2
    ).tolist() == [10**9 // 2400]


def test_job_matches_sql(spark, data_dir):
    assert_matches_sql(
        jobs.ranked_documents(spark, data_dir), jobs_sql.RANKED_DOCUMENTS, data_dir
    )
