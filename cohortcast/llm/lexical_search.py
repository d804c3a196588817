"""Exact BM25 ranking of documents for a set of queries, using integer scores.

A single pass computes each document's length and query term frequencies, and corpus statistics are aggregated from
that table. Each task then searches its partition using presence masks and maintains a running top-k across shards,
so only ``k`` rows per query and task are shuffled regardless of how common a term is.
Queries are processed in blocks of bounded size, repeating these steps for each block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.llm.batches import (
    lengths_to_offsets,
    lists,
    map_slices,
    offsets_to_parent_indices,
    iter_bounded_slices,
    to_struct_array,
)
from cohortcast.llm.corpus import iter_item_blocks, sanitized_text
from cohortcast.llm.presence_masks import IndexShard
from cohortcast.llm.words import extract_normalized_words
from cohortcast.operators.joins import union_all
from cohortcast.runtime import materialize, materialize_step

BLOCK_BYTES = 1 << 20
COUNTING_BYTES = 2 << 20
SHARD_DOCUMENTS = 8192
SHARD_POSTINGS = 1 << 20
BITMAP_BYTES = 32 << 20


@dataclass(frozen=True)
class Bm25:
    """BM25 with saturation ``k1`` in tenths and length normalisation ``b`` in hundredths (Robertson et al., 1994).

    Scores are sums of integers, so they are independent of summation order and ties are exact.
    """

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must be from 0 to 100"
            )

    @staticmethod
    def weight(doc_freq: int, n_documents: int) -> int:
        """Return a term's inverse document frequency, scaled by 1000."""
        return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1)))

    def impacts(
        self,
        counts: np.ndarray,
        doc_lengths: np.ndarray,
        n_documents: int,
        n_terms: int,
    ) -> np.ndarray:
        """Return saturated term frequencies, scaled by 10**6, for the given term ``counts`` and ``doc_lengths``."""
        unique_lengths, inverse = np.unique(doc_lengths, return_inverse=True)
        # Use Python integers because the product can overflow 64 bits in a large corpus.
        norms = [
            100 - self.b_percent + self.b_percent * n * n_documents // n_terms
            for n in unique_lengths.tolist()
        ]
        return (
            10**9
            * counts
            // (1000 * counts + self.k1_tenths * np.array(norms)[inverse])
        )


def _count_terms(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return the ``length``, in-vocabulary ``terms`` and term ``counts`` of each document with at least one word."""
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_batch_terms(texts: pa.Array) -> pa.Array:
        words = extract_normalized_words(texts)
        term_ids = words.numbers(broadcast_vocabulary.value)
        in_vocabulary = term_ids >= 0
        doc_term_keys, counts = np.unique(
            offsets_to_parent_indices(words.bounds)[in_vocabulary] << 32
            | term_ids[in_vocabulary],
            return_counts=True,
        )
        offsets = np.searchsorted(doc_term_keys >> 32, np.arange(len(texts) + 1))
        terms, counts = (
            lists(values.astype(np.int32), offsets)
            for values in (doc_term_keys, counts)
        )
        return to_struct_array(length=np.diff(words.bounds), terms=terms, counts=counts)

    counts_col = map_slices(
        sanitized_text(),
        count_batch_terms,
        "length long, terms array<int>, counts array<int>",
        COUNTING_BYTES,
    )
    term_counts = docs.select(F.col("doc_id").cast("long"), counts_col.alias("counted"))
    return term_counts.select("doc_id", "counted.*").filter("length > 0")


def _build_shards(
    batches: Iterator[pa.RecordBatch],
    max_documents: int,
    scoring: Bm25,
    n_documents: int,
    n_terms: int,
) -> Iterator[tuple[pa.Array, IndexShard]]:
    """Split a partition into index shards of bounded size and yield each with its document ids."""
    for batch in batches:
        sizes = pc.list_value_length(batch["terms"]).to_numpy()
        for shard_slice in iter_bounded_slices(
            lengths_to_offsets(np.maximum(sizes, SHARD_POSTINGS // max_documents)),
            SHARD_POSTINGS,
        ):
            rows, doc_indices = batch[shard_slice], offsets_to_parent_indices(
                lengths_to_offsets(sizes[shard_slice])
            )
            terms, counts = (
                rows[name].flatten().to_numpy().astype(np.int64)
                for name in ("terms", "counts")
            )
            impacts = scoring.impacts(
                counts, rows["length"].to_numpy()[doc_indices], n_documents, n_terms
            )
            yield rows["doc_id"], IndexShard(len(rows), doc_indices, terms, impacts)


def _search_block(docs: DataFrame, block: pa.Table, k: int, scoring: Bm25) -> DataFrame:
    spark = docs.sparkSession
    words = extract_normalized_words(block["text"].combine_chunks())
    vocabulary = pc.unique(words.spellings)
    term_counts = materialize(_count_terms(docs, vocabulary))
    n_documents, n_terms = term_counts.agg(F.count("*"), F.sum("length")).first()
    weights = np.zeros(len(vocabulary), dtype=np.int64)
    for term, doc_freq in (
        term_counts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    ):
        weights[term] = scoring.weight(doc_freq, n_documents)

    term_ids = words.numbers(vocabulary)
    query_term_counts = (
        np.unique(term_ids[start:end], return_counts=True)
        for start, end in pairwise(words.bounds)
    )
    queries = spark.sparkContext.broadcast(
        [(terms, weights[terms] * counts) for terms, counts in query_term_counts]
    )
    max_documents = min(SHARD_DOCUMENTS, 8 * BITMAP_BYTES // (len(vocabulary) + 1) + 1)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One array per query. Each column is (-score, id is null, id), so the best hit sorts first.
        top_k = [np.empty((3, 0), dtype=np.int64)] * len(queries.value)
        for ids, shard in _build_shards(
            batches, max_documents, scoring, n_documents, n_terms
        ):
            id_sort_keys = np.array(
                [
                    ids.is_null().to_numpy(zero_copy_only=False),
                    ids.fill_null(0).to_numpy(),
                ]
            )
            for query_index, (terms, term_weights) in enumerate(queries.value):
                top_hits = top_k[query_index]
                shard_hits = shard.search(
                    terms,
                    term_weights,
                    k,
                    -top_hits[0, -1] if top_hits.shape[1] == k else 1,
                )
                candidates = np.hstack(
                    [
                        top_hits,
                        np.vstack(
                            [-shard_hits.scores, id_sort_keys[:, shard_hits.documents]]
                        ),
                    ]
                )
                top_k[query_index] = candidates[:, np.lexsort(candidates[::-1])[:k]]
        if top_k:
            neg_scores, id_is_null, ids = np.hstack(top_k)
            query_indices = offsets_to_parent_indices(
                lengths_to_offsets([top_hits.shape[1] for top_hits in top_k])
            )
            yield pa.record_batch(
                {
                    "query": query_indices,
                    "doc_id": pa.array(ids, mask=id_is_null > 0),
                    "score": -neg_scores,
                }
            )

    candidates = term_counts.filter("size(terms) > 0").mapInArrow(
        search_partition, "query long, doc_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    )
    item_id_lookup = spark.createDataFrame(
        pa.table({"query": np.arange(len(block)), "item_id": block["item_id"]})
    )
    ranked = candidates.withColumn("rank", rank).filter(F.col("rank") <= k)
    return ranked.join(F.broadcast(item_id_lookup), "query").select(
        "item_id", "rank", "doc_id", "score"
    )


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the top ``k`` documents for each row of ``queries``, a table of ``item_id`` and ``text``.

    The result has ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``, for positive scores only; other columns
    are dropped. Terms are runs of ASCII letters, digits and non-ASCII characters, matched ignoring ASCII case.
    Repeated query terms count once per occurrence. Ties are broken by ascending id, with nulls last.

    Null and empty texts have no terms: such documents are excluded from corpus statistics, and such queries return
    no rows. Duplicate rows are treated as separate documents or queries, and empty input gives an empty result.
    Counting the terms of a long text takes about ten times its size in memory.
    """
    if k < 1:
        raise ValueError("k must be positive")
    blocks = iter_item_blocks(queries, block_bytes)
    return union_all(
        [materialize_step(_search_block, docs, block, k, scoring) for block in blocks]
    )
