"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

A few words can make a long text toxic, so the features are the presence of words and word stems. Corpus-wide document
frequencies are computed for every term shared by confirmed examples, and terms that occur mostly in toxic documents
become candidates. A candidate is selected if it is statistically significant on its own, or if it recurs among the
examples that contain no significant term. A linear classifier is then fitted on the selected terms by non-negative
positive-unlabelled learning.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.batches import (
    to_byte_buffer,
    lists,
    map_slices,
    offsets_to_parent_indices,
    iter_bounded_slices,
)
from cohortcast.llm.corpus import sanitized_text
from cohortcast.llm.pu_learning import (
    BackwardFn,
    TrainingConfig,
    sample_examples,
    minimise_risk,
    sigmoid,
)
from cohortcast.llm.words import (
    PREFIX_BYTE_MASKS,
    distinct_per_text,
    mix64,
    split_words,
)
from cohortcast.runtime import collect_model, materialize, release, short_lived_shuffles

STEM_BYTES = (4, 5, 6, 7, 8)
COUNTING_BYTES = 2 << 20
MAX_BUFFERED_TERMS = 4 << 20
FILTER_HASH_BITS = 25
# Exceeding this limit raises an error rather than truncating the model.
MAX_CANDIDATE_TERMS = 10_000_000
# Minimum log-likelihood ratio for a term to count as significantly overrepresented in toxic texts.
MIN_EVIDENCE = 5.0


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed words and stems of each text as a flat array, with per-text offsets."""
    words = split_words(texts)
    stems = [
        np.where(
            words.lengths >= size, words.heads & PREFIX_BYTE_MASKS[size], words.hashes
        )
        for size in STEM_BYTES
    ]
    terms = np.column_stack([words.hashes, *stems])
    return distinct_per_text(
        terms.ravel().view(np.int64), words.bounds * terms.shape[1]
    )


@dataclass
class ToxicityModel:
    """A linear classifier with a weight for each of its hashed ``terms``, and a bias."""

    terms: pd.Index
    parameters: list[np.ndarray]

    @classmethod
    def untrained(cls, terms: np.ndarray, prior: float) -> "ToxicityModel":
        clipped_prior = np.clip(prior, 1e-6, 1 - 1e-6)
        return cls(
            pd.Index(terms),
            [np.zeros(len(terms)), np.log([clipped_prior / (1 - clipped_prior)])],
        )

    def describe(self, texts: pa.Array) -> pa.Array:
        """Return the indices of the model's terms that occur in each text."""
        terms, offsets = _extract_terms(texts)
        term_idx = self.terms.get_indexer(terms)
        in_vocab = np.flatnonzero(term_idx >= 0)
        return lists(
            term_idx[in_vocab].astype(np.int32), np.searchsorted(in_vocab, offsets)
        )

    def forward(self, features: pa.Array) -> tuple[np.ndarray, BackwardFn]:
        weights, bias = self.parameters
        text_idx = offsets_to_parent_indices(features.offsets.to_numpy())
        term_idx = features.flatten().to_numpy()

        def backward(grad_output: np.ndarray) -> list[np.ndarray]:
            return [
                np.bincount(term_idx, grad_output[text_idx], len(weights)),
                grad_output.sum(keepdims=True),
            ]

        return bias + np.bincount(text_idx, weights[term_idx], len(features)), backward

    def score(self, texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid(self.forward(self.describe(texts))[0]))


def _compute_document_frequencies(
    docs: DataFrame,
    term_filter: Callable[[np.ndarray], np.ndarray] = lambda terms: terms,
) -> DataFrame:
    """Count the documents (``holders``) per ``term`` that passes ``term_filter``, pre-aggregating before the shuffle."""

    def aggregate_counts(term_arrays: list[np.ndarray]) -> pa.RecordBatch:
        terms, doc_counts = np.unique(np.concatenate(term_arrays), return_counts=True)
        filtered_terms = term_filter(terms)
        return pa.record_batch(
            {
                "term": filtered_terms,
                "holders": doc_counts[np.searchsorted(terms, filtered_terms)],
            }
        )

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for texts in (batch["text"] for batch in batches):
            for chunk in iter_bounded_slices(to_byte_buffer(texts)[1], COUNTING_BYTES):
                buffer.append(_extract_terms(texts[chunk])[0])
                if sum(map(len, buffer)) > MAX_BUFFERED_TERMS:
                    yield aggregate_counts(buffer)
                    buffer = []
        if buffer:
            yield aggregate_counts(buffer)

    partial_counts = docs.select(sanitized_text().alias("text")).mapInArrow(
        count_partition_terms, "term long, holders long"
    )
    return partial_counts.groupBy("term").agg(F.sum("holders").alias("holders"))


def _filter_bit_indices(terms: np.ndarray) -> np.ndarray:
    return (mix64(terms.view(np.uint64)) >> 64 - FILTER_HASH_BITS).view(np.int64)


def with_document_frequency(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Add a ``holders`` column with the document frequency of each hashed ``term`` in ``docs``.

    A single-hash Bloom filter keeps most other terms out of the shuffle. Its size is fixed for any number of ``terms``.
    """
    bit_index = F.arrow_udf(
        lambda column: pa.array(_filter_bit_indices(column.to_numpy())), "long"
    )("term")
    bits_by_word = terms.select(bit_index.alias("bit")).groupBy(
        F.expr("bit DIV 64 AS word")
    )
    bitmap_words = bits_by_word.agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
    ).toArrow()
    bloom_filter = np.zeros(1 << FILTER_HASH_BITS - 6, dtype=np.int64)
    bloom_filter[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()

    def apply_bloom_filter(term_hashes: np.ndarray) -> np.ndarray:
        bits = _filter_bit_indices(term_hashes)
        return term_hashes[bloom_filter[bits >> 6] >> (bits & 63) & 1 == 1]

    return terms.join(
        _compute_document_frequencies(docs, apply_bloom_filter), "term", "left"
    ).fillna(0, "holders")


def _find_candidate_terms(
    docs: DataFrame, toxic_docs: DataFrame, prior: float
) -> pa.Table:
    """Return terms shared by ``toxic_docs`` that occur mostly in toxic text; ``convincing`` flags the significant ones."""
    shared_terms = materialize(
        _compute_document_frequencies(toxic_docs)
        .where("holders > 1")
        .withColumnRenamed("holders", "seen")
    )
    labelled_fraction = toxic_docs.count() / max(docs.count(), 1)
    observed = F.col("seen")
    expected = labelled_fraction * (F.col("holders") + 1)
    log_likelihood_ratio = observed * F.log(observed / expected) - observed + expected
    is_significant = (prior * observed >= (1 + prior) / 2 * expected) & (
        log_likelihood_ratio >= MIN_EVIDENCE
    )
    mostly_toxic = with_document_frequency(docs, shared_terms).where(
        prior * observed >= (1 + prior) / 2 * labelled_fraction * F.col("holders")
    )
    candidates = collect_model(
        mostly_toxic.select("term", is_significant.alias("convincing")),
        MAX_CANDIDATE_TERMS,
        "suspect terms",
    )
    release(shared_terms)
    return candidates.sort_by("term")


def _select_informative_terms(
    example_terms: pa.Array, is_significant: np.ndarray
) -> np.ndarray:
    """Return a mask of the candidate terms that are significant or recur among examples with no significant term."""
    example_idx = example_terms.value_parent_indices().to_numpy()
    term_idx = example_terms.flatten().to_numpy()
    has_significant_term = (
        np.bincount(example_idx, is_significant[term_idx], len(example_terms)) > 0
    )
    return is_significant | (
        np.bincount(
            term_idx[~has_significant_term[example_idx]], minlength=len(is_significant)
        )
        > 1
    )


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a toxicity model with the ``doc_id`` values in ``confirmed`` as positives and ``docs`` as unlabelled examples.

    ``prior`` is the fraction of toxic documents in the corpus. Training uses at most ``training.max_examples`` documents
    from each set, but terms are counted across all ``docs``. With no confirmed examples, every text scores ``prior``.
    """

    def collect_features(df: DataFrame, model: ToxicityModel) -> pa.Table:
        terms = map_slices(F.col("text"), model.describe, "array<int>")
        return df.withColumn("terms", terms).drop("text").toArrow().sort_by("doc_id")

    with short_lived_shuffles(docs.sparkSession):
        examples = materialize(sample_examples(docs, confirmed, training))
        candidates = _find_candidate_terms(docs, examples.where("positive"), prior)
    model = ToxicityModel.untrained(terms := candidates["term"].to_numpy(), prior)
    if len(terms):
        positive_terms = collect_features(examples.where("positive"), model)[
            "terms"
        ].combine_chunks()
        model = ToxicityModel.untrained(
            terms[
                _select_informative_terms(
                    positive_terms, candidates["convincing"].to_numpy()
                )
            ],
            prior,
        )
        sample = collect_features(examples, model)
        positive = sample["positive"].to_numpy()
        unlabelled = sample["unlabelled"].to_numpy()
        minimise_risk(
            model,
            sample["terms"].combine_chunks(),
            positive,
            unlabelled,
            prior,
            training,
        )
    release(examples)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1, computed over each full text without a shuffle.

    Identical texts and duplicate rows get the same score. Null and empty texts score like any text with none of the
    model's terms. Other columns pass through. A long text needs about 50 times its size in memory.
    """
    return docs.withColumn("score", map_slices(sanitized_text(), model.score, "double"))
