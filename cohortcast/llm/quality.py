"""Quality scores learned from trusted documents and unlabelled web text.

The features of a text are its character-class, word-length and repetition ratios, plus the familiarity of its
spelling and vocabulary relative to the trusted texts. A small network is first trained to separate trusted from
unlabelled texts, and its scores on all documents are used to estimate the class prior: the fraction of good texts in
the corpus. The final network uses that prior to minimise the non-negative positive-unlabelled (PU) risk.

PU learning only rejects the kinds of bad text that occur in the unlabelled set, so that set is augmented with
corrupted copies of some texts, and the prior is scaled down accordingly.

The counts, prior and network are all fitted on the whole corpus. Features are computed once and materialized.
"""

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.batches import (
    to_byte_buffer,
    lists,
    map_slices,
    offsets_to_parent_indices,
    find_run_offsets,
)
from cohortcast.llm.corpus import filter_by_doc_ids, sanitized_text
from cohortcast.llm.familiarity import Familiarity, corrupt_text
from cohortcast.llm.pu_learning import (
    BackwardFn,
    TrainingConfig,
    best_bin_prior,
    minimise_risk,
    minimise_risk_in_shards,
    score_histogram,
    sigmoid,
)
from cohortcast.llm.words import distinct_per_text, hash_ngrams, split_words
from cohortcast.operators.geometry.matrices import sum_batches, to_matrix
from cohortcast.runtime import parallel_map, materialize, release, short_lived_shuffles

HIDDEN_UNITS = 16
RANKING_DECAY = 1.0
# Bin edges of the margin histogram used to estimate the prior: densest around zero, and independent of the corpus.
MARGIN_CUTS = np.append(-np.inf, np.sinh(np.linspace(-8, 8, 1 << 13)))
# One in this many unlabelled examples also gets a corrupted copy.
CORRUPTION_INTERVAL = 6
# Byte classes: lowercase and non-ASCII, uppercase, digits, space/tab, newlines, period/comma, other punctuation, the rest.
BYTE_KINDS = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n\r",
    b".,",
    b"!?;:'\"()-",
    bytes(range(0x100)),
)
KIND_OF_BYTE = np.array(
    [
        [byte in byte_class for byte_class in BYTE_KINDS].index(True)
        for byte in range(0x100)
    ],
    np.uint8,
)


def text_statistics(texts: pa.Array, familiarity: Familiarity) -> np.ndarray:
    """Return one feature vector per text, with values between 0 and about 1."""
    data, offsets = to_byte_buffer(texts)
    words = split_words(texts)
    text_idx = offsets_to_parent_indices(words.bounds)
    n_words = np.diff(words.bounds)

    def word_ratio(word_mask: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx[word_mask], minlength=len(texts)) / (n_words + 1)

    def duplicate_ngram_ratio(n: int) -> np.ndarray:
        ngrams, ngram_offsets = hash_ngrams(words, n)
        return 1 - np.diff(distinct_per_text(ngrams, ngram_offsets)[1]) / np.diff(
            ngram_offsets
        )

    flat_idx = offsets_to_parent_indices(offsets) * len(BYTE_KINDS) + KIND_OF_BYTE.take(
        data
    )
    class_counts = np.bincount(
        flat_idx, minlength=len(texts) * len(BYTE_KINDS)
    ).reshape(len(texts), -1)
    repeats_previous = np.ones(len(text_idx), dtype=bool)
    repeats_previous[find_run_offsets(words.hashes, text_idx)[:-1]] = False
    word_features = [
        word_ratio(words.lengths <= 3),
        word_ratio(words.lengths > 12),
        word_ratio(repeats_previous),
        duplicate_ngram_ratio(1),
        duplicate_ngram_ratio(3),
    ]
    ratios = np.column_stack(
        [class_counts / (np.diff(offsets)[:, None] + 1), *word_features]
    )
    return np.column_stack(
        [np.sqrt(ratios), np.log1p(n_words) / 10, familiarity.describe(texts, words)]
    )


@dataclass
class Network:
    """A neural network with one hidden layer over the features from :func:`text_statistics`."""

    centre: np.ndarray
    parameters: list[np.ndarray]

    @classmethod
    def untrained(cls, centre: np.ndarray, training: TrainingConfig) -> "Network":
        hidden_weights = np.random.default_rng(training.seed).normal(
            size=(len(centre), HIDDEN_UNITS)
        )
        return cls(
            centre,
            [
                hidden_weights,
                np.zeros(HIDDEN_UNITS),
                np.zeros(HIDDEN_UNITS),
                np.zeros(1),
            ],
        )

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        positive: np.ndarray,
        unlabelled: np.ndarray,
        prior: float,
        training: TrainingConfig,
    ) -> "Network":
        """Fit the network on in-memory examples."""
        model = cls.untrained(features.mean(axis=0), training)
        minimise_risk(model, features, positive, unlabelled, prior, training)
        return model

    @classmethod
    def fit_table(
        cls, examples: DataFrame, prior: float, training: TrainingConfig
    ) -> "Network":
        """Fit the network on a materialized DataFrame. Every row counts as unlabelled, and some are also ``positive``."""

        def sum_and_count(batch: pa.RecordBatch) -> np.ndarray:
            return np.append(to_matrix(batch["features"]).sum(axis=0), len(batch))

        totals = sum_batches(examples.select("features"), sum_and_count)
        # Round the means so that floating-point summation order does not change the model.
        model = cls.untrained((totals[:-1] / totals[-1]).round(6), training)
        minimise_risk_in_shards(model, examples, prior, training)
        return model

    def forward(self, features: np.ndarray) -> tuple[np.ndarray, BackwardFn]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.parameters
        centred = features - self.centre
        hidden = np.maximum(centred @ hidden_weights + hidden_bias, 0)

        def backward(grad_output: np.ndarray) -> list[np.ndarray]:
            grad_hidden = np.outer(grad_output, output_weights) * (hidden > 0)
            return [
                centred.T @ grad_hidden,
                grad_hidden.sum(axis=0),
                grad_output @ hidden,
                grad_output.sum(keepdims=True),
            ]

        return hidden @ output_weights + output_bias, backward


@dataclass(frozen=True)
class QualityModel:
    """Familiarity statistics from the trusted texts, the fitted network, and the class prior."""

    familiarity: Familiarity
    network: Network
    prior: float

    def score(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(self.network.forward(text_statistics(texts, self.familiarity))[0])
        )


def _assign_fold(training: TrainingConfig) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(training.seed)), F.lit(2)).alias("half")


def estimate_prior(examples: DataFrame, training: TrainingConfig) -> float:
    """Estimate the fraction of good documents, scoring each of two folds with a model fitted on the other.

    Returns 1 if either fold has no positive examples, since there is then no evidence of bad text.
    """
    if examples.filter("positive").select("half").distinct().count() < 2:
        return 1.0
    ranker_config = replace(training, weight_decay=RANKING_DECAY)
    train_folds = [examples.filter(f"half <> {fold}") for fold in range(2)]
    rankers = parallel_map(
        examples.sparkSession,
        lambda train_df: Network.fit_table(train_df, 0.0, ranker_config),
        train_folds,
    )

    def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
        features = to_matrix(batch["features"])
        folds = batch["half"].to_numpy()
        # Round so that identical texts get the same margin regardless of their batch.
        margins = np.choose(
            folds, [ranker.forward(features)[0] for ranker in rankers]
        ).round(9)
        masks = True, batch["positive"].to_numpy(zero_copy_only=False) & (
            batch["copy"].to_numpy() == 1
        )
        return np.array(
            [
                score_histogram(MARGIN_CUTS, margins[(folds == fold) & mask])
                for fold in (0, 1)
                for mask in masks
            ]
        )

    exploded = examples.selectExpr(
        "features", "half", "positive", "explode(sequence(1, copies)) AS copy"
    )
    histograms = sum_batches(exploded, compute_histograms).reshape(2, 2, -1)
    return float(
        np.mean(
            [
                best_bin_prior(MARGIN_CUTS, *fold_histograms)
                for fold_histograms in histograms
            ]
        )
    )


def _build_examples(
    texts: DataFrame,
    trusted: DataFrame,
    familiarity: Familiarity,
    training: TrainingConfig,
) -> DataFrame:
    """Compute ``features`` for every document and for corrupted copies of some. Duplicate rows become one example."""

    def extract_features(rows: pa.StructArray) -> pa.Array:
        texts = [
            corrupt_text(row["text"]) if row["garbled"] else row["text"]
            for row in rows.to_pylist()
        ]
        statistics = text_statistics(pa.array(texts), familiarity)
        return lists(
            statistics.ravel(), np.arange(len(texts) + 1) * statistics.shape[1]
        )

    should_corrupt = F.xxhash64("doc_id", F.lit("garbled")) % CORRUPTION_INTERVAL == 0
    augmented = texts.withColumn(
        "garbled", F.explode(F.array_distinct(F.array(F.lit(False), should_corrupt)))
    )
    features = map_slices(
        F.struct("text", "garbled"), extract_features, "array<double>"
    ).alias("features")
    example_hash = F.xxhash64(F.lit(training.seed), "doc_id", "text", "garbled").alias(
        "lot"
    )
    grouped = augmented.select("doc_id", "garbled", example_hash, features).groupBy(
        "doc_id", "garbled", "lot"
    )
    deduplicated = grouped.agg(
        F.first("features").alias("features"), F.count("*").alias("copies")
    )
    labelled = deduplicated.join(
        trusted.withColumn("positive", F.lit(True)), "doc_id", "left"
    )
    return labelled.withColumn(
        "positive", F.expr("positive IS NOT NULL AND NOT garbled")
    ).select("*", _assign_fold(training))


def fit_quality(
    docs: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit a quality model with every ``doc_id`` in ``trusted`` as a positive and all ``docs`` as unlabelled examples.

    ``prior`` is the fraction of good documents, estimated on the whole corpus if omitted. Each task processes about
    ``training.max_examples`` documents at a time. With no trusted examples, every text scores 0.5.
    """
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    trusted = trusted.select("doc_id").distinct()
    with short_lived_shuffles(docs.sparkSession):
        trusted = materialize(trusted)
        familiarity = Familiarity.measure(filter_by_doc_ids(texts, trusted).distinct())
        examples = materialize(_build_examples(texts, trusted, familiarity, training))
        n_positives, uncorrupted_fraction = examples.selectExpr(
            "count_if(positive)", "avg(int(NOT garbled))"
        ).first()
        if n_positives:
            if prior is None:
                prior = estimate_prior(examples.filter("NOT garbled"), training)
            network = Network.fit_table(
                examples, prior * uncorrupted_fraction, training
            )
        else:
            prior, network = 0.5, Network.untrained(
                text_statistics(pa.array([""]), familiarity)[0], training
            )
    release(trusted, examples)
    return QualityModel(familiarity, network, prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality ``score`` between 0 and 1, computed over each full text without a shuffle.

    Identical texts and duplicate rows get the same score, and null text is treated as empty. Other columns pass
    through. A long text needs about 40 times its size in memory.
    """
    return docs.withColumn("score", map_slices(sanitized_text(), model.score, "double"))
