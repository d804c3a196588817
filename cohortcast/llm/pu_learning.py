"""Positive-unlabelled (PU) learning: train a classifier without labelled negative examples.

Unlabelled data is a mixture in which a fraction ``prior`` is positive. The risk on negatives can therefore be
estimated as the risk of treating all unlabelled examples as negative, minus the contribution of the positives among
them. A flexible model can drive that estimate below zero by overfitting; the non-negative risk estimator prevents
this (Kiryo et al., 2017).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.corpus import bounded_sample, sanitized_text
from cohortcast.operators.geometry.matrices import arrow_table, sum_batches, to_matrix
from cohortcast.runtime import materialize, release, short_lived_shuffles

MAX_PRIOR = 0.999
AVERAGING_INTERVAL_STEPS = 30
MIN_POSITIVES_PER_SHARD = 1000

BackwardFn = Callable[[np.ndarray], list[np.ndarray]]


class Classifier(Protocol):
    parameters: list[np.ndarray]

    def forward(self, features) -> tuple[np.ndarray, BackwardFn]:
        """Return a margin per example and a function that maps margin gradients to parameter gradients."""


@dataclass(frozen=True)
class TrainingConfig:
    """Optimiser settings, plus ``max_examples``, the limit on examples of each kind per shard or sample."""

    max_examples: int = 30_000
    steps: int = 300
    learning_rate: float = 0.05
    weight_decay: float = 0.1
    seed: int = 0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def sample_examples(
    docs: DataFrame, positives: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Take bounded samples of the documents whose ``doc_id`` is in ``positives``, and of all documents.

    Returns one row per sampled id, with ``text`` and the flags ``positive`` and ``unlabelled``; both may be true.
    """

    def sample_ids(df: DataFrame, is_positive: bool) -> DataFrame:
        ids = bounded_sample(
            df.select("doc_id").dropna(), "doc_id", config.max_examples, config.seed
        )
        return ids.withColumn("role", F.lit(is_positive))

    samples_by_id = (
        sample_ids(positives, True).union(sample_ids(docs, False)).groupBy("doc_id")
    )
    flags = samples_by_id.agg(
        F.max("role").alias("positive"), (~F.min("role")).alias("unlabelled")
    )
    sampled_docs = docs.select("doc_id", sanitized_text().alias("text")).join(
        F.broadcast(flags), "doc_id"
    )
    return sampled_docs.groupBy(*flags.columns).agg(F.max("text").alias("text"))


def non_negative_risk(
    margins: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk under the sigmoid loss and its gradient with respect to the margins.

    Classes are weighted by their priors, except that the positive class weight is at least 0.5. Otherwise, with
    rare positives, predicting every example as negative would be nearly optimal.
    """
    scores = sigmoid(margins)
    pos_class_weight = max(prior, 0.5)
    pos_weights = positive / positive.sum()
    neg_weights = (unlabelled / unlabelled.sum() - prior * pos_weights) / (
        1 - min(prior, MAX_PRIOR)
    )
    if neg_weights @ scores < 0:
        neg_weights[:] = 0
    weights = (1 - pos_class_weight) * neg_weights - pos_class_weight * pos_weights
    return pos_class_weight + weights @ scores, weights * scores * (1 - scores)


def minimise_risk(
    model: Classifier,
    features,
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    config: TrainingConfig,
    steps: range | None = None,
    moments: list[list[np.ndarray]] | None = None,
) -> None:
    """Fit ``model`` in place using Adam with decoupled weight decay (AdamW).

    To run only a range of ``steps``, pass the current first and second gradient ``moments``, which are also
    updated in place.
    """
    first_moments, second_moments = moments or (
        [np.zeros_like(param) for param in model.parameters] for _ in range(2)
    )
    for step in steps or range(1, config.steps + 1):
        margins, backward = model.forward(features)
        grads = backward(non_negative_risk(margins, positive, unlabelled, prior)[1])
        lr = config.learning_rate * min(1.0, 2 - 2 * step / config.steps)
        for param, grad, exp_avg, exp_avg_sq in zip(
            model.parameters, grads, first_moments, second_moments
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            update = (
                exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-12)
            )
            param -= lr * (update + config.weight_decay * param)


def _shard_examples(
    examples: DataFrame, config: TrainingConfig
) -> tuple[DataFrame, int]:
    """Randomly partition the examples into shards of about ``max_examples``.

    Returns the materialized shards, one per row, and the shard count. Each example is flagged as unlabelled in
    exactly one shard. If there are too few positives per shard, they are replicated to other shards.
    """

    def serialize_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("lot")
        flags = [shard[name].to_numpy() for name in ("positive", "unlabelled")]
        return arrow_table(
            size=[len(shard)],
            rows=[np.column_stack([*flags, to_matrix(shard["features"])]).tobytes()],
        )

    n_examples, n_positives = examples.selectExpr(
        "count(*)", "count_if(positive)"
    ).first()
    min_shards = math.ceil(n_examples / config.max_examples)
    n_pos_groups = min(max(n_positives // MIN_POSITIVES_PER_SHARD, 1), min_shards)
    n_shards = n_pos_groups * math.ceil(min_shards / n_pos_groups)
    primary_shard = f"pmod(lot, {n_shards})"
    shard_ids = f"IF(positive, sequence(pmod(lot, {n_pos_groups}), {n_shards - 1}, {n_pos_groups}), array({primary_shard}))"
    assigned = examples.selectExpr(
        "lot", "positive", "features", f"explode({shard_ids}) AS shard"
    )
    by_shard = (
        assigned.withColumn("unlabelled", F.expr(f"shard = {primary_shard}"))
        .repartition(n_shards, "shard")
        .groupBy("shard")
    )
    with short_lived_shuffles(examples.sparkSession):
        return (
            materialize(
                by_shard.applyInArrow(serialize_shard, "size long, rows binary"),
                bulky=True,
            ),
            n_shards,
        )


def minimise_risk_in_shards(
    model: Classifier, examples: DataFrame, prior: float, config: TrainingConfig
) -> None:
    """Run :func:`minimise_risk` on a DataFrame of any size using federated averaging (McMahan et al., 2017).

    ``examples`` needs ``features``, a random sharding key ``lot`` and a ``positive`` flag. Every example is treated
    as unlabelled, and at least one must be positive. In each round, all shards take a few steps from the same state
    (parameters and optimiser moments), and the results are averaged. Only states are collected to the driver.
    """
    shapes = [param.shape for param in model.parameters]
    end_offsets = np.cumsum([param.size for param in model.parameters])

    def unflatten(flat: np.ndarray) -> list[np.ndarray]:
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(flat, end_offsets[:-1]), shapes)
        ]

    def train_shard(shard: dict) -> np.ndarray:
        rows = np.frombuffer(shard["rows"]).reshape(shard["size"], -1)
        local_state = state.copy()
        (parameters, *moments), (positive, unlabelled) = (
            map(unflatten, local_state),
            rows[:, :2].T > 0,
        )
        if unlabelled.any():
            local_model = replace(model, parameters=parameters)
            minimise_risk(
                local_model,
                rows[:, 2:],
                positive,
                unlabelled,
                prior,
                config,
                steps,
                moments,
            )
        return unlabelled.sum() * np.append(local_state, 1)

    shards, n_shards = _shard_examples(examples, config)
    state = np.zeros((3, end_offsets[-1]))
    state[0] = np.concatenate(model.parameters, axis=None)
    steps_per_round = AVERAGING_INTERVAL_STEPS if n_shards > 1 else max(config.steps, 1)
    for start in range(0, config.steps, steps_per_round):
        steps = range(start + 1, min(start + steps_per_round, config.steps) + 1)
        weighted_sum = sum_batches(
            shards,
            lambda batch: sum(
                train_shard(shard.as_py()) for shard in batch.to_struct_array()
            ),
        )
        state = weighted_sum[:-1].reshape(state.shape) / weighted_sum[-1]
    release(shards)
    model.parameters[:] = unflatten(state[0])


def score_histogram(thresholds: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Count scores in the left-closed bins defined by ascending ``thresholds``; the two outer bins are unbounded."""
    return np.bincount(
        np.searchsorted(thresholds, scores, "right"), minlength=len(thresholds) + 1
    )


def best_bin_prior(
    thresholds: np.ndarray,
    unlabelled_hist: np.ndarray,
    positive_hist: np.ndarray | None = None,
) -> float:
    """Estimate the positive class prior of the unlabelled data from scores that rank positives higher.

    ``unlabelled_hist`` and ``positive_hist`` are score histograms over the ascending ``thresholds``. If
    ``positive_hist`` is omitted, the thresholds are taken to be the scores of the positives.
    Above a threshold that few negatives pass, the unlabelled tail fraction is the prior times the positive one.
    The threshold with the lowest upper confidence bound on that ratio is used (Garg et al., 2021).
    """
    if positive_hist is None:
        positive_hist = score_histogram(thresholds, thresholds)
    last_bin = np.flatnonzero(positive_hist)[-1]
    positive_tail, unlabelled_tail = (
        1 - np.cumsum(counts[:last_bin]) / counts.sum()
        for counts in (positive_hist, unlabelled_hist)
    )
    error_bound = sum(
        np.sqrt(np.log(40) / (2 * count))
        for count in (positive_hist.sum(), unlabelled_hist.sum())
    )
    best_bin = np.argmin((unlabelled_tail + error_bound) / positive_tail)
    return float(min(unlabelled_tail[best_bin] / positive_tail[best_bin], 1.0))
