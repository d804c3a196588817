"""Evaluation metrics for classification and clustering. Each metric returns one row per ``by`` group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.runtime import materialize

NOISE_LABEL = -1
MIN_PROBABILITY = 1e-15


def _class_counts(label: str, weight: str) -> list[Column]:
    return [
        F.expr(f"sum(IF({label} = 1, {weight}, 0)) AS positives"),
        F.expr(f"sum(IF({label} = 0, {weight}, 0)) AS negatives"),
    ]


def _merge_score_ranges(
    ranges: DataFrame, by: Sequence[str], order_by: str, *extra_aggs: Column
) -> DataFrame:
    """Merge adjacent score ranges, each with its ``positives``, ``negatives`` and within-range ``wins``.

    ``wins`` counts concordant pairs, where a positive outscores a negative. A positive outscores all lower ranges.
    """
    running_window = (
        Window.partitionBy(*by or [F.lit(0)])
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    negatives_below = (
        F.sum("negatives").over(running_window) - F.col("negatives")
    ).cast("double")
    counts = ranges.withColumn(
        "wins", F.col("wins") + F.col("positives") * negatives_below
    )
    return counts.groupBy(*by).agg(
        *[F.sum(name).alias(name) for name in ("positives", "negatives", "wins")],
        *extra_aggs,
    )


_TIED_WINS_SQL = "0.5D * positives * negatives"
_AUC_COLUMNS = (
    "coalesce(positives + negatives, 0) AS n_rows",
    "coalesce(positives, 0) AS n_positive",
    "try_divide(wins, double(positives) * negatives) AS auc",
)


def roc_auc(
    df: DataFrame,
    score: str,
    by: Sequence[str] = (),
    label: str = "label",
    weight: str = "1",
) -> DataFrame:
    """Compute the exact ROC AUC, counting ties as half. The AUC is null if a class is absent.

    Distinct scores are range-partitioned, so no task sorts a whole group.
    """
    per_score = (
        df.dropna(subset=[score, label])
        .groupBy(*by, score)
        .agg(*_class_counts(label, weight))
    )
    partitioned = per_score.repartitionByRange(*by, score).withColumns(
        {"score_range": F.spark_partition_id(), "wins": F.expr(_TIED_WINS_SQL)}
    )
    per_range = _merge_score_ranges(partitioned, [*by, "score_range"], score)
    return _merge_score_ranges(per_range, by, "score_range").selectExpr(
        *by, *_AUC_COLUMNS
    )


def approximate_roc_auc(
    df: DataFrame,
    score: str,
    by: Sequence[str],
    label: str = "label",
    weight: str = "1",
    tolerance: float = 0.005,
    bins: int = 4096,
) -> DataFrame:
    """Approximate :func:`roc_auc` from a histogram of probabilities, with an error of at most ``tolerance``.

    Only pairs with different scores in the same bin can be miscounted. Groups whose error bound
    exceeds the tolerance fall back to the exact computation.
    """
    histogram = (
        df.dropna(subset=[score, label])
        .groupBy(*by, F.floor(F.col(score) * bins).alias("bin"))
        .agg(
            *_class_counts(label, weight), (F.min(score) < F.max(score)).alias("mixed")
        )
        .withColumn("wins", F.expr(_TIED_WINS_SQL))
    )
    merged = _merge_score_ranges(
        histogram, by, "bin", F.expr(f"sum(IF(mixed, {_TIED_WINS_SQL}, 0)) AS doubt")
    )
    estimates = materialize(
        merged.selectExpr(
            *by,
            *_AUC_COLUMNS,
            f"doubt > {tolerance!r}D * positives * negatives AS too_rough",
        )
    )
    within_tolerance = estimates.filter("NOT too_rough").drop("too_rough")
    fallback_groups = estimates.filter("too_rough").select(
        F.struct(*by).alias("rough_group")
    )
    if fallback_groups.isEmpty():
        return within_tolerance
    fallback_rows = df.join(
        fallback_groups, F.struct(*by) == F.col("rough_group"), "semi"
    )
    return within_tolerance.unionByName(
        roc_auc(fallback_rows, score, by, label, weight)
    )


def log_loss(
    df: DataFrame,
    score: str,
    by: Sequence[str] = (),
    label: str = "label",
    weight: str = "1",
) -> DataFrame:
    """Compute log loss, the mean negative natural log of the probability assigned to the true label."""
    loss_expr = (
        f"-ln(greatest(IF({label} = 1, {score}, 1 - {score}), {MIN_PROBABILITY}D))"
    )
    groups = df.dropna(subset=[score, label]).groupBy(*by)
    return groups.agg(
        F.expr(f"sum({weight}) AS n_rows"),
        F.expr(f"sum({weight} * {loss_expr}) / sum({weight}) AS log_loss"),
    )


def accuracy(
    df: DataFrame, predicted: str, by: Sequence[str] = (), label: str = "label"
) -> DataFrame:
    """Compute the percentage of rows whose prediction matches the label."""
    n_correct = F.count_if(F.col(predicted) == F.col(label))
    return df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        n_correct.alias("n_correct"),
        F.try_divide(100.0 * n_correct, F.count("*")).alias("accuracy"),
    )


def contingency_table(
    df: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    cluster: str = "cluster",
) -> DataFrame:
    """Count rows as ``n`` per ``label`` and ``cluster``, ignoring rows where either is null."""
    pairs = df.select(*by, F.col(label).alias("label"), F.col(cluster).alias("cluster"))
    return (
        pairs.dropna(subset=["label", "cluster"])
        .groupBy(*by, "label", "cluster")
        .agg(F.count("*").alias("n"))
    )


def agreement_scores(contingency: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute homogeneity, completeness, NMI, V-measure and adjusted Rand index from a :func:`contingency_table`.

    A score with a zero denominator is 1. Noise is treated as an additional cluster.
    """
    grouping_sets = [[*by, "label"], [*by, "cluster"], [*by, "label", "cluster"]]
    totals = contingency.groupingSets(grouping_sets, *by, "label", "cluster").agg(
        F.sum("n").alias("n")
    )
    level_filters = {
        "classes": "cluster IS NULL",
        "clusters": "label IS NULL",
        "cells": "label IS NOT NULL AND cluster IS NOT NULL",
    }
    agg_exprs = {
        "n": "count(*)",
        "log": "sum(n * ln(n))",
        "pairs": "sum(0.5D * n * (n - 1))",
    }
    aggregated = totals.groupBy(*by).agg(
        F.expr(
            f"coalesce(sum(n) FILTER (WHERE {level_filters['classes']}), 0) AS n_rows"
        ),
        *[
            F.expr(f"{agg_expr} FILTER (WHERE {condition}) AS {name}_{level}")
            for level, condition in level_filters.items()
            for name, agg_expr in agg_exprs.items()
        ],
    )
    entropies = aggregated.selectExpr(
        "*",
        *[
            f"IF(n_{level} > 1, ln(n_rows) - log_{level} / n_rows, 0) AS h_{level}"
            for level in level_filters
        ],
    )
    score_terms = entropies.selectExpr(
        "*",
        "IF(n_classes > 1 AND n_clusters > 1, greatest(h_classes + h_clusters - h_cells, 0), 0) AS information",
        "try_divide(pairs_classes * pairs_clusters, 0.5D * n_rows * (n_rows - 1)) AS chance_pairs",
        "n_classes = n_clusters AND n_classes IN (1, n_rows) AS trivially_equal",
    )
    # V-measure, the harmonic mean of homogeneity and completeness, equals this NMI.
    nmi = "coalesce(try_divide(2 * information, h_classes + h_clusters), 1)"
    adjusted_rand = "(pairs_cells - chance_pairs) / ((pairs_classes + pairs_clusters) / 2 - chance_pairs)"
    return score_terms.selectExpr(
        *by,
        "n_rows",
        "n_classes",
        "n_clusters",
        "coalesce(try_divide(information, h_classes), 1) AS homogeneity",
        "coalesce(try_divide(information, h_clusters), 1) AS completeness",
        f"{nmi} AS nmi",
        f"{nmi} AS v_measure",
        f"IF(trivially_equal, 1, {adjusted_rand}) AS adjusted_rand",
    )


def cluster_counts(
    assignments: DataFrame, by: Sequence[str] = (), cluster: str = "cluster"
) -> DataFrame:
    """Count the clusters (excluding noise) and the noise points."""
    is_noise = F.col(cluster) == NOISE_LABEL
    return assignments.groupBy(*by).agg(
        F.count_distinct(F.when(~is_noise, F.col(cluster))).alias("n_clusters"),
        F.count_if(is_noise).alias("n_noise"),
    )
