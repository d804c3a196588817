"""Shared helpers for clustering jobs: writing assignments, scoring them and comparing algorithms."""

import time
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.operators import metrics
from cohortcast.operators.clustering.affinity import elect_exemplars
from cohortcast.operators.clustering.agglomerative import LINKAGES
from cohortcast.operators.clustering.mixtures import SHAPES
from cohortcast.operators.geometry.neighbours import nearest_join
from cohortcast.operators.joins import union_tagged
from cohortcast.runtime import parallel_map, materialize, short_lived_shuffles
from cohortcast.sources.workspace import Workspace

# Algorithms grouped by family. Algorithms in the same family share their preprocessing.
FAMILIES = {
    "kmeans": ("kmeans",),
    "affinity": ("affinity",),
    "mean_shift": ("mean_shift",),
    "spectral": ("spectral",),
    "agglomerative": LINKAGES,
    "dbscan": ("dbscan",),
    "gmm": tuple(f"gmm_{shape}" for shape in SHAPES),
}
ALGORITHMS = tuple(
    algorithm for variants in FAMILIES.values() for algorithm in variants
)
QUALITY_METRICS = ("homogeneity", "completeness", "nmi")


def store_and_score(
    workspace: Workspace,
    assignments: DataFrame,
    group_cols: Sequence[str] = (),
    scored_rows: str = "true",
) -> DataFrame:
    """Write the assignments, report cluster counts, and score the rows matching ``scored_rows`` against the labels."""
    stored = workspace.write("assignments", assignments)
    contingency = metrics.contingency_table(stored.filter(scored_rows), group_cols)
    reports = {
        "clusters": metrics.cluster_counts(stored, group_cols),
        "quality": metrics.agreement_scores(contingency, group_cols).select(
            *group_cols, "n_rows", *QUALITY_METRICS, "adjusted_rand"
        ),
    }
    parallel_map(
        workspace.spark, lambda name: workspace.report(name, reports[name]), reports
    )
    return stored


def assign_to_exemplars(
    workspace: Workspace, points: DataFrame, preference: float
) -> DataFrame:
    """Run affinity propagation, report convergence, and add ``cluster``, ``exemplar_id`` and ``sq_distance``."""
    result = elect_exemplars(points, preference)
    workspace.report(
        "election",
        {"n_clusters": result.exemplars.count(), "converged": result.converged},
    )
    return nearest_join(points, result.exemplars).withColumn(
        "exemplar_id", F.col("cluster")
    )


class Clusterer(NamedTuple):
    """A family's steps: prepare materialized points, then fit them with the given linkages or covariance types."""

    prepare: Callable[[], DataFrame]
    fit: Callable[[DataFrame, list[str]], DataFrame]


class Run(NamedTuple):
    """An algorithm's stored ``label`` and ``cluster`` for each point, and the time taken to fit and write them."""

    algorithm: str
    assignments: DataFrame
    seconds: float


def quality_table(assignments: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return row and cluster counts, contingency ``cells`` and quality metrics per group of labelled assignments."""
    contingency = materialize(metrics.contingency_table(assignments, group_cols))
    summary = contingency.groupBy(*group_cols).agg(
        F.expr(f"count(DISTINCT nullif(cluster, {metrics.NOISE_LABEL})) AS n_clusters"),
        F.expr("sort_array(collect_list(struct(label, cluster, n))) AS cells"),
    )
    scores = metrics.agreement_scores(contingency, group_cols).drop("n_clusters")
    return scores.join(summary, list(group_cols)).select(
        *group_cols, "n_rows", "n_clusters", "cells", *QUALITY_METRICS
    )


def run_clusterers(
    workspace: Workspace,
    clusterers: Mapping[str, Clusterer],
    algorithms: Sequence[str],
    one_at_a_time: bool = False,
) -> list[Run]:
    """Fit the ``algorithms``, write their assignments and time each one, excluding preprocessing.

    They run concurrently by default. ``one_at_a_time`` runs them sequentially after all preprocessing has finished,
    which makes their timings comparable.
    """
    if not algorithms or not set(algorithms) <= set(ALGORITHMS):
        raise ValueError(f"algorithms must be among {ALGORITHMS}")
    selected = {
        family: [name for name in variants if name in algorithms]
        for family, variants in FAMILIES.items()
    }
    spark = workspace.spark
    families = [family for family in FAMILIES if selected[family]]

    def run_algorithm(family: str, points: DataFrame, algorithm: str) -> Run:
        start_time = time.monotonic()
        assignments = clusterers[family].fit(points, [algorithm.removeprefix("gmm_")])
        stored = workspace.write(f"assignments/{algorithm}", assignments)
        return Run(
            algorithm,
            stored.selectExpr("label", "bigint(cluster) AS cluster"),
            time.monotonic() - start_time,
        )

    def run_family(family: str) -> list[Run]:
        return parallel_map(
            spark,
            partial(run_algorithm, family, clusterers[family].prepare()),
            selected[family],
        )

    # The setting is session-wide, so it must stay in effect until all threads that rely on it have finished.
    with short_lived_shuffles(spark):
        if one_at_a_time:
            prepared = zip(
                families,
                parallel_map(
                    spark, lambda family: clusterers[family].prepare(), families
                ),
            )
            runs = [
                run_algorithm(family, points, algorithm)
                for family, points in prepared
                for algorithm in selected[family]
            ]
        else:
            runs = list(chain.from_iterable(parallel_map(spark, run_family, families)))
    workspace.report(
        "fitting_seconds", {algorithm: seconds for algorithm, _, seconds in runs}
    )
    return runs


def compare_clusterers(
    workspace: Workspace, clusterers: Mapping[str, Clusterer], algorithms: Sequence[str]
) -> DataFrame:
    """Run the ``algorithms`` concurrently and score them against the labels."""
    runs = run_clusterers(workspace, clusterers, algorithms)
    return quality_table(
        union_tagged({run.algorithm: run.assignments for run in runs}, "algorithm"),
        ["algorithm"],
    )
