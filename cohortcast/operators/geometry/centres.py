"""Class centroids, nearest-centre assignment and silhouette scores."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.functions.arrays import mean_vector
from cohortcast.operators.geometry.matrices import (
    arrow_table,
    exact_squared_distances,
    map_vectors,
    nearest_centre_indices,
    row_chunks,
    squared_norms,
    to_matrix,
)
from cohortcast.operators.joins import salted_join
from cohortcast.runtime import collect_model, materialize

MAX_CENTRES = 100_000


@dataclass(frozen=True)
class Centres:
    """Centre vectors with ascending integer labels, small enough to serialize with every task."""

    labels: np.ndarray
    vectors: np.ndarray


def enumerate_centres(vectors: np.ndarray) -> Centres:
    """Return ``vectors`` as centres with consecutive labels starting at 0."""
    return Centres(np.arange(len(vectors), dtype=np.int32), vectors)


def collect_centres(
    df: DataFrame, label_col: str = "label", vector_col: str = "centroid"
) -> Centres:
    """Collect a table of at most ``MAX_CENTRES`` labelled vectors to the driver."""
    table = collect_model(
        df.select(label_col, vector_col), MAX_CENTRES, "centres"
    ).sort_by(label_col)
    return Centres(table[label_col].to_numpy(), to_matrix(table[vector_col]))


def class_centroids(
    points: DataFrame, n_features: int, label_col: str = "label"
) -> DataFrame:
    """Compute the row count ``n`` and mean vector ``centroid`` for each non-null label."""
    classes = points.filter(F.col(label_col).isNotNull()).groupBy(label_col)
    return classes.agg(
        F.count("*").alias("n"), mean_vector("features", n_features).alias("centroid")
    )


def assign_nearest(points: DataFrame, centres: Centres) -> DataFrame:
    """Add the nearest centre's label as ``cluster`` and the squared distance to it as ``sq_distance``.

    Ties go to the lower label. Both columns are null if there are no centres.
    """
    label_type = "bigint" if centres.labels.dtype == np.int64 else "int"
    if not len(centres.labels):
        return points.withColumns(
            {
                "cluster": F.lit(None).cast(label_type),
                "sq_distance": F.lit(None).cast("double"),
            }
        )

    def assign_batch(vectors: np.ndarray) -> dict:
        nearest_idx = nearest_centre_indices(vectors, centres.vectors)
        return {
            "cluster": centres.labels[nearest_idx],
            "sq_distance": squared_norms(vectors - centres.vectors[nearest_idx]),
        }

    assigned_df = points.withColumn(
        "_match",
        map_vectors(
            "features", assign_batch, f"cluster {label_type}, sq_distance double"
        ),
    )
    return assigned_df.select(*points.columns, "_match.*")


def attach_centres(
    assigned_df: DataFrame, centres: Centres, output_col: str = "centre"
) -> DataFrame:
    """Join each assigned point to its cluster's centre vector."""
    centres_df = assigned_df.sparkSession.createDataFrame(
        arrow_table(cluster=centres.labels, **{output_col: centres.vectors})
    )
    return assigned_df.join(F.broadcast(centres_df), "cluster", "left")


def deduplicate_points(points: DataFrame) -> DataFrame:
    """Materialize one point per distinct vector, with its smallest id and its row count as ``weight``."""
    return materialize(
        points.groupBy("features").agg(
            F.min("id").alias("id"), F.count("*").alias("weight")
        )
    )


def with_representative_id(points: DataFrame, deduplicated_df: DataFrame) -> DataFrame:
    """Add ``original``, the id of each point's representative from :func:`deduplicate_points`."""
    return salted_join(
        points,
        deduplicated_df.selectExpr("features", "id AS original"),
        "features",
        "inner",
    )


def compute_silhouette_scores(
    points: DataFrame, n_features: int, label_col: str = "label"
) -> DataFrame:
    """Compute each label's size ``n`` and mean ``silhouette``, and the ``overall`` mean, using squared distance.

    A point's mean squared distance to a class equals its squared distance to the centroid plus the
    within-class variance, so no pairwise distances between points are needed.
    """
    labelled_df = points.filter(F.col(label_col).isNotNull())
    class_stats = labelled_df.groupBy(label_col).agg(
        F.count("*").alias("n"),
        mean_vector("features", n_features).alias("centroid"),
        F.expr(
            "avg(aggregate(features, 0D, (total, x) -> total + x * x)) AS mean_square"
        ),
    )
    table = collect_model(class_stats, MAX_CENTRES, "classes").sort_by(label_col)
    labels = table[label_col].to_numpy()
    sizes = table["n"].to_numpy()
    centroids = to_matrix(table["centroid"])
    variances = np.maximum(
        table["mean_square"].to_numpy() - squared_norms(centroids), 0
    )

    def score_batch(rows: np.ndarray) -> np.ndarray:
        scores = np.zeros(len(rows))
        for chunk in row_chunks(len(rows), len(labels)):
            class_idx = np.searchsorted(labels, rows[chunk, 0])
            own_class_entries = np.arange(len(class_idx)), class_idx
            mean_distances = (
                exact_squared_distances(rows[chunk, 1:], centroids) + variances
            )
            intra_dist = (
                mean_distances[own_class_entries]
                * sizes[class_idx]
                / np.maximum(sizes[class_idx] - 1, 1)
            )
            mean_distances[own_class_entries] = np.inf
            inter_dist = mean_distances.min(axis=1)
            max_dist = np.maximum(intra_dist, inter_dist)
            np.divide(
                inter_dist - intra_dist,
                max_dist,
                out=scores[chunk],
                where=(max_dist > 0) & (sizes[class_idx] > 1),
            )
        return scores

    label_and_features = F.concat(F.array(F.col(label_col).cast("double")), "features")
    score = (
        map_vectors(label_and_features, score_batch, "double")
        if len(labels) > 1
        else F.lit(None).cast("double")
    )
    scored_df = labelled_df.withColumn("score", score)
    class_totals = scored_df.groupBy(label_col).agg(
        F.count("*").alias("n"), F.sum("score").alias("total")
    )
    global_window = Window.partitionBy(F.lit(0))
    overall = F.sum("total").over(global_window) / F.sum("n").over(global_window)
    return class_totals.select(
        label_col,
        "n",
        (F.col("total") / F.col("n")).alias("silhouette"),
        overall.alias("overall"),
    )
