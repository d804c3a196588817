"""Jobs that cluster the digit images and score the clusters against the ground-truth labels."""

import math
import time
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortcast.operators import metrics, scaling
from cohortcast.operators.augmentation import add_shifted_copies
from cohortcast.operators.clustering import kmeans, mixtures
from cohortcast.operators.clustering.agglomerative import (
    LINKAGES,
    Shortcuts,
    agglomerate,
    single_linkage_edges,
)
from cohortcast.operators.clustering.dbscan import cluster_members, dbscan
from cohortcast.operators.clustering.mean_shift import estimate_bandwidths, mean_shift
from cohortcast.operators.clustering.spectral import LANDMARKS, spectral_clusters
from cohortcast.operators.embedding import pca
from cohortcast.operators.embedding.spectral import spectral_embedding
from cohortcast.operators.embedding.tsne import Descent
from cohortcast.operators.geometry.centres import (
    assign_nearest,
    attach_centres,
    class_centroids,
    collect_centres,
    enumerate_centres,
)
from cohortcast.operators.geometry.matrices import PointBlocks
from cohortcast.operators.ranking import stratified_holdout, with_row_number
from cohortcast.plans.comparison import (
    ALGORITHMS,
    QUALITY_METRICS,
    Clusterer,
    assign_to_exemplars,
    compare_clusterers,
    store_and_score,
)
from cohortcast.plans.images import (
    IMAGE_COLUMNS,
    IMAGE_FOLDS,
    XY_COLUMNS,
    embed_laplacian_eigenmap,
    embed_tsne,
    principal_coordinates,
    summarise_images,
    with_embedding,
)
from cohortcast.runtime import create_local_df, materialize
from cohortcast.sources.schemas import IMAGE_SHAPE, IMAGE_WIDTH
from cohortcast.sources.tables import read_image_points, read_table
from cohortcast.sources.workspace import Workspace

N_DIGITS = 10
STARTS = 10
PREFERENCE = -1900.0
BANDWIDTH_PERCENT = 7
RADIUS = 0.4
MIN_POINTS = 4
DENSITY_CLUSTERS = "density_clusters"
ROLES = ("core", "border", "noise")


def load_images(
    spark: SparkSession, input_dir: str, output_dir: str | None
) -> tuple[Workspace, DataFrame]:
    """Report on the images read and rejected, then return the output workspace and the valid images."""
    workspace = Workspace(spark, output_dir)
    workspace.report(
        "images", summarise_images(read_table(spark, input_dir, "digit_images"))
    )
    return workspace, read_image_points(spark, input_dir)


def _materialize_pca(
    images: DataFrame, n_components: int, standardized: bool = True
) -> DataFrame:
    return materialize(principal_coordinates(images, n_components, standardized))


def _embed_augmented_images(workspace: Workspace, images: DataFrame) -> DataFrame:
    """Augment the images with shifted copies, assign unique ids and compute a 2D spectral embedding."""
    augmented = add_shifted_copies(
        with_row_number(images, ["id"], name="rank"), IMAGE_SHAPE
    )
    points = materialize(
        augmented.selectExpr(
            "2 * rank + int(shifted) AS id", *IMAGE_COLUMNS, "shifted", "features"
        )
    )
    return with_embedding(
        points, spectral_embedding(points, 2, report=workspace.report)
    )


def _kmeans_initializers(
    blocks: PointBlocks, moments: scaling.Moments, k: int
) -> dict[str, Callable[[], list[np.ndarray]]]:
    return {
        "plusplus": lambda: kmeans.distance_weighted_starts(blocks, k, STARTS),
        "random": lambda: kmeans.random_starts(blocks, k, STARTS),
        "pca": lambda: [pca.fit_pca(moments).axes[:k]],
    }


def digits_kmeans(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    k: int = N_DIGITS,
) -> DataFrame:
    """Run k-means on the standardised images with k-means++, random and PCA initialization."""
    workspace, images = load_images(spark, input_dir, output_dir)
    moments = scaling.compute_moments(images)
    points = materialize(scaling.standardize(images, moments))
    with PointBlocks(points) as blocks:
        inits_by_method = {
            method: initialize()
            for method, initialize in _kmeans_initializers(blocks, moments, k).items()
        }
        fits = iter(
            kmeans.refine(
                blocks, [init for inits in inits_by_method.values() for init in inits]
            )
        )
    best_fits = {
        method: kmeans.best_fit([next(fits) for _ in inits])
        for method, inits in inits_by_method.items()
    }
    convergence = {
        method: {"n_rounds": fit.iterations, "settled": fit.settled}
        for method, fit in best_fits.items()
    }
    workspace.report("convergence", convergence)
    assignments = kmeans.assign_under_each(points, list(best_fits.values()))
    assignments = assignments.withColumn(
        "seeding", F.lit(list(best_fits))[F.col("run")]
    )
    return store_and_score(
        workspace,
        assignments.selectExpr("seeding", *IMAGE_COLUMNS, "cluster", "sq_distance"),
        ["seeding"],
    )


def kmeans_seeding_benchmark(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    k: int = N_DIGITS,
) -> DataFrame:
    """Time the three k-means initialization methods and return the iterations, inertia and quality of every run."""
    workspace, images = load_images(spark, input_dir, output_dir)
    moments = scaling.compute_moments(images)
    points = materialize(scaling.standardize(images, moments))
    fits = []
    rows = []
    timings = {}
    with PointBlocks(points) as blocks:
        # Warm the cache so that loading it does not count towards any method's timing.
        blocks.total(lambda vectors: vectors.sum(axis=0))
        for method, initialize in _kmeans_initializers(blocks, moments, k).items():
            start_time = time.monotonic()
            inits = initialize()
            for init_index, (initial_centres, fit) in enumerate(
                zip(inits, kmeans.refine(blocks, inits))
            ):
                fit_summary = fit.centres.tolist(), fit.iterations, fit.settled
                rows.append(
                    (
                        len(fits),
                        method,
                        init_index,
                        initial_centres.tolist(),
                        *fit_summary,
                    )
                )
                fits.append(fit)
            timings[method] = time.monotonic() - start_time
    centres_schema = "first_centres array<array<double>>, centres array<array<double>>"
    runs = create_local_df(
        spark,
        rows,
        f"run int, seeding string, start int, {centres_schema}, n_rounds int, settled boolean",
    )
    contingency = kmeans.assign_under_each(points, fits).groupBy(
        "run", "label", "cluster"
    )
    contingency = materialize(
        contingency.agg(F.count("*").alias("n"), F.sum("sq_distance").alias("inertia"))
    )
    scores = metrics.agreement_scores(
        contingency.filter("label IS NOT NULL").drop("inertia"), ["run"]
    ).select("run", *QUALITY_METRICS)
    scored = runs.join(
        contingency.groupBy("run").agg(F.sum("inertia").alias("inertia")), "run"
    ).join(scores, "run", "left")
    is_best = (
        F.row_number().over(Window.partitionBy("seeding").orderBy("inertia", "start"))
        == 1
    )
    results = workspace.write(
        "starts", scored.withColumn("is_best", is_best).drop("run")
    )
    best_runs = (
        results.filter("is_best")
        .select("seeding", "start", "inertia", *QUALITY_METRICS)
        .collect()
    )
    workspace.report(
        "seedings",
        [row.asDict() | {"fitting_seconds": timings[row.seeding]} for row in best_runs],
    )
    return results


def _count_grid_steps(low: float, high: float, step: float) -> int:
    """Count the grid points ``low``, ``low + step``, ... that are less than ``high``."""
    estimate = math.ceil((high - low) / step)
    return next(
        count
        for count in range(estimate - 1, estimate + 2)
        if low + step * count >= high
    )


def digits_kmeans_regions(
    spark: SparkSession, input_dir: str, k: int = N_DIGITS, step: float = 0.02
) -> DataFrame:
    """Return a fine grid over the first two principal components, labelled with the nearest k-means centre."""
    plane = _materialize_pca(read_image_points(spark, input_dir), 2)
    with PointBlocks(plane) as blocks:
        centres = enumerate_centres(kmeans.fit_kmeans(blocks, k, STARTS).centres)
    mins, maxs = scaling.value_ranges(plane)
    n_cols, n_rows = (
        _count_grid_steps(low - 1, high + 1, step) for low, high in zip(mins, maxs)
    )
    coords = F.array(
        *[
            float(low - 1) + step * F.col(index_col)
            for low, index_col in zip(mins, ("ix", "iy"))
        ]
    )
    grid = spark.range(n_cols * n_rows).selectExpr(
        f"int(id DIV {n_rows}) AS ix", f"int(id % {n_rows}) AS iy"
    )
    regions = attach_centres(
        assign_nearest(grid.withColumn("features", coords), centres), centres
    )
    return regions.selectExpr(
        "ix",
        "iy",
        *XY_COLUMNS,
        "cluster",
        "centre[0] AS centre_x",
        "centre[1] AS centre_y",
    )


def kmeans_from_centres(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run k-means from the class means until no assignment changes; clusters keep their class labels."""
    workspace = Workspace(spark, output_dir)
    images = read_image_points(spark, input_dir)
    centres = collect_centres(class_centroids(images, IMAGE_WIDTH))
    if len(centres.labels):
        with PointBlocks(images) as blocks:
            (fit,) = kmeans.refine(blocks, [centres.vectors], tolerance=0.0)
        workspace.report(
            "convergence", {"iterations": fit.iterations, "settled": fit.settled}
        )
        centres = replace(centres, vectors=fit.centres)
    assignments = assign_nearest(images, centres).selectExpr(
        *IMAGE_COLUMNS, "cluster", "sq_distance"
    )
    assignments = workspace.write("assignments", assignments)
    cluster_sizes = assignments.groupBy("cluster").agg(
        F.count("*").alias("cluster_size")
    )
    return assignments.join(F.broadcast(cluster_sizes), "cluster", "left").select(
        *assignments.columns, "cluster_size"
    )


def cluster_by_affinity(
    workspace: Workspace, points: DataFrame, preference: float = PREFERENCE
) -> DataFrame:
    """Assign each image a cluster and an exemplar using affinity propagation."""
    return assign_to_exemplars(workspace, points, preference).selectExpr(
        *IMAGE_COLUMNS, "cluster", "exemplar_id", "sq_distance"
    )


def digits_affinity_propagation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    preference: float = PREFERENCE,
) -> DataFrame:
    """Run affinity propagation on the first ten principal components, without fixing the number of clusters."""
    workspace, images = load_images(spark, input_dir, output_dir)
    return store_and_score(
        workspace,
        cluster_by_affinity(workspace, _materialize_pca(images, 10), preference),
    ).drop("cluster")


def cluster_by_mean_shift(
    workspace: Workspace, plane: DataFrame, quantile_percent: float = BANDWIDTH_PERCENT
) -> DataFrame:
    """Cluster a 2D image embedding with mean shift, estimating the bandwidth at the given quantile."""
    (bandwidth,), _ = estimate_bandwidths(plane, [quantile_percent])
    assignments = mean_shift(plane, bandwidth.value, report=workspace.report)
    assignments = assignments.withColumn("bandwidth", F.lit(bandwidth.value))
    return assignments.selectExpr(
        *IMAGE_COLUMNS,
        *XY_COLUMNS,
        "bandwidth",
        "cluster",
        "mode[0] AS mode_x",
        "mode[1] AS mode_y",
    )


def digits_mean_shift(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    quantile_percent: float = BANDWIDTH_PERCENT,
    descent: Descent = Descent(),
) -> DataFrame:
    """Embed the images in 2D with t-SNE and cluster them with mean shift."""
    workspace, images = load_images(spark, input_dir, output_dir)
    plane = embed_tsne(workspace, images, descent=descent)
    return store_and_score(
        workspace, cluster_by_mean_shift(workspace, plane, quantile_percent)
    )


def _cluster_spectral(
    embedded: DataFrame, k: int = N_DIGITS, landmarks: int = LANDMARKS
) -> DataFrame:
    return spectral_clusters(embedded, k, landmarks=landmarks).selectExpr(
        *IMAGE_COLUMNS, "features AS coords", "cluster"
    )


def digits_spectral_clustering(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    k: int = N_DIGITS,
    landmarks: int = LANDMARKS,
) -> DataFrame:
    """Embed the images with a Laplacian eigenmap of their neighbour graph, then run spectral clustering.

    The affinity matrix is approximated from about ``landmarks`` points; using more is more accurate but slower.
    """
    workspace, images = load_images(spark, input_dir, output_dir)
    return store_and_score(
        workspace,
        _cluster_spectral(
            embed_laplacian_eigenmap(workspace, images, 10), k, landmarks
        ),
    )


def _cluster_agglomerative(
    workspace: Workspace,
    plane: DataFrame,
    linkages: Sequence[str],
    k: int = N_DIGITS,
    exact: bool = True,
) -> DataFrame:
    assignments = agglomerate(
        plane, k, linkages, workspace.report, None if exact else Shortcuts()
    )
    return assignments.selectExpr(
        "linkage", "image_id", "shifted", "label", *XY_COLUMNS, "cluster"
    )


def digits_agglomerative(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    k: int = N_DIGITS,
    linkages: Sequence[str] = LINKAGES,
    exact: bool = True,
) -> DataFrame:
    """Augment the images with shifted copies, embed them in 2D and run agglomerative clustering.

    If ``exact`` is false, large clusters are approximated by sketches to avoid the quadratic cost of average linkage.
    """
    workspace, images = load_images(spark, input_dir, output_dir)
    plane = _embed_augmented_images(workspace, images)
    return store_and_score(
        workspace,
        _cluster_agglomerative(workspace, plane, linkages, k, exact),
        ["linkage"],
    )


def _cluster_by_dbscan(
    plane: DataFrame, radius: float = RADIUS, min_points: int = MIN_POINTS
) -> DataFrame:
    return dbscan(plane, radius, min_points).selectExpr(
        *IMAGE_COLUMNS, *XY_COLUMNS, "cluster", "is_core"
    )


def digits_dbscan(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    radius: float = RADIUS,
    min_points: int = MIN_POINTS,
) -> DataFrame:
    """Run DBSCAN on the first two principal components to identify clusters, core points and noise."""
    workspace, images = load_images(spark, input_dir, output_dir)
    return store_and_score(
        workspace,
        _cluster_by_dbscan(_materialize_pca(images, 2), radius, min_points).drop(
            "x", "y"
        ),
    )


def dbscan_cluster_summary(
    spark: SparkSession,
    input_dir: str,
    radius: float = RADIUS,
    min_points: int = MIN_POINTS,
) -> DataFrame:
    """Return the size, core point count and core centroid of each DBSCAN cluster, plus the noise count."""
    agg_exprs = (
        "count(*) AS n_images",
        "count_if(is_core) AS n_core",
        "count_if(NOT is_core) AS n_other",
        "min(image_id) AS first_image_id",
        "avg(x) FILTER (WHERE is_core) AS core_x",
        "avg(y) FILTER (WHERE is_core) AS core_y",
    )
    assignments = _cluster_by_dbscan(
        _materialize_pca(read_image_points(spark, input_dir), 2), radius, min_points
    )
    return assignments.groupBy("cluster").agg(*map(F.expr, agg_exprs))


def dbscan_cluster_members(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    radius: float = RADIUS,
    min_points: int = MIN_POINTS,
) -> DataFrame:
    """Write each image's DBSCAN cluster, role (core, border or noise) and 2D coordinates."""
    workspace, images = load_images(spark, input_dir, output_dir)
    role = (
        F.when(F.col("is_core"), "core")
        .when(F.col("cluster") == metrics.NOISE_LABEL, "noise")
        .otherwise("border")
    )
    assignments = _cluster_by_dbscan(
        _materialize_pca(images, 2), radius, min_points
    ).withColumn("role", role)
    members = assignments.select("cluster", "role", "image_id", "label", "x", "y")
    return workspace.write(
        DENSITY_CLUSTERS, members.sortWithinPartitions("cluster", "role")
    )


def stored_cluster_members(
    spark: SparkSession, output_dir: str, cluster: int = 0, role: str | None = None
) -> DataFrame:
    """Read the images of one DBSCAN cluster from ``output_dir``, optionally filtered by role."""
    if role not in (None, *ROLES):
        raise ValueError(f"role must be one of {ROLES}")
    members = cluster_members(
        Workspace(spark, output_dir).read(DENSITY_CLUSTERS), cluster
    )
    return members.filter(F.col("role") == role) if role else members


def _cluster_by_gmm(plane: DataFrame, shapes: Sequence[str]) -> DataFrame:
    split_points = stratified_holdout(plane, "id", IMAGE_FOLDS)
    train_points = split_points.filter("NOT held_out")
    means = collect_centres(class_centroids(train_points, 2))
    with PointBlocks(train_points) as blocks:
        models = mixtures.fit_mixtures(
            blocks, mixtures.partition_starts(blocks, means.vectors, shapes)
        )
    predictions = mixtures.with_posteriors(split_points, models).withColumn(
        "labels", F.lit(means.labels.tolist())
    )
    return predictions.selectExpr(
        "covariance",
        *IMAGE_COLUMNS,
        "held_out",
        "labels[cluster] AS cluster",
        "array_max(posteriors) AS posterior",
    )


def digits_gmm_classify(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    shapes: Sequence[str] = mixtures.SHAPES,
) -> DataFrame:
    """Classify the images with Gaussian mixtures initialized from the class means, and evaluate on a 25% holdout."""
    workspace, images = load_images(spark, input_dir, output_dir)
    predictions = _cluster_by_gmm(
        _materialize_pca(images, 2, standardized=False), shapes
    )
    stored = store_and_score(
        workspace, predictions, ["covariance"], scored_rows="held_out"
    )
    workspace.report(
        "accuracy", metrics.accuracy(stored, "cluster", ["covariance", "held_out"])
    )
    return stored.withColumnRenamed("cluster", "predicted")


def gmm_parameters(
    spark: SparkSession,
    input_dir: str,
    shapes: Sequence[str] = mixtures.SHAPES,
    iterations: int = 20,
) -> DataFrame:
    """Return GMM weights, means and covariances fitted on the 2D PCA projection, initialized from the class means."""
    plane = _materialize_pca(read_image_points(spark, input_dir), 2)
    means, models = collect_centres(class_centroids(plane, 2)), []
    if len(means.labels):
        with PointBlocks(plane) as blocks:
            models = mixtures.fit_mixtures(
                blocks,
                mixtures.unit_starts(means.vectors, shapes),
                iterations,
                tolerance=0,
            )
    rows = [
        (
            mixture.shape,
            label,
            weight,
            *mean,
            *np.diag(covariance),
            covariance[0, 1],
            mixture.log_likelihood,
        )
        for mixture in models
        for label, weight, mean, covariance in zip(
            means.labels, mixture.weights, mixture.means, mixture.covariances
        )
    ]
    schema = (
        "covariance string, component int, weight double, mean_x double, mean_y double, "
        "var_x double, var_y double, cov_xy double, log_likelihood double"
    )
    return create_local_df(spark, rows, schema)


def single_linkage_tree(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all single-linkage merges on the 2D PCA projection; dropping the last k - 1 gives k clusters."""
    plane = _materialize_pca(read_image_points(spark, input_dir), 2)
    merges = with_row_number(
        single_linkage_edges(plane),
        ["distance", "left_id", "right_id"],
        name="step",
        start=1,
    )
    return merges.select("step", "left_id", "right_id", "distance")


def build_image_clusterers(
    workspace: Workspace, images: DataFrame, exact: bool = True
) -> dict[str, Clusterer]:
    """Build each family's clusterer with its own preprocessing; ``exact`` only affects agglomerative clustering."""
    fit_agglomerative = partial(_cluster_agglomerative, workspace, exact=exact)

    def fit_kmeans(points: DataFrame, _) -> DataFrame:
        return kmeans.kmeans(points, N_DIGITS, STARTS).selectExpr(
            *IMAGE_COLUMNS, "cluster"
        )

    def predict_gmm_holdout(plane: DataFrame, shapes: Sequence[str]) -> DataFrame:
        return _cluster_by_gmm(plane, shapes).filter("held_out")

    return {
        "kmeans": Clusterer(
            lambda: materialize(scaling.standardize(images)), fit_kmeans
        ),
        "affinity": Clusterer(
            lambda: _materialize_pca(images, 10),
            lambda points, _: cluster_by_affinity(workspace, points),
        ),
        "mean_shift": Clusterer(
            lambda: embed_tsne(workspace, images),
            lambda plane, _: cluster_by_mean_shift(workspace, plane),
        ),
        "spectral": Clusterer(
            lambda: embed_laplacian_eigenmap(workspace, images, 10),
            lambda embedded, _: _cluster_spectral(embedded),
        ),
        "agglomerative": Clusterer(
            lambda: _embed_augmented_images(workspace, images), fit_agglomerative
        ),
        "dbscan": Clusterer(
            lambda: _materialize_pca(images, 2),
            lambda plane, _: _cluster_by_dbscan(plane),
        ),
        "gmm": Clusterer(
            lambda: _materialize_pca(images, 2, standardized=False), predict_gmm_holdout
        ),
    }


def digits_clusterer_comparison(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    algorithms: Sequence[str] = ALGORITHMS,
    exact_linkage: bool = True,
) -> DataFrame:
    """Compare the quality of up to thirteen clustering algorithms on the images, each with its own preprocessing."""
    workspace, images = load_images(spark, input_dir, output_dir)
    return compare_clusterers(
        workspace, build_image_clusterers(workspace, images, exact_linkage), algorithms
    )


JOBS = (
    digits_kmeans,
    kmeans_seeding_benchmark,
    digits_kmeans_regions,
    kmeans_from_centres,
    digits_affinity_propagation,
    digits_mean_shift,
    digits_spectral_clustering,
    digits_agglomerative,
    digits_dbscan,
    dbscan_cluster_summary,
    dbscan_cluster_members,
    stored_cluster_members,
    digits_gmm_classify,
    gmm_parameters,
    single_linkage_tree,
    digits_clusterer_comparison,
)
