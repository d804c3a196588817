"""Jobs that validate, scale, embed and search the digit images."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators import metrics, scaling
from cohortcast.operators.augmentation import add_shifted_copies
from cohortcast.operators.clustering.mean_shift import estimate_bandwidths
from cohortcast.operators.embedding import pca, spectral
from cohortcast.operators.embedding.tsne import Descent, tsne
from cohortcast.operators.geometry import centres, neighbours
from cohortcast.operators.ranking import stratified_holdout
from cohortcast.runtime import create_local_df, materialize
from cohortcast.sources.schemas import IMAGE_SHAPE, IMAGE_WIDTH
from cohortcast.sources.tables import is_usable_image, read_image_points, read_table
from cohortcast.sources.workspace import Workspace

IMAGE_FOLDS = 4
IMAGE_COLUMNS = ("id AS image_id", "label")
XY_COLUMNS = ("features[0] AS x", "features[1] AS y")


def principal_coordinates(
    images: DataFrame, dimensions: int, standardized: bool = True
) -> DataFrame:
    """Fit PCA on the images and project them onto the top principal components."""
    return pca.project(
        images, pca.fit_pca(scaling.compute_moments(images), standardized), dimensions
    )


def with_embedding(points: DataFrame, embedding: DataFrame) -> DataFrame:
    """Replace each point's ``features`` with its embedding and materialise the result."""
    return materialize(points.drop("features").join(embedding, "id"))


def image_dataset_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count samples, features and classes, and quarantine images with an invalid shape."""
    images = read_table(spark, input_dir, "digit_images")
    Workspace(spark, output_dir).write(
        "quarantine/images", images.filter(~is_usable_image())
    )
    return summarise_images(images)


def summarise_images(images: DataFrame) -> DataFrame:
    """Return one row with usable and rejected image counts, plus feature and class counts for usable images."""
    return images.withColumn("usable", is_usable_image()).selectExpr(
        "count(*) AS n_images",
        "count_if(usable) AS n_samples",
        "count_if(NOT usable) AS n_rejected",
        "max(IF(usable, size(pixels), NULL)) AS n_features",
        "int(count(DISTINCT IF(usable, label, NULL))) AS n_classes",
        "count_if(usable AND label IS NULL) AS n_unlabelled",
    )


def standardize_images(spark: SparkSession, input_dir: str) -> DataFrame:
    """Scale each pixel position to zero mean and unit variance across the images."""
    return scaling.standardize(read_image_points(spark, input_dir)).selectExpr(
        *IMAGE_COLUMNS, "features"
    )


def minmax_scale_images(spark: SparkSession, input_dir: str) -> DataFrame:
    """Scale each pixel position to [0, 1] across the images."""
    return scaling.minmax_scale(read_image_points(spark, input_dir)).selectExpr(
        *IMAGE_COLUMNS, "features"
    )


def unit_length_images(spark: SparkSession, input_dir: str) -> DataFrame:
    """L2-normalise each image so that distances reflect shape rather than overall intensity."""
    return scaling.l2_normalize(read_image_points(spark, input_dir)).selectExpr(
        *IMAGE_COLUMNS, "norm", "features"
    )


def shift_augment_images(
    spark: SparkSession, input_dir: str, deviation: float = 0.3, seed: int = 0
) -> DataFrame:
    """Augment the dataset with a copy of each image shifted by a random subpixel offset."""
    augmented = add_shifted_copies(
        read_image_points(spark, input_dir), IMAGE_SHAPE, deviation, seed
    )
    return augmented.selectExpr(
        "id AS image_id", "shifted", "label", "dy", "dx", "features AS pixels"
    )


def class_centroids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the centroid (mean image) of each class."""
    return centres.class_centroids(
        read_image_points(spark, input_dir), IMAGE_WIDTH
    ).withColumnRenamed("n", "n_images")


def stratified_folds_ordered(
    spark: SparkSession, input_dir: str, folds: int = IMAGE_FOLDS
) -> DataFrame:
    """Split the labelled images into stratified folds in id order, holding out the first fold."""
    return stratified_holdout(
        read_image_points(spark, input_dir).selectExpr(*IMAGE_COLUMNS),
        "image_id",
        folds,
    )


def nearest_centroid_accuracy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the training and holdout accuracy of a nearest-centroid classifier."""
    with_folds = stratified_holdout(
        read_image_points(spark, input_dir), "id", IMAGE_FOLDS
    )
    centroids = centres.collect_centres(
        centres.class_centroids(with_folds.filter("NOT held_out"), IMAGE_WIDTH)
    )
    predictions = centres.assign_nearest(with_folds, centroids).withColumn(
        "split", F.expr("IF(held_out, 'test', 'train')")
    )
    return metrics.accuracy(predictions, "cluster", ["split"]).withColumnRenamed(
        "n_rows", "n_images"
    )


def silhouette_by_class(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the mean silhouette score of each class using squared Euclidean distance."""
    return centres.compute_silhouette_scores(
        read_image_points(spark, input_dir), IMAGE_WIDTH
    ).withColumnRenamed("n", "n_images")


def pca_components(
    spark: SparkSession, input_dir: str, dimensions: int = 10
) -> DataFrame:
    """Return the top principal components of the standardised images with their explained variance."""
    model = pca.fit_pca(scaling.compute_moments(read_image_points(spark, input_dir)))
    total_variance = model.variances.sum()
    rows = [
        (
            component,
            variance,
            variance / total_variance if total_variance else None,
            axis,
        )
        for component, (variance, axis) in enumerate(
            zip(model.variances, model.axes[:dimensions])
        )
    ]
    schema = "component int, explained_variance double, explained_share double, axis array<double>"
    return create_local_df(spark, rows, schema)


def pca_projection(
    spark: SparkSession, input_dir: str, dimensions: int = 10
) -> DataFrame:
    """Project each standardised image onto the top principal components."""
    projected = principal_coordinates(read_image_points(spark, input_dir), dimensions)
    return projected.selectExpr(*IMAGE_COLUMNS, "features AS coords")


def embed_laplacian_eigenmap(
    workspace: Workspace, images: DataFrame, dimensions: int
) -> DataFrame:
    """Standardise the images and embed them with Laplacian eigenmaps."""
    standardized = materialize(scaling.standardize(images))
    return with_embedding(
        standardized,
        spectral.spectral_embedding(standardized, dimensions, report=workspace.report),
    )


def spectral_embedding(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    dimensions: int = 10,
) -> DataFrame:
    """Compute the Laplacian eigenmap of the standardised images' neighbour graph."""
    embedded = embed_laplacian_eigenmap(
        Workspace(spark, output_dir), read_image_points(spark, input_dir), dimensions
    )
    return embedded.selectExpr(*IMAGE_COLUMNS, "features AS coords")


def embed_tsne(
    workspace: Workspace,
    images: DataFrame,
    perplexity: float = 30.0,
    descent: Descent = Descent(),
) -> DataFrame:
    """Standardise the images and embed them with t-SNE."""
    standardized = materialize(scaling.standardize(images))
    return with_embedding(
        standardized, tsne(standardized, perplexity, descent, report=workspace.report)
    )


def tsne_embedding(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    perplexity: float = 30.0,
    descent: Descent = Descent(),
) -> DataFrame:
    """Embed all images in two dimensions with t-SNE, placing similar images close together."""
    embedded = embed_tsne(
        Workspace(spark, output_dir),
        read_image_points(spark, input_dir),
        perplexity,
        descent,
    )
    return embedded.selectExpr(*IMAGE_COLUMNS, *XY_COLUMNS)


def radius_pairs(
    spark: SparkSession, input_dir: str, radius: float = 0.4, dimensions: int = 10
) -> DataFrame:
    """Find all pairs of images within ``radius`` of each other in PCA space."""
    projected = materialize(
        principal_coordinates(read_image_points(spark, input_dir), dimensions)
    )
    return neighbours.radius_pairs(projected, radius)


def nearest_neighbours(spark: SparkSession, input_dir: str, k: int = 10) -> DataFrame:
    """Find the exact ``k`` nearest neighbours of each image using raw pixels."""
    return neighbours.knn_join(
        read_image_points(spark, input_dir), k
    ).withColumnRenamed("id", "image_id")


def nearest_neighbours_approx(
    spark: SparkSession, input_dir: str, k: int = 10, slack: float = 2.5
) -> DataFrame:
    """Find each image's approximate ``k`` nearest neighbours, searching only cells with a nearby boundary."""
    return neighbours.knn_join(
        read_image_points(spark, input_dir), k, slack
    ).withColumnRenamed("id", "image_id")


def estimate_bandwidth(
    spark: SparkSession,
    input_dir: str,
    quantile_percents: Sequence[int] = (7, 30),
    sample_size: int = 500,
) -> DataFrame:
    """Estimate mean-shift bandwidths from a single random sample of the standardised images."""
    standardized = scaling.standardize(read_image_points(spark, input_dir))
    bandwidths, sample_ids = estimate_bandwidths(
        standardized, quantile_percents, sample_size
    )
    rows = [
        (
            estimate.quantile_percent,
            len(sample_ids),
            estimate.n_neighbours,
            estimate.value,
            sample_ids,
        )
        for estimate in bandwidths
    ]
    schema = "quantile_percent int, n_sampled int, n_neighbours int, bandwidth double, sample_ids array<bigint>"
    return create_local_df(spark, rows, schema)


JOBS = (
    image_dataset_summary,
    standardize_images,
    minmax_scale_images,
    unit_length_images,
    shift_augment_images,
    class_centroids,
    stratified_folds_ordered,
    nearest_centroid_accuracy,
    silhouette_by_class,
    pca_components,
    pca_projection,
    spectral_embedding,
    tsne_embedding,
    radius_pairs,
    nearest_neighbours,
    nearest_neighbours_approx,
    estimate_bandwidth,
)
