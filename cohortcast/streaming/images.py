"""Streaming assignment of images to the nearest stored centroid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators.geometry.centres import (
    assign_nearest,
    class_centroids,
    collect_centres,
)
from cohortcast.sources.schemas import IMAGE_WIDTH
from cohortcast.sources.tables import is_usable_image, read_image_points
from cohortcast.sources.workspace import Workspace
from cohortcast.streaming.arrivals import (
    FILES_PER_BATCH,
    append_to_table,
    read_table_stream,
)

CENTRES_TABLE = "centres"


def store_class_centres(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Store the centroid (mean image) of each class, unless centroids already exist."""
    workspace = Workspace(spark, output_dir)
    return workspace.ensure(
        CENTRES_TABLE,
        lambda: class_centroids(read_image_points(spark, input_dir), IMAGE_WIDTH),
    )


def assign_images(
    spark: SparkSession,
    arrivals_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append each incoming image's nearest-centroid assignment to a table exactly once, and return the table.

    Invalid images are kept, with a null cluster and distance.
    """
    workspace = Workspace(spark, output_dir)
    images = read_table_stream(
        spark, arrivals_dir, "digit_images", files_per_batch
    ).withColumn("usable", is_usable_image())
    points = images.withColumn(
        "features", F.expr(f"IF(usable, pixels, array_repeat(0D, {IMAGE_WIDTH}))")
    )
    assigned = assign_nearest(
        points, collect_centres(workspace.read(CENTRES_TABLE))
    ).selectExpr(
        "image_id",
        "IF(usable, cluster, NULL) AS cluster",
        "IF(usable, sq_distance, NULL) AS sq_distance",
    )
    return append_to_table(workspace, "image_assignments", assigned)


JOBS = (
    store_class_centres,
    assign_images,
)
