"""Readers that load the input tables with their declared schemas.

Wherever a job takes an input directory, Python callers may pass a mapping from table names to DataFrames instead.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.runtime import path_exists
from cohortcast.sources.schemas import IMAGE_WIDTH, SCHEMAS, file_schema
from cohortcast.sources.text_files import read_tsv

Inputs = str | Mapping[str, DataFrame]


def _find_tsv_path(spark: SparkSession, input_dir: Inputs, table: str) -> str | None:
    if isinstance(input_dir, Mapping):
        return None
    path = f"{input_dir}/{table}.tsv"
    return path if path_exists(spark, path) else None


def has_source(spark: SparkSession, input_dir: Inputs, table: str) -> bool:
    """Return whether the input contains the table, as either Parquet or TSV."""
    if isinstance(input_dir, Mapping):
        return table in input_dir
    return any(
        path_exists(spark, f"{input_dir}/{table}.{extension}")
        for extension in ("parquet", "tsv")
    )


def read_table(spark: SparkSession, input_dir: Inputs, table: str) -> DataFrame:
    """Read ``<table>.tsv`` if it exists, otherwise ``<table>.parquet``."""
    schema = SCHEMAS[table]
    if isinstance(input_dir, Mapping):
        return input_dir[table].to(schema)
    if path := _find_tsv_path(spark, input_dir, table):
        return read_tsv(
            spark,
            path,
            file_schema(table),
            "row_id" if "row_id" in schema.names else None,
        )
    return spark.read.schema(schema).parquet(f"{input_dir}/{table}.parquet")


def count_source_rows(spark: SparkSession, input_dir: Inputs, table: str) -> int:
    """Count a source's lines or rows without parsing them."""
    path = _find_tsv_path(spark, input_dir, table)
    return (
        spark.read.text(path) if path else read_table(spark, input_dir, table)
    ).count()


def is_usable_image(width: int = IMAGE_WIDTH) -> Column:
    """Return a non-null predicate that checks ``pixels`` has exactly ``width`` values, none null or NaN."""
    # array_contains returns true if there is a NaN, and otherwise null if any element is null.
    is_valid = (F.array_size("pixels") == width) & ~F.array_contains(
        "pixels", float("nan")
    )
    return F.coalesce(is_valid, F.lit(False))


def read_image_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the valid images as points with ``id``, ``label`` and ``features``."""
    images = read_table(spark, input_dir, "digit_images").filter(is_usable_image())
    return images.selectExpr("image_id AS id", "label", "pixels AS features")


def read_corpus(
    spark: SparkSession, input_dir: str, categories: Sequence[str], split: str = "train"
) -> DataFrame:
    """Read posts in ``categories`` as ``id``, ``label`` and ``text``. Labels index the sorted category names."""
    names = sorted(set(categories))
    posts = read_table(spark, input_dir, "forum_posts")
    return posts.filter(
        (F.col("portion") == split) & F.col("category").isin(names)
    ).select(
        F.col("post_id").alias("id"),
        (F.array_position(F.lit(names), F.col("category")) - 1)
        .cast("int")
        .alias("label"),
        F.coalesce("body", F.lit("")).alias("text"),
    )
