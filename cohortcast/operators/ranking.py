"""Row numbers and stratified folds without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.runtime import broadcast_if_small, materialize


def _number_sorted_runs(
    df: DataFrame,
    run_id: Column,
    within: str | None,
    name: str,
    start: int,
    size_name: str | None,
):
    """Number presorted rows. All rows with the same ``run_id`` must be in a single partition.

    Rows are first materialized with a monotonically increasing id, so both uses below see the same
    ids. Only per-run aggregates are shuffled.
    """
    group_cols = [within] if within else []
    numbered = materialize(
        df.withColumns({"_run": run_id, "_serial": F.monotonically_increasing_id()})
    )
    runs = numbered.groupBy(*group_cols, "_run").agg(
        F.min("_serial").alias("_first"), F.count("*").alias("_length")
    )
    group_window = Window.partitionBy(within or F.lit(0))
    rows_before = F.sum("_length").over(group_window.orderBy("_run")) - F.col("_length")
    join_key = F.struct(*group_cols, "_run").alias("_key")
    offsets = runs.select(
        join_key,
        (rows_before - F.col("_first") + start).alias("_offset"),
        F.sum("_length").over(group_window).alias("_size"),
    )
    added_cols = [
        f"_serial + _offset AS {name}",
        *([f"_size AS {size_name}"] if size_name else []),
    ]
    joined = numbered.select("*", join_key).join(broadcast_if_small(offsets), "_key")
    return joined.selectExpr(*[f"`{column}`" for column in df.columns], *added_cols)


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    within: str | None = None,
    name: str = "position",
    start: int = 0,
    size_name: str | None = None,
) -> DataFrame:
    """Add a row number sorted by ``order_by``, either globally or per value of the ``within`` column.

    The rows are range-partitioned, so a large group spans many tasks. If ``size_name`` is set, the
    group size is added under that name.
    """
    sort_keys = [within, *order_by] if within else order_by
    partitioned = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return _number_sorted_runs(
        partitioned, F.spark_partition_id(), within, name, start, size_name
    )


def with_file_row_number(scan: DataFrame, name: str, start: int = 0) -> DataFrame:
    """Number the rows of a file scan by file path and position in the file, without shuffling them."""
    file_split = F.struct("_metadata.file_path", "_metadata.file_block_start")
    return _number_sorted_runs(scan, file_split, None, name, start, None)


def stratified_folds(
    df: DataFrame, key: str, n_folds: int, seed: int | None = None, label: str = "label"
) -> DataFrame:
    """Assign each labelled row a ``fold``, preserving the label distribution across folds.

    Each label's rows are split into contiguous ranges, with any remainder going to the earlier folds.
    Rows are ordered by the unique ``key``, or by its hash if ``seed`` is set. Only the keys are
    sorted, to find the fold boundaries; the full rows are not shuffled.
    """
    sort_cols = {
        "_lot": F.lit(0) if seed is None else F.xxhash64(F.lit(seed), key),
        "_id": F.col(key),
    }
    labelled = df.filter(F.col(label).isNotNull()).withColumns(sort_cols)
    ranked = with_row_number(
        labelled.select(label, *sort_cols),
        list(sort_cols),
        label,
        "_place",
        size_name="_rows",
    )
    offsets = ", ".join(
        f"{fold} * (_rows DIV {n_folds}) + least({fold}, _rows % {n_folds})"
        for fold in range(n_folds)
    )
    boundary_rows = ranked.filter(f"_place IN ({offsets})").groupBy(label)
    fold_starts = broadcast_if_small(
        boundary_rows.agg(F.collect_list(F.struct(*sort_cols)).alias("_starts"))
    )
    preceding_starts = F.filter("_starts", lambda start: start <= F.struct(*sort_cols))
    return (
        labelled.join(fold_starts, label)
        .withColumn("fold", F.size(preceding_starts) - 1)
        .selectExpr(*df.columns, "fold")
    )


def stratified_holdout(
    df: DataFrame, key: str, n_folds: int, seed: int | None = None, label: str = "label"
) -> DataFrame:
    """Apply :func:`stratified_folds` and flag the first fold as ``held_out``."""
    return stratified_folds(df, key, n_folds, seed, label).withColumn(
        "held_out", F.col("fold") == 0
    )
