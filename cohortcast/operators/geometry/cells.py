"""Hierarchical Voronoi partitioning of points into small *blocks* of nearby points.

A *region*, initially the whole space, is split into the Voronoi cells of at most ``FAN_OUT`` sampled
*pivots*. Oversized cells are split recursively as new regions, so the depth is logarithmic in the
number of points. The top level is collected to the driver; lower levels remain DataFrames.

A cell that cannot be split spatially, such as one of duplicate points, is hash-partitioned by id
into several blocks. Blocks are identified by their path, e.g. ``/12/7#0``.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortcast.operators.geometry.matrices import (
    arrow_table,
    sample_points,
    group_sums,
    map_vectors,
    nearest_centre_indices,
    squared_norms,
    to_matrix,
)
from cohortcast.operators.joins import salted_join, union_all
from cohortcast.runtime import materialize, task_count

FAN_OUT = 1024
SAMPLE_PER_CENTRED_PIVOT = 16
MIN_POINTS_PER_TASK = 1000

# Approximate maximum block size, as a multiple of the target rows per cell.
OVERSIZED_CELL_FACTOR = 4
# Regions are processed in hash buckets ("pieces") of about this many rows.
REGION_PIECE_ROWS = 20_000

_ASSIGNMENT_SCHEMA = "_cell bigint, _distance double, clearance double"


class RegionCells(NamedTuple):
    """The non-empty cells of one region.

    ``pieces`` counts each cell's hash buckets. These are its final blocks unless it is ``divided`` further.
    """

    region: str
    numbers: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    divided: np.ndarray
    pieces: np.ndarray
    pivots: np.ndarray

    def holding(self, block: str) -> int:
        """Return the index of the cell that contains ``block``, at any depth."""
        cell_number = (
            block.removeprefix(f"{self.region}/").partition("#")[0].partition("/")[0]
        )
        return int(np.searchsorted(self.numbers, int(cell_number)))


_CELL_STATS_COLUMNS = ("_cell", "_size", "_radius", "_divided", "_pieces")


def build_region_cells(
    region: str, pivots: np.ndarray, cell_stats: pa.Table
) -> RegionCells:
    """Build a region's cells from all of its pivots and one row of statistics per non-empty cell."""
    columns = [cell_stats[name].to_numpy() for name in _CELL_STATS_COLUMNS]
    return RegionCells(region, *columns, pivots[columns[0]])


@dataclass(frozen=True)
class SpatialPartitioning:
    """The ``points`` with their ``block`` and ``clearance``, and the cell hierarchy that indexes the blocks.

    ``below`` holds one DataFrame per level under ``top``, with a region's ``pivots`` and ``cells``
    repeated for each of its hash buckets.
    """

    points: DataFrame
    top: RegionCells
    below: list[DataFrame]
    tasks: int

    def by_block(self) -> GroupedData:
        return self.points.repartition(self.tasks, "block").groupBy("block")


def refine_pivots(sample: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Move pivots towards their cell centroids with two k-means iterations on a sample."""
    for _ in range(2):
        _, cell_idx, sizes = np.unique(
            nearest_centre_indices(sample, pivots),
            return_inverse=True,
            return_counts=True,
        )
        pivots = np.unique(
            group_sums(cell_idx, sample, len(sizes)) / sizes[:, None], axis=0
        )
    return pivots


@dataclass(frozen=True)
class _CellPartitioner:
    cell_rows: int
    centred: bool
    with_clearance: bool

    def pivots_for(self, region_size: int) -> int:
        return min(max(region_size // self.cell_rows, 1), FAN_OUT)

    def sample_for(self, region_size: int) -> int:
        return self.pivots_for(region_size) * (
            SAMPLE_PER_CENTRED_PIVOT if self.centred else 1
        )

    def choose_pivots(
        self, shuffled_vectors: np.ndarray, region_size: int
    ) -> np.ndarray:
        sample = shuffled_vectors[: self.sample_for(region_size)]
        pivots = np.unique(sample[: self.pivots_for(region_size)], axis=0)
        return refine_pivots(sample, pivots) if self.centred else pivots

    def locate(self, vectors: np.ndarray, pivots: np.ndarray) -> dict[str, np.ndarray]:
        """Return each vector's cell, its distance to the pivot and, optionally, to the nearest cell boundary."""
        cells = nearest_centre_indices(vectors, pivots)
        residuals = vectors - pivots[cells]
        clearance = np.zeros(len(vectors))
        for cell in np.unique(cells) if self.with_clearance else ():
            in_cell = cells == cell
            directions = np.delete(pivots, cell, axis=0) - pivots[cell]
            pivot_distances = np.sqrt(squared_norms(directions))
            clearance[in_cell] = (
                pivot_distances / 2
                - residuals[in_cell] @ directions.T / pivot_distances
            ).min(axis=1, initial=np.inf)
        return {
            "_cell": cells,
            "_distance": np.sqrt(squared_norms(residuals)),
            "clearance": np.maximum(clearance, 0),
        }


def _compute_cell_stats(assigned_df: DataFrame, cell_rows: int) -> DataFrame:
    """Compute each cell's size and radius, and whether to split it recursively or only hash it into blocks."""
    block_rows = OVERSIZED_CELL_FACTOR * cell_rows
    # Use a higher threshold if the region had enough pivots: a few cells oversized by chance don't justify another level.
    split_threshold = f"IF(_region_size > {2 * FAN_OUT * cell_rows}, {block_rows}, {OVERSIZED_CELL_FACTOR * block_rows})"
    return (
        assigned_df.groupBy("_region", "_region_size", "_cell")
        .agg(F.count("*").alias("_size"), F.max("_distance").alias("_radius"))
        .withColumn(
            "_divided",
            F.expr(f"_size > {split_threshold} AND _size < 0.9 * _region_size"),
        )
        .withColumn(
            "_pieces",
            F.expr(f"ceil(_size / IF(_divided, {REGION_PIECE_ROWS}, {block_rows}))"),
        )
        .drop("_region_size")
    )


def _split_oversized_cells(
    oversized_df: DataFrame, columns: list[str], partitioner: _CellPartitioner
) -> tuple[DataFrame, DataFrame]:
    """Split oversized cells as new regions. Return the new point assignments, and the pivots once per hash bucket."""
    region_points = oversized_df.selectExpr(
        "block",
        "_pieces",
        "_path AS _region",
        "_size AS _region_size",
        "clearance",
        *columns,
    )

    def choose_region_pivots(bucket: pa.Table) -> pa.Table:
        region, size, n_buckets = (
            bucket[name][0].as_py() for name in ("_region", "_region_size", "_pieces")
        )
        shuffled_vectors = np.random.default_rng(size).permutation(
            to_matrix(bucket.sort_by("id")["features"])
        )
        return arrow_table(
            _region=[region],
            pieces=[n_buckets],
            pivots=[partitioner.choose_pivots(shuffled_vectors, size).tobytes()],
        )

    # Rows are bucketed by hash, so the first bucket is an unbiased sample of its region.
    samples = region_points.filter("block = concat(_region, '#0')").groupBy("_region")
    region_pivots = samples.applyInArrow(
        choose_region_pivots, "_region string, pieces bigint, pivots binary"
    )
    block_expr = "explode(transform(sequence(0, pieces - 1), piece -> concat(_region, '#', piece))) AS block"
    pivots = materialize(region_pivots.selectExpr(block_expr, "_region", "pivots"))
    passthrough_schema = region_points.select(
        *columns, "_region", "_region_size"
    ).schema

    def assign_cells(bucket: pa.Table, bucket_pivots: pa.Table) -> pa.Table:
        vectors = to_matrix(bucket["features"])
        assignments = partitioner.locate(
            vectors,
            np.frombuffer(bucket_pivots["pivots"][0].as_py()).reshape(
                -1, vectors.shape[1]
            ),
        )
        assignments["clearance"] = np.minimum(
            assignments["clearance"], bucket["clearance"].to_numpy()
        )
        return pa.table(
            {name: bucket[name] for name in passthrough_schema.names} | assignments
        )

    cogrouped = region_points.groupBy("block").cogroup(pivots.groupBy("block"))
    schema = StructType(
        [*passthrough_schema, *StructType.fromDDL(_ASSIGNMENT_SCHEMA)]
    ).toNullable()
    return materialize(cogrouped.applyInArrow(assign_cells, schema)), pivots


def partition_points(
    points: DataFrame,
    n_points: int,
    cell_rows: int,
    seed: int | str = "pivots",
    centred: bool = False,
    with_clearance: bool = False,
) -> SpatialPartitioning:
    """Partition ``n_points`` points (at least one) into blocks of about ``cell_rows`` rows.

    Pivots are sampled points. With ``centred`` they are moved towards their cell centroids, which in
    high dimensions halves the number of cells a search visits. ``with_clearance`` computes a lower
    bound on each point's distance to any point in another block; otherwise ``clearance`` is 0.
    """
    spark = points.sparkSession
    partitioner = _CellPartitioner(cell_rows, centred, with_clearance)
    pivots = partitioner.choose_pivots(
        sample_points(points, partitioner.sample_for(n_points), n_points, seed)[1],
        n_points,
    )
    with_assignment = points.withColumn(
        "_place",
        map_vectors(
            "features",
            lambda batch: partitioner.locate(batch, pivots),
            _ASSIGNMENT_SCHEMA,
        ),
    )
    assigned_df = with_assignment.selectExpr(
        *points.columns, "'' AS _region", f"{n_points}L AS _region_size", "_place.*"
    )
    top_stats = _compute_cell_stats(assigned_df, cell_rows).toArrow().sort_by("_cell")
    top_cells = build_region_cells("", pivots, top_stats)

    with_stats = assigned_df.join(
        F.broadcast(spark.createDataFrame(top_stats)), ["_region", "_cell"]
    )
    leaf_dfs = []
    lower_levels = []
    needs_split = top_cells.divided.any()
    while True:
        with_paths = with_stats.withColumn(
            "_path", F.expr("concat(_region, '/', _cell)")
        )
        with_paths = with_paths.withColumn(
            "block", F.expr("concat(_path, '#', pmod(xxhash64(id), _pieces))")
        )
        leaf_df = with_paths.filter("NOT _divided")
        leaf_dfs.append(
            leaf_df.selectExpr(
                "block", "IF(_pieces > 1, 0, clearance) AS clearance", *points.columns
            )
        )
        if not needs_split:
            return SpatialPartitioning(
                union_all(leaf_dfs),
                top_cells,
                lower_levels,
                task_count(spark, n_points, MIN_POINTS_PER_TASK),
            )
        assigned_df, region_pivots = _split_oversized_cells(
            with_paths.filter("_divided"), points.columns, partitioner
        )
        cell_stats = materialize(_compute_cell_stats(assigned_df, cell_rows))
        cells_by_region = cell_stats.groupBy("_region").agg(
            F.sort_array(F.collect_list(F.struct(*_CELL_STATS_COLUMNS))).alias("cells")
        )
        lower_levels.append(
            region_pivots.join(cells_by_region, "_region").withColumnRenamed(
                "_region", "region"
            )
        )
        with_stats = salted_join(assigned_df, cell_stats, ["_region", "_cell"], "inner")
        needs_split = not cell_stats.filter("_divided").isEmpty()
