"""Spatial join that finds nearby points without a cross join.

Query blocks are routed down the cell hierarchy of a reference table. A point is sent to a cell only if the
cell's boundary and bounding ball both lie within its search radius (Lu et al., 2012). Routed points are then
joined on block name. Hot blocks, which receive more than one task's share of the query points, are salted.
"""

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.operators.geometry.cells import (
    RegionCells,
    SpatialPartitioning,
    partition_points,
    build_region_cells,
)
from cohortcast.operators.geometry.matrices import (
    arrow_table,
    exact_squared_distances,
    row_chunks,
    squared_distances,
    squared_norms,
    to_matrix,
)
from cohortcast.operators.geometry.outlines import Outlines
from cohortcast.operators.joins import union_all
from cohortcast.runtime import create_local_df, materialize

ROUNDING_TOLERANCE = 1e-12
MESSAGES_PER_BATCH = 32

_BLOCK_SCHEMA = "block string, ids binary, vectors binary, cargo binary"
_MESSAGE_SCHEMA = (
    "block string, arrived boolean, home string, "
    "visitor_ids binary, visitor_vectors binary, visitor_cargo binary, visitor_reach binary"
)


class Block(NamedTuple):
    """The points of a block, or a routed subset of them, with each point's search radius in ``reach``.

    ``cargo`` holds a row of numeric payload per point and does not affect routing.
    """

    name: str
    ids: np.ndarray
    vectors: np.ndarray
    cargo: np.ndarray
    reach: np.ndarray | None = None


@dataclass(frozen=True)
class PackedPoints:
    """A materialized table with one row per block, its partitioning, and optional outlines of the top-level cells."""

    blocks: DataFrame
    partition: SpatialPartitioning
    outlines: Outlines | None = None


@dataclass(frozen=True)
class SearchSpec:
    """Search radius and pruning options for a spatial join.

    ``reach`` returns the search radius of each point in a query block. ``bound_in`` may tighten it
    within a region: given the cells, it returns a function that maps point-to-pivot distances to a
    bound per point, or per point and cell. With ``unordered``, a self-join routes points only to
    their own and later blocks, so each pair is compared once. A ``shortfall`` above 1 divides the
    radius during routing, which makes the search approximate. ``admitted`` returns a mask of the
    top-level cells that each point in a query block may be routed to.
    """

    reach: Callable[[Block], np.ndarray | float] | None = None
    bound_in: Callable[[RegionCells], Callable[[np.ndarray], np.ndarray]] | None = None
    unordered: bool = False
    shortfall: float = 1.0
    admitted: Callable[[Block], np.ndarray] | None = None


def pack_points(
    points: DataFrame,
    n_points: int,
    rows_per_cell: int,
    centred: bool = False,
    outlined: bool = False,
    cargo: Callable[[pa.Table], np.ndarray] = lambda _: np.empty(0),
) -> PackedPoints:
    """Partition ``n_points`` points (at least one) and materialize one row per block, with its ``cargo`` payload.

    Setting ``outlined`` costs two extra passes but prunes most candidate cells in high dimensions.
    """

    def pack_block(block_points: pa.Table) -> pa.Table:
        block_points = block_points.sort_by("id")
        arrays = (
            block_points["id"].to_numpy(),
            to_matrix(block_points["features"]),
            cargo(block_points).astype(float),
        )
        ids, vectors, payload = ([values.tobytes()] for values in arrays)
        return arrow_table(
            block=[block_points["block"][0].as_py()],
            ids=ids,
            vectors=vectors,
            cargo=payload,
        )

    partitioning = partition_points(points, n_points, rows_per_cell, centred=centred)
    blocks = materialize(
        partitioning.by_block().applyInArrow(pack_block, _BLOCK_SCHEMA), bulky=True
    )
    return PackedPoints(
        blocks,
        partitioning,
        Outlines.measure(blocks, partitioning) if outlined else None,
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _unpack_arrays(row: pa.StructScalar, prefix: str) -> list[np.ndarray]:
    ids = np.frombuffer(row[f"{prefix}ids"].as_py(), dtype=np.int64)
    return [
        ids,
        *(
            np.frombuffer(row[prefix + name].as_py()).reshape(len(ids), -1)
            for name in ("vectors", "cargo")
        ),
    ]


def _decode_reference_block(row: pa.StructScalar) -> Block:
    return Block(row["block"].as_py(), *_unpack_arrays(row, ""))


def read_blocks(batch: pa.RecordBatch) -> Iterator[Block]:
    """Decode the blocks in a record batch from a packed table."""
    return map(_decode_reference_block, batch.to_struct_array())


def _decode_query_block(row: pa.StructScalar) -> Block:
    return Block(
        row["home"].as_py(),
        *_unpack_arrays(row, "visitor_"),
        np.frombuffer(row["visitor_reach"].as_py()),
    )


def _cell_distance_bounds(
    vectors: np.ndarray, cells: RegionCells
) -> tuple[np.ndarray, np.ndarray]:
    """Return distance bounds per vector and cell: an upper bound to the pivot and a lower bound to the cell's points."""
    offsets = vectors - vectors[0]
    pivots = cells.pivots - vectors[0]
    distances_sq = squared_distances(offsets, pivots)
    error_bound = ROUNDING_TOLERANCE * np.add.outer(
        squared_norms(offsets), squared_norms(pivots)
    )
    upper_sq = distances_sq + error_bound
    lower_sq = np.maximum(distances_sq - error_bound, 0)
    nearest_cells, inverse = np.unique(upper_sq.argmin(axis=1), return_inverse=True)
    pivot_gaps = np.sqrt(
        exact_squared_distances(cells.pivots[nearest_cells], cells.pivots)
    )[inverse]
    boundary_dist = (lower_sq - upper_sq.min(axis=1, keepdims=True)) / np.where(
        pivot_gaps > 0, 2 * pivot_gaps, np.inf
    )
    return np.sqrt(upper_sq), np.maximum(
        boundary_dist, np.sqrt(lower_sq) - cells.radii * (1 + ROUNDING_TOLERANCE)
    )


def _destination_blocks(
    cells: RegionCells, cell: int, source_block: str, unordered: bool
) -> list[str]:
    """Return a cell's message destinations: its blocks, or one piece chosen by hash if the cell is subdivided."""
    path = f"{cells.region}/{cells.numbers[cell]}"
    if cells.divided[cell]:
        return [f"{path}#{zlib.crc32(source_block.encode()) % cells.pieces[cell]}"]
    blocks = [f"{path}#{piece}" for piece in range(cells.pieces[cell])]
    return [block for block in blocks if not unordered or block >= source_block]


def make_cell_filter(
    search: SearchSpec, cells: RegionCells, outlines: Outlines | None = None
) -> Callable[[Block], tuple[np.ndarray, np.ndarray]]:
    """Build a function that returns a candidate mask and a distance lower bound per query point and cell.

    The bounds are rounded to single precision.
    """
    radius_bound = search.bound_in(cells) if search.bound_in else lambda _: np.inf

    def filter_cells(queries: Block) -> tuple[np.ndarray, np.ndarray]:
        shape = len(queries.ids), len(cells.sizes)
        is_candidate = np.empty(shape, bool)
        lower_bounds = np.empty(shape, np.float32)
        for chunk in row_chunks(
            len(is_candidate), len(outlines.centres if outlines else cells.pivots)
        ):
            max_pivot_dist, min_dist = _cell_distance_bounds(
                queries.vectors[chunk], cells
            )
            if outlines:
                min_dist = np.maximum(
                    min_dist, outlines.least_distances(queries.vectors[chunk])
                )
            radius = np.minimum(
                queries.reach[chunk, None] / search.shortfall,
                radius_bound(max_pivot_dist),
            )
            is_candidate[chunk], lower_bounds[chunk] = (
                min_dist <= radius * (1 + ROUNDING_TOLERANCE),
                min_dist,
            )
        return is_candidate, lower_bounds

    return filter_cells


def _make_router(
    search: SearchSpec, cells: RegionCells, outlines: Outlines | None = None
) -> Callable[..., Iterator[dict]]:
    """Build a function that splits query points into messages for the blocks and regions in ``cells``."""
    filter_cells = make_cell_filter(search, cells, outlines)

    def route(queries: Block, is_allowed: np.ndarray | bool = True) -> Iterator[dict]:
        is_candidate = filter_cells(queries)[0] & is_allowed
        arrays = {
            f"visitor_{name}": values
            for name, values in zip(Block._fields[1:], queries[1:])
        }
        for cell in np.flatnonzero(is_candidate.any(axis=0)):
            payload = {
                name: values[is_candidate[:, cell]].tobytes()
                for name, values in arrays.items()
            }
            for destination in _destination_blocks(
                cells, cell, queries.name, search.unordered
            ):
                yield {
                    "block": destination,
                    "arrived": not cells.divided[cell],
                    "home": queries.name,
                } | payload

    return route


def _to_record_batches(messages: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(list(batch))
        for batch in batched(messages, MESSAGES_PER_BATCH)
    )


def _compute_salt_counts(messages: DataFrame, tasks: int) -> DataFrame:
    """Return salt counts (``lanes``) for the blocks, fewer than ``tasks``, that exceed one task's share of the load."""
    loads = messages.rollup("block").agg(F.sum(F.length("visitor_ids")).alias("load"))
    top_loads = dict(loads.orderBy(F.desc("load")).limit(tasks + 1).collect())
    total = top_loads.pop(None, 0)
    hot_blocks = [
        (block, math.ceil(load * tasks / total))
        for block, load in top_loads.items()
        if load * tasks > total
    ]
    return F.broadcast(
        create_local_df(messages.sparkSession, hot_blocks, "block string, lanes int")
    )


def _join_to_destinations(
    messages: DataFrame, destinations: DataFrame, tasks: int
) -> DataFrame:
    """Join materialized messages to their destination rows, salting hot destinations by source block."""
    salts = _compute_salt_counts(messages, tasks)
    n_salts = F.coalesce("lanes", F.lit(1))
    salted = messages.join(salts, "block", "left").withColumn(
        "lane", F.pmod(F.hash("home"), n_salts)
    )
    replicated = destinations.join(salts, "block", "left").withColumn(
        "lane", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    salted, replicated = (
        side.drop("lanes").repartition(tasks, "block", "lane")
        for side in (salted, replicated)
    )
    return salted.join(replicated.hint("merge"), ["block", "lane"])


def join_nearby_blocks(
    queries: PackedPoints,
    references: PackedPoints,
    search: SearchSpec,
    compare: Callable[[Block, Block], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Route query points to each reference block in range and apply ``compare(query_block, reference_block)``."""
    top_cells = references.partition.top
    tasks = max(queries.partition.tasks, references.partition.tasks)
    outlines = references.outlines

    def route_top_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        route = _make_router(search, top_cells, outlines)
        for block in map(_decode_reference_block, _iter_rows(batches)):
            radii = np.full(
                len(block.ids),
                search.reach(block) if search.reach else np.inf,
                dtype=float,
            )
            is_allowed = search.admitted(block) if search.admitted else True
            yield from _to_record_batches(
                route(block._replace(reach=radii), is_allowed)
            )

    def route_next_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region = route = None
        for row in _iter_rows(batches):
            if row["region"].as_py() != region:
                region = row["region"].as_py()
                pivots = np.frombuffer(row["pivots"].as_py()).reshape(
                    -1, top_cells.pivots.shape[1]
                )
                route = _make_router(
                    search,
                    build_region_cells(
                        region, pivots, pa.Table.from_struct_array(row["cells"].values)
                    ),
                )
            yield from _to_record_batches(route(_decode_query_block(row)))

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return filter(
            len,
            (
                compare(_decode_query_block(row), _decode_reference_block(row))
                for row in _iter_rows(batches)
            ),
        )

    stages = [
        materialize(
            queries.blocks.mapInArrow(route_top_level, _MESSAGE_SCHEMA), bulky=True
        )
    ]
    for regions in references.partition.below:
        pending = _join_to_destinations(
            stages[-1].filter("NOT arrived"), regions, tasks
        )
        stages.append(
            materialize(
                pending.mapInArrow(route_next_level, _MESSAGE_SCHEMA), bulky=True
            )
        )
    return _join_to_destinations(
        union_all(stages).filter("arrived"), references.blocks, tasks
    ).mapInArrow(compare_blocks, schema)
