"""Radius and k-nearest-neighbour similarity joins using Euclidean distance."""

import math
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.operators.geometry.cells import RegionCells
from cohortcast.operators.geometry.centres import Centres, assign_nearest
from cohortcast.operators.geometry.districts import (
    LIST_SCHEMA,
    REACH_MARGIN,
    nearest_by_district,
)
from cohortcast.operators.geometry.leaves import leaf_centres, find_candidate_leaves
from cohortcast.operators.geometry.matrices import (
    nearest_centre_indices,
    paired_squared_distances,
    record_batch,
    rounding_error_bound,
    row_chunks,
    squared_distances,
    squared_norms,
    to_list_array,
    to_matrix,
)
from cohortcast.operators.geometry.visits import (
    Block,
    PackedPoints,
    SearchSpec,
    join_nearby_blocks,
    pack_points,
    read_blocks,
)
from cohortcast.operators.joins import salted_join
from cohortcast.runtime import collect_if_small, create_local_df, materialize

EDGE_SCHEMA = "left_id bigint, right_id bigint, distance double"

CELL_ROWS = 256
LEAF_ROWS = 20
ADJACENT_CELLS = 3
# Up to this dimensionality, a search radius covers only a few cells regardless of the total cell count.
LOW_DIMENSION_THRESHOLD = 8
BROADCAST_TARGETS = 20_000
GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"

_CANDIDATE_DTYPE = np.dtype(
    [("id", np.int64), ("neighbour", np.int64), ("squared", np.float64)]
)
_MAX_BUFFERED_CANDIDATES = 1 << 20
_MATCH_SCHEMA = "home string, found binary"
# Column indices into the per-point payload (``Block.cargo``). Only a refined search has the last two.
_LEAF, _REACH, _ADJACENT = 0, 1, slice(2, None)


def _find_candidate_pairs(
    left: np.ndarray, right: np.ndarray, reach: np.ndarray, top_k: int | None = None
) -> np.ndarray:
    """Return indices of pairs that may be within each left vector's radius (``reach``) and ``top_k`` nearest."""
    left, right = left - right[0], right - right[0]
    tolerance = 2 * rounding_error_bound(left, right)
    pairs = []
    for chunk in row_chunks(len(left), len(right)):
        sq_distances = squared_distances(left[chunk], right)
        is_candidate = sq_distances <= (reach[chunk] ** 2 + tolerance)[:, None]
        if (
            top_k
            and (over_limit := np.count_nonzero(is_candidate, axis=1) > top_k).any()
        ):
            rows_to_prune = sq_distances[over_limit]
            is_candidate[over_limit] = (
                rows_to_prune
                <= np.partition(rows_to_prune, top_k - 1)[:, [top_k - 1]] + tolerance
            )
        pairs.append(np.flatnonzero(is_candidate) + chunk.start * len(right))
    return np.array(np.divmod(np.concatenate(pairs), len(right)))


def _join_within_radius(sides: list[DataFrame], radius: float) -> DataFrame:
    counts = [side.count() for side in sides]
    is_self_join = len(sides) == 1
    if not all(counts):
        return create_local_df(sides[0].sparkSession, [], EDGE_SCHEMA)

    def find_pairs_in_radius(queries: Block, targets: Block) -> pa.RecordBatch:
        rows, columns = _find_candidate_pairs(
            queries.vectors, targets.vectors, queries.reach
        )
        distances = np.sqrt(
            paired_squared_distances(queries.vectors, rows, targets.vectors, columns)
        )
        is_match = distances <= radius
        if is_self_join and queries.name == targets.name:
            is_match &= queries.ids[rows] < targets.ids[columns]
        a = queries.ids[rows[is_match]]
        b = targets.ids[columns[is_match]]
        if is_self_join:
            a, b = np.minimum(a, b), np.maximum(a, b)
        return record_batch(left_id=a, right_id=b, distance=distances[is_match])

    packed = [
        pack_points(side.select("id", "features"), count, CELL_ROWS)
        for side, count in zip(sides, counts)
    ]
    return join_nearby_blocks(
        packed[0],
        packed[-1],
        SearchSpec(lambda _: radius, unordered=is_self_join),
        find_pairs_in_radius,
        EDGE_SCHEMA,
    )


def radius_pairs(points: DataFrame, radius: float) -> DataFrame:
    """Return each pair of distinct points at most ``radius`` apart once, with the lower id on the left."""
    return _join_within_radius([points], radius)


def radius_join(left: DataFrame, right: DataFrame, radius: float) -> DataFrame:
    """Join each left point to every right point at most ``radius`` away."""
    return _join_within_radius([left, right], radius)


def nearest_join(points: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each point's nearest target id as ``cluster``, plus ``sq_distance``, breaking ties by lowest id.

    Small target sets are sent to every task; larger ones are joined by cell.
    """
    local_targets = collect_if_small(
        targets.select("id", "features"), BROADCAST_TARGETS
    )
    if local_targets is not None:
        local_targets = local_targets.sort_by("id")
        return assign_nearest(
            points,
            Centres(
                local_targets["id"].to_numpy(), to_matrix(local_targets["features"])
            ),
        )
    count = points.count()
    if not count:
        return nearest_join(points, targets.limit(0))

    def find_nearest_in_block(
        query_block: Block, target_block: Block
    ) -> pa.RecordBatch:
        id_order = np.argsort(target_block.ids)
        nearest = id_order[
            nearest_centre_indices(query_block.vectors, target_block.vectors[id_order])
        ]
        sq_distances = squared_norms(
            query_block.vectors - target_block.vectors[nearest]
        )
        return record_batch(
            id=query_block.ids,
            sq_distance=sq_distances,
            cluster=target_block.ids[nearest],
        )

    # Pivots are themselves targets, so the distance to the nearest pivot bounds the search radius.
    search = SearchSpec(
        bound_in=lambda _: lambda pivot_distances: pivot_distances.min(
            axis=1, keepdims=True
        )
    )
    sides = (points, count), (targets, targets.count())
    packed = [
        pack_points(side.select("id", "features"), size, CELL_ROWS)
        for side, size in sides
    ]
    candidates = join_nearby_blocks(
        *packed,
        search,
        find_nearest_in_block,
        "id bigint, sq_distance double, cluster bigint",
    )
    nearest = candidates.groupBy("id").agg(
        F.min(F.struct("sq_distance", "cluster")).alias("_best")
    )
    return points.join(nearest, "id").select(
        *points.columns, "_best.cluster", "_best.sq_distance"
    )


def _build_knn_search(k: int, slack: float, compared: Accumulator) -> SearchSpec:
    """Bound each point's radius by its ``k``-th in-block neighbour or the far edge of a cell with over ``k`` points."""

    def compute_local_kth_distances(block: Block) -> np.ndarray | float:
        if len(block.ids) <= k:
            return np.inf
        compared.add(len(block.ids) ** 2)
        offsets = block.vectors - block.vectors[0]
        chunks = row_chunks(len(offsets), len(offsets))
        kth_sq_distances = [
            np.partition(squared_distances(offsets[chunk], offsets), k)[:, k].copy()
            for chunk in chunks
        ]
        return np.sqrt(
            np.concatenate(kth_sq_distances) + rounding_error_bound(offsets, offsets)
        )

    def make_radius_bound(cells: RegionCells) -> Callable[[np.ndarray], np.ndarray]:
        cell_radii = np.where(cells.sizes > k, cells.radii, np.inf)
        return lambda pivot_distances: (pivot_distances + cell_radii).min(
            axis=1, keepdims=True
        )

    return SearchSpec(compute_local_kth_distances, make_radius_bound, shortfall=slack)


def _keep_nearest(candidates: np.ndarray, k: int) -> np.ndarray:
    ranked = candidates[
        np.lexsort((candidates["neighbour"], candidates["squared"], candidates["id"]))
    ]
    in_top_k = np.ones(len(ranked), dtype=bool)
    in_top_k[k:] = ranked["id"][k:] != ranked["id"][: max(len(ranked) - k, 0)]
    return ranked[in_top_k]


def _assign_leaves(members: pa.Table) -> np.ndarray:
    vectors = to_matrix(members["features"])
    return nearest_centre_indices(
        vectors, leaf_centres(vectors, math.ceil(len(vectors) / LEAF_ROWS))
    )


def _compute_candidate_distances(
    visitors: Block, hosts: Block, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    candidates = np.empty(len(rows), dtype=_CANDIDATE_DTYPE)
    candidates["id"], candidates["neighbour"] = visitors.ids[rows], hosts.ids[columns]
    candidates["squared"] = paired_squared_distances(
        visitors.vectors, rows, hosts.vectors, columns
    )
    return candidates[candidates["id"] != candidates["neighbour"]]


def _find_block_candidates(
    k: int, compared: Accumulator, visitors: Block, hosts: Block
) -> pa.RecordBatch:
    pairs = [np.empty((2, 0), dtype=np.intp)]
    leaf_search_args = (
        visitors.vectors,
        visitors.cargo[:, _LEAF],
        visitors.reach,
        hosts.vectors,
        hosts.cargo[:, _LEAF],
    )
    for query_indices, target_indices in find_candidate_leaves(*leaf_search_args):
        compared.add(len(query_indices) * len(target_indices))
        rows, columns = _find_candidate_pairs(
            visitors.vectors[query_indices],
            hosts.vectors[target_indices],
            visitors.reach[query_indices],
            k + 1,
        )
        pairs.append([query_indices[rows], target_indices[columns]])
    rows, columns = np.hstack(pairs)
    candidates = _compute_candidate_distances(visitors, hosts, rows, columns)
    needs_pruning = np.bincount(rows).max(initial=0) > 2 * k
    return record_batch(
        home=[visitors.name],
        found=[
            (_keep_nearest(candidates, k) if needs_pruning else candidates).tobytes()
        ],
    )


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> np.ndarray:
    buffered, num_added = [], 0
    for serialized in (
        serialized for batch in batches for serialized in batch["found"]
    ):
        buffered.append(np.frombuffer(serialized.as_py(), dtype=_CANDIDATE_DTYPE))
        num_added += len(buffered[-1])
        if num_added > _MAX_BUFFERED_CANDIDATES:
            buffered = [_keep_nearest(np.concatenate(buffered), k)]
            num_added = 0
    return _keep_nearest(np.concatenate(buffered), k)


def _with_candidates(block: Block, best: np.ndarray, k: int) -> pa.RecordBatch:
    """Pack a block with its ``best`` candidates so far, tightening the radius of points that have ``k`` of them."""
    starts, ends = (
        np.searchsorted(best["id"], block.ids, side) for side in ("left", "right")
    )
    payload = block.cargo.copy()
    has_k_candidates = ends - starts == k
    payload[has_k_candidates, _REACH] = (
        np.sqrt(best["squared"][ends[has_k_candidates] - 1]) * REACH_MARGIN
    )
    columns = {
        "ids": block.ids,
        "vectors": block.vectors,
        "cargo": payload,
        "found": best,
    }
    return record_batch(
        block=[block.name],
        **{name: [values.tobytes()] for name, values in columns.items()},
    )


def _search_in_phases(
    packed: PackedPoints, search: SearchSpec, k: int, compared: Accumulator
) -> DataFrame:
    """Search each point's own block, then its adjacent cells, then all other cells still within its radius.

    The first two phases find most neighbours, so the last and widest phase starts with a nearly exact radius.
    Candidates are stored with the block between phases, and no pair is compared in more than one phase.
    """
    pivots = packed.partition.top.pivots
    num_tasks = packed.partition.tasks
    schema = "block string, ids binary, vectors binary, cargo binary, found binary"

    def search_within_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in read_blocks(batch)):
            compared.add(len(block.ids) ** 2)
            unbounded_radii = np.full(len(block.ids), np.inf)
            candidates = _compute_candidate_distances(
                block,
                block,
                *_find_candidate_pairs(
                    block.vectors, block.vectors, unbounded_radii, k + 1
                ),
            )
            adjacent_cells = np.argsort(
                squared_distances(block.vectors - pivots[0], pivots - pivots[0])
            )[:, :ADJACENT_CELLS]
            payload = np.column_stack([block.cargo, unbounded_radii, adjacent_cells])
            yield _with_candidates(
                block._replace(cargo=payload), _keep_nearest(candidates, k), k
            )

    def search_across_blocks(queries: Block, targets: Block) -> pa.RecordBatch:
        if queries.name == targets.name:
            return record_batch(home=[queries.name], found=[b""])
        return _find_block_candidates(k, compared, queries, targets)

    def run_phase(blocks: DataFrame, adjacent: bool) -> DataFrame:
        def build_cell_mask(block: Block) -> np.ndarray:
            return (block.cargo[:, _ADJACENT, None] == np.arange(len(pivots))).any(
                axis=1
            ) == adjacent

        phase_search = replace(
            search, reach=lambda block: block.cargo[:, _REACH], admitted=build_cell_mask
        )
        candidates = join_nearby_blocks(
            replace(packed, blocks=blocks.drop("found")),
            packed,
            phase_search,
            search_across_blocks,
            _MATCH_SCHEMA,
        )
        return candidates.union(blocks.select("block", "found"))

    def merge_candidates(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield record_batch(
            block=[key[0].as_py()], found=[_merge_top_k(batches, k).tobytes()]
        )

    def tighten_radii(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, serialized in zip(read_blocks(batch), batch["found"]):
                yield _with_candidates(
                    block, np.frombuffer(serialized.as_py(), dtype=_CANDIDATE_DTYPE), k
                )

    initial_blocks = materialize(
        packed.blocks.mapInArrow(search_within_blocks, schema), bulky=True
    )
    grouped_candidates = (
        run_phase(initial_blocks, adjacent=True)
        .repartition(num_tasks, "home")
        .groupBy("home")
    )
    updated_blocks = grouped_candidates.applyInArrow(
        merge_candidates, "block string, found binary"
    ).join(initial_blocks.drop("found"), "block")
    return run_phase(
        materialize(updated_blocks.mapInArrow(tighten_radii, schema), bulky=True),
        adjacent=False,
    )


def _compute_knn_lists(
    points: DataFrame,
    count: int,
    k: int,
    slack: float,
    compared: Accumulator,
    refined: bool,
) -> DataFrame:
    def build_neighbour_lists(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        nearest = _merge_top_k(batches, k)
        ids, lengths = np.unique(nearest["id"], return_counts=True)
        neighbours = to_list_array(nearest["neighbour"].copy(), lengths)
        distances = to_list_array(np.sqrt(nearest["squared"]), lengths)
        yield record_batch(id=ids, neighbours=neighbours, distances=distances)

    # An exact search probes many cells, so fewer, larger cells reduce shuffle volume.
    cell_rows = max(
        CELL_ROWS, 5 * k, min(4 * math.isqrt(count), 8 * CELL_ROWS) if slack == 1 else 0
    )
    packed = pack_points(
        points,
        count,
        cell_rows,
        centred=True,
        outlined=slack == 1,
        cargo=_assign_leaves,
    )
    search = _build_knn_search(k, slack, compared)
    if packed.partition.top.pivots.shape[1] > LOW_DIMENSION_THRESHOLD and k:
        return nearest_by_district(packed, search, k, compared)
    if refined:
        candidates = _search_in_phases(packed, search, k, compared)
    else:
        candidates = join_nearby_blocks(
            packed,
            packed,
            search,
            partial(_find_block_candidates, k, compared),
            _MATCH_SCHEMA,
        )
    return (
        candidates.repartition(packed.partition.tasks, "home")
        .groupBy("home")
        .applyInArrow(build_neighbour_lists, LIST_SCHEMA)
    )


def _limit_duplicates(points: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` lowest ids in each group of duplicate points, numbered from 1 as ``copy``.

    No task receives a whole group. Spark applies the window group limit before the shuffle, but only
    up to a threshold; above that, the limit is first applied to salted subgroups.
    """

    def apply_group_limit(rows: DataFrame, *salt: Column) -> DataFrame:
        # Put the hash first so the sort can avoid comparing whole vectors.
        window = Window.partitionBy(F.xxhash64("features"), *salt, "features").orderBy(
            "id"
        )
        return rows.withColumn("copy", F.row_number().over(window)).filter(
            F.col("copy") <= max_copies
        )

    conf = points.sparkSession.conf
    if max_copies > int(conf.get(GROUP_LIMIT_SETTING)):
        points = apply_group_limit(
            points, F.xxhash64("id") % int(conf.get("spark.sql.shuffle.partitions"))
        )
    return apply_group_limit(points)


def neighbour_lists(
    points: DataFrame,
    k: int,
    slack: float = 1.0,
    compared: Accumulator | None = None,
    refined: bool = False,
) -> DataFrame:
    """Return each point's ``k`` nearest ``neighbours``, excluding itself, and their ``distances``.

    Ties are broken by lowest id. The search is exact by default. A ``slack`` above 1 probes fewer cells, and each
    returned neighbour is then at most ``slack`` times as far away as the true one. ``compared`` counts the point
    pairs compared. A ``refined`` search tightens each point's radius using adjacent cells before probing the rest.
    This adds a shuffle but compares fewer pairs, especially for large ``k``. In high dimensions, cells are sent to
    the query points instead, and the radius is always tightened incrementally.

    Among duplicate points, only the ``k + 1`` lowest ids can be a neighbour of any point, so only those are
    searched. The remaining duplicates get the first ``k`` of them as neighbours.
    """
    points = points.select("id", "features")
    search_points = materialize(_limit_duplicates(points, k + 1))
    count, max_copies = search_points.selectExpr("count(*)", "max(copy)").first()
    if not count:
        return create_local_df(points.sparkSession, [], LIST_SCHEMA)
    compared = compared or points.sparkSession.sparkContext.accumulator(0)
    knn_lists = _compute_knn_lists(
        search_points.drop("copy"), count, k, slack, compared, refined
    )
    if max_copies <= k:
        return knn_lists
    duplicate_groups = (
        search_points.groupBy("features")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .filter(f"size(ids) > {k}")
    )
    excess_duplicates = salted_join(
        points, duplicate_groups, "features", "inner"
    ).filter(f"id > ids[{k}]")
    return knn_lists.union(
        excess_duplicates.selectExpr(
            "id", f"slice(ids, 1, {k})", f"array_repeat(0D, {k})"
        )
    )


def knn_join(points: DataFrame, k: int, slack: float = 1.0) -> DataFrame:
    """Explode :func:`neighbour_lists` into ``id``, ``place`` (1-based rank), ``neighbour_id`` and ``distance``."""
    exploded = neighbour_lists(points, k, slack).selectExpr(
        "id", "posexplode(neighbours)", "distances"
    )
    return exploded.selectExpr(
        "id", "pos + 1 AS place", "col AS neighbour_id", "distances[pos] AS distance"
    )
