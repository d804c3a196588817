"""Connected components and minimum spanning forests over ``left_id``, ``right_id`` edge lists.

Both algorithms first reduce the graph within each partition, then contract it with joins while it is still large.
The final single-task step only runs once at most ``FINISH_EDGES`` edges remain.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.operators.geometry.matrices import arrow_table
from cohortcast.operators.joins import salted_join, join_lookups, union_all
from cohortcast.runtime import materialize, release

FINISH_EDGES = 100_000
MAX_IN_MEMORY_EDGES = 1_000_000


def label_components(left: np.ndarray, right: np.ndarray, count: int) -> np.ndarray:
    """Label each zero-indexed vertex with the lowest vertex index in its component."""
    root = np.arange(count)
    while (is_crossing := root[left] != root[right]).any():
        left = left[is_crossing]
        right = right[is_crossing]
        a, b = root[left], root[right]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def _index_endpoints(edges: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vertices, endpoints = np.unique(
        np.append(edges["a"].to_numpy(), edges["b"].to_numpy()), return_inverse=True
    )
    return vertices, endpoints[: len(edges)], endpoints[len(edges) :]


def _to_star_edges(edges: pa.Table) -> pa.Table:
    """Return an edge from each vertex ``a`` to the lowest vertex ``b`` in its component, preserving connectivity."""
    vertices, a, b = _index_endpoints(edges)
    return arrow_table(a=vertices, b=vertices[label_components(a, b, len(vertices))])


def _boruvka_forest(edges: pa.Table) -> pa.Table:
    """Return the edges of the minimum spanning forest, using Boruvka's algorithm."""
    edges = edges.sort_by(
        [(name, "ascending") for name in ("distance", "left_id", "right_id")]
    )
    vertices, a, b = _index_endpoints(edges)
    in_forest = np.zeros(len(edges), dtype=bool)
    while len(crossing := np.flatnonzero(a != b)):
        min_edges = np.full(len(vertices), len(edges))
        np.minimum.at(min_edges, a[crossing], crossing)
        np.minimum.at(min_edges, b[crossing], crossing)
        selected = min_edges[min_edges < len(edges)]
        in_forest[selected] = True
        root = label_components(a[selected], b[selected], len(vertices))
        a, b = root[a], root[b]
    return edges.filter(in_forest)


def _reduce_edges_per_partition(
    edges: DataFrame, reducer: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            buffered.append(batch)
            if sum(map(len, buffered)) > MAX_IN_MEMORY_EDGES:
                yield from reducer(pa.Table.from_batches(buffered)).to_batches()
                buffered = []
        if buffered:
            yield from reducer(pa.Table.from_batches(buffered)).to_batches()

    return edges.mapInArrow(reduce_partition, edges.schema.toNullable())


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint using the (vertex, leader) mapping and drop self-loops."""
    joined = join_lookups(
        edges,
        (leaders.toDF("a", "new_a"), "a"),
        (leaders.toDF("b", "new_b"), "b"),
        how="inner",
    )
    endpoints = {"a": F.least("new_a", "new_b"), "b": F.greatest("new_a", "new_b")}
    return joined.filter("new_a <> new_b").withColumns(endpoints).select(*edges.columns)


def _compute_components(edges: DataFrame, depth: int) -> DataFrame:
    star_edges = materialize(_reduce_edges_per_partition(edges, _to_star_edges))
    if star_edges.count() <= FINISH_EDGES:
        return _reduce_edges_per_partition(star_edges.coalesce(1), _to_star_edges).toDF(
            "id", "component"
        )
    # Randomised contraction: a vertex's leader has the lowest hash among itself and its neighbours. This
    # removes a constant fraction of the vertices regardless of graph topology (Bögeholz et al., 2020).
    adjacency = star_edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (id, other)")
    leaders = materialize(
        adjacency.groupBy("id").agg(
            F.expr(f"min_by(other, xxhash64({depth}, other)) AS leader")
        )
    )
    leader_roots = _compute_components(
        _contract_edges(star_edges, leaders).distinct(), depth + 1
    ).toDF("leader", "root")
    vertex_roots = materialize(
        salted_join(leaders, leader_roots, "leader").selectExpr(
            "id", "coalesce(root, leader) AS root"
        )
    )
    release(star_edges, leaders)
    component_ids = vertex_roots.groupBy("root").agg(F.min("id").alias("component"))
    return salted_join(vertex_roots, component_ids, "root", "inner").select(
        "id", "component"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``id`` that has an edge or self-loop, with the lowest id connected to it as ``component``."""
    return _compute_components(
        edges.selectExpr("left_id AS a", "right_id AS b"), depth=0
    )


def minimum_spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the edges of a minimum spanning forest, weighted by ``distance``."""
    columns = ["left_id", "right_id", "distance"]
    sort_keys = "distance, left_id, right_id"
    remaining = edges.selectExpr("left_id AS a", "right_id AS b", *columns)
    forest_parts = []
    stale_dfs = []
    while True:
        remaining = materialize(_reduce_edges_per_partition(remaining, _boruvka_forest))
        release(*stale_dfs)
        if remaining.count() <= FINISH_EDGES:
            return union_all(
                [
                    *forest_parts,
                    _reduce_edges_per_partition(remaining.coalesce(1), _boruvka_forest),
                ]
            ).select(*columns)
        incident_edges = remaining.withColumn("vertex", F.explode(F.array("a", "b")))
        min_edges = incident_edges.groupBy("vertex").agg(
            F.expr(f"min(struct({sort_keys}, a, b)) AS edge")
        )
        forest_parts.append(materialize(min_edges.select("edge.*").distinct()))
        leaders = materialize(
            _compute_components(forest_parts[-1].select("a", "b"), depth=0)
        )
        contracted = _contract_edges(remaining, leaders)
        stale_dfs = [remaining, leaders]
        remaining = (
            contracted.groupBy("a", "b")
            .agg(F.expr(f"min(struct({sort_keys})) AS edge"))
            .select("a", "b", "edge.*")
        )
