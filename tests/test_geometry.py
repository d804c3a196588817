"""Check neighbour joins, graph algorithms and clustering against brute force on points spanning many cells."""

from pathlib import Path

import numpy as np
import pytest
from cohortcast.operators.geometry import cells, graphs, matrices, neighbours, visits
from cohortcast.runtime import create_local_df, materialize, get_shared_dir
from tests import exact


def make_points_df(spark, vectors):
    """Create a points DataFrame that uses each vector's index as its id."""
    table = matrices.arrow_table(
        id=np.arange(len(vectors)), features=np.asarray(vectors, dtype=float)
    )
    return materialize(spark.createDataFrame(table).coalesce(2))


@pytest.fixture(scope="module")
def vectors():
    """Return blobs of varying density, a lattice with tied distances, distant outliers and duplicates.

    The duplicates are copies of a single point and make up a third of the rows.
    """
    rng = np.random.default_rng(0)
    blobs = [
        centre + std * rng.standard_normal((500, 3))
        for centre, std in ((0, 0.3), (4, 1.0), (-9, 2.0))
    ]
    lattice = np.indices((6, 6, 6)).reshape(3, -1).T + 20.0
    return rng.permutation(
        np.vstack(
            [*blobs, lattice, 300 * rng.standard_normal((8, 3)), np.full((850, 3), 3.5)]
        )
    )


@pytest.fixture(scope="module")
def points(spark, vectors):
    return make_points_df(spark, vectors)


def test_high_dimensional_search_does_not_write_point_copies_per_cell(spark):
    vectors = np.random.default_rng(0).standard_normal((5000, 64))
    shared_dir = Path(get_shared_dir(spark))
    existing_files = set(shared_dir.rglob("*.parquet"))
    assert neighbours.neighbour_lists(
        make_points_df(spark, vectors), 10
    ).count() == len(vectors)
    assert (
        sum(
            file.stat().st_size
            for file in set(shared_dir.rglob("*.parquet")) - existing_files
        )
        < 5 * vectors.nbytes
    )


def test_refined_search_returns_all_other_points_when_fewer_than_k(spark):
    actual = neighbours.neighbour_lists(
        make_points_df(spark, [[0], [3], [3]]), 10, refined=True
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (0, [1, 2], [3, 3]),
        (1, [2, 0], [0, 3]),
        (2, [1, 0], [0, 3]),
    ]


@pytest.fixture(scope="module")
def cell_distances(spark):
    """Return search radii, exact point-to-cell distances and two lower bounds for 40 blobs in 32 dimensions."""
    rng = np.random.default_rng(0)
    vectors = np.repeat(
        1.5 * rng.standard_normal((40, 32)), 40, axis=0
    ) + rng.standard_normal((1600, 32))
    packed = visits.pack_points(
        make_points_df(spark, vectors), len(vectors), 160, centred=True, outlined=True
    )
    top_cells = packed.partition.top
    distances = np.sqrt(exact.squared_distances(vectors, vectors))
    cell_ids = (
        packed.partition.points.toPandas()
        .sort_values("id")
        .block.map(top_cells.holding)
        .to_numpy()
    )
    true_distances = np.column_stack(
        [
            distances[:, cell_ids == cell].min(axis=1)
            for cell in range(len(top_cells.numbers))
        ]
    )
    outline_bounds = packed.outlines.least_distances(vectors)
    hyperplane_bounds = visits._cell_distance_bounds(vectors, top_cells)[1]
    return (
        np.partition(distances, 10)[:, [10]],
        true_distances,
        outline_bounds,
        hyperplane_bounds,
    )


def test_outline_lower_bounds_are_valid_and_usually_tighter_than_hyperplane_bounds(
    cell_distances,
):
    _, true_distances, outline_bounds, hyperplane_bounds = cell_distances
    assert (outline_bounds <= true_distances).all() and np.median(
        outline_bounds - hyperplane_bounds
    ) > 0


def test_outline_bounds_prune_over_40_percent_of_candidate_cells(cell_distances):
    radii, _, outline_bounds, hyperplane_bounds = cell_distances
    assert np.sum(
        np.maximum(outline_bounds, hyperplane_bounds) <= radii
    ) < 0.6 * np.sum(hyperplane_bounds <= radii)


def test_queries_for_hot_block_are_salted(spark):
    columns = [
        "IF(id % 3 = 0, 'popular', string(id % 50)) AS block",
        "string(id) AS home",
        "X'00' AS visitor_ids",
    ]
    query_batches_df = spark.range(900).selectExpr(*columns)
    joined = visits._join_to_destinations(
        query_batches_df, query_batches_df.select("block").distinct(), tasks=18
    ).toPandas()
    assert sorted(joined.home.astype(int)) == list(range(900))
    assert joined.groupby(["block", "lane"]).size().max() < 75


@pytest.mark.parametrize(
    "most, thinning", [(1000, "1000, Partial"), (1001, "xxhash64(id")]
)
def test_duplicates_are_limited_before_shuffling_to_one_task(
    spark, capsys, most, thinning
):
    limited_df = neighbours._limit_duplicates(
        spark.range(4500).selectExpr("id", "array(double(id % 3)) AS features"), most
    )
    assert sorted((row.id, row["copy"]) for row in limited_df.collect()) == [
        (n, n // 3 + 1) for n in range(3 * most)
    ]
    limited_df.explain()
    assert thinning in capsys.readouterr().out


def test_knn_join_returns_all_other_points_when_fewer_than_k(spark):
    actual = neighbours.knn_join(
        make_points_df(spark, [[0], [3], [3]]), 10, slack=2.5
    ).collect()
    assert sorted(actual) == [
        (0, 1, 1, 3),
        (0, 2, 2, 3),
        (1, 1, 2, 0),
        (1, 2, 0, 3),
        (2, 1, 1, 0),
        (2, 2, 0, 3),
    ]


def test_radius_join_of_two_tables(spark, points, vectors):
    queries = vectors[:40] + 0.25
    pairs_df = neighbours.radius_join(make_points_df(spark, queries), points, 1.0)
    actual = pairs_df.toPandas().sort_values(["left_id", "right_id"])
    np.testing.assert_array_equal(
        actual[["left_id", "right_id"]],
        np.argwhere(exact.squared_distances(queries, vectors) <= 1),
    )


def test_nearest_join_above_broadcast_threshold(spark, points, vectors, monkeypatch):
    monkeypatch.setattr(neighbours, "BROADCAST_TARGETS", 0)
    queries = vectors[:400] + 0.5
    actual = (
        neighbours.nearest_join(make_points_df(spark, queries), points)
        .toPandas()
        .sort_values("id")
    )
    assert (
        actual.cluster.tolist()
        == exact.squared_distances(queries, vectors).argmin(axis=1).tolist()
    )


@pytest.fixture(scope="module")
def blobs_and_copies():
    """Return three adjacent 6-D blobs, plus duplicates of one point that make up a third of the rows."""
    rng = np.random.default_rng(0)
    blobs = np.repeat(4 * np.eye(3, 6), 140, axis=0) + rng.standard_normal((420, 6))
    return np.vstack([blobs, np.tile(blobs[0], (210, 1))])


def test_connected_components_by_contraction(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(graphs, "FINISH_EDGES", 40)
    path = np.random.default_rng(0).permutation(np.arange(-50, 250)).tolist()
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(400, 550)),
        (2**63 - 1, 2**63 - 1),
    ]
    result_df = graphs.connected_components(
        create_local_df(spark, edges, "left_id bigint, right_id bigint").repartition(3)
    )
    expected = (
        dict.fromkeys(path, -50)
        | dict.fromkeys([999, *range(400, 550)], 400)
        | {2**63 - 1: 2**63 - 1}
    )
    assert sorted(result_df.collect()) == sorted(expected.items())


def test_tree_aggregation_of_partial_sums(points, vectors, monkeypatch):
    monkeypatch.setattr(matrices, "PARTIAL_SUMS_PER_TASK", 2)
    to_matrix = matrices.to_matrix
    total = matrices.sum_batches(
        points.repartition(5), lambda batch: to_matrix(batch["features"]).sum(axis=0)
    )
    np.testing.assert_allclose(total, vectors.sum(axis=0))


def test_aggregation_recovers_from_lost_cached_blocks_and_shuffle_files(
    spark, points, vectors
):
    with matrices.PointBlocks(points) as blocks:
        blocks.total(lambda block: block.sum(axis=0))
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        rdd_id = max(spark._jsc.getPersistentRDDs())
        first_block_id = spark._jvm.org.apache.spark.storage.RDDBlockId(rdd_id, 0)
        assert spark_env.blockManager().getStatus(first_block_id).isDefined()
        spark_env.blockManager().removeRdd(rdd_id)
        assert spark_env.blockManager().getStatus(first_block_id).isEmpty()
        np.testing.assert_allclose(
            blocks.total(lambda block: block.sum(axis=0)), vectors.sum(axis=0)
        )


def test_nearest_centre_breaks_ties_by_lowest_index():
    offset = 1e6 + 0.1
    assert matrices.nearest_centre_indices(
        np.array([[offset, 0.0], [offset, 1e-4]]),
        np.array([[offset, -1.0], [offset, 1.0]]),
    ).tolist() == [0, 1]
