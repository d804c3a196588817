"""Check that pruning with trees, bounds and meshes reduces computation without changing results."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from cohortcast.operators.geometry import leaves, matrices, neighbours
from cohortcast.sources.tables import read_image_points
from tests import clusterings, exact


@settings(max_examples=60, deadline=None)
@given(
    st.integers(0, 99),
    st.integers(1, 150),
    st.integers(1, 8),
    st.integers(1, 9),
    st.sampled_from([0, 1e7]),
)
def test_leaves_with_points_within_radius_are_not_pruned(
    seed, n_targets, n_dims, n_values, offset
):
    rng = np.random.default_rng(seed)
    queries, targets = (
        offset + rng.integers(n_values, size=(size, n_dims)).astype(float)
        for size in (70, n_targets)
    )
    query_leaves, target_leaves = (
        matrices.nearest_centre_indices(vectors, leaves.leaf_centres(vectors, 9))
        for vectors in (queries, targets)
    )
    distances = np.sqrt(exact.squared_distances(queries, targets))
    radii = distances[np.arange(70), rng.integers(n_targets, size=70)]
    pair_counts = np.zeros(distances.shape, dtype=int)
    for query_idx, target_idx in leaves.find_candidate_leaves(
        queries, query_leaves, radii, targets, target_leaves
    ):
        pair_counts[np.ix_(query_idx, target_idx)] += 1
    assert (pair_counts[distances <= radii[:, None]] == 1).all()


@pytest.mark.parametrize("k, refined, share", [(10, False, 0.15), (99, True, 0.18)])
def test_exact_search_prunes_most_pairwise_comparisons(
    spark, large_dir, k, refined, share
):
    images = clusterings.load_usable_images(large_dir)
    comparison_count = spark.sparkContext.accumulator(0)
    points_df = read_image_points(spark, large_dir)
    actual = neighbours.neighbour_lists(
        points_df, k, compared=comparison_count, refined=refined
    ).toPandas()
    pixels = clusterings.to_matrix(images.pixels)
    ids = images.image_id.to_numpy()
    # Pixel values are small integers, so the squared distances are exact and the row index can break ties.
    sq_distances = (
        matrices.squared_distances(chunk, pixels)
        for chunk in np.array_split(pixels, 20)
    )
    sort_keys = (chunk * len(ids) + np.arange(len(ids)) for chunk in sq_distances)
    nearest = np.vstack(
        [
            np.sort(np.partition(chunk, k + 1)[:, : k + 1]) % len(ids)
            for chunk in sort_keys
        ]
    ).astype(int)
    expected = [ids[row[row != query_idx][:k]] for query_idx, row in enumerate(nearest)]
    np.testing.assert_array_equal(
        clusterings.to_matrix(actual.sort_values("id").neighbours), expected
    )
    assert comparison_count.value < share * len(ids) ** 2
