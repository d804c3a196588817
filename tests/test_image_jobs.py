"""Check the image jobs against SQL and brute force on tables with invalid images and many duplicates."""

import numpy as np
import pytest
from cohortcast.plans import digits, images, images_sql
from cohortcast.sources.workspace import Workspace
from tests import clusterings, exact
from tests.clusterings import to_matrix
from tests.compare import assert_matches_sql, run_sql

JOBS_AND_SQL = {
    images.image_dataset_summary: images_sql.DATASET_SUMMARY,
    images.standardize_images: images_sql.STANDARDIZED_IMAGES,
    images.minmax_scale_images: images_sql.MINMAX_SCALED_IMAGES,
    images.unit_length_images: images_sql.UNIT_LENGTH_IMAGES,
    images.class_centroids: images_sql.CLASS_CENTROIDS,
    images.stratified_folds_ordered: images_sql.ORDERED_FOLDS,
    images.nearest_centroid_accuracy: images_sql.NEAREST_CENTROID_ACCURACY,
    images.silhouette_by_class: images_sql.CLASS_SILHOUETTES,
    images.nearest_neighbours: images_sql.TEN_NEAREST_IMAGES,
}


@pytest.fixture(scope="module")
def usable(awkward_dir):
    return clusterings.load_usable_images(awkward_dir)


@pytest.fixture(scope="module")
def standardized(usable):
    return exact.standardize(to_matrix(usable.pixels))


@pytest.mark.parametrize("job", JOBS_AND_SQL, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, awkward_dir, job):
    assert_matches_sql(job(spark, awkward_dir), JOBS_AND_SQL[job], awkward_dir)


def test_pca_components_and_projection(spark, awkward_dir, standardized):
    components = (
        images.pca_components(spark, awkward_dir).toPandas().sort_values("component")
    )
    coords = to_matrix(
        images.pca_projection(spark, awkward_dir)
        .toPandas()
        .sort_values("image_id")
        .coords
    )
    np.testing.assert_allclose(coords, exact.pca_project(standardized, 10), atol=1e-9)
    np.testing.assert_allclose(
        standardized @ to_matrix(components.axis).T, coords, atol=1e-9
    )
    np.testing.assert_allclose(
        components.explained_variance, coords.var(axis=0, ddof=1)
    )
    np.testing.assert_allclose(
        components.explained_share, coords.var(axis=0) / standardized.var(axis=0).sum()
    )
    assert len(np.unique(coords, axis=0)) == len(np.unique(standardized, axis=0))


def test_shift_augmentation_matches_spline_interpolation(spark, data_dir):
    augmented = (
        images.shift_augment_images(spark, data_dir).toPandas().sort_values("image_id")
    )
    originals = augmented[~augmented.shifted]
    copies = augmented[augmented.shifted]
    np.testing.assert_array_equal(
        to_matrix(originals.pixels),
        to_matrix(clusterings.load_usable_images(data_dir).pixels),
    )
    for original, copy in zip(originals.pixels, copies.itertuples(), strict=True):
        shifted_y = np.apply_along_axis(
            exact.shifted_line, 0, np.reshape(original, (8, 8)), copy.dy
        )
        expected = np.apply_along_axis(exact.shifted_line, 1, shifted_y, copy.dx)
        np.testing.assert_allclose(copy.pixels, expected.ravel(), atol=1e-9)
    np.testing.assert_allclose(copies[["dy", "dx"]].mean(), 0, atol=0.05)
    np.testing.assert_allclose(copies[["dy", "dx"]].std(), 0.3, atol=0.04)
    assert abs(copies.dy.corr(copies.dx)) < 0.1


def test_radius_pairs_include_all_pairs_of_duplicate_images(
    spark, awkward_dir, usable, standardized
):
    coords = exact.pca_project(standardized, 10)
    ids = usable.image_id.to_numpy()
    distances = np.sqrt(exact.squared_distances(coords, coords))
    left, right = np.nonzero(np.triu(distances <= 0.4, 1))
    actual = (
        images.radius_pairs(spark, awkward_dir)
        .toPandas()
        .sort_values(["left_id", "right_id"])
    )
    assert (actual.left_id.tolist(), actual.right_id.tolist()) == (
        ids[left].tolist(),
        ids[right].tolist(),
    )
    np.testing.assert_allclose(actual.distance, distances[left, right], atol=1e-9)


def test_approximate_neighbours_meet_recall_target(spark, data_dir):
    actual = images.nearest_neighbours_approx(spark, data_dir).toPandas()
    kth_distance = (
        run_sql(images_sql.TEN_NEAREST_IMAGES, data_dir)
        .to_pandas()
        .groupby("image_id")
        .distance.max()
    )
    assert actual.groupby("image_id").neighbour_id.nunique().to_dict() == dict.fromkeys(
        kth_distance.index, 10
    )
    assert np.mean(actual.distance <= actual.image_id.map(kth_distance) + 1e-9) >= 0.9


def test_bandwidth_matches_brute_force_on_sample(spark, data_dir):
    usable = clusterings.load_usable_images(data_dir)
    vectors = exact.standardize(to_matrix(usable.pixels))
    for row in images.estimate_bandwidth(spark, data_dir).collect():
        sample = vectors[usable.image_id.isin(row.sample_ids)]
        assert (len(sample), row.n_sampled, row.n_neighbours) == (
            500,
            500,
            5 * row.quantile_percent,
        )
        distances = np.sqrt(np.sort(exact.squared_distances(sample, sample)))
        assert row.bandwidth == pytest.approx(distances[:, row.n_neighbours - 1].mean())


def test_kmeans_from_class_means(spark, awkward_dir, usable, tmp_path):
    pixels = to_matrix(usable.pixels)
    labels = np.unique(usable.label.dropna())
    class_means = np.array(
        [pixels[usable.label == label].mean(axis=0) for label in labels]
    )
    clusters, distances = exact.lloyd(pixels, class_means)
    actual = (
        digits.kmeans_from_centres(spark, awkward_dir, tmp_path)
        .toPandas()
        .sort_values("image_id")
    )
    assert actual.cluster.tolist() == labels[clusters].tolist()
    assert actual.cluster_size.tolist() == np.bincount(clusters)[clusters].tolist()
    np.testing.assert_allclose(actual.sq_distance, distances)
    assert Workspace(spark, tmp_path).read_report("convergence")["settled"]


def test_kmeans_regions_assign_full_grid_to_nearest_centres(
    spark, awkward_dir, standardized
):
    coords = exact.pca_project(standardized, 2)
    grid = digits.digits_kmeans_regions(spark, awkward_dir, step=0.1).toPandas()
    for axis, values in zip("xy", coords.T):
        np.testing.assert_allclose(
            np.unique(grid[axis]),
            np.arange(values.min() - 1, values.max() + 1, 0.1),
            atol=1e-9,
        )
    assert len(grid) == grid.ix.nunique() * grid.iy.nunique()
    centres = grid.groupby("cluster")[["centre_x", "centre_y"]].first().to_numpy()
    assert (
        grid.cluster.tolist()
        == exact.squared_distances(centres, grid[["x", "y"]].to_numpy())
        .argmin(axis=0)
        .tolist()
    )
    assert (
        exact.squared_distances(centres, coords).min(axis=0).sum()
        <= 1.2 * exact.best_kmeans(coords, 10)[1].sum()
    )


def test_single_linkage_tree_is_a_minimum_spanning_tree(
    spark, awkward_dir, usable, standardized
):
    tree = (
        digits.single_linkage_tree(spark, awkward_dir)
        .toPandas()
        .sort_values(["distance", "left_id", "right_id"])
    )
    assert tree.step.tolist() == list(range(1, len(usable)))
    assert (tree.left_id < tree.right_id).all() and {
        *tree.left_id,
        *tree.right_id,
    } == set(usable.image_id)
    np.testing.assert_allclose(
        tree.distance,
        exact.mst_edge_lengths(exact.pca_project(standardized, 2)),
        atol=1e-9,
    )


def test_dbscan_cluster_summary(spark, awkward_dir, usable, standardized):
    coords = exact.pca_project(standardized, 2)
    clusters, is_core = exact.dbscan(coords, 0.4, 4)
    rows = digits.dbscan_cluster_summary(spark, awkward_dir).collect()
    assert sorted(row.cluster for row in rows) == np.unique(clusters).tolist()
    for row in rows:
        mask = clusters == row.cluster
        assert row[1:5] == (
            mask.sum(),
            is_core[mask].sum(),
            (~is_core[mask]).sum(),
            usable.image_id[mask].min(),
        )
        assert row[5:] == (
            (None, None)
            if row.cluster < 0
            else pytest.approx(coords[mask & is_core].mean(axis=0))
        )
