"""Check each clustering algorithm against brute force, using the assignments stored by one comparison run."""

import numpy as np
import pytest
from cohortcast.plans import digits
from cohortcast.plans.comparison import ALGORITHMS, FAMILIES
from cohortcast.sources.workspace import Workspace
from tests import clusterings, exact
from tests.clusterings import label_nmi, to_matrix


@pytest.fixture(scope="module")
def standardized(data_dir):
    return exact.standardize(to_matrix(clusterings.load_usable_images(data_dir).pixels))


@pytest.fixture(scope="module")
def workspace(spark):
    return Workspace(spark)


@pytest.fixture(scope="module")
def table(spark, data_dir, workspace):
    return digits.digits_clusterer_comparison(
        spark, data_dir, workspace.folder
    ).toPandas()


@pytest.fixture(scope="module")
def assignments(table, workspace):
    by_algorithm = {
        name: workspace.read(f"assignments/{name}").toPandas() for name in ALGORITHMS
    }
    sort_keys = ["image_id", "shifted"]
    return {
        name: pdf.sort_values(list(pdf.columns.intersection(sort_keys)))
        for name, pdf in by_algorithm.items()
    }


def test_comparison_scores_match_stored_assignments(table, assignments, workspace):
    clusterings.check_comparison(table, assignments)
    assert set(workspace.read_report("fitting_seconds")) == set(ALGORITHMS)


def test_kmeans_with_each_seeding_method(spark, data_dir, standardized, tmp_path):
    actual = (
        digits.digits_kmeans(spark, data_dir, tmp_path)
        .toPandas()
        .sort_values("image_id")
    )
    reported_nmi = {
        row["seeding"]: row["nmi"]
        for row in Workspace(spark, tmp_path).read_report("quality")
    }
    assert set(reported_nmi) == {"plusplus", "random", "pca"}
    for seeding, rows in actual.groupby("seeding"):
        clusterings.check_kmeans(rows, standardized)
        assert pytest.approx(label_nmi(rows)) == reported_nmi[seeding] >= 0.55


def test_affinity_exemplar_cost_is_near_optimal(assignments, standardized, workspace):
    actual = assignments["affinity"]
    clusterings.check_exemplars(
        actual, actual.image_id, exact.pca_project(standardized, 10), 1900
    )
    assert workspace.read_report("election") == {
        "n_clusters": actual.exemplar_id.nunique(),
        "converged": True,
    }


def test_2d_embedding_preserves_neighbourhoods(assignments, standardized):
    assert (
        exact.trustworthiness(
            standardized, assignments["mean_shift"][["x", "y"]].to_numpy()
        )
        >= 0.93
    )


def test_mean_shift_modes_match_brute_force(assignments):
    actual = assignments["mean_shift"]
    clusterings.check_mean_shift(
        actual, actual[["x", "y"]].to_numpy(), actual[["mode_x", "mode_y"]].to_numpy()
    )
    assert label_nmi(actual) >= 0.6


def test_eigenmap_and_spectral_clustering(assignments, standardized):
    actual = assignments["spectral"]
    clusterings.check_eigenmap(to_matrix(actual.coords), standardized)
    clusterings.check_spectral(actual, to_matrix(actual.coords), 10, least_nmi=0.75)
    assert label_nmi(actual) >= 0.6


def test_dbscan_matches_brute_force(assignments, standardized):
    clusterings.check_dbscan(
        assignments["dbscan"], exact.pca_project(standardized, 2), 0.4
    )


@pytest.mark.parametrize("algorithm", FAMILIES["gmm"])
def test_gmm_classifies_held_out_images(assignments, algorithm):
    actual = assignments[algorithm]
    assert actual.held_out.all() and actual.posterior.between(0.1, 1).all()
    assert np.mean(actual.cluster == actual.label) >= 0.4


def test_iterative_methods_report_convergence(table, workspace):
    assert workspace.read_report("eigenmap")["converged"]
    assert (
        workspace.read_report("modes")["n_unsettled"]
        == workspace.read_report("ward_merges")["n_unsure"]
        == 0
    )


def test_seeding_benchmark_runs_are_reproducible_from_initial_centres(
    spark, data_dir, standardized, tmp_path
):
    runs = digits.kmeans_seeding_benchmark(spark, data_dir, tmp_path).toPandas()
    assert runs.seeding.value_counts().to_dict() == {
        "plusplus": 10,
        "random": 10,
        "pca": 1,
    }
    assert (
        len(
            {
                np.stack(initial_centres).tobytes()
                for initial_centres in runs.first_centres
            }
        )
        == 21
    )
    for run in runs.itertuples():
        centres = np.stack(run.first_centres)
        for _ in range(run.n_rounds):
            labels = exact.squared_distances(centres, standardized).argmin(axis=0)
            centres[np.unique(labels)] = [
                standardized[labels == cluster].mean(axis=0)
                for cluster in np.unique(labels)
            ]
        np.testing.assert_allclose(np.stack(run.centres), centres, atol=1e-9)
        assert run.settled and run.inertia == pytest.approx(
            exact.squared_distances(centres, standardized).min(axis=0).sum()
        )
    reported_inertia = {
        row["seeding"]: row["inertia"]
        for row in Workspace(spark, tmp_path).read_report("seedings")
    }
    assert reported_inertia == runs.groupby("seeding").inertia.min().to_dict()


def test_filters_stored_dbscan_members_by_cluster_and_role(
    spark, data_dir, standardized, tmp_path
):
    members = (
        digits.dbscan_cluster_members(spark, data_dir, tmp_path)
        .toPandas()
        .sort_values("image_id")
    )
    clusterings.check_dbscan(
        members.assign(is_core=members.role == "core"),
        exact.pca_project(standardized, 2),
        0.4,
    )
    assert ((members.role == "noise") == (members.cluster == -1)).all()
    for cluster, role in [(0, None), (0, "border"), (-1, "noise"), (-1, "core")]:
        expected = members[
            (members.cluster == cluster) & (members.role == (role or members.role))
        ]
        actual = digits.stored_cluster_members(spark, tmp_path, cluster, role).collect()
        assert sorted(row.image_id for row in actual) == expected.image_id.tolist()
