"""Tests for the distance bounds between a block of points and the cells of a spatial partition."""

import tracemalloc

import numpy as np

from cohortcast.operators.geometry import visits
from cohortcast.operators.geometry.cells import RegionCells


def test_cell_filter_memory_is_bounded_for_full_block_and_many_cells():
    rng = np.random.default_rng(0)
    n_points = 8192
    n_cells = 1024
    pivots = rng.standard_normal((n_cells, 8))
    ones = np.ones(n_cells)
    cells = RegionCells("", np.arange(n_cells), ones, ones, ones < 0, ones, pivots)
    vectors = pivots[0] + 0.1 * rng.standard_normal((n_points, 8))
    block = visits.Block(
        "/0#0",
        np.arange(n_points),
        vectors,
        np.empty((n_points, 0)),
        3 * rng.random(n_points),
    )
    cell_filter = visits.make_cell_filter(visits.SearchSpec(), cells)
    tracemalloc.start()
    try:
        candidate_mask, lower_bounds = cell_filter(block)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 150e6
    expected = visits._cell_distance_bounds(vectors[::97], cells)[1]
    np.testing.assert_allclose(lower_bounds[::97], expected, atol=1e-6)
    np.testing.assert_array_equal(
        candidate_mask[::97], expected <= block.reach[::97, None]
    )
