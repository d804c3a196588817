"""Check that steps and loops clean up the scratch tables their results do not depend on."""

from pathlib import Path

import numpy as np
import pytest
from cohortcast.runtime import (
    create_local_df,
    materialize,
    materialize_step,
    get_shared_dir,
    run_concurrently,
)


@pytest.fixture
def new_tables(spark):
    """Return a function that counts the scratch tables created during the test that still exist."""
    shared_dir = Path(get_shared_dir(spark))
    existing_tables = set(shared_dir.glob("scratch-*"))
    return lambda: len(set(shared_dir.glob("scratch-*")) - existing_tables)


def make_weighted_points_df(spark, count):
    rows = [
        (n, vector, 1.0)
        for n, vector in enumerate(np.random.default_rng(0).random((count, 2)).tolist())
    ]
    return create_local_df(
        spark, rows, "id long, features array<double>, weight double"
    )


def doubled(numbers):
    return materialize(numbers).selectExpr("2 * id AS id")


def test_nested_steps_keep_only_input_and_result_tables(spark, new_tables):
    numbers = materialize(spark.range(3))
    result = materialize_step(lambda: doubled(materialize_step(doubled, numbers)))
    assert new_tables() == 2
    assert sorted(row.id for row in result.union(numbers).collect()) == [
        0,
        0,
        1,
        2,
        4,
        8,
    ]


def test_concurrent_steps_have_isolated_scratch_tables(spark, new_tables):
    results = run_concurrently(
        spark, *[lambda: materialize_step(doubled, spark.range(3))] * 3
    )
    assert [result.count() for result in results] == [3, 3, 3] and new_tables() == 3
