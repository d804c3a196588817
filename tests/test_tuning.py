"""Tests for tuning the number of clusters and timing clusterers sequentially."""

import math
import time

import pytest

from cohortcast.plans import comparison
from cohortcast.sources.workspace import Workspace


def test_timed_fits_run_sequentially_after_all_preparation(spark):
    events = []

    def record_step(name):
        events.append(f"{name} began")
        time.sleep(0.05)
        events.append(f"{name} ended")
        return spark.range(1).selectExpr("0 AS label", "0 AS cluster")

    clusterer = comparison.Clusterer(
        lambda: record_step("preparing"), lambda *_: record_step("fitting")
    )
    clusterers = dict.fromkeys(comparison.FAMILIES, clusterer)
    comparison.run_clusterers(
        Workspace(spark), clusterers, ["kmeans", "ward", "single"], one_at_a_time=True
    )
    assert events[4:] == ["fitting began", "fitting ended"] * 3
