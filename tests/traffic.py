"""Measure the data movement and memory usage of a step's Spark jobs using the session's task metrics."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def collect_stage_metrics(spark: SparkSession, step: Callable[[], object]) -> list:
    """Run ``step`` and return the metrics for each of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        step()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Long sessions evict skipped stages first (they moved no data) and retain at least the latest 900 executed stages.
    assert len(stage_ids) < 900
    return [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
