"""Check that historical acceptance rates are aggregated in bounded partitions, regardless of input layout."""

from cohortcast.operators import history
from tests.traffic import collect_stage_metrics


def test_single_large_file_is_not_aggregated_in_one_task(spark):
    columns = (
        "string(id DIV 2) AS qid",
        "string(id DIV 2) AS uid",
        "int(10 * (id % 2)) AS day",
        "1 AS label",
    )
    rate_counts_df = history.historical_rate_counts(
        spark.range(0, 400_000, 1, 1).selectExpr(*columns), [1, 2, 3], 20
    )
    actual = []
    stages = collect_stage_metrics(
        spark, lambda: actual.extend(rate_counts_df.groupBy("rate").sum("n").collect())
    )
    assert actual == [(1.0, 200_000 * 2 * 3)]
    assert (
        max(stage.peakExecutionMemory() / stage.numTasks() for stage in stages)
        < 200 << 20
    )
