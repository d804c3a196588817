"""Check column functions against hand-computed values. The malformed inputs are synthetic."""

import pytest
from pyspark.sql import functions as F

from cohortcast.functions import coded, members
from cohortcast.functions.arrays import array_stats
from cohortcast.operators.history import in_day_range
from cohortcast.runtime import create_local_df
from tests.awkward_tables import MALFORMED_LISTS, MALFORMED_TIMES


@pytest.fixture
def evaluate(spark):
    def evaluate_column(column, values, data_type="string"):
        return [
            row[0]
            for row in create_local_df(spark, zip(values), f"value {data_type}")
            .select(column)
            .collect()
        ]

    return evaluate_column


def test_parses_day_hour_and_day_of_week(evaluate):
    parts = F.array(
        coded.parse_day("value"),
        coded.parse_hour("value"),
        coded.day_of_week(coded.parse_day("value")),
    )
    assert evaluate(parts, ["D3865-H22", "D999999999-H007"]) == [
        [3865, 22, 1],
        [999999999, 7, 5],
    ]
    assert all(
        actual == [None] * 3
        for actual in evaluate(parts, [*MALFORMED_TIMES, "D1-H1\n"])
    )


@pytest.mark.parametrize(
    "days", [(2, 3), (3, 2), (None, 2), (3, None), (None, None), (2, 1000)]
)
def test_day_range_bounds_are_inclusive(evaluate, days):
    start_day, end_day = days
    expected = [(start_day or 0) <= day <= (end_day or 9) for day in (1, 2, 3, 4)]
    assert list(
        map(bool, evaluate(in_day_range(days, "value"), [1, 2, 3, 4, None], "int"))
    ) == [*expected, False]


def test_parses_and_counts_id_lists(evaluate):
    assert evaluate(coded.parse_id_list("value", "T"), ["T3,T3,T9", "-1"]) == [
        [3, 3, 9],
        [0],
    ]
    assert evaluate(
        coded.parse_id_list("value", "SW", placeholder=False), ["SW4", "-1"]
    ) == [[4], []]
    assert evaluate(coded.count_ids("value", "T"), ["T3,T3,T9", "-1"]) == [3, 1]
    assert set(evaluate(coded.parse_id_list("value", "T"), MALFORMED_LISTS)) == {None}


def test_duplicate_topic_keeps_first_position_and_last_weight(evaluate):
    entries = F.map_entries(coded.parse_weight_map("value"))
    assert evaluate(entries, ["T1:1.5,T2:1,T1:2", "-1", "T1:nan"]) == [
        [(1, 2.0), (2, 1.0)],
        [],
        None,
    ]


def test_top_interest_breaks_ties_by_first_occurrence(evaluate):
    assert evaluate(
        members.top_interest(coded.parse_weight_map("value")), ["T9:2,T1:2", "-1", ""]
    ) == [9, -1, None]


def test_array_stats(evaluate):
    stats = F.array(*array_stats("value", "weight"))
    assert evaluate(stats, [[1.0, 3.0], [], None], "array<double>") == [
        [1, 3, 2, 1],
        [0] * 4,
        [None] * 4,
    ]


def test_score_bucket_is_null_between_bucket_ranges(evaluate):
    scores = [-5.5, 0.5, 10.0, 300.0, 350.0, 400.0, 601.0]
    assert evaluate(members.score_bucket("value"), scores, "double") == [
        -6,
        None,
        1,
        4,
        None,
        None,
        7,
    ]
