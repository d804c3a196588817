"""Tests for the site jobs on a synthetic dataset small enough to compute every expected result by hand."""

from math import log, sqrt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from cohortcast.plans import features, history, ingest, profiles
from cohortcast.sources.schemas import SCHEMAS


def member_line(uid: str, gender: str) -> str:
    return f"{uid}\t{gender}" + "\t" * 19


# The populated columns of each table, followed by its rows. The malformed values are synthetic.
SITE_TABLES = {
    "members": (
        "uid gender freq level reg_type reg_plat uf_b1 uf_c1 score follow_topic inter_topic",
        (
            "M1",
            "male",
            "daily",
            0.0,
            126,
            127,
            1,
            "B10",
            10.0,
            "T1,T1,T2",
            "T1:1.5,T2:1,T1:3",
        ),
        ("M2", "female", "daily", None, 0, 0, 0, "B2", 350.0, "-1", "-1"),
        ("M10", "male", "weekly", 0.0, 0, 0, None, "B2", -5.5, "T1,", "T9:2,T3:2"),
    ),
    "questions": (
        "qid q_dt topic title_t1 title_t2 desc_t1 desc_t2",
        ("Q1", "D3800-H5", "T1,T2,T2,T3", "SW1,SW1,SW2", "W7", "-1", "w1"),
        ("Q2", "D3855-H23", "-1", None, None, None, None),
        ("Q10", "D3855", "T9", "", "SW1", None, None),
    ),
    "invites": (
        "row_id qid uid dt label",
        (1, "Q1", "M1", "D3837-H0", 1),
        (2, "Q1", "M1", "D3838-H1", 1),
        (3, "Q1", "M2", "D3850-H2", 0),
        (4, "Q2", "M1", "D3860-H3", 0),
        (5, "Q2", "M10", "D3860-H4", None),
        (6, "Q1", "M1", "D3861-H5", 1),
        (7, "Q2", "M2", "D3861-H6", 0),
        (8, "Q10", "M1", "D3867-H7", 0),
        (9, "Q1", "M10", "D3867-H8", 0),
        (10, "Q99", "M99", "d3865-H1", 1),
    ),
    "invites_eval": (
        "row_id qid uid dt",
        (1, "Q1", "M2", "D3868-H0"),
        (2, "Q2", "M99", None),
    ),
    "invites_eval2": ("row_id qid uid dt", (1, "Q10", "M10", "D3874-H23")),
    "answers": (
        "aid qid uid ans_dt word_count",
        ("A1", "Q1", "M1", "D3810-H1", 10),
        ("A2", "Q1", "M1", "D3860-H1", 30),
        ("A3", "Q2", None, "D3850-H2", None),
        ("A4", "Q99", "M2", "D3850-H3", 5),
        ("A5", "Q10", "M2", "D3867-H4", 7),
    ),
    "token_vectors": (
        "id embed",
        ("SW07", " 1e1" * 64),
        ("T3", "1 " * 63),
        ("w1", "0  " * 64),
    ),
    "export_lines": (
        "line_id file_name line",
        (1, "invites", "Q1\tM1\tsoon\t1\r"),
        (2, "invites", "\r"),
        (3, "invites", "Q1\tM1\tD3875-H1"),
        (4, "invites", "Q1\tm1\tD3875-H1\tyes"),
        (5, "invites", "Q1\tM1\tD3875-H1\tyes"),
        (6, "members", member_line("M1", "female")),
        (7, "members", member_line("M1", "unknown")),
        (8, "members", member_line("M3", "")),
        (9, "members", member_line("M2", "male") + "\t"),
    ),
}


@pytest.fixture(scope="module")
def check(spark, tmp_path_factory):
    """Return a helper that asserts the selected columns of a job's output equal the expected rows, in any order."""
    site_dir = tmp_path_factory.mktemp("site")
    for table, (names, *rows) in SITE_TABLES.items():
        records = [dict(zip(names.split(), row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table])),
            site_dir / f"{table}.parquet",
        )

    def assert_job_output(
        job, columns: str, expected: list[tuple], where: str = "true"
    ) -> None:
        actual = (
            job(spark, str(site_dir))
            .where(where)
            .selectExpr(*columns.split())
            .collect()
        )
        assert sorted(map(tuple, actual)) == [
            tuple(map(pytest.approx, row)) for row in sorted(expected)
        ]

    return assert_job_output


def test_timestamp_decoding_requires_exact_format(check):
    expected = [
        ("train", 1, 3837, 0, 1),
        ("train", 10, None, None, None),
        ("test", 1, 3868, 0, 4),
    ]
    expected += [("test2", 1, 3874, 23, 3)]
    check(
        ingest.decode_invites,
        "split row_id day hour wk",
        expected,
        where="row_id IN (1, 10)",
    )


def test_list_columns_keep_duplicates_and_decode_independently(check):
    expected = [
        ("Q1", 3800, [1, 2, 2, 3], [7]),
        ("Q2", 3855, [0], None),
        ("Q10", None, [9], None),
    ]
    check(ingest.decode_questions, "qid q_day topic title_t2", expected)


def test_duplicate_interest_keeps_first_position_and_last_weight(check):
    expected = [
        ("M1", [1, 1, 2], [1, 2], [3, 1], 1),
        ("M2", [0], [], [], -1),
        ("M10", None, [9, 3], [2, 2], 9),
    ]
    check(ingest.decode_members, "*", expected)


def test_token_id_and_vector_decode_independently(check):
    expected = [
        ("SW07", "char", 7, [10] * 64),
        ("T3", "topic", 3, None),
        ("w1", None, None, [0] * 64),
    ]
    check(ingest.decode_token_vectors, "*", expected)


def test_line_status_reports_first_failed_validation(check):
    expected = [
        (1, "ok", 4),
        (2, "blank", 1),
        (3, "field_count", 3),
        (4, "bad_id", 4),
        (5, "bad_number", 4),
    ]
    check(
        ingest.validate_export_lines,
        "line_id status n_fields",
        expected,
        where="file_name = 'invites'",
    )


def test_upsert_replaces_entire_member_row_with_last_valid_line(check):
    expected = [
        ("M1", "unknown", None, "updated", 7),
        ("M2", "female", 350, "kept", None),
        ("M3", None, None, "inserted", 8),
        ("M10", "male", -5.5, "kept", None),
    ]
    check(ingest.upsert_members, "uid gender score outcome line_id", expected)


def test_profile_counts_null_as_additional_distinct_value(check):
    expected = [
        ("members", "gender", 3, 0, 2, 2),
        ("members", "level", 3, 1, 1, 2),
        ("members", "hot", 3, 3, 0, 1),
    ]
    check(
        profiles.profile_source_columns,
        "*",
        expected,
        where="column_name IN ('gender', 'level', 'hot')",
    )


def test_constant_column_requires_exactly_one_distinct_non_null_value(check):
    check(
        profiles.drop_constant_columns, "*", [("level", 3, True, None)], where="dropped"
    )


def test_integer_narrowing_uses_exclusive_type_bounds(check):
    expected = [
        ("reg_type", 126, "tinyint"),
        ("reg_plat", 127, "smallint"),
        ("uf_b2", None, "int"),
    ]
    predicate = "column_name IN ('reg_type', 'reg_plat', 'uf_b2')"
    check(
        profiles.narrow_integer_columns,
        "column_name max_value narrow_type",
        expected,
        where=predicate,
    )


def test_crosstabs_exclude_nulls_per_attribute(check):
    counts = {
        "gender": [("male", 1, 3), ("male", 0, 3), ("female", 0, 2)],
        "freq": [("daily", 1, 3), ("daily", 0, 4), ("weekly", 0, 1)],
        "uf_b1": [("1", 1, 3), ("1", 0, 2), ("0", 0, 2)],
        "score_bucket": [("1", 1, 3), ("1", 0, 2), ("-6", 0, 1)],
    }
    check(
        profiles.label_crosstabs,
        "*",
        [(attribute, *row) for attribute, rows in counts.items() for row in rows],
    )


def test_only_join_to_answers_fans_out(check):
    expected = [
        ("invites", "questions", 10, 10, 1, 1, 0, True),
        ("invites", "members", 10, 10, 1, 1, 0, True),
        ("invites", "answers", 10, 13, 7, 7, 3, False),
        ("invites_eval", "questions", 2, 2, 0, 0, 0, True),
        ("invites_eval", "members", 2, 2, 1, 1, 0, True),
        ("answers", "questions", 5, 5, 1, 1, 0, True),
        ("answers", "members", 5, 5, 1, 0, 0, True),
    ]
    check(profiles.join_integrity_check, "*", expected)


def test_agreement_scores_for_clusterings_with_no_shared_pairs(check):
    expected_score = (log(3) - 4 / 3 * log(2)) / (log(3) - 2 / 3 * log(2))
    expected = [("uf_c1", 3, 2, 2, *[expected_score] * 4, -0.5)]
    check(
        profiles.partition_agreement_scores,
        "*",
        expected,
        where="column_name = 'uf_c1'",
    )


def test_windows_include_both_bounds(check):
    expected = [
        ("train", "target", 4, 3861, 3867),
        ("train", "invite_history", 4, 3838, 3860),
        ("train", "answer_history", 3, 3810, 3860),
        ("test", "target", 2, 3868, 3868),
        ("test", "invite_history", 7, 3850, 3867),
        ("test", "answer_history", 3, 3850, 3867),
    ]
    check(history.time_window_extents, "*", expected)


def test_rates_distinguish_missing_history_from_unlabelled_history(check):
    one_of_two = (0.5, 1, sqrt(0.5), 2)
    zero_of_one = (0, 0, None, 1)
    unlabelled = (None, 0) * 2
    unseen = (None,) * 4
    expected = [
        (6, *one_of_two, *one_of_two),
        (7, *zero_of_one, *zero_of_one),
        (8, *unseen, *one_of_two),
        (9, *one_of_two, *unlabelled),
    ]
    rate_columns = " ".join(
        f"{side}_inv_{stat}"
        for side in "qu"
        for stat in ("mean", "sum", "std", "count")
    )
    check(history.invite_history_rates, f"row_id {rate_columns}", expected)


def test_answer_delay_can_be_negative_or_null(check):
    check(
        history.answer_delays,
        "aid diff_qa_days",
        [("A1", 10), ("A2", 60), ("A3", -5), ("A5", None)],
    )


def test_answer_stats_exclude_answers_to_unknown_questions(check):
    shared_stats = (2, 40, 30, 20, 35)
    expected = [
        ("question", "Q1", *shared_stats),
        ("member", "M1", *shared_stats),
        ("question", "Q2", 1, 0, None, None, -5),
    ]
    columns = "side entity_id ans_count word_count_sum word_count_max word_count_mean diff_qa_days_mean"
    check(history.answer_history_stats, columns, expected)


def test_each_split_uses_its_own_lookback_window(check):
    expected = [("train", 6, 2, 0.5, 2, 0.5), ("test", 1, 3, 1 / 3, 2, 0)]
    columns = "split row_id q_inv_count q_inv_mean u_inv_count u_inv_mean"
    check(history.history_features, columns, expected, where="row_id IN (1, 6)")


def test_auc_gives_half_credit_to_ties(check):
    check(
        history.history_rate_auc,
        "*",
        [("q_inv_mean", 3, 1, 0.75), ("u_inv_mean", 3, 1, 0.75)],
    )


def test_perfect_prediction_has_zero_log_loss(check):
    daily_losses = [(3861, 2, log(2) / 2), (3867, 1, log(2))]
    check(
        history.history_rate_log_loss,
        "*",
        [(f"{side}_inv_mean", *row) for side in "qu" for row in daily_losses],
    )


def test_backtest_uses_only_history_up_to_each_cutoff(check):
    expected = [
        (3846, "q_inv_mean", 1, 1, None),
        (3846, "u_inv_mean", 1, 0, None),
        (3853, "q_inv_mean", 1, 0, None),
        (3853, "u_inv_mean", 1, 1, None),
        (3860, "q_inv_mean", 4, 3, 0.75),
        (3860, "u_inv_mean", 4, 3, 0.75),
    ]
    check(history.history_cutoff_backtest, "*", expected)


def test_member_codes_counts_and_weights(check):
    expected = [
        ("M1", 1, 0, 3, 2, 1, 2, 1),
        ("M2", 0, 1, 1, 0, 0, 0, 0),
        ("M10", 1, 1, None, 2, 2, 2, 0),
    ]
    columns = "uid gender uf_c1 num_follow_topic num_inter_topic top_topic_code weight_mean weight_std"
    check(features.member_features, columns, expected)


def test_empty_list_placeholder_counts_as_one_token(check):
    expected = [
        ("Q1", 3, 1, 1, None, 4, 5),
        ("Q2", *[None] * 4, 1, 23),
        ("Q10", *[None] * 4, 1, None),
    ]
    check(features.question_features, "*", expected)


def test_topic_overlap_of_every_invited_pair(check):
    expected = [
        ("M1Q1", 2, 2, 2, 1),
        ("M2Q2", 1, 0, 0, 0),
        ("M10Q1", None, 1, 2, 0),
        ("M10Q2", None, 0, 0, 0),
    ]
    expected += [(pair, 0, 0, 0, 0) for pair in ("M2Q1", "M1Q2", "M1Q10")]
    expected += [(pair, None, None, None, None) for pair in ("M99Q99", "M99Q2")]
    check(
        features.pair_features,
        "pair_key num_follow_shared num_inter_shared shared_mean shared_std",
        expected,
    )


def test_categories_are_encoded_in_code_point_order(check):
    expected = [("uf_c1", "B10", 0, 1, 0), ("uf_c1", "B2", 1, 2, 2)]
    check(features.category_dictionaries, "*", expected, where="column_name LIKE 'uf%'")


def test_id_encoding_is_consistent_across_splits(check):
    expected = [
        ("train", 6, 0, 0),
        ("train", 7, 2, 2),
        ("train", 8, 1, 0),
        ("train", 9, 0, 1),
    ]
    expected += [("test", 1, 0, 2), ("test", 2, 2, None)]
    check(features.shared_id_codes, "split row_id qid_enc uid_enc", expected)


def test_singleton_values_are_grouped_before_count_encoding(check):
    expected = [
        (7, 3, 1 / 3, 3, 0.5),
        (8, 1, 1, 0, 0),
        (9, 2, 0, 1, 1),
        (10, 4, 0, 0, 0),
    ]
    check(
        features.count_model_matrix,
        "row_id uid_enc uid_enc_count qid_enc qid_enc_count",
        expected,
        "row_id >= 7",
    )


def test_shared_topics_are_deduplicated_keeping_last_weight(check):
    expected = [("M1", "Q1", [1, 2], [1, 2], [3, 1]), ("M10", "Q1", None, [3], [2])]
    expected += [("M2", "Q1", [], [], []), ("M2", "Q2", [0], [], [])]
    columns = "uid qid shared_followed shared_interests shared_weights"
    check(
        features.pair_shared_topics, columns, expected, where="qid = 'Q1' OR uid = 'M2'"
    )


def test_compact_matrix_downcasts_features_but_not_row_id(check):
    columns = (
        "typeof(row_id) typeof(uid_enc) typeof(uid_enc_count) uid_enc uid_enc_count"
    )
    check(
        features.compact_count_matrix,
        columns,
        [("bigint", "int", "float", 3, 1 / 3)],
        where="row_id = 7",
    )


def test_history_matrix_counts_across_splits_with_per_split_lookback(check):
    expected = [
        ("train", 6, 4, 2, 2, 1, 1, 1),
        ("train", 7, 4, 1, 0, 3, 3, 0.5),
        ("train", 8, 3, None, 2, 1, 0, 0),
        ("train", 9, 3, 2, 2, 0, 1, 1),
        ("test", 1, 4, 1, 0, 3, 1, 1),
        ("test", 2, None, 1, None, None, 3, 0.5),
    ]
    columns = (
        "split row_id wk q_ans_count num_inter_topic uid_enc qid_enc qid_enc_count"
    )
    check(features.history_model_matrix, columns, expected)


def test_invite_with_unmatched_ids_is_kept_with_null_features(check):
    expected = [
        (6, 5, 1, 4, 2, 3),
        (7, 6, 0, 1, 0, 0),
        (9, 8, 1, 4, 1, 2),
        (10, *[None] * 5),
    ]
    columns = "row_id hour gender num_topic num_inter_shared shared_max"
    check(
        features.build_feature_tables,
        columns,
        expected,
        where="row_id IN (6, 7, 9, 10)",
    )


def test_history_refresh_drops_expired_answers_and_adds_new_ones(check):
    columns = "uid ans_count word_count_sum word_count_max diff_qa_days_mean"
    check(
        history.refresh_answer_history,
        columns,
        [("M1", 1, 30, 30, 60), ("M2", 1, 7, 7, None)],
    )
