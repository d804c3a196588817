"""Check the site jobs against independent reference SQL on tables with many edge cases."""

import re

import pyarrow.parquet as pq
import pytest

from cohortcast.operators.joins import find_hot_keys
from cohortcast.plans import (
    features,
    features_sql,
    history,
    history_sql,
    ingest,
    ingest_sql,
    profiles,
    profiles_sql,
)
from cohortcast.sources.workspace import Workspace
from tests.compare import assert_matches_sql

JOBS_AND_SQL = {
    ingest.decode_invites: ingest_sql.DECODED_INVITES,
    ingest.decode_questions: ingest_sql.DECODED_QUESTIONS,
    ingest.decode_answers: ingest_sql.DECODED_ANSWERS,
    ingest.decode_members: ingest_sql.DECODED_MEMBERS,
    ingest.decode_token_vectors: ingest_sql.DECODED_TOKEN_VECTORS,
    ingest.validate_export_lines: ingest_sql.VALIDATED_LINES,
    ingest.upsert_members: ingest_sql.MERGED_MEMBERS,
    profiles.profile_source_columns: profiles_sql.COLUMN_PROFILES,
    profiles.label_crosstabs: profiles_sql.LABEL_CROSSTABS,
    profiles.narrow_integer_columns: profiles_sql.NARROW_INTEGER_TYPES,
    profiles.drop_constant_columns: profiles_sql.CONSTANT_COLUMNS,
    profiles.join_integrity_check: profiles_sql.JOIN_OUTCOMES,
    profiles.partition_agreement_scores: profiles_sql.PARTITION_AGREEMENT,
    history.time_window_extents: history_sql.WINDOW_EXTENTS,
    history.invite_history_rates: history_sql.INVITE_HISTORY_RATES,
    history.answer_delays: history_sql.ANSWER_DELAYS,
    history.answer_history_stats: history_sql.ANSWER_HISTORY_STATS,
    history.history_features: history_sql.HISTORY_FEATURES,
    history.history_rate_auc: history_sql.HISTORY_RATE_AUC,
    history.history_rate_log_loss: history_sql.DAILY_HISTORY_RATE_LOG_LOSS,
    history.history_cutoff_backtest: history_sql.CUTOFF_BACKTEST,
    history.refresh_answer_history: history_sql.LATEST_MEMBER_ANSWER_STATS,
    features.member_features: features_sql.MEMBER_FEATURE_TABLE,
    features.question_features: features_sql.QUESTION_FEATURE_TABLE,
    features.pair_features: features_sql.PAIR_FEATURE_TABLE,
    features.pair_shared_topics: features_sql.SHARED_TOPICS,
    features.compact_count_matrix: features_sql.COMPACT_COUNT_MATRIX,
    features.category_dictionaries: features_sql.CATEGORY_DICTIONARIES,
    features.shared_id_codes: features_sql.SHARED_ID_CODES,
    features.count_model_matrix: features_sql.COUNT_MODEL_MATRIX,
    features.history_model_matrix: features_sql.HISTORY_MODEL_MATRIX,
    features.build_feature_tables: features_sql.TOPIC_MODEL_MATRIX,
}


@pytest.mark.parametrize("job", JOBS_AND_SQL, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, awkward_dir, job):
    assert_matches_sql(job(spark, awkward_dir), JOBS_AND_SQL[job], awkward_dir)


def test_approximate_auc_is_within_tolerance(spark, data_dir):
    auc_df = history.history_auc_approx(spark, data_dir)
    assert_matches_sql(
        auc_df, history_sql.DAILY_HISTORY_RATE_AUC, data_dir, tolerance=0.005
    )


def test_distinct_estimates_are_within_five_percent(spark, awkward_dir):
    profile_rows = profiles.profile_distinct_approx(spark, awkward_dir).collect()
    assert len(profile_rows) == 53
    for row in profile_rows:
        column = pq.read_table(f"{awkward_dir}/{row.table_name}.parquet")[
            row.column_name
        ]
        assert (row.n_rows, row.n_null) == (len(column), column.null_count)
        assert row.approx_distinct == pytest.approx(
            len(set(column.drop_null().to_pylist())), rel=0.05, abs=2
        )


def test_history_matches_sql_with_salted_joins(spark, awkward_dir, as_if_large):
    assert_matches_sql(
        history.history_features(spark, awkward_dir),
        history_sql.HISTORY_FEATURES,
        awkward_dir,
    )


def test_history_plan_prunes_text_columns_and_avoids_expensive_operators(
    spark, small_dir, capsys
):
    history.answer_history_stats(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    for forbidden in (
        "ans_t1",
        "desc_t1",
        "Python",
        "Cartesian",
        "NestedLoop",
        "SinglePartition",
    ):
        assert forbidden not in plan


def test_history_from_stored_tables_matches_sql_and_prunes_partitions(
    spark, awkward_dir, tmp_path, capsys
):
    ingest.decode_source_files(spark, awkward_dir, tmp_path)
    stats_df = history.answer_history_stats(spark, str(tmp_path))
    assert_matches_sql(stats_df, history_sql.ANSWER_HISTORY_STATS, awkward_dir)
    assert stats_df.dtypes == history.answer_history_stats(spark, awkward_dir).dtypes
    assert_matches_sql(
        history.history_features(spark, str(tmp_path)),
        history_sql.HISTORY_FEATURES,
        awkward_dir,
    )
    stats_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "regexp" not in plan and re.search(r"PartitionFilters: .*a_day.* IN", plan)


def test_only_frequent_keys_count_as_hot(spark, as_if_large):
    assert find_hot_keys(spark.range(50_000), "id") == []
    assert (
        len(
            find_hot_keys(
                spark.range(50_000).selectExpr("IF(id % 3 = 0, 0, id) AS id"), "id"
            )
        )
        == 1
    )


def test_stored_outputs_reconcile_with_input(spark, small_dir, tmp_path):
    workspace = Workspace(spark, tmp_path)
    lines = ingest.validate_export_lines(spark, small_dir, tmp_path).toPandas()
    accepted = lines[lines.status == "ok"]
    rejected = lines[lines.status != "ok"]
    for file_name, file_lines in accepted.groupby("file_name"):
        assert sorted(
            workspace.read(f"loaded/{file_name}").toPandas().line_id
        ) == sorted(file_lines.line_id)
    assert sorted(workspace.read("quarantine/lines").toPandas().line_id) == sorted(
        rejected.line_id
    )
    ingest.upsert_members(spark, small_dir, tmp_path)
    assert (
        workspace.read("quarantine/member_lines").count()
        == (rejected.file_name == "members").sum()
    )
    for kind, count in (
        ingest.decode_token_vectors(spark, small_dir, tmp_path)
        .groupBy("kind")
        .count()
        .collect()
    ):
        assert workspace.read(f"{kind or 'unknown'}_vectors").count() == count

    members = pq.read_table(f"{small_dir}/members.parquet").to_pandas()
    profiles.drop_constant_columns(spark, small_dir, tmp_path)
    assert workspace.read("members_without_constants").columns == list(
        members.columns[members.nunique() != 1]
    )
    profiles.narrow_integer_columns(spark, small_dir, tmp_path)
    assert dict(workspace.read("narrowed/members").dtypes)["uf_b1"] == "tinyint"
