"""Tests for text file ingestion, versioned outputs, and interrupted or rerun jobs."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cohortcast import runtime
from cohortcast.operators.profiling import IntegrityError
from cohortcast.plans import features, history, history_sql, ingest
from cohortcast.sources.tables import read_table
from cohortcast.sources.workspace import Workspace
from tests.compare import assert_matches_sql

SCORES_SCHEMA = "row_id bigint, qid string, uid string, dt string, probability double"


def test_text_rows_are_numbered_in_filename_order_and_not_trimmed(spark, tmp_path):
    # The unmatched quote and the backslash are synthetic edge cases.
    table_dir = tmp_path / "invites.tsv"
    table_dir.mkdir()
    (table_dir / "a.txt").write_text('"Q1\t M1 \t\t1\n')
    (table_dir / "b.txt").write_text("Q2\\\t#M2\tD1-H2\t\r\n" * 2)
    duplicate_row = ("Q2\\", "#M2", "D1-H2", None)
    rows = read_table(spark, str(tmp_path), "invites").collect()
    assert sorted(rows) == [
        (1, '"Q1', " M1 ", None, 1),
        (2, *duplicate_row),
        (3, *duplicate_row),
    ]


def test_wrong_field_count_raises_without_creating_table(spark, tmp_path):
    (tmp_path / "token_vectors.tsv").write_text("T1\t1\nT2\n")
    workspace = Workspace(spark, tmp_path / "out")
    with pytest.raises(PySparkException, match="expected 2 fields"):
        ingest.stage_decoded(workspace, str(tmp_path), ["token_vectors"])
    assert not workspace.has("decoded/token_vectors")


def test_failed_and_interrupted_writes_preserve_previous_version(spark, tmp_path):
    workspace = Workspace(spark, tmp_path)
    workspace.write("numbers", spark.range(0, 3, 1, 1))
    with pytest.raises(IntegrityError):
        workspace.write("numbers", spark.range(0, 5, 1, 1), expected_rows=4)
    assert len(list((tmp_path / "numbers").iterdir())) == 1
    spark.range(0, 9, 1, 1).write.parquet(str(tmp_path / "numbers" / "v00002-abc"))
    assert workspace.read("numbers").count() == 3
    assert (
        workspace.write("numbers", spark.range(0, 4, 1, 1)).count()
        == workspace.read("numbers").count()
        == 4
    )


def test_staged_tables_are_downcast_and_reused_on_rerun(spark, small_dir):
    workspace = Workspace(spark)
    ingest.stage_decoded(workspace, small_dir, ["invites"])
    reused_df = ingest.stage_decoded(workspace, "/no/such/folder", ["invites"])[
        "invites"
    ]
    assert {"label": "tinyint", "day": "smallint"}.items() <= dict(
        reused_df.dtypes
    ).items()


def test_answer_history_refresh_handles_uneven_increments_and_is_idempotent(
    spark, small_dir, tmp_path
):
    history.refresh_answer_history(
        spark, small_dir, tmp_path, last_days=[3808, 3863, 3867]
    )
    versions = Workspace(spark, tmp_path).versions(history.MEMBER_STATS)
    rerun_df = history.refresh_answer_history(
        spark, small_dir, tmp_path, last_days=[3867]
    )
    assert Workspace(spark, tmp_path).versions(history.MEMBER_STATS) == versions
    assert_matches_sql(rerun_df, history_sql.LATEST_MEMBER_ANSWER_STATS, small_dir)


def test_answer_history_includes_late_arriving_answers(spark, small_dir):
    workspace = Workspace(spark)
    answers_df = history.read_answers(spark, small_dir)
    on_time_df = answers_df.filter(
        "NOT (a_day IN (3820, 3855, 3858) AND hash(aid) % 2 = 0)"
    )
    assert on_time_df.count() < answers_df.filter("a_day IS NOT NULL").count()
    history.update_answer_history(workspace, on_time_df, 3860, 51)
    updated_df = history.update_answer_history(workspace, answers_df, 3867, 51)
    assert_matches_sql(updated_df, history_sql.LATEST_MEMBER_ANSWER_STATS, small_dir)
    recomputed_days = {
        row.a_day for row in workspace.read(history.DAILY_SUBTOTALS).collect()
    }
    assert recomputed_days <= {3820, 3855, 3858, *range(3861, 3868)}


def test_release_deletes_only_temporary_tables(spark, tmp_path):
    temp_df = runtime.materialize(spark.range(3))
    stored_df = Workspace(spark, tmp_path).write("kept", spark.range(3))
    files = [df.inputFiles()[0] for df in (temp_df, stored_df)]
    runtime.release(temp_df, stored_df)
    assert [runtime.path_exists(spark, file) for file in files] == [False, True]


def test_strict_id_encoding_rejects_unknown_members(spark, awkward_dir, tmp_path):
    with pytest.raises(IntegrityError):
        features.shared_id_codes(spark, awkward_dir, tmp_path, strict=True)
    assert (
        not Workspace(spark, tmp_path)
        .read("unknown_members")
        .filter(F.col("uid") == "Mé")
        .isEmpty()
    )


def test_materialize_writes_to_configured_shared_dir(spark):
    (file,) = runtime.materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert spark.conf.get(runtime.SHARED_DIR_SETTING) in file


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=runtime.SHARED_DIR_SETTING):
        runtime.get_shared_dir(session)
