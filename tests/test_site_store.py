"""Tests for loading a delivery. All input lines, including the malformed ones, are synthetic."""

from dataclasses import replace

import pandas as pd
import pytest

from cohortcast.plans import site_store
from cohortcast.sources.workspace import Workspace


def test_load_delivery_is_atomic_and_idempotent(
    spark, small_dir, tmp_path, monkeypatch
):
    invites, questions = (
        pd.read_parquet(f"{small_dir}/{table}.parquet")
        for table in ("invites", "questions")
    )
    existing_qid = questions.qid[0]
    contents = {
        "invites": "Q2\tM1\tD3875-H1\t1\r\nQ1\tM1\tD3875-H2\tyes\r\n\nQ1\tM1\t\t0\n",
        "questions": "".join(
            f"{qid}\tD{day}-H0" + "\t-1" * 5 + "\n"
            for day, qid in enumerate([existing_qid, "Q000", existing_qid])
        ),
        "word": "W1\t" + "0.5 " * 64 + "\nW2\t0.5\n",
    }
    for source, text in contents.items():
        (tmp_path / f"any {source}").write_bytes(text.encode())
    files = site_store.DeliveryFiles(
        **{source: str(tmp_path / f"any {source}") for source in contents}
    )
    workspace = Workspace(spark, tmp_path / "out")
    load_report = site_store.load_delivery(
        spark, small_dir, workspace.folder, files
    ).collect()

    actual = {source: counts for source, *counts in load_report}
    assert actual["invites"] == [
        4,
        2,
        0,
        len(invites),
        len(invites) + 2,
        invites.isna().sum().sum() + 1,
    ]
    assert actual["questions"][:5] == [3, 0, 1, len(questions), len(questions) + 1]
    assert (
        actual["word"] == [2, 0, 0, 0, 2, 1]
        and actual["char"] == [0] * 6
        and len(actual) == 8
    )
    max_id = int(invites.row_id.max())
    appended_df = site_store.read_stored_table(workspace, "invites").where(
        f"row_id > {max_id}"
    )
    assert sorted(appended_df.collect()) == [
        (max_id + 1, "Q2", "M1", "D3875-H1", 1),
        (max_id + 2, "Q1", "M1", None, 0),
    ]
    assert (
        site_store.read_stored_table(workspace, "questions")
        .where(f"qid = '{existing_qid}'")
        .first()
        .q_dt
        == "D2-H0"
    )
    rejected_df = site_store.read_stored_table(workspace, site_store.QUARANTINE).select(
        "line", "status"
    )
    assert sorted(rejected_df.collect()) == [
        ("", "blank"),
        ("Q1\tM1\tD3875-H2\tyes\r", "bad_number"),
    ]

    versions = workspace.versions(site_store.STORE)
    monkeypatch.setattr(site_store, "_load_source", None)
    assert (
        site_store.load_delivery(spark, small_dir, workspace.folder, files).collect()
        == load_report
    )
    with pytest.raises(TypeError):
        site_store.load_delivery(
            spark,
            small_dir,
            workspace.folder,
            site_store.DeliveryFiles(word=files.word),
        )
    assert workspace.versions(site_store.STORE) == versions
