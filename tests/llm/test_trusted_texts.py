"""Tests for selecting trusted documents without shuffling the rest of the corpus."""

import pytest

from cohortcast.llm import corpus, quality
from cohortcast.llm.pu_learning import TrainingConfig
from cohortcast.runtime import create_local_df, materialize
from tests.traffic import collect_stage_metrics


def test_only_trusted_documents_are_shuffled(spark, as_if_large):
    # Build synthetic text from hashes so that it does not compress.
    text_expr = "array_join(transform(sequence(1, 200), n -> sha2(concat(id, '/', n), 256)), ' ') AS text"
    docs = materialize(
        spark.range(1000, numPartitions=2).selectExpr("id AS doc_id", text_expr)
    )
    trusted_ids_df = spark.range(0, 1000, 50).toDF("doc_id")
    stages = collect_stage_metrics(
        spark,
        lambda: quality.fit_quality(docs, trusted_ids_df, 0.5, TrainingConfig(steps=2)),
    )
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 1000 * 200 * 64 / 4


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_filter_by_doc_ids_is_exact_even_when_prefilter_is_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(corpus, "MAX_FILTER_WORDS", words)
    docs = create_local_df(
        spark, [(n,) for n in [None, 3, *range(-600, 600)]], "doc_id bigint"
    )
    ids_df = create_local_df(
        spark, [(n,) for n in [None, 6, *range(-300, 900, 3)]], "doc_id int"
    )
    assert sorted(
        row.doc_id for row in corpus.filter_by_doc_ids(docs, ids_df).collect()
    ) == sorted([3, *range(-300, 600, 3)])
