from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cohortcast.llm import jobs
from cohortcast.llm.tokens import get_tokenizer_path
from cohortcast.runtime import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, collect_sorted_rows
from tests.llm.test_jaccard_join import brute_force_clusters, brute_force_similar_pairs
from tests.llm.test_line_dedup import expected_dedup_rows
from tests.llm.test_packing import sequence_sizes
from tests.llm.test_substring_dedup import brute_force_substring_dedup


def test_each_stage_processes_full_output_of_previous_stage(spark, data_dir):
    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        assert (
            results[-1].dtypes == results[0].dtypes
            and results[-1].where("n_chars <> length(text)").isEmpty()
        )
        results.append(materialize(stage(spark, results[-1], data_dir)))
    raw, filtered, line_deduped, near_deduped, substring_deduped = (
        collect_sorted_rows(docs, "doc_id", "text") for docs in results[:-1]
    )

    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    pass_rates = labels.doc_id.isin(dict(filtered)).groupby(labels.quality).mean()
    assert set(filtered) < set(raw) and pass_rates[1] > 0.99 and pass_rates[0] < 0.1
    assert set(line_deduped) == {row[:2] for row in expected_dedup_rows(filtered, 2)}
    representative_ids = {
        cluster_id for _, cluster_id, _, _ in brute_force_clusters(line_deduped)
    }
    assert (
        near_deduped
        == [row for row in line_deduped if row[0] in representative_ids]
        != line_deduped
    )
    assert (
        substring_deduped
        == [
            (doc_id, text)
            for doc_id, _, _, text in brute_force_substring_dedup(near_deduped, 200)
        ]
        != near_deduped
    )
    pieces = results[-1].collect()
    assert {piece.doc_id for piece in pieces} == representative_ids
    assert (
        sequence_sizes(
            (piece.sequence_id, piece.offset, piece.length) for piece in pieces
        )[1]
        >= 1020
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_preserves_columns_on_edge_cases(spark, small_dir, name, stage):
    docs = documents(spark, EDGE_CASE_ROWS).selectExpr(
        "*", "CAST(NULL AS long) AS n_chars", "CAST(NULL AS string) AS lang"
    )
    result = materialize(stage(spark, docs, small_dir))
    assert result.dtypes == docs.dtypes
    assert set(
        collect_sorted_rows(result, "score", "kept", "key", "original", "lang")
    ) == {(*["extra"] * 4, None)}
    actual = collect_sorted_rows(result, "doc_id", "text")
    input_rows = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    if name == "quality_classifier":
        assert actual == collect_sorted_rows(
            jobs.with_quality_score(spark, docs, small_dir).where("score >= 0.3"),
            "doc_id",
            "text",
        )
    elif name == "line_dedup":
        assert actual == sort_rows(
            row[:2] for row in expected_dedup_rows(EDGE_CASE_ROWS, 2)
        )
    elif name == "ngram_jaccard_join":
        n_clusters = sum(1 / size for *_, size in brute_force_clusters(EDGE_CASE_ROWS))
        assert (
            set(actual) <= set(input_rows)
            and not brute_force_similar_pairs(actual)
            and len(actual) == round(n_clusters)
        )
    else:
        assert actual == sort_rows(
            (doc_id, text)
            for doc_id, _, _, text in brute_force_substring_dedup(EDGE_CASE_ROWS, 200)
        )


def test_packing_preserves_all_tokens_on_edge_cases(spark, small_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(jobs.PACKING_TOKENIZER))
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    pieces = corpus_pipeline.pack_sequences(
        spark, documents(spark, EDGE_CASE_ROWS), small_dir
    ).collect()
    token_counts = Counter(
        (piece.doc_id, token)
        for piece in pieces
        for token in np.frombuffer(piece.ids, "<u4").tolist()
    )
    assert token_counts == Counter(
        (doc_id, token) for doc_id, ids in encoded for token in [*ids, 0]
    )


def test_empty_input_produces_empty_output(spark, small_dir, tmp_path):
    for table in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pa.Table.from_batches([], pq.read_schema(f"{small_dir}/{table}")),
            tmp_path / table,
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
