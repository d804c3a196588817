"""Jobs that apply one operator to a table in the input directory and return row-level results.

The directory contains ``documents.parquet`` and, for some jobs, ``labels``, ``benchmark`` or ``embeddings``.
Long texts and token sequences are reported as hashes, so that two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.llm import (
    bpe,
    exact_dedup,
    licenses,
    line_dedup,
    packing,
    quality,
    substring_dedup,
    toxicity,
)
from cohortcast.llm.decontamination import ContaminationThresholds, find_contamination
from cohortcast.llm.disk_queue import SpillConfig
from cohortcast.llm.fill_in_middle import (
    InfillingConfig,
    fill_in_middle,
    restore_original_text,
)
from cohortcast.llm.jaccard_join import JaccardJoin
from cohortcast.llm.lexical_search import Bm25, search
from cohortcast.llm.license_templates import BASE_PHRASES
from cohortcast.llm.pu_learning import TrainingConfig
from cohortcast.llm.tokens import ID_TYPE, tokenize, get_tokenizer_path
from cohortcast.llm.vector_search import nearest_neighbours
from cohortcast.runtime import repartition_if_small

PREDICTION_THRESHOLD = 0.3
PACKING_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the corpus. A single small file is repartitioned across cores, as it would otherwise run in one task."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    return repartition_if_small(docs, "doc_id") if len(docs.inputFiles()) == 1 else docs


def _in_fold(n_folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _read_training_labels(
    spark: SparkSession, input_dir: str, held_out: Column
) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/labels.parquet").filter(~held_out)


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= PREDICTION_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def toxicity_scores(
    spark: SparkSession, input_dir: str, training: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Score each document for toxicity with a model trained on known toxic documents and the unlabelled corpus.

    Labels for a quarter of the ids are held out. The toxic fraction of the remaining labels is the class prior.
    """
    docs = read_documents(spark, input_dir)
    held_out = _in_fold(4, 2)
    labels = _read_training_labels(spark, input_dir, held_out)
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    model = toxicity.fit_toxicity(docs, labels.filter("toxic = 1"), prior, training)
    return _select_predictions(toxicity.score_toxicity(docs, model), held_out)


def with_quality_score(
    spark: SparkSession,
    docs: DataFrame,
    input_dir: str,
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Add a quality ``score`` learned from the positive labels in ``input_dir``, holding out a fifth of the ids."""
    positives = _read_training_labels(spark, input_dir, _in_fold(5, 0)).filter(
        "quality = 1"
    )
    return quality.score_quality(
        docs, quality.fit_quality(docs, positives, training=training)
    )


def quality_scores(
    spark: SparkSession, input_dir: str, training: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Score each document for quality with a model trained on positive examples and the unlabelled corpus."""
    return _select_predictions(
        with_quality_score(
            spark, read_documents(spark, input_dir), input_dir, training
        ),
        _in_fold(5, 0),
    )


def near_copy_classes(
    spark: SparkSession, input_dir: str, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each document's near-duplicate class and link count, based on the Jaccard similarity of word n-grams."""
    return JaccardJoin(width, threshold).classes(read_documents(spark, input_dir))


def embedding_neighbours(
    spark: SparkSession, input_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each vector whose id is a multiple of ``query_every``."""
    vectors = spark.read.parquet(f"{input_dir}/embeddings.parquet")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0), k
    )


def packed_pieces(
    spark: SparkSession,
    input_dir: str,
    capacity: int = 1024,
    tokenizer: str | None = None,
) -> DataFrame:
    """Pack the tokenized documents into training sequences and return the placement of each chunk."""
    encoded = tokenize(
        read_documents(spark, input_dir),
        tokenizer or get_tokenizer_path(PACKING_TOKENIZER),
    )
    return (
        packing.pack_documents(encoded, capacity)
        .withColumn("ids", F.crc32("ids"))
        .withColumnRenamed("ids", "ids_crc32")
    )


def exact_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and report the retained id for each document."""
    return exact_dedup.mark_exact_duplicates(read_documents(spark, input_dir))


def token_round_trip(
    spark: SparkSession, input_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document with a BPE tokenizer, and count its tokens."""
    return bpe.round_trip(
        read_documents(spark, input_dir),
        tokenizer or get_tokenizer_path(WORD_TOKENIZER),
    ).selectExpr(
        "doc_id",
        f"length(ids) DIV {ID_TYPE.itemsize} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_substrings(
    spark: SparkSession,
    input_dir: str,
    min_bytes: int = 200,
    spill: SpillConfig = SpillConfig(),
) -> DataFrame:
    """Report the bytes and spans removed from each document when all long repeated substrings are dropped."""
    return substring_dedup.find_repeated_substrings(
        read_documents(spark, input_dir), min_bytes, spill=spill
    ).selectExpr(
        "doc_id",
        "bigint(octet_length(text)) AS n_bytes",
        "bigint(octet_length(text) - length(kept)) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def license_notices(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the licences detected in each document and the first and last positions of the three base phrases."""
    scanned = licenses.scan_licenses(read_documents(spark, input_dir))
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match.template < len(BASE_PHRASES))
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.start)) AS first_word",
        "bigint(array_max(base.start)) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.score), 0) AS score",
    )


def shared_lines(
    spark: SparkSession, input_dir: str, min_length: int = 10, min_documents: int = 2
) -> DataFrame:
    """Count the lines dropped from each document when duplicate lines are kept only in their first document."""
    cleaned = line_dedup.drop_duplicate_lines(
        read_documents(spark, input_dir), min_length, min_documents
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def _read_benchmark(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/benchmark.parquet")


def benchmark_contamination(
    spark: SparkSession,
    input_dir: str,
    limits: ContaminationThresholds = ContaminationThresholds(),
) -> DataFrame:
    """Report how many words in each document overlap benchmark passages, and which benchmark items match."""
    return find_contamination(
        read_documents(spark, input_dir), _read_benchmark(spark, input_dir), limits
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def ranked_documents(
    spark: SparkSession, input_dir: str, k: int = 10, scoring: Bm25 = Bm25()
) -> DataFrame:
    """Return the top ``k`` documents by BM25 score for each benchmark item."""
    return search(
        read_documents(spark, input_dir), _read_benchmark(spark, input_dir), k, scoring
    )


def infilling_examples(
    spark: SparkSession, input_dir: str, infilling: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply the fill-in-the-middle transform to each document and restore the original text from the output."""
    return fill_in_middle(read_documents(spark, input_dir), infilling).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(
            restore_original_text(F.col("output"), F.col("form"), infilling), 256
        ).alias("restored_sha256"),
    )


JOBS = (
    toxicity_scores,
    quality_scores,
    license_notices,
    exact_copies,
    shared_lines,
    near_copy_classes,
    repeated_substrings,
    embedding_neighbours,
    token_round_trip,
    packed_pieces,
    benchmark_contamination,
    ranked_documents,
    infilling_examples,
)
