"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the input table directory.
All but the last preserve the ``documents`` schema. Documents emptied by a stage are kept with empty text.
Null text is treated as empty, other nulls and extra columns pass through, repeated rows count as duplicates,
and empty input gives empty output. Ties for a duplicate line or group are broken by the lowest document id.
Each document is held in memory by a single task, which needs up to 50x its size. If the shared directory is not on a
mounted file system, set ``spark.cohortcast.spill.dir`` to one, so suffix arrays that exceed memory can spill to disk.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.llm import jobs, line_dedup, packing, substring_dedup
from cohortcast.llm.jaccard_join import JaccardJoin
from cohortcast.llm.tokens import tokenize, get_tokenizer_path
from cohortcast.runtime import materialize, release


def _with_original_row(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row in a struct so operator outputs cannot overwrite it."""
    return docs.select("doc_id", "text", F.struct("*").alias("original"))


def _replace_text(result: DataFrame, text_col: str) -> DataFrame:
    """Restore the original rows, updating ``text`` and ``n_chars`` from ``text_col``."""
    row = (
        F.col("original")
        .withField("text", F.col(text_col))
        .withField("n_chars", F.length(text_col).cast("long"))
    )
    return result.select(row.alias("row")).select("row.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose quality classifier score meets the threshold."""
    scored = jobs.with_quality_score(spark, _with_original_row(docs), sf_dir)
    return scored.filter(F.col("score") >= jobs.PREDICTION_THRESHOLD).select(
        "original.*"
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each only in the first document that contains it."""
    return _replace_text(
        line_dedup.drop_duplicate_lines(_with_original_row(docs)), "text"
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return JaccardJoin().drop_near_copies(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once."""
    return _replace_text(
        substring_dedup.find_repeated_substrings(_with_original_row(docs)), "kept_text"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning chunks with their positions in sequences of at most 1,024 tokens."""
    chunks = packing.pack_documents(
        tokenize(docs, get_tokenizer_path(jobs.PACKING_TOKENIZER))
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_shared_lines),
    ("ngram_jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = jobs.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous)
    return docs
