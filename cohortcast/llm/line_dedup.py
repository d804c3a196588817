"""Deduplicate lines repeated across documents, such as menus and footers, using only Spark SQL functions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.corpus import (
    ASCII_WHITESPACE,
    digest,
    fold_ascii_case,
    to_keyed_rows,
    from_keyed_rows,
)
from cohortcast.operators.joins import join_group_aggregates
from cohortcast.runtime import materialize, release, short_lived_shuffles


def _hash_lines(keyed_docs: DataFrame, min_length: int) -> DataFrame:
    lines = keyed_docs.select(
        "key", F.posexplode(F.split("text", "\n")).alias("place", "line")
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(ASCII_WHITESPACE))).filter(
        F.length("line") >= min_length
    )
    return trimmed.withColumn("line", digest(fold_ascii_case(F.col("line"))))


def _find_line_positions_to_drop(
    keyed_docs: DataFrame, min_length: int, min_documents: int
) -> DataFrame:
    lines = materialize(_hash_lines(keyed_docs, min_length))
    docs_by_line = lines.select("line", "key.doc_id").distinct().groupBy("line")
    line_stats = docs_by_line.agg(
        F.count("*").alias("n_documents"), F.min("doc_id").alias("first_holder")
    )
    frequent_lines = materialize(
        line_stats.filter(F.col("n_documents") >= min_documents)
    )
    duplicates = join_group_aggregates(
        lines, frequent_lines, "line", "n_documents"
    ).filter("NOT key.doc_id <=> first_holder")
    drop_positions = materialize(
        duplicates.groupBy("key").agg(F.collect_set("place").alias("dropped"))
    )
    release(lines, frequent_lines)
    return drop_positions


def drop_duplicate_lines(
    docs: DataFrame, min_length: int = 10, min_documents: int = 2
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines`` (the original line count) and ``n_dropped``.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing A-Z.
    A line of at least ``min_length`` characters that occurs in ``min_documents`` or more documents is kept only in
    the document with the smallest ``doc_id``, which retains all its occurrences. Null or empty text counts as one
    empty line. Rows with the same ``doc_id`` count as one document, as do rows with a null ``doc_id``, which sort
    last. All rows are returned and other columns pass through. A long text needs a few times its size in executor
    heap, plus about 100 bytes per line.
    """
    keyed_docs = to_keyed_rows(docs)
    with short_lived_shuffles(docs.sparkSession):
        drop_positions = _find_line_positions_to_drop(
            keyed_docs, min_length, min_documents
        )
    line_columns = {
        "lines": F.split("text", "\n"),
        "dropped": F.coalesce("dropped", F.array()),
    }
    keep_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    return from_keyed_rows(
        keyed_docs.join(drop_positions, "key", "left").withColumns(line_columns),
        docs,
        text=F.array_join(
            F.transform(keep_positions, lambda pos: F.get("lines", pos)), "\n"
        ),
        n_lines=F.size("lines").cast("long"),
        n_dropped=F.size("dropped").cast("long"),
    )
