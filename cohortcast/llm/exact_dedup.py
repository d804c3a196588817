"""Exact deduplication with a two-pass Bloom prefilter, using only Spark SQL functions.

The first pass adds each text's hash to a counting Bloom filter and builds a bitmap of the counters
greater than one. The second pass probes that bitmap. A row with any bit unset is guaranteed to be
unique and skips the shuffle; only the remaining rows are shuffled and compared by their full SHA-256.

Texts are duplicates if they match after removing ASCII whitespace, so null, empty and blank texts are
all equal. The longest original text is kept, with ties broken by the smallest ``doc_id``, nulls last.
"""

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.corpus import (
    ASCII_WHITESPACE,
    to_keyed_rows,
    from_keyed_rows,
    sanitized_text,
)
from cohortcast.operators.joins import join_group_aggregates
from cohortcast.runtime import materialize

PAGE_BITS = 32_768
PROBES = 3
BITS_PER_ROW = 8
# Counters per broadcast bit. Using several keeps collisions rare in the counting pass.
CELLS_PER_BIT = 8
MAX_FILTER_BYTES = 128 << 20


def _fingerprint() -> Column:
    return F.sha2(
        reduce(
            lambda text, char: F.replace(text, F.lit(char)),
            ASCII_WHITESPACE,
            sanitized_text(),
        ),
        256,
    )


def _dedup_sort_key(id_col: str) -> Column:
    return F.struct(
        (-F.length(sanitized_text())).alias("shortness"),
        F.isnull(id_col).alias("unnamed"),
        id_col,
    )


def _filter_page(num_pages: int) -> Column:
    return F.pmod(F.xxhash64("text_sha256"), F.lit(num_pages)).alias("page")


def _filter_positions() -> list[Column]:
    return [
        F.pmod(F.xxhash64("text_sha256", F.lit(n)), F.lit(CELLS_PER_BIT * PAGE_BITS))
        for n in range(PROBES)
    ]


@dataclass(frozen=True)
class RepeatFilter:
    """A Bloom filter of duplicate ``text_sha256`` values, stored as one ``bitmap`` per ``page``."""

    bitmaps: DataFrame
    pages: int

    @classmethod
    def build(cls, hashed: DataFrame, max_bytes: int) -> "RepeatFilter":
        """Build a filter of one byte per row, up to ``max_bytes``. Saturation adds shuffle but no false negatives."""
        num_pages = max(
            1, math.ceil(min(hashed.count() * BITS_PER_ROW, 8 * max_bytes) / PAGE_BITS)
        )
        hits = hashed.select(
            _filter_page(num_pages),
            F.explode(F.array(*_filter_positions())).alias("cell"),
        )
        repeated = hits.groupBy("page", "cell").count().filter("count > 1")
        bitmaps = repeated.groupBy("page").agg(
            F.bitmap_construct_agg(F.col("cell") % PAGE_BITS).alias("bitmap")
        )
        return cls(materialize(bitmaps), num_pages)

    def split(self, hashed: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the input into guaranteed unique rows and duplicate candidates."""

        def is_set(bit: Column) -> Column:
            byte = F.conv(
                F.hex(F.substring("bitmap", F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10
            ).cast("int")
            return F.getbit(byte, bit % 8).eqNullSafe(1)

        is_candidate = reduce(
            operator.and_,
            [is_set((pos % PAGE_BITS).cast("int")) for pos in _filter_positions()],
        )
        probed = hashed.select("*", _filter_page(self.pages)).join(
            F.broadcast(self.bitmaps), "page", "left"
        )
        return probed.filter(~is_candidate).select(*hashed.columns), probed.filter(
            is_candidate
        ).select(*hashed.columns)


def mark_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Exactly one row per group is marked ``kept``, even among fully identical rows. Other columns are dropped.
    Hashing a long text needs a few times its size in executor heap.
    """
    hashed = docs.select(
        "doc_id",
        _fingerprint().alias("text_sha256"),
        _dedup_sort_key("doc_id").alias("rank"),
    )
    hashed = materialize(
        hashed.withColumn(
            "rank", F.col("rank").withField("row", F.monotonically_increasing_id())
        )
    )
    unique, candidates = RepeatFilter.build(hashed, max_filter_bytes).split(hashed)
    groups = candidates.groupBy("text_sha256").agg(
        F.min("rank").alias("best"), F.count("*").alias("group_size")
    )
    marked_candidates = join_group_aggregates(
        candidates, materialize(groups), "text_sha256", "group_size"
    )
    marked_unique = unique.withColumns(
        {"best": F.col("rank"), "group_size": F.lit(1).cast("long")}
    )
    output_exprs = [
        "doc_id",
        "best.doc_id AS keep_id",
        "group_size",
        "rank = best AS kept",
        "text_sha256",
    ]
    return marked_unique.unionByName(marked_candidates).selectExpr(*output_exprs)


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return the rows kept by :func:`mark_exact_duplicates` with all columns. Null texts become empty strings."""
    hashed = to_keyed_rows(docs).withColumn("text_sha256", _fingerprint())
    unique, candidates = RepeatFilter.build(hashed, max_filter_bytes).split(hashed)
    best_row = F.min_by(F.struct(*hashed.columns), _dedup_sort_key("key.doc_id")).alias(
        "best"
    )
    return from_keyed_rows(
        unique.unionByName(
            candidates.groupBy("text_sha256").agg(best_row).select("best.*")
        ),
        docs,
    )
