"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.runtime import materialize, release

DIGEST_BYTES = 16
ROW_BYTES = 32
IDS_PER_FILTER_WORD = 4
MAX_FILTER_WORDS = 1 << 20
FILTER_PROBES = 3
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def row_key() -> Column:
    """Build a key for joining results back to their rows, even with null or duplicate ids. Sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id"),
        F.xxhash64(sanitized_text()).alias("content"),
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Project documents to ``key`` and ``text``, packing the rest into an ``others`` struct to avoid name clashes."""
    other_columns = [
        _quoted_column(name).alias(f"c{i}")
        for i, name in enumerate(docs.columns)
        if name != "text"
    ]
    return docs.select(
        row_key().alias("key"),
        sanitized_text().alias("text"),
        F.struct(*other_columns).alias("others"),
    )


def from_keyed_rows(
    rows: DataFrame, original_docs: DataFrame, **results: Column
) -> DataFrame:
    """Invert :func:`to_keyed_rows` for ``original_docs``, then add or replace the ``results`` columns."""
    columns = {
        name.lower(): F.col(f"others.c{i}").alias(name)
        for i, name in enumerate(original_docs.columns)
    }
    columns |= {name: F.col(name) for name in ("text", *results)}
    return rows.withColumns(results).select(*columns.values())


def _quoted_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def digest(value: Column | str) -> Column:
    """Return a truncated SHA-256 hash, long enough to make collisions negligible among trillions of values."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 2 * DIGEST_BYTES))


def fold_ascii_case(text: Column) -> Column:
    """Return a comparison key that is equal for two texts if and only if they match ignoring ASCII case.

    Lowercasing UTF-8 bytes decoded as Latin-1 never makes two different non-ASCII characters equal, and
    never turns one into ASCII. This is several times faster than translating character by character.
    """
    return F.lower(F.decode(text.cast("binary"), "ISO-8859-1"))


def bounded_sample(
    rows: DataFrame, key: str, max_rows: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest ``key`` hashes, independent of row order and partitioning."""
    key_hash = F.xxhash64(F.lit(seed), key)
    # Prefilter on the hash so that only plausible candidates reach the final top-k.
    fraction = (2 * max_rows + 100) / max(rows.count(), 1)
    return (
        rows.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash)
        .limit(max_rows)
    )


def filter_by_doc_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``ids``, which should already be materialized.

    A size-capped broadcast Bloom filter drops nearly all non-matching rows, and their texts, before the join's shuffle.
    A saturated filter produces more false positives but does not affect the result.
    """
    common_type = rows.select("doc_id").union(ids.select("doc_id")).schema[0].dataType
    word_hash, *probes = (
        F.xxhash64(F.lit(n), F.col("doc_id").cast(common_type))
        for n in range(FILTER_PROBES + 1)
    )
    word_index = F.pmod(
        word_hash, F.lit(min(ids.count() // IDS_PER_FILTER_WORD + 1, MAX_FILTER_WORDS))
    )
    bits = (
        F.call_function("shiftleft", F.expr("1L"), F.pmod(probe, F.lit(64)).cast("int"))
        for probe in probes
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = ids.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "semi").join(
        ids, "doc_id", "semi"
    )


def iter_item_blocks(items: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Yield all ``item_id`` and ``text`` rows as Arrow tables small enough to broadcast.

    Each block is measured before it is collected and bisected while it exceeds ``max_bytes``; only a single-row
    block can exceed the limit. Empty input yields one empty block.
    """
    rows = items.select(
        "item_id",
        sanitized_text().alias("text"),
        F.monotonically_increasing_id().alias("n"),
    )
    indexed_rows = materialize(rows)
    pending_filters = [F.lit(True)]
    while pending_filters:
        block = indexed_rows.filter(pending_filters.pop())
        size_bytes, min_id, max_id = block.selectExpr(
            f"sum(octet_length(text) + {ROW_BYTES})", "min(n)", "max(n)"
        ).first()
        if min_id == max_id or size_bytes <= max_bytes:
            yield block.drop("n").toArrow()
        else:
            midpoint = (min_id + max_id) // 2
            pending_filters += [
                F.col("n").between(midpoint + 1, max_id),
                F.col("n").between(min_id, midpoint),
            ]
    release(indexed_rows)
