"""Score text familiarity from byte n-gram and word counts in a trusted corpus.

Scoring a text against counts that include it would cause data leakage. The trusted texts are therefore split into
two folds by content hash, and each text is scored against the fold it does not hash to.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.batches import SLICE_BYTES, to_byte_buffer, iter_bounded_slices
from cohortcast.llm.words import HashedWords, split_words

# Each fold counts hashed byte trigrams, byte bigrams and hashed words in one array of buckets.
HASH_BITS = 18
BIGRAM_OFFSET = 1 << HASH_BITS
WORD_OFFSET = BIGRAM_OFFSET + (1 << 16)
NUM_BUCKETS = WORD_OFFSET + (1 << HASH_BITS)
SMOOTHING = 0.1


class _BucketIndices(NamedTuple):
    """Bucket indices for each byte trigram, its leading bigram, and each word."""

    triples: np.ndarray
    pairs: np.ndarray
    words: np.ndarray


def _segment_sums(values: np.ndarray, offsets: np.ndarray, dtype: type) -> np.ndarray:
    return np.add.reduceat(np.pad(values, (0, 1)), offsets[:-1], dtype=dtype) * (
        np.diff(offsets) > 0
    )


def _hash_to_buckets(
    texts: pa.Array, words: HashedWords, use_other_fold: bool
) -> tuple[_BucketIndices, np.ndarray]:
    """Return the bucket indices and each text's trigram offsets. Texts are left-padded with two spaces."""
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(pc.ascii_lower(texts).cast(pa.string()), "  ", "")
    )
    data = np.pad(data, (2, 1), constant_values=ord(" "))
    trigrams = np.ndarray(offsets[-1], "<u4", data, strides=1) & 0xFFFFFF
    fold_bases = NUM_BUCKETS * (
        _segment_sums(words.hashes, words.bounds, np.uint64) & 1 ^ use_other_fold
    ).astype(np.uint32)
    byte_bases = np.repeat(fold_bases, np.diff(offsets))
    word_bases = np.repeat(fold_bases, np.diff(words.bounds))
    hashed_trigrams = trigrams * np.uint32(0x9E3779B1) >> 32 - HASH_BITS
    hashed_words = words.hashes >> 64 - HASH_BITS
    bigram_buckets = BIGRAM_OFFSET + (trigrams & 0xFFFF)
    word_buckets = WORD_OFFSET + hashed_words.astype(np.uint32)
    return (
        _BucketIndices(
            byte_bases + hashed_trigrams,
            byte_bases + bigram_buckets,
            word_bases + word_buckets,
        ),
        offsets,
    )


def count_ngrams(texts: pa.Array) -> np.ndarray:
    """Return per-bucket n-gram and word counts for a batch of trusted texts."""
    return np.bincount(
        np.concatenate(_hash_to_buckets(texts, split_words(texts), False)[0]),
        minlength=2 * NUM_BUCKETS,
    )


@dataclass(frozen=True)
class Familiarity:
    """Bucket ``counts`` for both folds. The array size is independent of the corpus."""

    counts: np.ndarray

    @classmethod
    def measure(cls, trusted_docs: DataFrame) -> "Familiarity":
        """Count the n-grams and words in the ``text`` column of ``trusted_docs``."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(2 * NUM_BUCKETS, dtype=np.int64)
            for texts in (batch["text"] for batch in batches):
                counts += sum(
                    count_ngrams(texts[chunk])
                    for chunk in iter_bounded_slices(
                        to_byte_buffer(texts)[1], SLICE_BYTES
                    )
                )
            yield pa.record_batch(
                {"cell": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        by_bucket = (
            trusted_docs.select("text")
            .mapInArrow(count_partition, "cell long, n long")
            .groupBy("cell")
        )
        totals = by_bucket.agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(2 * NUM_BUCKETS, dtype=np.float32)
        counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
        return cls(counts)

    def describe(self, texts: pa.Array, words: HashedWords) -> np.ndarray:
        """Return each text's byte trigram cross-entropy (in bytes, not bits) and out-of-vocabulary word rate."""
        buckets, offsets = _hash_to_buckets(texts, words, True)
        probs = (self.counts.take(buckets.triples) + SMOOTHING) / (
            self.counts.take(buckets.pairs) + 256 * SMOOTHING
        )
        cross_entropy = _segment_sums(
            -np.log2(np.minimum(probs, 1)) / 8, offsets, float
        ) / np.diff(offsets)
        oov_rate = _segment_sums(
            self.counts.take(buckets.words) == 0, words.bounds, float
        ) / (np.diff(words.bounds) + 1)
        return np.column_stack([cross_entropy, oov_rate])


def corrupt_text(text: str) -> str:
    """Generate gibberish by shuffling, substituting or reversing the letters, leaving other characters in place."""
    rng = np.random.default_rng(zlib.crc32(text.encode()))
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").copy()
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    alphabet, letters = np.unique(code_points[is_letter], return_inverse=True)
    variants = (
        rng.permutation(letters),
        rng.permutation(len(alphabet))[letters],
        letters[::-1],
    )
    code_points[is_letter] = alphabet[variants[rng.integers(len(variants))]]
    return code_points.tobytes().decode("utf-32-le")
