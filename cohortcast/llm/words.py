"""Vectorized word tokenization, vocabulary lookup, and word and n-gram hashing for batches of texts.

A word is a lowercased run of ASCII letters, ASCII digits and non-ASCII characters.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortcast.llm.batches import (
    from_byte_buffer,
    lengths_to_offsets,
    to_byte_buffer,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
)

# Constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


class HashedWords(NamedTuple):
    """Each word's hash, eight-byte prefix and byte length, plus the offsets that delimit each text's words."""

    hashes: np.ndarray
    heads: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


class NormalizedWords(NamedTuple):
    """ASCII-lowercased words, their byte positions within their text, and the offsets that delimit each text's words."""

    spellings: pa.Array
    starts: np.ndarray
    bounds: np.ndarray

    def numbers(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in ``vocabulary``, or -1 if absent. Compares strings to avoid hash collisions."""
        return pc.index_in(self.spellings, vocabulary).fill_null(-1).to_numpy()


def extract_normalized_words(texts: pa.Array) -> NormalizedWords:
    data, text_offsets = to_byte_buffer(
        pc.binary_join_element_wise(pc.ascii_lower(texts).cast(pa.string()), " ", "")
    )
    in_word = IS_WORD_BYTE.take(data)
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    offsets = np.searchsorted(starts, text_offsets)
    return NormalizedWords(
        from_byte_buffer(data[in_word], lengths_to_offsets(ends - starts)),
        starts - text_offsets[offsets_to_parent_indices(offsets)],
        offsets,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit values."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def split_words(texts: pa.Array) -> HashedWords:
    # Pad each text with eight spaces to terminate its last word and keep eight-byte reads in bounds.
    data, text_offsets = to_byte_buffer(
        pc.binary_join_element_wise(pc.utf8_lower(texts).cast(pa.string()), " " * 8, "")
    )
    boundaries = np.flatnonzero(np.diff(IS_WORD_BYTE.take(data), prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    prefixes = uint64_view[starts] & PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(prefixes)

    long_word_idx = np.flatnonzero(lengths > 8)
    n_chunks = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, n_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_chunks)
    chunks = (
        uint64_view[starts[word_idx] + chunk_offsets]
        & PREFIX_BYTE_MASKS[np.minimum(lengths[word_idx] - chunk_offsets, 8)]
    )
    hashes[long_word_idx] += np.add.reduceat(
        mix64(mix64(chunks) + chunk_offsets.astype(np.uint64)),
        lengths_to_offsets(n_chunks)[:-1],
    )
    return HashedWords(hashes, prefixes, lengths, np.searchsorted(starts, text_offsets))


def hash_ngrams(words: HashedWords, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word n-grams and their per-text offsets. A shorter text yields one n-gram."""
    n_words = np.diff(words.bounds)
    starts = lengths_to_offsets(n_words + width)
    padded_hashes = np.zeros(starts[-1], dtype=np.uint64)
    padded_hashes[concat_ranges(starts[:-1], n_words)] = words.hashes
    n_windows = len(padded_hashes) - width + 1
    window_hashes = padded_hashes[:n_windows]
    for shift in range(1, width):
        window_hashes = (
            window_hashes ^ (window_hashes >> 32)
        ) * GOLDEN_RATIO_64 + padded_hashes[shift : shift + n_windows]
    ngram_counts = np.maximum(n_words - width + 1, 1)
    return mix64(
        window_hashes[concat_ranges(starts[:-1], ngram_counts)] + GOLDEN_RATIO_64
    ), lengths_to_offsets(ngram_counts)


def distinct_per_text(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the values within each text, and return them with their new offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    run_offsets = find_run_offsets(values, offsets_to_parent_indices(offsets))
    return values[run_offsets[:-1]], np.searchsorted(run_offsets, offsets)
