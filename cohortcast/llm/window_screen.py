"""A Bloom filter over a benchmark's word n-grams, used to rule out texts that contain none of them.

It uses one byte per byte of benchmark text, compared with eighty for an automaton. Each n-gram sets a few bits in
each of several 64-bit slots, so a single memory read rejects nearly every non-match (Putze et al., 2007).
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.batches import (
    SLICE_BYTES,
    to_byte_buffer,
    map_slices,
    offsets_to_parent_indices,
    iter_bounded_slices,
)
from cohortcast.llm.corpus import sanitized_text
from cohortcast.llm.words import mix64, hash_ngrams, split_words
from cohortcast.runtime import collect_model, materialize, release

MAX_BYTES = 64 << 20
SLOTS_PER_WINDOW = 3
BITS_PER_SLOT = 4


def _hash_to_slots(hashes: np.ndarray, n_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the slot index and bit mask for each hash."""
    masks = np.bitwise_or.reduce(
        [np.uint64(1) << (hashes >> 6 * n & 63) for n in range(BITS_PER_SLOT)]
    )
    return ((hashes >> 6 * BITS_PER_SLOT) % n_slots).view(np.int64), masks.view(
        np.int64
    )


def _build_filter_entries(
    texts: pa.Array, window_size: Callable[[int], int], n_slots: int
) -> Iterator[pa.RecordBatch]:
    """Yield the Bloom filter entries (``width``, ``slot``, ``bits``) for every n-gram in ``texts``."""
    words = split_words(texts)
    widths = np.array(
        [window_size(n_words) for n_words in np.diff(words.bounds).tolist()]
    )
    for width in np.unique(widths[widths > 0]).tolist():
        hashes, offsets = hash_ngrams(words, width)
        hashes = hashes[widths[offsets_to_parent_indices(offsets)] == width]
        for _ in range(SLOTS_PER_WINDOW):
            slot_idx, masks = _hash_to_slots(hashes := mix64(hashes), n_slots)
            yield pa.record_batch(
                {
                    "width": np.full(len(slot_idx), width),
                    "slot": slot_idx,
                    "bits": masks,
                }
            )


def _probe_filter(texts: pa.Array, widths: list[int], slots: np.ndarray) -> pa.Array:
    words = split_words(texts)
    is_candidate = np.zeros(len(texts), dtype=bool)
    for width in widths:
        hashes, offsets = hash_ngrams(words, width)
        text_idx = offsets_to_parent_indices(offsets)
        for _ in range(SLOTS_PER_WINDOW):
            slot_idx, masks = _hash_to_slots(hashes := mix64(hashes), len(slots))
            is_hit = (slots[slot_idx] & masks) == masks
            hashes = hashes[is_hit]
            text_idx = text_idx[is_hit]
        is_candidate[text_idx] = True
    return pa.array(is_candidate)


def might_contain_window(
    text: Column,
    items: DataFrame,
    window_size: Callable[[int], int],
    max_bytes: int = MAX_BYTES,
) -> Column:
    """Flag each ``text`` that may contain ``window_size(n)`` consecutive words from an item of ``n`` words.

    False positives are possible, but false negatives are not. The broadcast filter is capped at ``max_bytes``,
    so a larger benchmark raises the false positive rate.
    """
    texts = items.select(sanitized_text().alias("text"))
    n_slots = max(
        min(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0, max_bytes) // 8, 1
    )

    def build_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for column in (batch["text"] for batch in batches):
            for chunk in iter_bounded_slices(to_byte_buffer(column)[1], SLICE_BYTES):
                yield from _build_filter_entries(column[chunk], window_size, n_slots)

    entries = materialize(
        texts.mapInArrow(build_entries, "width long, slot long, bits long")
    )
    widths = [row.width for row in entries.select("width").distinct().collect()]
    slot_masks = collect_model(
        entries.groupBy("slot").agg(F.bit_or("bits").alias("bits")), n_slots, "slots"
    )
    release(entries)
    slots = np.zeros(n_slots, dtype=np.int64)
    slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    broadcast_slots = items.sparkSession.sparkContext.broadcast(slots)
    return map_slices(
        text,
        lambda text_batch: _probe_filter(text_batch, widths, broadcast_slots.value),
        "boolean",
    )
