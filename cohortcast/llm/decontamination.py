"""Detect and remove benchmark contamination in training text.

A generalised suffix automaton is built from the normalised words of the test items. Streaming a document through
it gives, for each word, the length of the longest item passage ending there. A match counts as contamination if
it reaches the length threshold, or covers enough of a short item.

The automaton is broadcast, so documents are never shuffled. A benchmark too large for one automaton is split into
size-bounded blocks. Only the first block is matched against the full corpus; the rest are matched against the
candidates selected by a prefilter over all windows. The corpus is therefore read at most twice for any block count.
"""

import math
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.arrays import bind_once
from cohortcast.llm.batches import (
    lengths_to_offsets,
    lists,
    map_slices,
    offsets_to_parent_indices,
    cache_per_worker,
    find_run_offsets,
    to_struct_array,
)
from cohortcast.llm.corpus import iter_item_blocks, to_keyed_rows, from_keyed_rows
from cohortcast.llm.suffix_automaton import ROOT, SuffixAutomaton
from cohortcast.llm.window_screen import might_contain_window
from cohortcast.llm.words import NormalizedWords, extract_normalized_words
from cohortcast.runtime import materialize, release

# An automaton uses about 80 bytes of worker memory per byte of item text.
BLOCK_BYTES = 2 << 20
SCAN_BYTES = 2 << 20
# A span's word offsets and UTF-8 byte offsets, both as half-open ranges.
SPAN_FIELDS = ("first_word", "end_word", "first_byte", "end_byte")

Span = tuple[int, int, int, int]


@dataclass(frozen=True)
class ContaminationThresholds:
    """A match is contamination if it has at least ``min_words`` words or covers ``min_coverage`` of an item."""

    min_words: int = 10
    min_coverage: float = 1.0

    def __post_init__(self):
        if self.min_words < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_words must be positive, and min_coverage above 0 and at most 1"
            )

    def window(self, item_word_count: int) -> int:
        """Return the minimum number of consecutive item words that counts as contamination."""
        return min(
            self.min_words, math.ceil(round(self.min_coverage * item_word_count, 9))
        )


def _merge_spans(spans: list[Span]) -> list[Span]:
    """Merge overlapping or adjacent word spans."""
    merged = []
    for span in sorted(spans):
        if not merged or span[0] > merged[-1][1]:
            merged.append(span)
        elif span[1] > merged[-1][1]:
            merged[-1] = merged[-1][0], span[1], merged[-1][2], span[3]
    return merged


class ItemMatcher:
    """A suffix automaton over one block of items, with an index of the windows ending in each state."""

    def __init__(self, items: pa.Table, limits: ContaminationThresholds):
        words = extract_normalized_words(items["text"].combine_chunks())
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary = pc.unique(words.spellings)
        symbols = words.numbers(self.vocabulary).tolist()
        sequences = [
            symbols[start:end] for start, end in pairwise(words.bounds.tolist())
        ]
        self.automaton = SuffixAutomaton(sequences)

        # A (state, width) pair identifies a window. Map each window to the items that contain it.
        self.windows: dict[int, dict[int, set[int]]] = {}
        for item_idx, sequence in enumerate(sequences):
            width = limits.window(len(sequence))
            for state in self.automaton.window_states(sequence, width):
                self.windows.setdefault(state, {}).setdefault(width, set()).add(
                    item_idx
                )

        # Per state, the minimum match length that completes a window in that state or along its suffix links.
        self.needed = [math.inf] * len(self.automaton.links)
        # Cache the nearest state on that path with a window, since repetitive items produce long link chains.
        self.next_window = [ROOT] * len(self.automaton.links)
        for state in self.automaton.shortest_first():
            link = self.automaton.links[state]
            self.needed[state] = min([self.needed[link], *self.windows.get(state, ())])
            self.next_window[state] = (
                state if state in self.windows else self.next_window[link]
            )
        self.shortest = min(self.needed)

    def _windows_ending(self, state: int, length: int) -> list[tuple[int, int]]:
        """Return (width, state) for every window that is a suffix of the match."""
        windows = []
        while (state := self.next_window[state]) != ROOT:
            windows += [
                (width, state) for width in self.windows[state] if width <= length
            ]
            state = self.automaton.links[state]
        return windows

    def _hits(self, words: NormalizedWords) -> dict[int, list[tuple[int, int, int]]]:
        """Return (word index, state, longest match length) for each word that ends a window, grouped by text."""
        symbols = words.numbers(self.vocabulary)
        text_indices = offsets_to_parent_indices(words.bounds)
        # Out-of-vocabulary words reset the automaton to the root, so the runs between them are streamed independently.
        run_offsets = find_run_offsets(symbols >= 0, text_indices)
        candidate_runs = np.flatnonzero(
            (symbols[run_offsets[:-1]] >= 0) & (np.diff(run_offsets) >= self.shortest)
        )
        hits, min_lengths = defaultdict(list), self.needed
        for start, end in zip(
            run_offsets[candidate_runs].tolist(),
            run_offsets[candidate_runs + 1].tolist(),
        ):
            for word_idx, (state, length) in enumerate(
                self.automaton.stream(symbols[start:end].tolist()), start
            ):
                if length >= min_lengths[state]:
                    hits[int(text_indices[word_idx])].append((word_idx, state, length))
        return hits

    def scan(self, rows: pa.StructArray) -> pa.Array:
        """Return the word count, longest match, matched item IDs and updated ``spans`` for each ``text``."""
        words = extract_normalized_words(rows.field("text"))
        spans = [
            [tuple(span.values()) for span in row_spans]
            for row_spans in rows.field("spans").to_pylist()
        ]
        longest = np.zeros(len(rows), dtype=np.int64)
        items = [[]] * len(rows)
        for text_idx, hits in self._hits(words).items():
            matched_windows, word_offset = set(), int(words.bounds[text_idx])
            for last, state, length in hits:
                windows = self._windows_ending(state, length)
                first = last + 1 - max(windows)[0]
                end_byte = words.starts[last] + len(words.spellings[last].as_py())
                spans[text_idx].append(
                    (
                        first - word_offset,
                        last + 1 - word_offset,
                        words.starts[first],
                        end_byte,
                    )
                )
                matched_windows.update(windows)
            spans[text_idx], longest[text_idx] = _merge_spans(spans[text_idx]), max(
                length for _, _, length in hits
            )
            items[text_idx] = list(
                set().union(
                    *[self.windows[state][width] for width, state in matched_windows]
                )
            )
        columns = (
            np.array([span for row in spans for span in row], dtype=np.int32)
            .reshape(-1, len(SPAN_FIELDS))
            .T
        )
        matched_ids = self.item_ids.take(
            pa.array([item for row in items for item in row], pa.int64())
        )
        return to_struct_array(
            n_words=np.diff(words.bounds),
            longest_match=longest,
            item_ids=lists(matched_ids, lengths_to_offsets(list(map(len, items)))),
            spans=lists(
                to_struct_array(**dict(zip(SPAN_FIELDS, columns.copy()))),
                lengths_to_offsets(list(map(len, spans))),
            ),
        )


def _scan_for_block(
    rows: DataFrame, block: pa.Table, limits: ContaminationThresholds
) -> DataFrame:
    """Scan ``rows`` against one block of items and merge the matches into their existing results."""
    get_matcher = cache_per_worker(
        rows.sparkSession, partial(ItemMatcher, limits=limits), block
    )
    result_schema = rows.select(
        "n_words", "longest_match", "item_ids", "spans"
    ).schema.simpleString()
    matches = map_slices(
        F.struct("text", "spans"),
        lambda batch: get_matcher().scan(batch),
        result_schema,
        SCAN_BYTES,
    )
    merged_columns = {
        "n_words": F.col("found.n_words"),
        "longest_match": F.greatest("longest_match", "found.longest_match"),
        "item_ids": F.array_union("item_ids", F.array_compact("found.item_ids")),
        "spans": F.col("found.spans"),
    }
    return rows.withColumn("found", matches).withColumns(merged_columns).drop("found")


def _scan_candidates(
    rows: DataFrame,
    is_candidate: Column,
    blocks: Iterable[pa.Table],
    limits: ContaminationThresholds,
) -> DataFrame:
    """Materialize the candidate rows and scan them against each block. Other rows pass through unchanged."""
    candidates = materialize(rows.filter(is_candidate))
    for block in blocks:
        previous = candidates
        candidates = materialize(_scan_for_block(candidates, block, limits))
        release(previous)
    return rows.filter(~is_candidate).unionByName(candidates)


def _remove_spans(text: Column, spans: Column) -> Column:
    def extract_clean_segments(data: Column) -> Column:
        starts = F.array_prepend(spans.end_byte, 0)
        ends = F.array_append(spans.first_byte, F.length(data))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    return F.array_join(bind_once(text.cast("binary"), extract_clean_segments), "")


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    limits: ContaminationThresholds = ContaminationThresholds(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with the test ``items``, a table of ``item_id`` and ``text``.

    Adds ``n_words`` (word count), ``spans`` (matches that meet ``limits``), ``n_hit`` (words in those spans),
    ``longest_match`` (in words, 0 if none), ``item_ids`` (sorted IDs of matched items) and ``clean_text`` (the text
    with the spans removed). Matching runs on the input text only; the cleaned text is not rescanned.

    Words are runs of ASCII letters, digits and non-ASCII characters. Matching is ASCII case-insensitive.
    Null and empty documents and items have no words. If several items match a passage, all are reported.
    Duplicate item IDs are reported once; matches for a null ID are removed from the text but the ID is omitted.
    Duplicate documents each get a result, and other columns pass through. With no items, every document is clean.
    A long text needs about ten times its size in memory, plus about 300 bytes per matched word.
    """
    span_schema = ", ".join(f"{field}: int" for field in SPAN_FIELDS)
    initial_columns = {
        "n_words": F.lit(0).cast("long"),
        "longest_match": F.lit(0).cast("long"),
        "item_ids": F.array().cast(
            f"array<{items.schema['item_id'].dataType.simpleString()}>"
        ),
        "spans": F.array().cast(f"array<struct<{span_schema}>>"),
    }
    rows = to_keyed_rows(docs).drop("key").withColumns(initial_columns)
    blocks = iter_item_blocks(items, block_bytes)
    first_block = next(blocks)
    second_block = next(blocks, None)
    if second_block is not None:
        is_candidate = might_contain_window(F.col("text"), items, limits.window)
        rows = _scan_candidates(
            rows, is_candidate, chain([second_block], blocks), limits
        )
    spans = F.col("spans")
    return from_keyed_rows(
        _scan_for_block(rows, first_block, limits),
        docs,
        n_words=F.col("n_words"),
        spans=spans,
        n_hit=F.aggregate(
            spans,
            F.lit(0).cast("long"),
            lambda total, span: total + span.end_word - span.first_word,
        ),
        longest_match=F.col("longest_match"),
        item_ids=F.sort_array("item_ids"),
        clean_text=_remove_spans(F.col("text"), spans),
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    limits: ContaminationThresholds = ContaminationThresholds(),
    max_hit_ratio: float = 0.5,
) -> DataFrame:
    """Remove the spans found by :func:`find_contamination` from each document, keeping the input columns.

    Documents that would lose more than ``max_hit_ratio`` of their words are dropped. Null texts become empty strings.
    """
    annotated = find_contamination(
        to_keyed_rows(docs).select("key.doc_id", "text", "others"), items, limits
    )
    return from_keyed_rows(
        annotated.filter(F.col("n_hit") <= max_hit_ratio * F.col("n_words")),
        docs,
        text=F.col("clean_text"),
    )
