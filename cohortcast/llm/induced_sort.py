"""Build a shard's suffix array and longest common prefix (LCP) array by external-memory induced sorting.

A suffix is L-type if it is larger than the next one and S-type otherwise. An S-type suffix that follows an L-type
one is leftmost S-type (LMS). Given sorted LMS suffixes, an ascending pass induces each L-type suffix from its
successor, and a descending pass induces each S-type suffix (Nong, Zhang and Chan, 2009). LMS suffixes are sorted
by recursing on the ranks of the LMS substrings. As in Bingmann, Fischer and Osipov (2013), each pass writes to a
disk-backed priority queue instead of an array, storing each suffix with its LCP with the previous one.

Each record also caches its suffix's first symbol and those preceding it, and passes them to the record it induces.
A pass therefore reads the text only when that cache runs out, or when an LCP value cannot be induced.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cohortcast.llm.batches import find_run_offsets
from cohortcast.llm.disk_queue import DiskQueue, SpillConfig, SpillableArray, opaque

MAX_LCP = (1 << 16) - 2
# Symbols cached per record, for the original byte text and for reduced texts of LMS substring ranks (names).
CARRIED_BYTES, CARRIED_NAMES = 8, 6
# Texts are compared this many symbols at a time and right-padded by the same amount.
PADDING = 16
UP, DOWN = 1, -1


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    if keys.itemsize == 1:
        return np.argsort(keys, kind="stable")
    index_bits = len(keys).bit_length()
    return np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys))) & (
        (1 << index_bits) - 1
    )


def _range_minima(
    values: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values`` in each inclusive range, using a sparse table."""
    level = np.frexp(last - first + 1)[1] - 1
    table = np.empty((level.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for row in range(1, len(table)):
        half = 1 << (row - 1)
        np.minimum(
            table[row - 1, :-half], table[row - 1, half:], out=table[row, :-half]
        )
    row_start = level * len(values)
    return np.minimum(
        table.take(row_start + first), table.take(row_start + last + 1 - (1 << level))
    )


class _LcpInducer:
    """Induces LCP values during a pass. The LCP of two consecutively induced suffixes with the same first
    symbol is one plus the minimum LCP seen between their successors (Fischer, 2011)."""

    def __init__(self, last_induced: np.ndarray, max_lcp: int):
        self.last_induced = last_induced
        self.cap = max_lcp
        self.clock = 2
        # Monotonic stack: only values smaller than all later ones can still be a range minimum.
        self.times = np.zeros(1, np.int64)
        self.values = np.zeros(1, np.uint16)

    def advance(
        self, lcp: np.ndarray, inducers: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the LCPs of the suffixes induced by a block's ``inducers``, which must be ordered by ``symbols``."""
        values = np.concatenate([self.values, lcp.astype(np.uint16)])
        range_ends = inducers + len(self.values)
        offsets = find_run_offsets(symbols)
        range_starts = np.roll(range_ends, 1) + 1
        run_starts = offsets[:-1]
        last_times = self.last_induced[symbols[run_starts]]
        range_starts[run_starts] = np.searchsorted(self.times, last_times, "right")
        induced_lcp = (
            np.minimum(_range_minima(values, range_starts, range_ends), self.cap - 1)
            + 1
        )
        induced_lcp[run_starts[last_times == 0]] = 0
        self.last_induced[symbols[run_starts]] = self.clock + inducers[offsets[1:] - 1]
        stack_indices = (
            find_run_offsets(np.minimum.accumulate(values[::-1])[::-1])[1:] - 1
        )
        self.times = np.concatenate([self.times, self.clock + np.arange(len(lcp))])[
            stack_indices
        ]
        self.values, self.clock = values[stack_indices], self.clock + len(lcp)
        return induced_lcp


class _Level:
    """One recursion level of the induced sort.

    Symbols that differ only in their low ``shift`` bits share a bucket. Excluding its ``top`` symbol, which has
    its own priorities, a bucket holds less than one block of suffixes and is dequeued in a single batch.
    """

    def __init__(
        self,
        text: np.ndarray,
        top_symbols: np.ndarray,
        shift: int,
        max_lcp: int,
        spill: SpillConfig,
    ):
        self.text = text
        self.top = top_symbols
        self.shift = shift
        self.cap = max_lcp
        self.spill = spill
        self.size = len(text) - PADDING
        self.windows = sliding_window_view(text, PADDING)
        self.index_type = np.int32 if len(text) < 2**31 else np.int64
        self.carried = CARRIED_BYTES if text.itemsize == 1 else CARRIED_NAMES
        # Cached symbols run backwards from the start of the suffix; only the first ``known`` are valid.
        fields = [
            ("position", self.index_type),
            ("shared", np.uint16),
            ("seed", bool),
            ("known", np.uint8),
        ]
        self.tuple_type = np.dtype([*fields, ("symbols", text.dtype, self.carried)])
        self.last_suffix = self._tuples(np.array([self.size - 1]))

    def _zeros(self, count: int) -> np.ndarray:
        chunks = (
            np.zeros(block.stop - block.start) for block in self.spill.blocks(count)
        )
        return SpillableArray(self.spill, self.index_type, chunks).finish()

    def _compare(
        self, a: np.ndarray, b: np.ndarray, max_lcp: np.ndarray | int
    ) -> np.ndarray:
        """Return the LCP of each pair of suffixes, capped at ``max_lcp``."""
        max_lcp = np.minimum(max_lcp, self.size - np.maximum(a, b))
        lcp = np.zeros(len(a), np.int64)
        pending = np.flatnonzero(max_lcp > 0)
        offset = 0
        while len(pending):
            mismatches = (
                self.windows[a[pending] + offset] != self.windows[b[pending] + offset]
            )
            first_mismatch = mismatches.argmax(axis=1)
            all_equal = (first_mismatch == 0) & ~mismatches[:, 0]
            lcp[pending] = offset + first_mismatch + PADDING * all_equal
            offset += PADDING
            pending = pending[all_equal & (max_lcp[pending] > offset)]
        return np.minimum(lcp, max_lcp)

    def _valleys(self) -> Iterator[np.ndarray]:
        run_starts = np.zeros(1, np.int64)
        is_s_type = np.ones(1, dtype=bool)
        for block in self.spill.blocks(self.size - 1):
            symbols = self.text[block]
            next_symbols = self.text[block.start + 1 : block.stop + 1]
            changes = np.flatnonzero(symbols != next_symbols)
            run_starts = np.concatenate([run_starts[-1:], block.start + changes + 1])
            is_s_type = np.concatenate(
                [is_s_type[-1:], (symbols < next_symbols)[changes]]
            )
            yield run_starts.take(np.flatnonzero(~is_s_type[:-1] & is_s_type[1:]))

    def _symbols_back_from(self, positions: np.ndarray) -> np.ndarray:
        return self.text.take(positions - np.arange(self.carried)[:, None]).T

    def _tuples(self, positions: np.ndarray, lcp: np.ndarray | int = 0) -> np.ndarray:
        records = np.zeros(len(positions), self.tuple_type)
        records["position"], records["shared"], records["known"] = (
            positions,
            lcp,
            self.carried,
        )
        records["symbols"] = self._symbols_back_from(positions)
        return records

    def _predecessors(self, successors: np.ndarray) -> np.ndarray:
        """Return records for the suffixes that start one symbol earlier."""
        records = np.empty_like(successors)
        symbol_dtype = successors["symbols"].dtype
        # Shift the symbols of all records with one buffer copy, then overwrite the other fields.
        records.view(symbol_dtype)[:-1] = successors.view(symbol_dtype)[1:]
        records["position"], records["known"] = (
            successors["position"] - 1,
            successors["known"] - 1,
        )
        records["shared"], records["seed"] = 0, False
        if len(to_refill := (records["known"] < 2).nonzero()[0]):
            records["symbols"][to_refill] = self._symbols_back_from(
                records["position"][to_refill]
            )
            records["known"][to_refill] = self.carried
        return records

    def _push(
        self,
        queue: DiskQueue,
        records: np.ndarray,
        direction: int,
        is_seed: bool = False,
    ) -> None:
        """Enqueue records already ordered by first symbol. Within each symbol, seeds come last."""
        offsets = find_run_offsets(records["symbols"][:, 0])
        symbols = records["symbols"][offsets[:-1], 0]
        raw_records = opaque(records)
        bucket = symbols.astype(np.int64) >> self.shift
        priorities = 4 * direction * bucket + np.where(
            symbols == self.top[bucket], 1 + is_seed, 0 if direction == UP else 3
        )
        for start, end in pairwise(find_run_offsets(priorities).tolist()):
            queue.push(
                int(priorities[start]), raw_records[offsets[start] : offsets[end]]
            )

    def _inducers(
        self, records: np.ndarray, direction: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of records that induce a predecessor in this pass, and those predecessors' symbols."""
        symbols = records["symbols"][:, 0].copy()
        prev_symbols = records["symbols"][:, 1].copy()
        sorts_later = (
            prev_symbols > symbols if direction == UP else prev_symbols < symbols
        )
        inducers = (
            (records["position"] > 0)
            & (sorts_later | (prev_symbols == symbols) & ~records["seed"])
        ).nonzero()[0]
        return inducers, prev_symbols.take(inducers)

    def _settle(
        self, records: np.ndarray, bucket: int, direction: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Induce suffixes within a bucket. Return all its records sorted, with a mask of the newly induced ones."""
        chunks = [records]
        successor_chunks = [np.arange(len(records))]
        num_queued = len(records)
        start = 0
        while len(chunks[-1]):
            inducers, prev_symbols = self._inducers(chunks[-1], direction)
            inducers = inducers[
                (prev_symbols >> self.shift == bucket)
                & (prev_symbols != self.top[bucket])
            ]
            successor_chunks.append(start + inducers)
            start += len(chunks[-1])
            chunks.append(self._predecessors(chunks[-1].take(inducers)))
        records = np.concatenate(list(map(opaque, chunks))).view(self.tuple_type)
        successor = np.concatenate(successor_chunks)
        is_new = np.arange(len(records)) >= num_queued
        keys = (
            3 * direction * (records["symbols"][:, 0] - (bucket << self.shift))
            + is_new
            + 2 * records["seed"]
        )
        # Only new records can tie. Break ties by successor rank, using prefix doubling.
        rank = np.zeros(len(records), np.int64)
        tied = _stable_argsort(keys)
        offsets = find_run_offsets(keys[tied], np.minimum(tied, num_queued))
        while len(tied):
            sizes = np.diff(offsets)
            rank_offsets = find_run_offsets(rank[tied])
            rank[tied] += np.repeat(offsets[:-1], sizes) - np.repeat(
                rank_offsets[:-1], np.diff(rank_offsets)
            )
            tied = tied[np.repeat(sizes > 1, sizes)]
            keys = rank[tied] * len(records) + rank[successor[tied]]
            successor[tied] = successor[successor[tied]]
            tied = tied[np.argsort(keys)]
            offsets = find_run_offsets(np.sort(keys))
        order = np.empty_like(rank)
        order[rank] = np.arange(len(rank))
        return records.take(order), is_new[order]

    def _sweep(
        self, seeds: Iterable[np.ndarray], direction: int, with_prefixes: bool
    ) -> Iterator[np.ndarray]:
        """Run one induction pass, yielding the seeds and induced suffixes in ascending or descending order."""
        queue = DiskQueue(self.spill, self.tuple_type)
        lcp_inducer = (
            _LcpInducer(self._zeros(int(self.top.max()) + 1), self.cap)
            if with_prefixes
            else None
        )
        for records in seeds:
            records["seed"], is_sorted = True, with_prefixes or direction == DOWN
            self._push(
                queue,
                (
                    records
                    if is_sorted
                    else records.take(_stable_argsort(records["symbols"][:, 0]))
                ),
                direction,
                True,
            )
        if direction == UP:
            self._push(queue, self.last_suffix, direction)
            if lcp_inducer:
                lcp_inducer.last_induced[self.last_suffix["symbols"][0, 0]] = 1
        prev_position = self.size
        for priority, records in queue.drain():
            bucket = abs(priority // 4)
            is_mixed = priority % 4 in (0, 3)
            records, is_new = (
                self._settle(records, bucket, direction)
                if is_mixed
                else (records, False)
            )
            positions, (inducers, prev_symbols) = records["position"], self._inducers(
                records, direction
            )
            if is_mixed:
                should_enqueue = (prev_symbols >> self.shift != bucket) | (
                    prev_symbols == self.top[bucket]
                )
                inducers = inducers[should_enqueue]
                prev_symbols = prev_symbols[should_enqueue]
            order = _stable_argsort(prev_symbols)
            inducers = inducers.take(order)
            prev_symbols = prev_symbols.take(order)
            induced = self._predecessors(records.take(inducers))
            if lcp_inducer:
                # No LCP is induced for a symbol's first seed or for records added within a bucket, so compare directly.
                missing_lcp = np.flatnonzero(
                    np.diff(records["seed"], prepend=False) & records["seed"] | is_new
                )
                neighbours = np.where(
                    missing_lcp > 0, positions[missing_lcp - 1], prev_position
                )
                records["shared"][missing_lcp] = self._compare(
                    positions[missing_lcp], neighbours, self.cap
                )
                induced["shared"] = lcp_inducer.advance(
                    records["shared"], inducers, prev_symbols
                )
            self._push(queue, induced, direction)
            prev_position = positions[-1]
            yield records

    def _turned(self, stream: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Reverse a sorted stream, shifting the LCP values so that each refers to the new preceding record."""
        raw_records = SpillableArray(
            self.spill, f"V{self.tuple_type.itemsize}", map(opaque, stream)
        ).finish()[::-1]
        carry_lcp = 0
        for block in self.spill.blocks(len(raw_records)):
            records = raw_records[block].copy().view(self.tuple_type)
            records["shared"], carry_lcp = (
                np.append(carry_lcp, records["shared"][:-1]),
                records["shared"][-1],
            )
            yield records

    def _induce(
        self, lms_suffixes: Iterable[np.ndarray], with_prefixes: bool
    ) -> Iterator[np.ndarray]:
        l_suffixes = (
            records.compress(~records["seed"])
            for records in self._sweep(lms_suffixes, UP, with_prefixes)
        )
        return self._sweep(self._turned(l_suffixes), DOWN, with_prefixes)

    def _reduced(self, lms_offsets: np.ndarray) -> "_Level":
        """Build the next level by replacing each LMS substring with its rank, the number of smaller LMS substrings."""
        count = len(lms_offsets) - 1
        shift = self.spill.block.bit_length() - 1
        lms_lookup = self._zeros(self.size)
        reduced_text = self._zeros(count + PADDING)
        top_symbols = np.full((count >> shift) + 1, -1)
        for block in self.spill.blocks(count):
            lms_lookup[lms_offsets[block]] = np.arange(block.start, block.stop) + 1
        unsorted_lms = (
            self._tuples(lms_offsets[block]) for block in self.spill.blocks(count)
        )
        s_positions = (
            records["position"].compress(~records["seed"])
            for records in self._induce(unsorted_lms, False)
        )
        descending_lms = (
            indices[indices > 0] - 1 for indices in map(lms_lookup.take, s_positions)
        )
        ascending_lms = SpillableArray(
            self.spill, self.index_type, descending_lms
        ).finish()[::-1]
        last_rank = 0
        for block in self.spill.blocks(count - 1):
            indices = ascending_lms[block.start : block.stop + 1]
            starts = lms_offsets.take(indices)
            lengths = lms_offsets.take(indices + 1) - starts + 1
            is_duplicate = (
                self._compare(
                    starts[1:], starts[:-1], lengths[1:] * (lengths[1:] == lengths[:-1])
                )
                == lengths[1:]
            )
            ranks = np.maximum.accumulate(
                np.where(
                    is_duplicate, last_rank, np.arange(block.start, block.stop) + 1
                )
            )
            reduced_text[indices[1:]], last_rank = ranks, ranks[-1]
            np.maximum.at(top_symbols, ranks >> shift, ranks)
        return _Level(
            reduced_text,
            np.maximum(top_symbols, 0),
            shift,
            self.cap // 2 + 1,
            self.spill,
        )

    def _sorted_valleys(self) -> Iterator[np.ndarray]:
        lms_offsets = SpillableArray(self.spill, self.index_type, self._valleys())
        lms_offsets.append(np.array([self.size]))
        lms_offsets, prev_index = lms_offsets.finish(), 0
        for records in (
            self._reduced(lms_offsets).ascending() if len(lms_offsets) > 1 else ()
        ):
            indices = records["position"].astype(np.int64)
            reduced_lcp = records["shared"]
            positions = lms_offsets.take(indices).astype(np.int64)
            compare_starts = lms_offsets.take(indices + reduced_lcp)
            neighbours = lms_offsets.take(
                np.append(prev_index, indices[:-1]) + reduced_lcp
            )
            known_lcp = np.minimum(compare_starts - positions, self.cap)
            yield self._tuples(
                positions,
                known_lcp
                + self._compare(compare_starts, neighbours, self.cap - known_lcp),
            )
            prev_index = indices[-1]

    def descending(self) -> Iterator[np.ndarray]:
        return self._induce(self._sorted_valleys(), with_prefixes=True)

    def ascending(self) -> Iterator[np.ndarray]:
        return self._turned(self.descending())


def iter_sorted_suffixes(
    shard: SpillableArray, max_lcp: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffixes of a byte array in descending lexicographic order, one block at a time.

    Each block holds the suffix positions and each suffix's LCP with the previous one, capped at ``max_lcp`` bytes.
    """
    if not 0 < max_lcp <= MAX_LCP:
        raise ValueError(f"prefixes of 1 to {MAX_LCP} bytes can be measured")
    shard.append(np.zeros(PADDING))
    level = _Level(shard.finish(), np.arange(256), 0, max_lcp, shard.spill)
    for records in level.descending() if level.size else ():
        yield records["position"].astype(np.int64), records["shared"].astype(np.int64)
