"""Exact substring deduplication: remove long substrings that occur more than once in the corpus (Lee et al., 2022).

Duplicates are adjacent in a suffix array, but a single array over the whole corpus cannot be distributed, so the
corpus is sharded by content. A window's anchor (its minimizer) is its fixed-length substring with the lowest hash.
Identical windows have identical anchors, so partitioning by anchor co-locates all occurrences of a window, and
windows whose anchor occurs only once can be skipped.

Windows with a rare anchor are routed to the shard of one document containing that anchor, which keeps long passages
contiguous. Windows with a common anchor are routed by the anchor itself, and identical passages are counted and sent
once. If an anchor is still skewed, with too many distinct passages, those are resharded using longer anchors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.llm.batches import (
    from_byte_buffer,
    lengths_to_offsets,
    to_byte_buffer,
    lists,
    map_slices,
    find_run_offsets,
    iter_bounded_slices,
    to_struct_array,
)
from cohortcast.llm.corpus import DIGEST_BYTES, digest, to_keyed_rows, from_keyed_rows
from cohortcast.llm.disk_queue import SpillConfig, SpillableArray
from cohortcast.llm.induced_sort import iter_sorted_suffixes
from cohortcast.llm.words import GOLDEN_RATIO_64, mix64
from cohortcast.operators.joins import join_group_aggregates, union_all
from cohortcast.runtime import (
    hadoop_path,
    materialize,
    release,
    get_shared_dir,
    short_lived_shuffles,
    task_count,
)

SPILL_FOLDER_SETTING = "spark.cohortcast.spill.dir"
RARE_ANCHOR = 8
MIN_SHARD_BYTES = 256 << 10
MAX_TASKS = 100_000
# Terminates each passage in a shard. This byte never occurs in UTF-8, so no valid window can match across it.
SEPARATOR = b"\xff"
NO_WINDOW, SINGLE, REPEATED = 0, 1, 2


def _rolling_reduce(
    values: np.ndarray, current_width: int, width: int, combine
) -> np.ndarray:
    """Extend rolling aggregates over ``current_width`` items to ``width`` items by repeated doubling."""
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    itemsize = 8 if length >= 8 else 1
    values = (
        np.ndarray(len(data) - itemsize + 1, f"<u{itemsize}", data, strides=1)
        * GOLDEN_RATIO_64
    )
    return mix64(
        _rolling_reduce(
            values,
            itemsize,
            length,
            lambda left, right: (left ^ (left >> 29)) * GOLDEN_RATIO_64 + right,
        )
    )


@dataclass(frozen=True)
class _RepeatFinder:
    """Finds repeated windows of ``width`` bytes."""

    width: int
    shard_bytes: int
    spill: SpillConfig

    def anchor_runs(self, texts: pa.Array, anchor_bytes: int) -> pa.Array:
        """Return each text's runs of consecutive windows sharing an anchor, flagging runs in which the anchor recurs."""
        data, offsets = to_byte_buffer(texts)
        hashes = _substring_hashes(
            np.append(data, np.zeros(self.width, np.uint8)), anchor_bytes
        )
        max_anchor_offset = self.width - anchor_bytes
        anchors = _rolling_reduce(hashes, 1, max_anchor_offset + 1, np.minimum)
        window_ends = np.maximum(offsets[1:] - self.width + 1, offsets[:-1])
        edges = np.unique(
            np.concatenate([find_run_offsets(anchors[:-1]), offsets, window_ends])
        )
        trailing_anchor_idx = np.flatnonzero(hashes[max_anchor_offset:] == anchors)
        text_idx = np.searchsorted(offsets, edges[:-1], "right") - 1
        is_valid = edges[:-1] < window_ends[text_idx]
        starts = edges[:-1][is_valid]
        ends = edges[1:][is_valid]
        text_idx = text_idx[is_valid]
        recurs = np.searchsorted(trailing_anchor_idx, ends) > np.searchsorted(
            trailing_anchor_idx, starts, "right"
        )
        run_anchors = anchors[starts].view(np.int64)
        runs = to_struct_array(
            first=starts - offsets[text_idx],
            end=ends - offsets[text_idx],
            anchor=run_anchors,
            recurs=recurs,
        )
        return lists(runs, np.searchsorted(text_idx, np.arange(len(offsets))))

    def cut_passages(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Merge adjacent runs with the same route and extract the bytes that their windows cover."""
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_bounded_slices(to_byte_buffer(batch["data"])[1], 1 << 20)
        ):
            (data, offsets), runs = to_byte_buffer(rows["data"]), rows["runs"].flatten()
            text_idx = rows["runs"].value_parent_indices().to_numpy()
            run_starts, run_ends, routes = (
                runs.field(name).to_numpy() for name in ("first", "end", "route")
            )
            group_offsets = find_run_offsets(
                text_idx, routes, np.cumsum(run_starts != np.roll(run_ends, 1))
            )
            first_runs = group_offsets[:-1]
            last_runs = group_offsets[1:] - 1
            starts, ends = (
                offsets[text_idx[first_runs]] + run_starts[first_runs],
                offsets[text_idx[first_runs]] + run_ends[last_runs] + self.width - 1,
            )
            passages = pa.array(
                [
                    data[start:stop].tobytes()
                    for start, stop in zip(starts.tolist(), ends.tolist())
                ]
            )
            source_rows, source_runs = rows.select(["key", "copies"]).take(
                text_idx[first_runs]
            ), runs.take(first_runs)
            fields = {
                name: source_runs.field(name) for name in ("first", "route", "common")
            }
            yield pa.record_batch(
                {
                    "key": source_rows["key"],
                    "copies": source_rows["copies"],
                    **fields,
                    "data": passages,
                }
            )

    def search_shard(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the ranges of repeated windows in each passage of a shard, using the shard's suffix array."""
        shard = SpillableArray(self.spill, np.uint8)
        window_status = SpillableArray(self.spill, np.uint8)
        keys = SpillableArray(self.spill, f"V{DIGEST_BYTES}")
        passage_starts = SpillableArray(self.spill, np.int64)
        size = 0
        for batch in batches:
            data, offsets = to_byte_buffer(
                pc.binary_join_element_wise(
                    batch["data"].cast(pa.binary()), b"", SEPARATOR
                )
            )
            initial_status = np.where(batch["copies"].to_numpy() > 1, REPEATED, SINGLE)
            run_lengths = np.column_stack(
                [np.diff(offsets) - self.width, np.full(len(batch), self.width)]
            )
            run_status = np.column_stack(
                [initial_status, np.full(len(batch), NO_WINDOW)]
            ).astype(np.uint8)
            shard.append(data)
            window_status.append(np.repeat(run_status.ravel(), run_lengths.ravel()))
            keys.append(to_byte_buffer(batch["key"])[0].view(keys.dtype))
            passage_starts.append(size + offsets[:-1])
            size += len(data)
        window_status = window_status.finish()
        keys = keys.finish()
        passage_starts = passage_starts.finish()
        prev_position = 0
        for positions, lcp_lengths in iter_sorted_suffixes(shard, self.width):
            match_idx = np.flatnonzero(lcp_lengths == self.width)
            match_positions = np.concatenate(
                [
                    positions.take(match_idx),
                    np.append(prev_position, positions).take(match_idx),
                ]
            )
            window_status[match_positions] = np.where(
                window_status.take(match_positions) == NO_WINDOW, NO_WINDOW, REPEATED
            )
            prev_position = positions[-1]
        for block in self.spill.blocks(size):
            edges = block.start + np.flatnonzero(
                np.diff(window_status[block] == REPEATED, prepend=False, append=False)
            )
            passage_idx = np.searchsorted(passage_starts, edges[::2], "right") - 1
            passage_keys = from_byte_buffer(
                keys[passage_idx].view(np.uint8),
                DIGEST_BYTES * np.arange(len(passage_idx) + 1),
            )
            starts = edges[::2] - passage_starts[passage_idx]
            ends = edges[1::2] - passage_starts[passage_idx]
            yield pa.record_batch({"key": passage_keys, "first": starts, "end": ends})

    def passages(self, texts: DataFrame, anchor_bytes: int) -> DataFrame:
        """Extract the passages of ``texts`` whose anchors occur more than once, with ``route`` as the sharding key."""
        run_type = "array<struct<first:long,end:long,anchor:long,recurs:boolean>>"
        runs_col = map_slices(
            F.col("data"),
            lambda values: self.anchor_runs(values, anchor_bytes),
            run_type,
            1 << 16,
        )
        runs_by_text = materialize(
            texts.select("key", "copies", runs_col.alias("runs"))
        )
        runs = runs_by_text.select("key", "copies", F.inline("runs"))
        anchor_counts = runs.groupBy("anchor").agg(
            F.expr("sum(if(recurs, 2, 1) * copies) AS occurrences"),
            F.min(F.xxhash64("key")).alias("holder"),
        )
        repeated_anchors = materialize(anchor_counts.filter("occurrences > 1"))
        is_common = F.col("occurrences") > RARE_ANCHOR
        route = F.when(is_common, F.col("anchor")).otherwise(F.col("holder"))
        run = F.struct("first", "end", route.alias("route"), is_common.alias("common"))
        candidates = join_group_aggregates(
            runs, repeated_anchors, "anchor", "occurrences"
        ).groupBy("key")
        candidates = texts.join(
            candidates.agg(F.sort_array(F.collect_set(run)).alias("runs")), "key"
        )
        schema = f"key {texts.schema['key'].dataType.simpleString()}, copies long, first long"
        extracted = candidates.mapInArrow(
            self.cut_passages, f"{schema}, route long, common boolean, data binary"
        )
        passages = materialize(extracted.withColumn("passage", digest("data")))
        release(runs_by_text, repeated_anchors)
        return passages

    def search_shards(self, passages: DataFrame) -> DataFrame:
        """Hash-partition passages by ``route`` into shards of roughly equal size, and search each shard."""

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return self.search_shard(batches)

        total_bytes = passages.agg(F.sum(F.length("data"))).first()[0] or 0
        n_shards = max(
            math.ceil(total_bytes / self.shard_bytes),
            task_count(passages.sparkSession, total_bytes, MIN_SHARD_BYTES),
        )
        sharded = passages.withColumn(
            "shard", F.pmod(F.xxhash64("route"), F.lit(n_shards)).cast("int")
        )
        sharded = sharded.repartitionById(min(n_shards, MAX_TASKS), "shard")
        return sharded.groupBy("shard").applyInArrow(
            search, "key binary, first long, end long"
        )

    def repeated_windows(self, texts: DataFrame, anchor_bytes: int) -> DataFrame:
        """Return the ``ranges`` of repeated-window start offsets for each ``key`` in ``texts`` that has any."""
        passages = self.passages(texts, anchor_bytes)
        grouped = passages.groupBy(
            F.col("passage").alias("key"), "route", "common", "data"
        )
        deduplicated = materialize(grouped.agg(F.sum("copies").alias("copies")))
        route_sizes = (
            deduplicated.filter("common")
            .groupBy("route")
            .agg(F.sum(F.length("data")).alias("size"))
        )
        skewed_routes = materialize(
            route_sizes.filter(F.col("size") > 2 * self.shard_bytes)
        )
        intermediates = [passages, deduplicated, skewed_routes]
        to_search = deduplicated
        resharded_matches = []
        if anchor_bytes < self.width and not skewed_routes.isEmpty():
            skewed_passages = join_group_aggregates(
                deduplicated, skewed_routes, "route", "size", "semi"
            ).select(*texts.columns)
            intermediates.append(
                self.repeated_windows(
                    skewed_passages, self.width - (self.width - anchor_bytes) // 8
                )
            )
            to_search = join_group_aggregates(
                deduplicated, skewed_routes, "route", "size", "anti"
            )
            resharded_matches.append(
                intermediates[-1].select("key", F.inline("ranges"))
            )

        matches = union_all([self.search_shards(to_search), *resharded_matches])
        ranges = F.sort_array(F.collect_set(F.struct("first", "end"))).alias("ranges")
        passage_ranges = (
            matches.groupBy("key")
            .agg(ranges)
            .join(deduplicated.select("key", "copies"), "key")
        )
        intermediates.append(
            materialize(passage_ranges.withColumnRenamed("key", "passage"))
        )

        passage_offsets = passages.selectExpr("key", "passage", "first AS origin")
        joined = join_group_aggregates(
            passage_offsets, intermediates[-1], "passage", "copies"
        ).select("key", "origin", F.inline("ranges"))
        text_ranges = joined.selectExpr(
            "key", "origin + first AS first", "origin + `end` AS `end`"
        )
        repeated = materialize(text_ranges.groupBy("key").agg(ranges))
        release(*intermediates)
        return repeated

    def remove(self, rows: pa.Array) -> pa.Array:
        """Merge sorted window ranges into maximal ``spans``, and return them with the remaining bytes and text."""
        texts, ranges = rows.flatten()
        (data, offsets), windows = to_byte_buffer(texts), ranges.flatten()
        text_idx = ranges.value_parent_indices().to_numpy()
        starts = offsets[text_idx] + windows.field("first").to_numpy()
        ends = offsets[text_idx] + windows.field("end").to_numpy() + self.width - 1
        group_offsets = find_run_offsets(text_idx, np.cumsum(starts > np.roll(ends, 1)))
        starts = starts[group_offsets[:-1]]
        ends = ends[group_offsets[1:] - 1]
        text_idx = text_idx[group_offsets[:-1]]
        lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        retained = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
        span_offsets = np.searchsorted(text_idx, np.arange(len(offsets)))
        spans = lists(
            to_struct_array(
                start=starts - offsets[text_idx], end=ends - offsets[text_idx]
            ),
            span_offsets,
        )
        retained_offsets = offsets - lengths_to_offsets(ends - starts)[span_offsets]
        # Insert a separator at each removed span so that fragments of two split characters cannot decode as a new one.
        separated = from_byte_buffer(
            np.insert(retained, np.cumsum(lengths[:-1:2]), SEPARATOR[0]),
            retained_offsets + span_offsets,
        )
        decoded = pa.array(
            [value.decode(errors="ignore") for value in separated.to_pylist()],
            pa.string(),
        )
        return to_struct_array(
            spans=spans,
            kept=from_byte_buffer(retained, retained_offsets),
            kept_text=decoded,
        )


def _resolve_spill_folder(spark: SparkSession, spill: SpillConfig) -> SpillConfig:
    """If no spill folder is configured, use the shared directory when mounted; object stores cannot be memory-mapped."""
    file_system, shared_dir = hadoop_path(spark, get_shared_dir(spark))
    mounted_path = (
        shared_dir.toUri().getPath() if file_system.getScheme() == "file" else None
    )
    return replace(
        spill,
        folder=spill.folder
        or spark.conf.get(SPILL_FOLDER_SETTING, None)
        or mounted_path,
    )


def find_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    shard_bytes: int = 3 << 20,
    spill: SpillConfig = SpillConfig(),
) -> DataFrame:
    """Add each row's maximal ``spans`` of repeated UTF-8 bytes, and the remaining bytes as ``kept``.

    ``kept_text`` is ``kept`` decoded as text, dropping any characters split by a span.
    A byte is repeated if it lies in a substring of ``min_bytes`` that also starts at another position, in the same
    document or another. All occurrences are removed. Null, empty and shorter texts have no spans. Duplicate rows
    count as repeats too, and other columns pass through. A long text needs about 40 times its size in memory
    during anchor selection.

    ``shard_bytes`` is the target input size of each suffix array. Data exceeding the memory limit of ``spill`` spills
    to ``spill.folder``, falling back to ``spark.cohortcast.spill.dir`` and then to the shared directory if mounted.
    If none is available, a shard that needs to spill fails rather than staying in memory.
    """
    finder = _RepeatFinder(
        min_bytes, shard_bytes, _resolve_spill_folder(docs.sparkSession, spill)
    )
    keyed_docs = to_keyed_rows(docs)
    data = F.col("text").cast("binary").alias("data")
    with short_lived_shuffles(docs.sparkSession):
        texts = keyed_docs.select("key", F.lit(1).cast("long").alias("copies"), data)
        repeated = finder.repeated_windows(texts, math.ceil(min_bytes / 3))
    ranges = F.coalesce("ranges", F.array()).alias("ranges")
    fields = {
        "spans": "array<struct<start:long,end:long>>",
        "kept": "binary",
        "kept_text": "string",
    }
    result = map_slices(
        F.struct(data, ranges), finder.remove, ", ".join(map(" ".join, fields.items()))
    )
    deduplicated = keyed_docs.join(repeated, "key", "left").withColumn("result", result)
    return from_keyed_rows(
        deduplicated, docs, **{name: F.col("result")[name] for name in fields}
    )
