"""Similarity self-join of a corpus using the Jaccard similarity of word n-grams (shingles).

Texts with identical shingle sets are deduplicated before the join. An LSH forest generates candidate pairs,
starting with those whose labels match in full, and each candidate is verified against the actual shingles. The
observed similarities are used to estimate recall, and the prefix length is reduced until the target recall is
reached. In a large bucket of near-duplicates, each set is first compared with the bucket's consensus set. Links
implied by that comparison are counted without being enumerated, so such a bucket takes linear time.

A text with fewer words than the n-gram width has a single n-gram containing all its words, so null, empty and
other texts without words are duplicates of one another. A link is a pair of rows whose similarity meets the
threshold, and a class is a connected component of linked rows. Repeated rows are linked like any other duplicates.
Hashing the n-grams of a long text takes about twenty times its size in memory.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.batches import (
    lengths_to_offsets,
    lists,
    map_slices,
    offsets_to_parent_indices,
    find_run_offsets,
    to_struct_array,
    rebatch_by_group,
)
from cohortcast.llm.cores import CORE_SCHEMA, find_cores
from cohortcast.llm.corpus import to_keyed_rows, from_keyed_rows
from cohortcast.llm.lsh_forest import DEPTH, NO_CORE, TILE_KEYS, LshForest
from cohortcast.llm.words import distinct_per_text, mix64, hash_ngrams, split_words
from cohortcast.operators.geometry.graphs import connected_components, label_components
from cohortcast.operators.geometry.matrices import row_chunks
from cohortcast.operators.joins import join_group_aggregates, union_all
from cohortcast.runtime import (
    create_local_df,
    materialize,
    materialize_step,
    release,
    short_lived_shuffles,
)

log = logging.getLogger(__name__)

BITSET_CHUNK_BITS = 1 << 14
SIGNATURE_SCHEMA = (
    "fingerprint struct<high:long,low:long>, size long, labels array<long>"
)
MATCH_SCHEMA = "id long, root long, n_links long, weakest double, links array<struct<id:long,similarity:double>>"


def _intersection_sizes(
    items: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each pair of sets, using bitsets of the items that occur in multiple sets."""
    _, column, item_counts = np.unique(items, return_inverse=True, return_counts=True)
    is_shared = item_counts[column] > 1
    row = offsets_to_parent_indices(offsets)[is_shared]
    column = (np.cumsum(item_counts > 1) - 1)[column[is_shared]]
    overlaps = np.zeros(len(left), np.int64)
    for start in range(0, np.count_nonzero(item_counts > 1), BITSET_CHUNK_BITS):
        in_range = (start <= column) & (column < start + BITSET_CHUNK_BITS)
        word, bit = np.divmod(column[in_range] - start, 64)
        bitsets = np.zeros((len(offsets) - 1, word.max() + 1), np.uint64)
        np.bitwise_or.at(bitsets, (row[in_range], word), 1 << bit.astype(np.uint64))
        for chunk in row_chunks(len(left), 8 * bitsets.shape[1]):
            overlaps[chunk] += np.bitwise_count(
                bitsets[left[chunk]] & bitsets[right[chunk]]
            ).sum(axis=1, dtype=np.int64)
    return overlaps


def _repartition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(*TILE_KEYS).sortWithinPartitions(*TILE_KEYS, "side")


def _with_cores(leaves: DataFrame, texts: DataFrame, cores: DataFrame) -> DataFrame:
    """Return one row per set with its ``core`` and ``leaves``. The core is joined once per set, not per leaf."""
    leaves_by_set = leaves.groupBy("id").agg(
        F.collect_list(F.struct("tree", "label", "depth")).alias("leaves")
    )
    return (
        texts.join(cores.select("id", "core"), "id", "left")
        .fillna({"core": NO_CORE})
        .join(leaves_by_set, "id")
    )


@dataclass(frozen=True)
class JaccardJoin:
    """Links texts whose sets of ``width``-word n-grams have a Jaccard similarity of at least ``threshold``.

    The search stops once the estimated recall over each text's lowest-similarity links reaches ``recall``.
    Buckets with at least ``crowd_sets`` distinct texts under one label are first compared with a consensus set.
    """

    width: int = 5
    threshold: float = 0.8
    recall: float = 0.99999
    forest: LshForest = LshForest()
    crowd_sets: int = 128

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return distinct_per_text(*hash_ngrams(split_words(texts), self.width))

    def _sign(self, texts: pa.Array) -> pa.Array:
        shingles, offsets = self._shingles(texts)
        high, low = (
            np.add.reduceat(values, offsets[:-1]).view(np.int64)
            for values in (shingles, mix64(shingles))
        )
        labels = lists(
            self.forest.labels(shingles, offsets).ravel(),
            self.forest.trees * np.arange(len(offsets)),
        )
        return to_struct_array(
            fingerprint=to_struct_array(high=high, low=low),
            size=np.diff(offsets),
            labels=labels,
        )

    def _with_candidates(
        self, depths: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, TILE_KEYS):
            is_candidate = np.zeros(len(batch), dtype=bool)
            for left, right in self.forest.candidates(batch, *depths, self.threshold):
                is_candidate[left] = is_candidate[right] = True
            yield batch.select([*TILE_KEYS, "side", "id"]).filter(is_candidate)

    def _verify(
        self, depths: tuple, with_links: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Verify candidates and yield one row per linked set and tile. Pairs are only emitted if ``with_links``."""
        for batch in rebatch_by_group(batches, TILE_KEYS):
            for start, end in pairwise(
                find_run_offsets(*[batch[name].to_numpy() for name in TILE_KEYS])
            ):
                tile = batch[start:end]
                left, right = map(
                    np.concatenate,
                    zip(*self.forest.candidates(tile, *depths, self.threshold)),
                )
                ids, sizes, row_counts = (
                    tile[name].to_numpy() for name in ("id", "size", "copies")
                )
                overlap = _intersection_sizes(
                    *self._shingles(tile["text"]), left, right
                )
                similarity = overlap / (sizes[left] + sizes[right] - overlap)
                left, right, similarity = (
                    values[similarity >= self.threshold]
                    for values in (left, right, similarity)
                )
                n_links = np.zeros(len(ids), np.int64)
                min_similarity = np.ones(len(ids))
                for src, dst in ((left, right), (right, left)):
                    np.add.at(n_links, src, row_counts[dst])
                    np.minimum.at(min_similarity, src, similarity)
                link_slice = slice(None if with_links else 0)
                links = to_struct_array(
                    id=ids[right[link_slice]], similarity=similarity[link_slice]
                )
                links = lists(
                    links,
                    lengths_to_offsets(
                        np.bincount(left[link_slice], minlength=len(ids))
                    ),
                )
                root = ids[label_components(left, right, len(ids))]
                matches = {
                    "id": ids,
                    "root": root,
                    "n_links": n_links,
                    "weakest": min_similarity,
                    "links": links,
                }
                yield pa.record_batch(matches).filter(n_links > 0)

    def _search_depth(
        self, leaves: DataFrame, texts: DataFrame, depths: tuple, with_links: bool
    ) -> DataFrame:
        """Find matches at one prefix depth, filtering on signatures first so only candidate texts are sent to tiles."""
        members = self.forest.cut(leaves, depths[0])
        nodes = materialize(self.forest.nodes(members))
        tiles = self.forest.tiles(members, nodes)
        signatures = _repartition_by_tile(
            tiles.join(texts.select("id", "size", "labels", "core"), "id")
        )
        candidates = materialize(
            signatures.mapInArrow(
                partial(self._with_candidates, depths), tiles.schema.toNullable()
            )
        )
        verify = partial(self._verify, depths, with_links)
        matches = materialize(
            _repartition_by_tile(candidates.join(texts, "id")).mapInArrow(
                verify, MATCH_SCHEMA
            )
        )
        release(nodes, candidates)
        return matches

    def _depth_for(
        self, similarities: list[float], weights: np.ndarray | None = None
    ) -> int:
        """Return the longest prefix length that reaches the target recall for links with these similarities."""
        for depth in range(DEPTH, 0, -1):
            if (
                np.average(self.forest.recall(similarities, depth), weights=weights)
                >= self.recall
            ):
                return depth
        raise ValueError(
            f"{self.forest.trees} trees cannot reach a recall of {self.recall} at {self.threshold}"
        )

    def _ascend(
        self, leaves: DataFrame, texts: DataFrame, with_links: bool
    ) -> DataFrame:
        matches, depth, prev_depth = [], DEPTH, None
        while prev_depth is None or depth < prev_depth:
            matches.append(
                self._search_depth(leaves, texts, (depth, prev_depth), with_links)
            )
            min_similarities = (
                union_all(matches)
                .groupBy("id")
                .agg(F.floor(100 * F.min("weakest")).alias("percent"))
            )
            # Add a pseudocount at the threshold so that a search with few matches does not stop early.
            histogram = [(0, 1), *min_similarities.groupBy("percent").count().collect()]
            similarities = [
                max(percent / 100, self.threshold) for percent, _ in histogram
            ]
            estimated_counts = np.array(
                [count for _, count in histogram]
            ) / self.forest.recall(similarities, depth)
            prev_depth = depth
            depth = self._depth_for(similarities, estimated_counts)
            log.info(
                "searched prefixes of %d digits; the target recall needs %d",
                prev_depth,
                depth,
            )
        return union_all(matches)

    def _cores(self, leaves: DataFrame, texts: DataFrame) -> DataFrame:
        members = self.forest.cut(leaves, DEPTH)
        return materialize_step(
            find_cores, members, texts, self._shingles, self.threshold, self.crowd_sets
        )

    def _search(
        self, docs: DataFrame, with_links: bool
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return each row's fingerprint, the distinct shingle sets, and the matches for those sets."""
        min_depth = self._depth_for([self.threshold])
        keyed_docs = to_keyed_rows(docs).select("key", "text")
        signature = map_slices(F.col("text"), self._sign, SIGNATURE_SCHEMA).alias(
            "signature"
        )
        signatures = materialize(
            keyed_docs.select("key", signature).select("key", "signature.*")
        )
        by_signature = signatures.groupBy("fingerprint", "size", "labels")
        sets = by_signature.agg(F.min("key").alias("key"), F.count("*").alias("copies"))
        sets = materialize(sets.withColumn("id", F.monotonically_increasing_id()))
        leaves = materialize(self.forest.grow(sets, min_depth))
        texts = (
            sets.join(leaves.select("id").distinct(), "id")
            .join(keyed_docs, "key")
            .dropDuplicates(["key"])
        )
        texts = materialize(texts.select("id", "size", "labels", "copies", "text"))
        cores = (
            create_local_df(docs.sparkSession, [], CORE_SCHEMA)
            if with_links
            else self._cores(leaves, texts)
        )
        search_input = materialize(_with_cores(leaves, texts, cores))
        release(leaves, texts)
        leaves = search_input.select("id", "size", "core", F.inline("leaves"))
        verified = self._ascend(leaves, search_input.drop("leaves"), with_links)
        matches = verified.unionByName(
            cores.withColumnRenamed("core", "root"), allowMissingColumns=True
        )
        release(search_input)
        return (
            signatures.select("key", "fingerprint"),
            sets.select("id", "key", "fingerprint", "copies"),
            matches,
        )

    def _classes(self, docs: DataFrame) -> DataFrame:
        with short_lived_shuffles(docs.sparkSession):
            fingerprints, sets, matches = self._search(docs, with_links=False)
            components = connected_components(
                matches.selectExpr("id AS left_id", "root AS right_id")
            )
            link_counts = (
                matches.groupBy("id")
                .agg(F.sum("n_links").alias("n_links"))
                .join(components, "id")
            )
            class_exprs = [
                "coalesce(component, id) AS component",
                "coalesce(n_links, 0) + copies - 1 AS n_links",
            ]
            assignments = materialize(
                sets.join(link_counts, "id", "left").selectExpr(
                    "key", "fingerprint", "copies", *class_exprs
                )
            )
            class_stats = assignments.groupBy("component").agg(
                F.min("key").alias("first"), F.sum("copies").alias("class_size")
            )
            class_stats = materialize(class_stats)
            set_classes = materialize(
                join_group_aggregates(
                    assignments.drop("key"), class_stats, "component", "class_size"
                )
            )
        release(assignments, class_stats)
        return join_group_aggregates(fingerprints, set_classes, "fingerprint", "copies")

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``class_id`` (the smallest id in its class), ``n_links`` and ``class_size``."""
        return self._classes(docs).selectExpr(
            "key.doc_id", "first.doc_id AS class_id", "n_links", "class_size"
        )

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``similarity`` for linked distinct texts, using each text's smallest id."""
        with short_lived_shuffles(docs.sparkSession):
            _, sets, matches = self._search(docs, with_links=True)
        links = (
            matches.join(sets, "id")
            .select(F.col("key").alias("other"), F.inline("links"))
            .join(sets, "id")
        )
        id_exprs = [
            "least(key, other).doc_id AS left_id",
            "greatest(key, other).doc_id AS right_id",
        ]
        return links.selectExpr(*id_exprs, "similarity")

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to one row per class, keeping the smallest id and all columns. Null texts become empty."""
        representatives = self._classes(docs).filter("key = first")
        return from_keyed_rows(
            to_keyed_rows(docs)
            .join(representatives, "key", "semi")
            .dropDuplicates(["key"]),
            docs,
        )
