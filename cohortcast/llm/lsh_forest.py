"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005), stored as a sorted table.

Each tree labels a set with eight one-byte MinHash digits packed into an integer. Sorted by label, a tree is
a prefix trie in which every node is a run of consecutive leaves. Two sets with Jaccard similarity ``s`` collide in a
node at depth ``d`` of a given tree with probability ``s ** d``, so shorter prefixes give higher recall.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    iter_bounded_slices,
)
from cohortcast.llm.words import GOLDEN_RATIO_64, mix64
from cohortcast.operators.geometry.matrices import to_matrix
from cohortcast.operators.joins import join_group_aggregates

DEPTH = 8
TILE_KEYS = ["tree", "prefix", "tile"]
NO_CORE = -1
PAIR_BATCH_SIZE = 1 << 16
# A pair is still verified if its signature similarity is at most this many standard deviations below the threshold.
SIGNATURE_MARGIN = 6


def _prefix_mask(depth: int) -> int:
    return -1 << 8 * (DEPTH - depth)


@dataclass(frozen=True)
class LshForest:
    """A forest of ``trees`` tries. Nodes exceeding ``block_sets`` sets or ``block_items`` items are searched in tiles."""

    trees: int = 32
    block_sets: int = 1024
    block_items: int = 1 << 18

    def recall(self, similarity: np.ndarray | float, depth: int) -> np.ndarray:
        """Return the probability that two sets with this similarity share a ``depth``-digit prefix in any tree."""
        return 1 - (1 - np.asarray(similarity) ** depth) ** self.trees

    def labels(self, items: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute a row of labels, one per tree, for each non-empty set of hashed items."""
        multipliers = (
            mix64(
                np.arange(1, self.trees * DEPTH + 1, dtype=np.uint64) * GOLDEN_RATIO_64
            )
            | 1
        ).astype(np.uint32)
        hashes32 = (items | 1).astype(np.uint32)
        minhashes = np.column_stack(
            [
                np.minimum.reduceat(hashes32 * multiplier, offsets[:-1])
                for multiplier in multipliers
            ]
        )
        return mix64(minhashes.astype(np.uint64)).astype(np.uint8).view(np.int64)

    def grow(self, sets: DataFrame, min_depth: int) -> DataFrame:
        """Build the sorted leaves of all trees, with ``depth`` as the longest prefix length shared with a neighbour.

        Leaves with no collision at ``min_depth`` are pruned. Range partitioning spreads even a single skewed node
        across partitions.
        """

        def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tree, label = batch["tree"].to_numpy(), batch["label"].to_numpy()
                prefix_lengths = sum(
                    (label[1:] ^ label[:-1]) & _prefix_mask(digits) == 0
                    for digits in range(1, DEPTH + 1)
                )
                # Neighbours across batch boundaries are unknown, so conservatively assume their labels match.
                prefix_lengths = np.concatenate(
                    [[DEPTH], prefix_lengths * (tree[1:] == tree[:-1]), [DEPTH]]
                ).astype(np.int32)
                depth = np.maximum(prefix_lengths[:-1], prefix_lengths[1:])
                yield batch.append_column("depth", pa.array(depth)).filter(
                    depth >= min_depth
                )

        leaves = sets.select(
            "id", "size", F.posexplode("labels").alias("tree", "label")
        )
        sorted_leaves = leaves.repartitionByRange(
            "tree", "label", "id"
        ).sortWithinPartitions("tree", "label")
        return sorted_leaves.mapInArrow(
            prune, "id long, size long, tree int, label long, depth int"
        )

    def cut(self, leaves: DataFrame, depth: int) -> DataFrame:
        """Return the leaves that may share a node at ``depth``, each with that node's ``prefix``."""
        prefix = F.col("label").bitwiseAND(F.lit(_prefix_mask(depth))).alias("prefix")
        return (
            leaves.filter(F.col("depth") >= depth)
            .select(prefix, "*")
            .drop("label", "depth")
        )

    def nodes(self, members: DataFrame) -> DataFrame:
        """Return the nodes that contain candidate pairs, with the number of ``blocks`` each is split into.

        Leaves with the same ``core`` are already known to be connected. Leaves in a node's largest core, its
        ``main_core``, get separate blocks, numbered after the ``outer_blocks`` that contain all other leaves.
        """

        def count_blocks(n_leaves: Column, n_items: Column) -> Column:
            return F.least(
                F.ceil(
                    F.greatest(n_leaves / self.block_sets, n_items / self.block_items)
                ),
                n_leaves,
            )

        core_stats = members.groupBy("tree", "prefix", "core").agg(
            F.count("*").alias("sets"), F.sum("size").alias("items")
        )
        main_core = F.max(
            F.when(F.col("core") != NO_CORE, F.struct("sets", "items", "core"))
        ).alias("main")
        nodes = core_stats.groupBy("tree", "prefix").agg(
            F.sum("sets").alias("leaves"), F.sum("items").alias("items"), main_core
        )
        core_sets = F.zeroifnull("main.sets")
        core_items = F.zeroifnull("main.items")
        n_outer = count_blocks(F.col("leaves") - core_sets, F.col("items") - core_items)
        block_counts = {
            "outer_blocks": n_outer,
            "blocks": n_outer + count_blocks(core_sets, core_items),
        }
        node_stats = nodes.withColumns(
            {"main_core": F.col("main.core"), **block_counts}
        ).drop("main", "items")
        return node_stats.filter("leaves > 1 AND outer_blocks > 0")

    def tiles(self, members: DataFrame, nodes: DataFrame) -> DataFrame:
        """Replicate each leaf to every ``tile`` (a pair of blocks) that includes its ``block``.

        Tiles in which both blocks belong to the main core are skipped.
        """
        joined = join_group_aggregates(members, nodes, ["tree", "prefix"], "leaves")
        in_main_core = F.col("core") == F.col("main_core")
        n_outer = F.col("outer_blocks")
        id_hash = F.xxhash64("id")
        block = F.when(
            in_main_core, n_outer + F.pmod(id_hash, F.col("blocks") - n_outer)
        ).otherwise(F.pmod(id_hash, n_outer))
        other_blocks = F.sequence(
            F.lit(0), F.when(in_main_core, n_outer).otherwise(F.col("blocks")) - 1
        )
        block_pairs = joined.withColumn("block", block).withColumn(
            "other", F.explode(other_blocks)
        )
        tile_expr = "least(block, other) * blocks + greatest(block, other) AS tile"
        return block_pairs.selectExpr(
            "tree", "prefix", tile_expr, "int(sign(block - other)) AS side", "id"
        )

    def candidates(
        self,
        batch: pa.RecordBatch,
        depth: int,
        previous_depth: int | None,
        threshold: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of candidate pairs from a batch of complete tiles, each sorted by ``side``.

        A pair is assigned to the first tree in which it collides at ``depth`` and skipped if it already collided at
        ``previous_depth``, so it is emitted at most once in the whole search. Pairs within a ``core`` are skipped.
        """
        tile_keys = [batch[name].to_numpy() for name in TILE_KEYS]
        side = batch["side"].to_numpy()
        labels = to_matrix(batch["labels"])
        size = batch["size"].to_numpy()
        core = batch["core"].to_numpy()
        tile_end, side_end = (
            np.repeat(b[1:], np.diff(b))
            for b in (find_run_offsets(*tile_keys), find_run_offsets(*tile_keys, side))
        )
        pair_starts = np.where(side == 0, np.arange(len(batch)) + 1, side_end)
        pair_counts = tile_end - pair_starts
        n_digits = self.trees * DEPTH
        min_similarity = threshold - SIGNATURE_MARGIN * np.sqrt(
            threshold * (1 - threshold) / n_digits
        )
        for chunk in iter_bounded_slices(
            lengths_to_offsets(pair_counts), PAIR_BATCH_SIZE
        ):
            a = np.repeat(np.arange(chunk.start, chunk.stop), pair_counts[chunk])
            b = concat_ranges(pair_starts[chunk], pair_counts[chunk])
            needs_check = (core[a] != core[b]) | (core[a] == NO_CORE)
            a, b = a[needs_check], b[needs_check]
            for tree, label in enumerate(labels.T):
                label_xor = label[a] ^ label[b]
                is_new = (tile_keys[0][a] <= tree) | (
                    label_xor & _prefix_mask(depth) != 0
                )
                if previous_depth:
                    is_new &= label_xor & _prefix_mask(previous_depth) != 0
                a, b = a[is_new], b[is_new]
            similarity = (
                np.count_nonzero(
                    labels[a].view(np.uint8) == labels[b].view(np.uint8), axis=1
                )
                / n_digits
            )
            size_ratio = np.minimum(size[a], size[b]) / np.maximum(size[a], size[b])
            is_candidate = (similarity >= min_similarity) & (size_ratio >= threshold)
            yield a[is_candidate], b[is_candidate]
