"""Find cliques of near-duplicate texts without pairwise comparison.

Given any set ``C``, consider two sets that are missing ``m1`` and ``m2`` of its items and have ``e1`` and ``e2`` extra
items. Their Jaccard similarity is at least ``(|C| - m1 - m2) / (|C| + e1 + e2)``. All sets satisfying
``2 (m + t e) <= (1 - t) |C|`` therefore meet the threshold ``t`` pairwise. They form a clique, the core around ``C``,
whose links only need to be counted.

A dense group (the ``crowd`` column) is a connected component of dense nodes in the LSH forest. Its ``C`` is the
consensus of a few representative members, which approximates their source text even if that text is not in the corpus.
A poor consensus only shrinks the core and leaves more pairs for the forest to compare; it never affects the result.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.llm.batches import (
    to_byte_buffer,
    lists,
    find_run_offsets,
    iter_bounded_slices,
)
from cohortcast.operators.geometry.graphs import connected_components
from cohortcast.operators.joins import join_group_aggregates
from cohortcast.runtime import create_local_df, materialize

CONSENSUS_SAMPLE_SIZE = 9
ROUNDING_TOLERANCE = 1e-9
CORE_SCHEMA = "id long, core long, n_links long"

# Maps texts to their flattened shingle hashes and the offsets of each text's set.
Shingler = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def _assign_dense_groups(members: DataFrame, dense_nodes: DataFrame) -> DataFrame:
    """Return each set in ``dense_nodes`` with its group (``crowd``) and its dense nodes' total size (``company``)."""
    memberships = join_group_aggregates(
        members, dense_nodes, ["tree", "prefix"], "leaves"
    )
    set_stats = memberships.groupBy("id").agg(
        F.collect_set("leader").alias("leaders"), F.sum("leaves").alias("company")
    )
    set_stats = materialize(set_stats.withColumn("leader", F.array_min("leaders")))
    edges = set_stats.selectExpr(
        "leader AS left_id", "explode(leaders) AS right_id"
    ).distinct()
    components = connected_components(edges).withColumnRenamed("id", "leader")
    leaders = materialize(
        set_stats.groupBy("leader")
        .agg(F.count("*").alias("led"))
        .join(components, "leader", "left")
    )
    assignments = join_group_aggregates(set_stats, leaders, "leader", "led")
    return assignments.selectExpr(
        "id", "company", "coalesce(component, leader) AS crowd"
    )


def _compute_consensus_sets(group_members: DataFrame, shingles: Shingler) -> DataFrame:
    """Return each group's size (``members``) and the shingles (``items``) in a majority of its representatives."""

    def compute_majority_shingles(sample: pa.Table) -> pa.Table:
        shingle_sets = [
            shingles(pa.array([text]))[0] for text in sample["text"].to_pylist()
        ]
        hashes, counts = np.unique(
            np.concatenate(shingle_sets).view(np.int64), return_counts=True
        )
        consensus = hashes[2 * counts > len(shingle_sets)]
        return pa.table(
            {
                "crowd": sample["crowd"][:1],
                "items": lists(consensus, np.array([0, len(consensus)])),
            }
        )

    window = Window.partitionBy("crowd").orderBy(F.desc("company"), "id")
    representatives = group_members.withColumn(
        "place", F.row_number().over(window)
    ).filter(F.col("place") <= CONSENSUS_SAMPLE_SIZE)
    consensus_sets = representatives.groupBy("crowd").applyInArrow(
        compute_majority_shingles, "crowd long, items array<long>"
    )
    return consensus_sets.join(
        group_members.groupBy("crowd").agg(F.count("*").alias("members")), "crowd"
    )


def is_in_core(
    overlap: np.ndarray, size: np.ndarray, consensus_size: int, threshold: float
) -> np.ndarray:
    """Return a mask of sets guaranteed to be pairwise linked, given their ``size`` and consensus ``overlap``."""
    deviation = consensus_size - overlap + threshold * (size - overlap)
    return 2 * deviation < (1 - threshold - ROUNDING_TOLERANCE) * consensus_size


def _find_core_members(
    shingles: Shingler, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_bounded_slices(to_byte_buffer(batch["text"])[1], 1 << 19)
    ):
        for start, end in pairwise(find_run_offsets(rows["crowd"].to_numpy())):
            members = rows[start:end]
            consensus = rows["items"][start].values.to_numpy()
            hashes, offsets = shingles(members["text"])
            overlap = np.add.reduceat(
                np.isin(hashes.view(np.int64), consensus), offsets[:-1], dtype=np.int64
            )
            core_mask = is_in_core(overlap, np.diff(offsets), len(consensus), threshold)
            yield members.select(["id", "crowd", "copies"]).filter(core_mask)


def find_cores(
    members: DataFrame,
    sets: DataFrame,
    shingles: Shingler,
    threshold: float,
    least_sets: int,
) -> DataFrame:
    """Return each core member's ``id``, its core's minimum id (``core``) and its in-core link count (``n_links``).

    ``members`` holds the ``tree`` and ``prefix`` of each node containing a set, and ``sets`` holds each set's ``text``
    and number of ``copies``. Nodes with at least ``least_sets`` sets form dense groups. Each text in a group is
    compared once, against the group's consensus.
    """
    nodes = members.groupBy("tree", "prefix").agg(
        F.count("*").alias("leaves"), F.min("id").alias("leader")
    )
    dense_nodes = materialize(nodes.filter(F.col("leaves") >= least_sets))
    if dense_nodes.isEmpty():
        return create_local_df(members.sparkSession, [], CORE_SCHEMA)
    group_members = materialize(
        _assign_dense_groups(members, dense_nodes).join(
            sets.select("id", "copies", "text"), "id"
        )
    )
    candidates = join_group_aggregates(
        group_members,
        materialize(_compute_consensus_sets(group_members, shingles)),
        "crowd",
        "members",
    )
    core_members = candidates.mapInArrow(
        partial(_find_core_members, shingles, threshold),
        "id long, crowd long, copies long",
    )
    core_members = materialize(core_members)
    agg_exprs = [
        F.min("id").alias("core"),
        F.sum("copies").alias("rows"),
        F.count("*").alias("members"),
    ]
    with_core_stats = join_group_aggregates(
        core_members,
        materialize(core_members.groupBy("crowd").agg(*agg_exprs)),
        "crowd",
        "members",
    )
    return with_core_stats.filter("members > 1").selectExpr(
        "id", "core", "`rows` - copies AS n_links"
    )
