"""An indexable skip list (Pugh, 1990) for looking up the units of a text by rank.

The bottom level has one node per unit. Each higher level holds a random subset of the nodes below it, and every
node stores the width of its link to the next node on that level, in both units and code points.
"""

from typing import NamedTuple

import numpy as np

# On average, one in this many nodes is promoted to the next level.
SPACING = 8


class SkipListLevel(NamedTuple):
    """Each node's link width in ``units`` and ``code_points``, and its index in the level ``below``."""

    units: np.ndarray
    code_points: np.ndarray
    below: np.ndarray | None


class IndexableSkipList:
    """A skip list bulk-loaded from unit lengths in code points. ``lanes`` holds the levels, bottom to single-node top."""

    def __init__(self, unit_lengths: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        # Append an empty sentinel unit so that the end of the text also has a node.
        code_points = np.append(unit_lengths, np.int32(0)).astype(np.int32, copy=False)
        self.lanes = [SkipListLevel(np.ones_like(code_points), code_points, None)]
        while (n_nodes := len(self.lanes[-1].units)) > 1:
            promoted = np.append(
                0, np.cumsum(rng.geometric(1 / SPACING, 2 * n_nodes // SPACING))
            )
            promoted, lower_level = promoted[promoted < n_nodes], self.lanes[-1]
            self.lanes.append(
                SkipListLevel(
                    *(
                        np.add.reduceat(widths, promoted, dtype=np.int32)
                        for widths in lower_level[:2]
                    ),
                    promoted,
                )
            )

    def code_points_before(self, ranks: np.ndarray) -> np.ndarray:
        """Return the number of code points in the first ``rank`` units, vectorised over ``ranks``."""
        if len(ranks) and not 0 <= ranks.min() <= ranks.max() < len(
            self.lanes[0].units
        ):
            raise IndexError("a rank lies outside the list")
        nodes = np.zeros_like(ranks)
        offsets = np.zeros_like(ranks)
        remaining = ranks.copy()
        for level in reversed(self.lanes):
            active = np.arange(len(ranks))
            while len(
                active := active[level.units[nodes[active]] <= remaining[active]]
            ):
                remaining[active] -= level.units[nodes[active]]
                offsets[active] += level.code_points[nodes[active]]
                nodes[active] += 1
            nodes = nodes if level.below is None else level.below[nodes]
        return offsets
