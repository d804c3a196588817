"""Fill-in-the-middle (FIM) transformation of training documents (Bavarian et al., 2022).

Each text is split at two random unit boundaries into prefix, middle and suffix, and the middle is moved to the end.
Random values come from a hash of the seed and document ID, so task retries produce the same splits. An indexable
skip list converts the two unit indices to code point offsets. No shuffle is required.
"""

import re
from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.batches import lengths_to_offsets, map_slices, to_struct_array
from cohortcast.llm.corpus import to_keyed_rows, from_keyed_rows
from cohortcast.llm.skip_list import IndexableSkipList

# Units that are never split. Matched left to right, each pattern covers the whole text.
UNIT_PATTERNS = {"code_point": None, "word": r"\S+\s*|\s+", "line": r"[^\n]*\n|[^\n]+"}
# Segment order for each FIM format.
FIM_FORMATS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings. ``percent`` of texts are transformed, and ``suffix_first_percent`` of those use SPM format."""

    unit: str = "code_point"
    percent: int = 90
    suffix_first_percent: int = 20
    seed: int = 1
    prefix_marker: str = "<P>"
    suffix_marker: str = "<S>"
    middle_marker: str = "<M>"

    def __post_init__(self):
        if self.unit not in UNIT_PATTERNS:
            raise ValueError(f"unit must be one of {tuple(UNIT_PATTERNS)}")
        markers = self.markers.values()
        has_overlap = any(
            b.startswith(a[i:])
            for a, b in product(markers, repeat=2)
            for i in range(1, len(a))
        )
        if has_overlap or any(a in b for a, b in permutations(markers, 2)):
            raise ValueError(
                "markers must not contain or overlap one another, or a text could not be restored"
            )

    @property
    def markers(self) -> dict[str, str]:
        return {
            "prefix": self.prefix_marker,
            "suffix": self.suffix_marker,
            "middle": self.middle_marker,
        }


def _measure_units(texts: pa.Array, unit: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of each unit in code points and the number of units in each text."""
    if pattern := UNIT_PATTERNS[unit]:
        lengths = [
            np.fromiter(map(len, re.findall(pattern, text)), np.int32)
            for text in texts.to_pylist()
        ]
        return np.concatenate(lengths), np.array(list(map(len, lengths)))
    counts = pc.utf8_length(texts).to_numpy().astype(np.int64)
    return np.ones(counts.sum(), dtype=np.int32), counts


def _compute_split_points(rows: pa.StructArray, unit: str) -> pa.Array:
    """Compute the split points of each ``text`` from its two ``draws``. All texts in a slice share one skip list."""
    lengths, counts = _measure_units(rows.field("text"), unit)
    ranks = np.sort(
        rows.field("draws").flatten().to_numpy().reshape(-1, 2) % (counts[:, None] + 1)
    )
    unit_indices = lengths_to_offsets(counts)[:-1] + np.vstack(
        [np.zeros_like(counts), ranks.T]
    )
    start, first, second = (
        IndexableSkipList(lengths)
        .code_points_before(unit_indices.ravel())
        .reshape(3, -1)
    )
    return to_struct_array(n_units=counts, prefix=first - start, middle=second - first)


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply the FIM transform, adding ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    The ``psm`` format emits prefix, suffix and middle, each preceded by its marker; ``spm`` puts the suffix first.
    The ``plain`` format emits the text unchanged with null lengths, and is always used for texts that are null, empty
    or contain a marker. Equal split points give an empty middle. Rows with the same ID get the same random values,
    and a null ID is treated as an empty string. Other columns pass through, and empty input gives an empty result.
    A long text needs about 20 bytes of memory per code point.
    """
    hash_key = F.concat_ws(
        "", F.lit(f"{config.seed}:"), F.col("key.doc_id").cast("string")
    )
    random_values = [
        F.conv(F.substring("digest", 1 + 8 * i, 8), 16, 10).cast("long")
        for i in range(4)
    ]
    text, markers = F.col("text"), config.markers
    has_marker = F.greatest(*[text.contains(marker) for marker in markers.values()])
    fim_format = (
        F.when(
            (text == "") | has_marker | (random_values[2] % 100 >= config.percent),
            "plain",
        )
        .when(random_values[3] % 100 < config.suffix_first_percent, "spm")
        .otherwise("psm")
    )
    split_input = F.struct(text, F.array(*random_values[:2]).alias("draws"))
    splits = map_slices(
        split_input,
        lambda rows: _compute_split_points(rows, config.unit),
        "n_units long, prefix long, middle long",
    )
    split_docs = (
        to_keyed_rows(docs)
        .withColumn("digest", F.sha2(hash_key, 256))
        .withColumns({"form": fim_format, "cuts": splits})
    )

    prefix_len = F.col("cuts.prefix")
    middle_len = F.col("cuts.middle")
    segments = {
        "prefix": F.left(text, prefix_len),
        "middle": F.substr(text, prefix_len + 1, middle_len),
        "suffix": F.substr(text, prefix_len + middle_len + 1),
    }
    marked_segments = {
        segment: F.concat(F.lit(markers[segment]), value)
        for segment, value in segments.items()
    }
    outputs = [
        F.when(F.col("form") == name, F.concat(*map(marked_segments.get, order)))
        for name, order in FIM_FORMATS.items()
    ]
    is_fim = F.col("form") != "plain"
    return from_keyed_rows(
        split_docs,
        docs,
        n_units=F.col("cuts.n_units"),
        form=F.col("form"),
        prefix_chars=F.when(is_fim, prefix_len),
        middle_chars=F.when(is_fim, middle_len),
        output=F.coalesce(*outputs, text),
    )


def restore_original_text(
    output: Column, fim_format: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Invert :func:`fill_in_middle`, reconstructing the text from its ``output`` and ``form`` columns."""
    markers = config.markers

    def reassemble(order: tuple[str, ...]) -> Column:
        segments = {
            segment: F.substring_index(output, markers[segment], -1)
            for segment in order
        }
        for segment, next_segment in zip(order, order[1:]):
            segments[segment] = F.substring_index(
                segments[segment], markers[next_segment], 1
            )
        return F.concat(segments["prefix"], segments["middle"], segments["suffix"])

    return F.coalesce(
        *[
            F.when(fim_format == name, reassemble(order))
            for name, order in FIM_FORMATS.items()
        ],
        output,
    )
