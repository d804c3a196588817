"""Pack token sequences into training windows using minimum bin slack (Gupta and Ho, 1999).

Each document is split into full windows and a remainder. Packing depends only on the number of remainders of each
length, so the plan is built from that histogram, whose size is bounded by the window size rather than the corpus
size. Spark numbers the remainders of each length and joins them to their placements in the plan.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.llm.tokens import ID_TYPE, pack_ids
from cohortcast.runtime import create_local_df, materialize

PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids",
    "doc_tokens",
    "sequence_id",
    "offset",
)


class PieceGroup(NamedTuple):
    """Pieces starting at token offset ``skip`` in ``count`` consecutively numbered remainders of the same length."""

    remainder: int
    first_number: int
    count: int
    skip: int


class Placement(NamedTuple):
    """An assignment of ``length`` tokens from each piece in a group to the same ``offset`` in consecutive windows."""

    lot: PieceGroup
    length: int
    first_window: int
    offset: int


def find_best_window_fill(counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the multiset of available lengths that includes the longest and fits ``capacity`` with minimum slack."""
    lengths = sorted(counts, reverse=True)
    selected = Counter(lengths[:1])
    free_space = capacity - lengths[0]
    # Subset-sum bitset: bit s of `sums` is set if a subset of the lengths seen so far sums to s.
    sums = 1
    capacity_mask = (2 << free_space) - 1
    history = []
    for length in lengths:
        history.append((length, sums))
        for _ in range(min(counts[length] - selected[length], free_space // length)):
            sums |= (sums << length) & capacity_mask
        if sums >> free_space:
            break
    total = sums.bit_length() - 1
    for length, previous_sums in reversed(history):
        while not previous_sums >> total & 1:
            total -= length
            selected[length] += 1
    return selected


class _PiecePool:
    """Pieces not yet assigned to a window, indexed by length."""

    def __init__(self):
        self.counts = Counter()
        self.lots = defaultdict(deque)

    def add(self, length: int, group: PieceGroup) -> None:
        self.counts[length] += group.count
        self.lots[length].append(group)

    def take(self, length: int, count: int) -> Iterator[PieceGroup]:
        self.counts[length] -= count
        if not self.counts[length]:
            del self.counts[length]
        while count:
            group = self.lots[length].popleft()
            if group.count > count:
                remaining = group._replace(
                    first_number=group.first_number + count, count=group.count - count
                )
                self.lots[length].appendleft(remaining)
                group = group._replace(count=count)
            count -= group.count
            yield group


def plan_windows(
    counts: Mapping[int, int], capacity: int, max_slack: int
) -> list[Placement]:
    """Greedily assign all pieces to windows, repeating each best-fitting pattern as often as the pool allows.

    If the best pattern leaves more than ``max_slack`` tokens unused while other pieces remain, the longest pieces
    are split at a power-of-two fraction of the window (1/2, 1/4, ...), since those sizes pack well together.
    """
    pool, placements, n_windows = _PiecePool(), [], 0
    for length, count in counts.items():
        pool.add(length, PieceGroup(length, 0, count, 0))
    while pool.counts:
        pattern = find_best_window_fill(pool.counts, capacity)
        longest = max(pattern)
        if capacity - sum(pattern.elements()) > max_slack and pattern != pool.counts:
            head_length = capacity >> (capacity // longest).bit_length()
            for group in pool.take(longest, pool.counts[longest]):
                pool.add(head_length, group)
                pool.add(
                    longest - head_length, group._replace(skip=group.skip + head_length)
                )
            continue
        repeats = min(
            pool.counts[length] // per_window for length, per_window in pattern.items()
        )
        offset = 0
        for length in sorted(pattern.elements(), reverse=True):
            window_id = n_windows
            for group in pool.take(length, repeats):
                placements.append(Placement(group, length, window_id, offset))
                window_id += group.count
            offset += length
        n_windows += repeats
    return placements


def _slice_token_ids(start: Column, length: Column) -> Column:
    return F.substring(
        "ids",
        (start * ID_TYPE.itemsize + 1).cast("int"),
        (length * ID_TYPE.itemsize).cast("int"),
    )


def _split_into_pieces(encoded: DataFrame, capacity: int, end_id: int) -> DataFrame:
    with_eos = encoded.select(
        "doc_id",
        F.concat(F.coalesce("ids", F.lit(b"")), F.lit(pack_ids([end_id]))).alias("ids"),
    )
    with_counts = with_eos.withColumn(
        "doc_tokens", (F.length("ids") / ID_TYPE.itemsize).cast("long")
    )
    pieces = with_counts.withColumn(
        "start",
        F.explode(F.sequence(F.lit(0), F.col("doc_tokens") - 1, F.lit(capacity))),
    )
    length = F.least(F.col("doc_tokens") - F.col("start"), F.lit(capacity))
    return pieces.withColumns(
        {"length": length, "ids": _slice_token_ids(F.col("start"), length)}
    )


def _number_remainders(remainders: DataFrame) -> DataFrame:
    """Number the remainders of each length from 0, salting the key to avoid skew from common lengths."""
    n_salts = int(remainders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = remainders.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(n_salts)))
    salt_offset = F.sum("count").over(
        Window.partitionBy("remainder").orderBy("salt")
    ) - F.col("count")
    offsets = (
        salted.groupBy("remainder", "salt")
        .count()
        .select("remainder", "salt", salt_offset.alias("earlier"))
    )
    row_num = F.row_number().over(
        Window.partitionBy("remainder", "salt").orderBy("doc_id", "serial")
    )
    return salted.join(offsets.hint("merge"), ["remainder", "salt"]).withColumn(
        "number", F.col("earlier") + row_num - 1
    )


def pack_documents(
    encoded: DataFrame, capacity: int = 1024, end_id: int = 0, max_slack: int = 4
) -> DataFrame:
    """Pack each row's ``ids``, followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` in the document, ``length``, ``ids``, ``doc_tokens``,
    ``sequence_id`` and ``offset``. Sequence ids are unique but not consecutive. At most one sequence has more than
    ``max_slack`` unused tokens; set it to ``capacity`` to avoid splitting documents that fit in one window.
    Null ids are treated as empty and yield only the end token. Duplicate rows are packed separately, remainders of
    equal length are interchangeable, and other columns are dropped. A long document needs about three times the
    size of its ids in memory.
    """
    pieces = materialize(
        _split_into_pieces(encoded, capacity, end_id).withColumn(
            "serial", F.monotonically_increasing_id()
        )
    )
    remainders = pieces.filter(F.col("length") < capacity).withColumnRenamed(
        "length", "remainder"
    )
    plan = plan_windows(
        dict(sorted(remainders.groupBy("remainder").count().collect())),
        capacity,
        max_slack,
    )
    schema = ", ".join(
        f"{name} long" for name in (*PieceGroup._fields, *Placement._fields[1:])
    )
    plan_df = create_local_df(
        encoded.sparkSession, [(*group, *rest) for group, *rest in plan], schema
    )

    piece_index = F.col("number") - F.col("first_number")
    assigned = (
        _number_remainders(remainders)
        .join(F.broadcast(plan_df), "remainder")
        .filter(piece_index.between(0, F.col("count") - 1))
    )
    packed_remainders = assigned.withColumns(
        {
            "start": F.col("start") + F.col("skip"),
            "ids": _slice_token_ids(F.col("skip"), F.col("length")),
            "sequence_id": F.col("first_window") + piece_index,
        }
    )
    n_planned_windows = max(
        (placement.first_window + placement.lot.count for placement in plan), default=0
    )
    full_window_columns = {
        "sequence_id": n_planned_windows + F.col("serial"),
        "offset": F.lit(0).cast("long"),
    }
    full_windows = pieces.filter(F.col("length") == capacity).withColumns(
        full_window_columns
    )
    return full_windows.select(*PIECE_COLUMNS).union(
        packed_remainders.select(*PIECE_COLUMNS)
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with packed ``ids``, ``n_tokens``, and its pieces' ``doc_ids`` and ``offsets``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("parts"), F.sum("length").alias("n_tokens")
    )
    tokens = F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padded = sequences.withColumn(
        "ids", F.concat(tokens, F.lit(pack_ids([pad_id] * capacity)))
    )
    output_columns = [
        "sequence_id",
        "ids",
        "n_tokens",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    ]
    return padded.withColumn(
        "ids", _slice_token_ids(F.lit(0), padded_length)
    ).selectExpr(*output_columns)
