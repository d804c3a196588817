import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cohortcast.llm import jobs, packing, tokens
from cohortcast.runtime import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents


def sequence_sizes(pieces) -> list[int]:
    """Assert that the (sequence, offset, length) pieces are contiguous and return the sorted sequence lengths."""
    sizes = defaultdict(int)
    for sequence_id, offset, length in sorted(pieces):
        assert offset == sizes[sequence_id] and length > 0
        sizes[sequence_id] += length
    return sorted(sizes.values())


def test_window_fill_is_optimal():
    rng = random.Random(0)
    for _ in range(300):
        *other_lengths, longest = sorted(rng.choices(range(1, 40), k=rng.randint(1, 9)))
        subset_sums = {
            longest + sum(subset)
            for n in range(len(other_lengths) + 1)
            for subset in combinations(other_lengths, n)
        }
        window = packing.find_best_window_fill(Counter([longest, *other_lengths]), 50)
        assert window <= Counter([longest, *other_lengths]) and longest in window
        assert sum(window.elements()) == max(
            total for total in subset_sums if total <= 50
        )


@pytest.mark.parametrize("capacity, max_slack", [(64, 0), (100, 2), (97, 0), (1024, 4)])
def test_plan_assigns_each_token_once_with_at_most_one_underfilled_window(
    capacity, max_slack
):
    rng = random.Random(capacity)
    for _ in range(40):
        counts = {
            rng.randrange(1, capacity): rng.choice([1, 2, 7, 60])
            for _ in range(rng.randint(1, 12))
        }
        window_pieces, remainder_pieces = [], []
        for batch, length, first_window, offset in packing.plan_windows(
            counts, capacity, max_slack
        ):
            window_pieces += [
                (first_window + n, offset, length) for n in range(batch.count)
            ]
            remainder_pieces += [
                ((batch.remainder, batch.first_number + n), batch.skip, length)
                for n in range(batch.count)
            ]
        assert Counter(sequence_sizes(remainder_pieces)) == counts
        sizes = sequence_sizes(window_pieces)
        assert sizes[-1] <= capacity and all(
            size >= capacity - max_slack for size in sizes[1:]
        )


def test_plan_stays_small_for_billions_of_documents():
    rng = random.Random(0)
    counts = {length: rng.randrange(10**7) * length for length in range(1, 1024)} | {
        600: 10**13
    }
    assert len(packing.plan_windows(counts, 1024, 4)) < 50_000


def test_max_slack_controls_padding_and_splitting_for_skewed_lengths(
    spark, as_if_large
):
    rows = [
        (n, tokens.pack_ids([n + 1] * (39 if n % 2 else n % 70))) for n in range(300)
    ]
    encoded_df = create_local_df(
        spark, [*rows, (None, None)], "doc_id long, ids binary"
    )
    sequences = packing.assemble_sequences(
        packing.pack_documents(encoded_df, 64, max_slack=0), 64, pad_id=999
    ).collect()
    token_counts = Counter(
        np.concatenate(
            [np.frombuffer(row.ids, tokens.ID_TYPE) for row in sequences]
        ).tolist()
    )
    assert token_counts.pop(999, 0) < 64 and token_counts.pop(0) == 301
    assert token_counts == +Counter({n + 1: len(ids) // 4 for n, ids in rows})
    assert all(
        len(row.ids) == 4 * (row.n_tokens if row.n_tokens.bit_count() == 1 else 64)
        for row in sequences
    )
    assert (
        packing.pack_documents(encoded_df, 64, max_slack=64)
        .filter("doc_tokens <= 64 AND start > 0")
        .isEmpty()
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_packs_each_token_exactly_once_on_edge_cases(spark, rows):
    path = tokens.get_tokenizer_path(jobs.PACKING_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    expected = [
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate([*tokenizer.encode(text or "").ids, 0])
    ]
    pieces = packing.pack_documents(
        tokens.tokenize(documents(spark, rows), path)
    ).collect()
    actual = [
        (p.doc_id, *token)
        for p in pieces
        for token in enumerate(np.frombuffer(p.ids, "<u4").tolist(), p.start)
    ]
    assert Counter(actual) == Counter(expected)
    assert (
        max(
            sequence_sizes((p.sequence_id, p.offset, p.length) for p in pieces),
            default=0,
        )
        <= 1024
    )


def test_job_token_ids_match_reference_tokenizer(spark, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    encodings = Tokenizer.from_file(
        tokens.get_tokenizer_path(jobs.PACKING_TOKENIZER)
    ).encode_batch(table["text"])
    token_ids = {
        doc_id: [*encoding.ids, 0]
        for doc_id, encoding in zip(table["doc_id"], encodings)
    }
    pieces = jobs.packed_pieces(spark, data_dir).collect()
    for piece in pieces:
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            tokens.pack_ids(token_ids[piece.doc_id][piece.start :][: piece.length])
        )
    assert sequence_sizes((p.doc_id, p.start, p.length) for p in pieces) == sorted(
        map(len, token_ids.values())
    )
    sizes = sequence_sizes((p.sequence_id, p.offset, p.length) for p in pieces)
    assert 1020 <= sizes[1] and sizes[-1] == 1024
