import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortcast.llm import bpe, jobs, tokens
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    prose,
    collect_sorted_rows,
    sha256,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85  ́aAs'Σİ1.!<|é漢😀",
    "<|endoftext|>",
    "</w>",
    "'ll",
    "  ",
    "the",
    "\t| |",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
    "".join
)


@pytest.fixture(scope="module", params=[jobs.WORD_TOKENIZER, jobs.PACKING_TOKENIZER])
def path(request):
    return tokens.get_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def codec(path):
    return bpe.Codec(Path(path).read_text("utf-8"))


def reference_round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return {
        "ids": tokens.pack_ids(ids),
        "decoded": tokenizer.decode(ids, skip_special_tokens=False),
    }


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_round_trip_matches_reference_on_arbitrary_text(codec, library, texts):
    assert codec.round_trip(pa.array(texts)).to_pylist() == [
        reference_round_trip(library, text) for text in texts
    ]


def test_backtracking_matches_bpe_merges_on_concatenated_tokens(codec, library):
    rng = random.Random(0)
    vocab = [entry.removesuffix("</w>") for entry in sorted(library.get_vocab(False))]
    for _ in range(20_000):
        word = "".join(rng.choices(vocab, k=rng.randint(1, 3))) * rng.choice([1, 1, 5])
        assert codec.encoder.encode(word) == [
            token.id for token in library.model.tokenize(word)
        ]


def test_pair_lookups_scale_linearly_with_word_length(path):
    class CountingCache(bpe.PairCompatibilityCache):
        lookups = 0

        def __getitem__(self, key):
            self.lookups += 1
            return super().__getitem__(key)

    encoder = bpe.BacktrackingEncoder(json.loads(Path(path).read_bytes())["model"])
    encoder.pairs.__class__ = CountingCache
    word = "a" * 50_001 + prose(0, 10_000).encode("ascii", "ignore").decode().replace(
        " ", ""
    )
    encoder.encode(word)
    assert encoder.pairs.lookups < 5 * len(word)


def test_full_cache_does_not_affect_output(codec, library, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 500)
    for text in map(prose, range(5)):
        assert codec.round_trip(pa.array([text])).to_pylist() == [
            reference_round_trip(library, text)
        ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_encodes_and_decodes_dataframes(spark, path, library, rows):
    docs = documents(spark, rows).coalesce(1)
    expected = sort_rows(
        (doc_id, *reference_round_trip(library, text).values(), "extra")
        for doc_id, text in rows
    )
    for result in (
        bpe.round_trip(docs, path),
        bpe.decode(bpe.encode(docs, path), path),
    ):
        assert (
            collect_sorted_rows(result, "doc_id", "ids", "decoded", "both") == expected
        )


def test_decode_matches_reference_on_unknown_ids_and_invalid_utf8(codec, library):
    ids = [100, 127, 10**6, 300, 158, 222]
    [decoded] = codec.decode(pa.array([tokens.pack_ids(ids)])).to_pylist()
    assert decoded == library.decode(ids, skip_special_tokens=False)


@pytest.fixture(scope="module")
def byte_level():
    tokenizer_json = Path(tokens.get_tokenizer_path(jobs.PACKING_TOKENIZER)).read_text(
        "utf-8"
    )
    return tokens.byte_level_encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_packing_tokenizer_matches_reference(byte_level, texts):
    encoder, tokenizer = byte_level
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        reference_round_trip(tokenizer, text)["ids"] for text in texts
    ]


def test_round_trip_job_matches_reference_token_counts_and_hashes(spark, small_dir):
    tokenizer = Tokenizer.from_file(tokens.get_tokenizer_path(jobs.WORD_TOKENIZER))
    expected = []
    for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        ids, decoded = reference_round_trip(tokenizer, row["text"]).values()
        expected.append(
            (row["doc_id"], len(ids) // 4, sha256(ids), sha256(decoded.encode()))
        )
    assert collect_sorted_rows(
        jobs.token_round_trip(spark, small_dir), "*"
    ) == sort_rows(expected)
