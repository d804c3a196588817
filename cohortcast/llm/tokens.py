"""Tokenization of full texts, with a cache that avoids re-encoding repeated words.

Token ids are packed into binary values as little-endian unsigned 32-bit integers, which Spark stores, slices and
hashes far faster than arrays.
"""

import json
import os
import string
import struct
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from cohortcast.llm.batches import (
    from_byte_buffer,
    to_byte_buffer,
    map_slices,
    cache_per_worker,
)
from cohortcast.llm.corpus import ASCII_WHITESPACE, sanitized_text

ID_TYPE = np.dtype("<u4")
TEXT_SLICE_BYTES = 3 << 20
CACHE_BYTES = 32 << 20

# The byte-level pre-tokenization pattern, and the printable character that represents each byte in tokenizer files.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_CHARACTERS = [
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(0x100)
]
_CHARACTER_TO_BYTE = {character: byte for byte, character in enumerate(BYTE_CHARACTERS)}
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary entry to its raw bytes."""
    return bytes(map(_CHARACTER_TO_BYTE.get, token))


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordCache:
    """Encodes texts word by word, using a size-bounded cache of token ids.

    Texts are split at boundaries that no token can span: before the whitespace preceding a word, and
    between a letter or digit and a punctuation mark that no special token contains.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.Array],
        special_tokens: Iterable[str],
    ):
        self.encode_words = encode_words
        self.words = self.ids = pa.array([], pa.binary())
        punctuation = "".join(set(string.punctuation).difference(*special_tokens))
        non_whitespace = [
            byte for byte in range(0x21, 0x100) if byte not in _WHITESPACE_LEAD_BYTES
        ]
        # Indexed by [second byte, first byte] of a pair: 1 splits before the pair, 2 splits between its bytes.
        self.cut_table = np.zeros((0x100, 0x100), np.uint8)
        self.cut_table[np.ix_(non_whitespace, list(ASCII_WHITESPACE.encode()))] = 1
        self.cut_table[
            np.ix_(
                list(punctuation.encode()),
                list((string.ascii_letters + string.digits).encode()),
            )
        ] = 2

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        cache_hits = pc.index_in(self.words, value_set=distinct_words)
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[cache_hits.drop_null().to_numpy()] = np.flatnonzero(
            cache_hits.is_valid()
        )
        if len(uncached_words := distinct_words.filter(cache_idx < 0)):
            cache_idx[cache_idx < 0] = len(self.words) + np.arange(len(uncached_words))
            self.ids = pa.concat_arrays(
                [
                    self.ids,
                    self.encode_words(
                        np.asarray(uncached_words.cast(pa.string())).tolist()
                    ),
                ]
            )
            self.words = pa.concat_arrays([self.words, uncached_words])
        ids = self.ids.take(cache_idx)
        # Evict the newest entries first, since frequent words tend to be cached early.
        while self.words.nbytes + self.ids.nbytes > CACHE_BYTES:
            n_retained = len(self.words) * 9 // 10
            self.words, self.ids = self.words[:n_retained], self.ids[:n_retained]
        return ids

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(texts)
        split_type = self.cut_table.ravel()[data[1:].astype(np.uint16) << 8 | data[:-1]]
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[:-2] = split_type == 1
        is_boundary[1:-1] |= split_type == 2
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_byte_buffer(data, word_offsets).dictionary_encode()
        ids, id_offsets = to_byte_buffer(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return from_byte_buffer(ids, id_offsets[np.searchsorted(word_offsets, offsets)])


def byte_level_encoder(definition: str) -> WordCache:
    """Build a cached BPE encoder on tiktoken, which gives the same ids as ``tokenizers`` several times faster."""
    spec = json.loads(definition)
    pre_tokenizer = spec["pre_tokenizer"]
    vocabulary = spec["model"]["vocab"]
    merge_ids = [vocabulary[left + right] for left, right in spec["model"]["merges"]]
    is_plain = (
        not spec["normalizer"]
        and pre_tokenizer["type"] == "ByteLevel"
        and not pre_tokenizer["add_prefix_space"]
    )
    if not is_plain or merge_ids != sorted(merge_ids):
        raise ValueError("not a plain byte-level BPE tokenizer")
    added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {
        token_bytes(token): rank
        for token, rank in vocabulary.items()
        if token not in added_tokens
    }
    # Use a separator token that no word can contain, so that many words can be encoded in one call.
    separator = "\t| |"
    separator_id = max((vocabulary | added_tokens).values()) + 1
    special_tokens = added_tokens | {separator: separator_id}
    encoding = tiktoken.Encoding(
        "words",
        pat_str=BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )

    def encode_words(words: list[str]) -> pa.Array:
        ids = encoding.encode_to_numpy(
            separator.join([*words, ""]), allowed_special="all", disallowed_special=()
        )
        ends = np.flatnonzero(ids == separator_id) - np.arange(len(words))
        return from_byte_buffer(
            ids[ids != separator_id].astype(ID_TYPE),
            ID_TYPE.itemsize * np.append(0, ends),
        )

    return WordCache(encode_words, added_tokens)


def tokenize(docs: DataFrame, path: str) -> DataFrame:
    """Add the token ``ids`` of each full text, using the byte-level BPE tokenizer in the JSON file at ``path``.

    The ids match those of the ``tokenizers`` library with no special tokens inserted. Null and empty texts have no ids.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, byte_level_encoder, Path(path).read_text("utf-8")
    )
    ids = map_slices(
        sanitized_text(),
        lambda texts: get_encoder().encode(texts),
        "binary",
        TEXT_SLICE_BYTES,
    )
    return docs.withColumn("ids", ids)
