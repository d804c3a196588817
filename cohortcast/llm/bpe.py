"""Backtracking byte-pair encoding (BPE) that avoids replaying merges, with lookup-table decoding.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning
that encoding the pair's text alone yields the same two tokens. The encoder therefore picks the longest
token at the current position that is compatible with the previous token, and backtracks if there is none.
Failed positions are never revisited, so the running time is linear in the text length.
"""

import json
import math
import re
from collections.abc import Callable
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortcast.llm.batches import (
    from_byte_buffer,
    lengths_to_offsets,
    to_byte_buffer,
    map_slices,
    cache_per_worker,
    to_struct_array,
)
from cohortcast.llm.corpus import to_keyed_rows, from_keyed_rows, sanitized_text
from cohortcast.llm.tokens import (
    BYTE_CHARACTERS,
    BYTE_LEVEL_PATTERN,
    ID_TYPE,
    TEXT_SLICE_BYTES,
    WordCache,
    token_bytes,
)

# Sentinel for a vocabulary's end-of-word suffix; no byte maps to this character.
WORD_END = " "
MAX_CACHED_PAIRS = 500_000


class PairCompatibilityCache(dict):
    """Lazily computed cache of whether two tokens can be adjacent, keyed by ``left * size + right``."""

    def __init__(self, merges: list[tuple[int, int, int]], size: int):
        self.size = size
        self.rank = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self.origin: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right, merged) in enumerate(merges):
            if merged not in self.origin and self._parts_stay_apart(left, right):
                self.origin[merged] = rank, left, right

    def _parts_stay_apart(self, left: int, right: int) -> bool:
        """Undo merges at the token boundary, latest first, and check that no merge across it takes priority."""
        while left in self.origin or right in self.origin:
            left_rank, _, left_end = self.origin.get(left, (-1, left, left))
            right_rank, right_start, _ = self.origin.get(right, (-1, right, right))
            # Equal-rank merges apply left to right, so a cross-boundary merge only wins ties against the right side.
            if left_rank > right_rank:
                left, rank_limit = left_end, left_rank
            else:
                right, rank_limit = right_start, right_rank + 1
            if self.rank.get((left, right), math.inf) < rank_limit:
                return False
        return True

    def __missing__(self, key: int) -> bool:
        if len(self) >= MAX_CACHED_PAIRS:
            self.clear()
        pair = divmod(key, self.size)
        self[key] = compatible = pair not in self.rank and self._parts_stay_apart(*pair)
        return compatible


class BacktrackingEncoder:
    """Encodes individual words using the ``model`` section of a tokenizer file."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"]
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in model["merges"]
        ]
        self.pairs = PairCompatibilityCache(merges, max(vocabulary.values()) + 1)
        self.ending = WORD_END if suffix else ""
        token_texts = {
            token: (
                entry.removesuffix(suffix) + WORD_END
                if suffix and entry.endswith(suffix)
                else entry
            )
            for entry, token in vocabulary.items()
        }
        reachable = {
            token
            for token, entry in token_texts.items()
            if len(entry.removesuffix(WORD_END)) == 1
        }
        for token, (_, left, right) in self.pairs.origin.items():
            if left in reachable and right in reachable:
                reachable.add(token)
        # Scanning the reversed word finds the tokens that start at each position. Each match is a
        # linked-list node: (token, length, match for the longest token that is a proper prefix).
        self.automaton = ahocorasick.Automaton()
        for token in sorted(reachable, key=lambda token: len(token_texts[token])):
            reversed_text = token_texts[token][::-1]
            prefix_matches = (
                self.automaton.get(reversed_text[i:], None)
                for i in range(1, len(reversed_text))
            )
            self.automaton.add_word(
                reversed_text,
                (token, len(reversed_text), next(filter(None, prefix_matches), None)),
            )
        self.automaton.make_automaton()

    def encode(self, word: str) -> list[int]:
        reversed_word = (word + self.ending)[::-1]
        longest_matches = dict(reversed(list(self.automaton.iter(reversed_word))))
        pairs = self.pairs
        tokens = []
        positions = [len(reversed_word) - 1]
        dead_ends = set()
        while (position := positions[-1]) >= 0:
            match = longest_matches.get(position)
            while match:
                token, length, match = match
                if position - length not in dead_ends and (
                    not tokens or pairs[tokens[-1] * pairs.size + token]
                ):
                    tokens.append(token)
                    positions.append(position - length)
                    break
            else:
                dead_ends.add(positions.pop())
                tokens.pop()
        return tokens


def _word_pattern(pre_tokenizer: dict) -> str:
    match pre_tokenizer:
        case {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}:
            return BYTE_LEVEL_PATTERN
        case {
            "pretokenizers": [
                {
                    "type": "Split",
                    "behavior": "Removed",
                    "invert": True,
                    "pattern": {"Regex": pattern},
                },
                {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
            ]
        }:
            return pattern
    raise ValueError(f"unsupported way to split text: {pre_tokenizer}")


class Codec:
    """Byte-level BPE encoder and decoder built from a Hugging Face ``tokenizers`` JSON definition."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self.special = special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self.markers = re.compile(
            f"({'|'.join(map(re.escape, sorted(special, key=len, reverse=True))) or '(?!)'})"
        )
        preprocessor = Tokenizer.from_str(
            json.dumps(spec | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self.normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self.splitter = preprocessor.pre_tokenizer
        self.pattern = regex.compile(_word_pattern(spec["pre_tokenizer"]))
        self.encoder = BacktrackingEncoder(spec["model"])
        self.encode = WordCache(self._encode_words, special).encode

        # If the tokenizer defines no decoder, decoding joins the vocabulary entries with spaces.
        self.joiner, to_bytes = (
            (b"", token_bytes) if spec["decoder"] else (b" ", str.encode)
        )
        entries = {
            token: to_bytes(entry)
            for entry, token in (spec["model"]["vocab"] | special).items()
        }
        pieces = [
            entries[token] + self.joiner if token in entries else b""
            for token in range(max(entries) + 2)
        ]
        offsets = lengths_to_offsets(np.array([len(piece) for piece in pieces]))
        self.offset_table = from_byte_buffer(
            np.frombuffer(b"".join(pieces), np.uint8), offsets
        )

    def _words(self, text: str) -> list[str]:
        # Characters unknown to this Python version count as unprintable; only ``tokenizers`` can classify them.
        if not text.isprintable():
            return [word for word, _ in self.splitter.pre_tokenize_str(text)]
        return [
            word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            for word in self.pattern.findall(text)
        ]

    def _encode_words(self, texts: list[str]) -> pa.Array:
        ids, offsets = [], [0]
        for text in texts:
            for segment in self.markers.split(text):
                if segment in self.special:
                    ids.append(self.special[segment])
                    continue
                for word in self._words(self.normalize(segment)):
                    ids += self.encoder.encode(word)
            offsets.append(len(ids))
        return from_byte_buffer(
            np.array(ids, ID_TYPE), ID_TYPE.itemsize * np.array(offsets)
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(encoded)
        ids = np.minimum(data.view(ID_TYPE), len(self.offset_table) - 1)
        decoded_bytes, token_offsets = to_byte_buffer(self.offset_table.take(ids))
        texts = from_byte_buffer(
            decoded_bytes, token_offsets[offsets // ID_TYPE.itemsize]
        ).to_pylist()
        return pa.array(
            [text.removesuffix(self.joiner).decode(errors="replace") for text in texts],
            pa.string(),
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return to_struct_array(ids=ids, decoded=self.decode(ids))


def _load_codec(df: DataFrame, path: str) -> Callable[[], Codec]:
    return cache_per_worker(df.sparkSession, Codec, Path(path).read_text("utf-8"))


def encode(docs: DataFrame, path: str) -> DataFrame:
    """Tokenize each text into ``ids`` with the tokenizer at ``path``, without truncating or adding special tokens.

    Special tokens already in the text map to their ids. Null and empty texts produce no ids. Requires no shuffle.
    """
    get_codec = _load_codec(docs, path)
    ids = map_slices(
        sanitized_text(),
        lambda texts: get_codec().encode(texts),
        "binary",
        TEXT_SLICE_BYTES,
    )
    return docs.withColumn("ids", ids)


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column.

    Special tokens are kept, unknown ids are skipped, invalid UTF-8 is replaced, and null is treated as empty.
    """
    get_codec = _load_codec(encoded, path)
    ids = F.coalesce("ids", F.lit(b""))
    return encoded.withColumn(
        "decoded", map_slices(ids, lambda values: get_codec().decode(values), "string")
    )


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """Apply :func:`encode` and :func:`decode` in one pass to show each text as a model will see it.

    Null text is treated as empty, duplicate rows are preserved, and other columns pass through. Each text is held
    in memory in full, using roughly 100 bytes per word.
    """
    get_codec = _load_codec(docs, path)
    schema = "ids binary, decoded string"
    result = map_slices(
        F.col("text"),
        lambda texts: get_codec().round_trip(texts),
        schema,
        TEXT_SLICE_BYTES,
    )
    return from_keyed_rows(
        to_keyed_rows(docs).withColumn("both", result),
        docs,
        ids=F.col("both.ids"),
        decoded=F.col("both.decoded"),
    )
