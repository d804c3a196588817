"""Embed token lists as the L2-normalized sum of their token embeddings."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.arrays import array_sum, bind_once, norm
from cohortcast.operators.geometry.matrices import row_chunks, to_list_array, to_matrix
from cohortcast.operators.joins import salted_join, find_hot_keys, union_all
from cohortcast.runtime import BROADCAST_ROWS, input_bytes, materialize, task_count

MIN_BYTES_PER_TASK = 128 << 10


class TokenBag(NamedTuple):
    """A DataFrame with arrays of ``tokens`` of one ``kind`` and optional ``weights``, which default to 1."""

    rows: DataFrame
    kind: str
    tokens: Column
    weights: Column | None = None

    def lists(self, keys: Sequence[str]) -> DataFrame:
        weights = (
            F.lit(None).cast("array<double>") if self.weights is None else self.weights
        )
        token_cols = (
            F.lit(self.kind).alias("kind"),
            self.tokens.alias("tokens"),
            weights.alias("weights"),
        )
        return self.rows.select(*keys, *token_cols)


class TokenEmbeddings:
    """Materialized ``width``-dimensional embeddings, deduplicated by kind and token by keeping the lowest id."""

    def __init__(self, decoded: DataFrame, width: int):
        by_token = materialize(decoded).dropna().groupBy("kind", "token")
        self.vectors = materialize(by_token.agg(F.min_by("embed", "id").alias("embed")))
        self.width = width
        self.is_small = self.vectors.count() <= BROADCAST_ROWS

    def directions(
        self, keys: Sequence[str], bags: Mapping[str, TokenBag]
    ) -> DataFrame:
        """Return the normalized weighted embedding sum per key, one column per bag; null if the sum is zero or missing.

        Tokens are much cheaper to shuffle than vectors, so token lists are repartitioned by key before summing. Hot
        keys skip the repartition and are partially aggregated map-side into one row per task.
        """
        token_lists = materialize(
            union_all(
                bag.lists(keys).withColumn("bag", F.lit(name))
                for name, bag in bags.items()
            )
        )
        n_tasks = task_count(
            token_lists.sparkSession, input_bytes(token_lists), MIN_BYTES_PER_TASK
        )
        hot_keys = find_hot_keys(token_lists, keys)
        is_hot = F.xxhash64(*keys).isin(hot_keys)
        splits = [
            token_lists.where(~is_hot).repartition(n_tasks, *keys),
            *([token_lists.where(is_hot)] if hot_keys else []),
        ]
        return union_all(self._summed(keys, list(bags), split) for split in splits)

    def shorthands(
        self, rows: DataFrame, key: str, kinds: Mapping[str, str]
    ) -> DataFrame:
        """Encode token list columns compactly for high-fanout joins. Expects materialized ``rows``, unique by ``key``.

        A list is kept as tokens if that is smaller than its unit vector. Use :meth:`spell_out` to get the vector.
        """
        is_short = {
            name: F.lit(self.is_small) & (F.size(name) <= 2 * self.width)
            for name in kinds
        }
        long_bags = {
            name: TokenBag(rows.where(~is_short[name]), kind, F.col(name))
            for name, kind in kinds.items()
        }
        short_lists = rows.select(
            key,
            *[F.when(is_short[name], F.col(name)).alias(f"_{name}") for name in kinds],
        )
        struct_exprs = [
            f"named_struct('tokens', _{name}, 'unit', {name}) AS {name}"
            for name in kinds
        ]
        return short_lists.join(
            materialize(self.directions([key], long_bags)), key, "left"
        ).selectExpr(key, *struct_exprs)

    def spell_out(self, encoded: Column, kind: str) -> Column:
        """Decode a column produced by :meth:`shorthands` into its unit vector."""
        if not self.is_small:
            return encoded["unit"]
        embeddings = (
            self.vectors.where(F.col("kind") == kind).toArrow().sort_by("token")
        )
        width = self.width
        broadcast_lookup = self.vectors.sparkSession.sparkContext.broadcast(
            (
                pd.Index(embeddings["token"].to_numpy()),
                to_matrix(embeddings["embed"]).reshape(-1, width),
            )
        )

        def embed_token_lists(token_lists: pa.Array) -> pa.Array:
            return _normalized_vector_sums(token_lists, *broadcast_lookup.value)

        return F.coalesce(
            encoded["unit"],
            F.arrow_udf(embed_token_lists, "array<double>")(encoded["tokens"]),
        )

    def _summed(
        self, keys: Sequence[str], bag_names: Sequence[str], token_lists: DataFrame
    ) -> DataFrame:
        explode_expr = "inline(arrays_zip(tokens, coalesce(weights, array_repeat(1D, size(tokens))))) AS (token, weight)"
        exploded = token_lists.selectExpr(*keys, "bag", "kind", explode_expr)
        if self.is_small:
            joined = exploded.join(F.broadcast(self.vectors), ["kind", "token"])
        else:
            token_weights = exploded.groupBy(*keys, "bag", "kind", "token").agg(
                F.sum("weight").alias("weight")
            )
            joined = salted_join(
                materialize(token_weights), self.vectors, ["kind", "token"], "inner"
            )
        sum_exprs = ", ".join(
            f"sum(weight * embed[{dim}])" for dim in range(self.width)
        )
        summed = joined.groupBy(*keys, "bag").agg(
            F.expr(f"array({sum_exprs}) AS vector")
        )
        # Scale by the maximum absolute value first to avoid overflow or underflow when squaring.
        scaled = _divided(
            F.col("vector"), F.greatest(F.array_max("vector"), -F.array_min("vector"))
        )
        normalized = summed.withColumn(
            "unit", bind_once(scaled, lambda vector: _divided(vector, norm(vector)))
        )
        return normalized.groupBy(*keys).agg(
            *[
                F.expr(f"max(IF(bag = '{name}', unit, NULL)) AS {name}")
                for name in bag_names
            ]
        )


def _normalized_vector_sums(
    token_lists: pa.Array, vocabulary: pd.Index, vectors: np.ndarray
) -> pa.Array:
    """Return the normalized embedding sum of each short token list, given a ``vocabulary`` and its ``vectors``."""
    token_indices = vocabulary.get_indexer(token_lists.flatten())
    sums = np.zeros((len(token_lists), vectors.shape[1]))
    lengths = token_lists.value_lengths().fill_null(0).to_numpy()
    padded = np.pad(vectors, [(0, 1), (0, 0)])
    offsets = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        bucket = np.flatnonzero(lengths == length)
        for rows in (
            bucket[chunk]
            for chunk in row_chunks(len(bucket), 8 * int(length) * vectors.shape[1])
        ):
            sums[rows] = padded[
                token_indices[np.arange(length)[:, None] + offsets[rows]]
            ].sum(axis=0)
    max_abs = np.abs(sums).max(axis=1)
    scaled = sums[max_abs > 0] / max_abs[max_abs > 0, None]
    normalized = scaled / np.sqrt(np.cumsum(scaled**2, axis=1)[:, -1:])
    take_indices = pa.array(np.cumsum(max_abs > 0) - 1, mask=~(max_abs > 0))
    return to_list_array(
        normalized.ravel(), np.full(len(normalized), vectors.shape[1])
    ).take(take_indices)


def _divided(vector: Column, divisor: Column) -> Column:
    return bind_once(
        divisor,
        lambda denom: F.when(denom > 0, F.transform(vector, lambda x: x / denom)),
    )


def cosine_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the cosine similarity of two unit vectors, or null if either is null."""
    return array_sum(F.zip_with(left, right, lambda a, b: a * b))
