"""Skew-aware joins, plus union and upsert helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.runtime import input_bytes, task_count

# Below this input size, even a fully skewed key fits in a single task.
SKEW_MATTERS_ABOVE_BYTES = 64 << 20
HOT_KEY_SHARE = 0.005
HOT_KEY_PROBE = 0.01
HOT_GROUP_ROWS = 1000
SALTS_PER_TASK = 4
LEAST_BYTES_PER_BUCKET = 256 << 10

Keys = str | Sequence[str]


def _normalize_keys(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _sample_hot_keys(facts: DataFrame, key_sets: Sequence[Keys]) -> list[list[int]]:
    if input_bytes(facts) <= SKEW_MATTERS_ABOVE_BYTES:
        return [[] for _ in key_sets]
    hashes = F.array(*[F.xxhash64(*_normalize_keys(on)) for on in key_sets])
    sampled = facts.select(hashes.alias("hashes")).sample(HOT_KEY_PROBE, seed=0)
    counts = (
        sampled.select(F.posexplode("hashes").alias("key_set", "key"))
        .groupBy("key_set", "key")
        .count()
    )
    totals = counts.groupBy("key_set").agg(F.sum("count").alias("total"))
    is_hot = (F.col("count") > 1) & (F.col("count") >= HOT_KEY_SHARE * F.col("total"))
    hot_keys = counts.join(F.broadcast(totals), "key_set").filter(is_hot).collect()
    return [
        [row.key for row in hot_keys if row.key_set == index]
        for index in range(len(key_sets))
    ]


def find_hot_keys(facts: DataFrame, on: Keys) -> list[int]:
    """Return the hashes of up to ``1 / HOT_KEY_SHARE`` hot keys to salt, estimated from a sample.

    They only affect partitioning; false positives and false negatives do not change join results.
    """
    return _sample_hot_keys(facts, [on])[0]


def repartition_with_salt(rows: DataFrame, on: Keys, tasks: int) -> DataFrame:
    """Repartition by key into ``tasks`` partitions, salting hot keys to spread their rows."""
    keys = _normalize_keys(on)
    hot_keys = find_hot_keys(rows, on)
    salt = (
        [F.when(F.xxhash64(*keys).isin(hot_keys), F.spark_partition_id())]
        if hot_keys
        else []
    )
    return rows.repartition(tasks, *keys, *salt)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Keys,
    how: str = "left",
    hot: list[int] | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` with few rows per key; ``how`` is left, inner, semi or anti.

    Hot keys are salted by source partition id, which spreads even exact duplicates across tasks.
    Only the lookup rows of hot keys are replicated. Null keys never match.
    """
    keys = _normalize_keys(on)
    if hot is None:
        hot = find_hot_keys(facts, keys)
    if not hot:
        return facts.join(lookup, keys, how)
    tasks = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = F.when(F.xxhash64(*keys).isin(hot), SALTS_PER_TASK * tasks).otherwise(1)
    salted = facts.withColumn("_salt", F.spark_partition_id() % n_salts)
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def join_group_aggregates(
    facts: DataFrame, groups: DataFrame, on: Keys, size: str, how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to its materialized aggregate with :func:`salted_join`, finding hot keys by the ``size`` column."""
    hot_groups = (
        groups.filter(F.col(size) >= HOT_GROUP_ROWS)
        .orderBy(F.desc(size))
        .limit(round(1 / HOT_KEY_SHARE))
    )
    return salted_join(
        facts,
        groups,
        on,
        how,
        [
            key
            for (key,) in hot_groups.select(F.xxhash64(*_normalize_keys(on))).collect()
        ],
    )


def join_lookups(
    facts: DataFrame,
    *lookups: tuple[DataFrame, Keys],
    how: str = "left",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join several lookups in sequence with :func:`salted_join`.

    All hot keys are found in one scan before any join, of either ``facts`` or a ``probe`` that is cheaper to read.
    """
    joined = facts
    hot_keys_per_lookup = _sample_hot_keys(
        facts if probe is None else probe, [on for _, on in lookups]
    )
    for (lookup, on), hot_keys in zip(lookups, hot_keys_per_lookup):
        joined = salted_join(joined, lookup, on, how, hot_keys)
    return joined


def join_lookups_on_shared_key(
    facts: DataFrame,
    key: str,
    *lookups: tuple[DataFrame, Keys],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Left-join materialized lookups whose join keys all start with ``key``, shuffling ``facts`` only once.

    Spark would reshuffle for each set of join keys, so all inputs are co-partitioned into the same buckets. Falls
    back to :func:`join_lookups` if ``key`` is skewed.
    """
    if find_hot_keys(facts if probe is None else probe, key):
        return join_lookups(facts, *lookups, probe=probe)
    total_bytes = sum(map(input_bytes, [facts, *(lookup for lookup, _ in lookups)]))
    n_buckets = task_count(facts.sparkSession, total_bytes, LEAST_BYTES_PER_BUCKET)

    def repartition_by_bucket(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "_bucket", F.pmod(F.hash(key), F.lit(n_buckets))
        ).repartitionById(n_buckets, "_bucket")

    joined = repartition_by_bucket(facts)
    for lookup, on in lookups:
        joined = joined.join(
            repartition_by_bucket(lookup).hint("merge"),
            [key, "_bucket", *_normalize_keys(on)[1:]],
            "left",
        )
    return joined.drop("_bucket")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(
    dfs_by_tag: Mapping[str, DataFrame], column: str = "split"
) -> DataFrame:
    """Union DataFrames, adding a leading ``column`` that tags each row with its source."""
    return union_all(
        df.select(F.lit(tag).alias(column), "*") for tag, df in dfs_by_tag.items()
    )


def select_tagged(tagged: DataFrame, name: str, column: str = "split") -> DataFrame:
    """Select the rows tagged ``name`` from a :func:`union_tagged` result and drop the tag column."""
    return tagged.filter(F.col(column) == name).drop(column)


def latest_per_key(changes: DataFrame, on: Keys, order_by: str) -> DataFrame:
    """Return the row with the greatest ``order_by`` value per key, using map-side partial aggregation."""
    keys = _normalize_keys(on)
    values = F.struct(*[name for name in changes.columns if name not in keys])
    return (
        changes.groupBy(*keys)
        .agg(F.max_by(values, order_by).alias("latest"))
        .select(*keys, "latest.*")
    )


def upsert(current: DataFrame, changes: DataFrame, on: str, stamp: str) -> DataFrame:
    """Upsert whole rows from ``changes`` into ``current``. Both tables must be unique on the key.

    ``current`` has the columns of ``changes`` plus ``outcome``, which is set to ``inserted``,
    ``updated`` or ``kept``. The ``stamp`` column identifies the change and is null in kept rows. A
    change that was already applied leaves its row unchanged, so the upsert is idempotent.
    """
    value_cols = [name for name in changes.columns if name != on]
    existing = current.select(on, F.struct(*value_cols).alias("old"), "outcome")
    joined = existing.join(
        changes.select(on, F.struct(*value_cols).alias("new")), on, "full"
    )
    outcome = (
        F.when(F.isnull("new"), "kept")
        .when(F.isnull("old"), "inserted")
        .when(F.col("old") == F.col("new"), F.col("outcome"))
        .otherwise("updated")
    )
    value_exprs = [
        f"coalesce(new, old).`{name}` AS `{name}`"
        for name in value_cols
        if name != stamp
    ]
    return joined.withColumn("outcome", outcome).selectExpr(
        on, *value_exprs, "outcome", f"new.{stamp}"
    )
