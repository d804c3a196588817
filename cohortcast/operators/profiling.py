"""Column profiles, data-driven schema changes and row-count checks."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.runtime import create_local_df

# Signed integer types and their bit widths, narrowest first.
INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


class IntegrityError(RuntimeError):
    """Raised when rows are unexpectedly dropped, duplicated or unmatched."""


class IntegerRange(NamedTuple):
    """The value range of an integer column and the type it can be downcast to."""

    column_name: str
    min_value: int | None
    max_value: int | None
    narrow_type: str


def require_row_count(df: DataFrame, expected: int, description: str) -> None:
    """Raise an :class:`IntegrityError` unless ``df`` has the expected row count."""
    actual = df.count()
    if actual != expected:
        raise IntegrityError(f"{description} has {actual} rows instead of {expected}")


def _normalized_value_exprs(df: DataFrame) -> dict[str, str]:
    """Return a SQL expression for each column, normalizing negative zero to zero."""
    return {
        name: f"`{name}` + 0" if dtype in ("float", "double") else f"`{name}`"
        for name, dtype in df.dtypes
    }


def _unpivot_columns(df: DataFrame, value_exprs: Mapping[str, str]) -> DataFrame:
    """Unpivot to one row per cell, with the column index as ``place`` and the expression result as ``value``."""
    return df.selectExpr(
        f"posexplode(array({', '.join(value_exprs.values())})) AS (place, value)"
    )


def _join_column_names(df: DataFrame, profile: DataFrame) -> DataFrame:
    column_names = create_local_df(
        df.sparkSession, enumerate(df.columns), "place int, column_name string"
    )
    return (
        column_names.join(F.broadcast(profile), "place", "left").drop("place").fillna(0)
    )


def distinct_profile(df: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts for every column in one scan."""
    unpivoted = _unpivot_columns(
        df,
        {name: f"string({expr})" for name, expr in _normalized_value_exprs(df).items()},
    )
    frequencies = unpivoted.groupBy("place", "value").count()
    profile = frequencies.groupBy("place").agg(
        F.sum("count").alias("n_rows"),
        F.sum(F.when(F.isnull("value"), F.col("count"))).alias("n_null"),
        F.count("value").alias("n_distinct"),
        F.count("*").alias("n_distinct_with_null"),
    )
    return _join_column_names(df, profile)


def approximate_profile(df: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate :func:`distinct_profile`, shuffling one sketch per column and task instead of the values."""
    hashes = {
        name: f"IF(`{name}` IS NULL, NULL, xxhash64({expr}))"
        for name, expr in _normalized_value_exprs(df).items()
    }
    by_column = _unpivot_columns(df, hashes).groupBy("place")
    profile = by_column.agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull("value")).alias("n_null"),
        F.approx_count_distinct("value", relative_error).alias("approx_distinct"),
    )
    return _join_column_names(df, profile)


def constant_columns(df: DataFrame) -> list[str]:
    """Return the columns with exactly one distinct non-null value."""
    constant_flags = df.selectExpr(
        *[f"min(`{name}`) = max(`{name}`)" for name in df.columns]
    ).first()
    return [
        name for name, is_constant in zip(df.columns, constant_flags) if is_constant
    ]


def count_with_ranges(df: DataFrame) -> tuple[int, list[IntegerRange]]:
    """Compute the row count and :func:`integer_ranges` in one pass."""
    int_cols = {name: dtype for name, dtype in df.dtypes if dtype in INTEGER_BITS}
    n_rows, *bounds = df.selectExpr(
        "count(*)", *[f"array(min(`{name}`), max(`{name}`))" for name in int_cols]
    ).first()

    def find_narrowest_type(
        low: int | None, high: int | None, current_type: str
    ) -> str:
        for dtype, bits in INTEGER_BITS.items():
            if (
                low is not None
                and -(2 ** (bits - 1)) < low
                and high < 2 ** (bits - 1) - 1
            ):
                return dtype
        return current_type

    return n_rows, [
        IntegerRange(name, low, high, find_narrowest_type(low, high, dtype))
        for (name, dtype), (low, high) in zip(int_cols.items(), bounds)
    ]


def integer_ranges(df: DataFrame) -> list[IntegerRange]:
    """Return each integer column's range and the narrowest type whose limits lie strictly outside it."""
    return count_with_ranges(df)[1]


def downcast_integers(
    df: DataFrame, ranges: Sequence[IntegerRange] | None = None
) -> DataFrame:
    """Downcast every integer column to its ``narrow_type``."""
    ranges = integer_ranges(df) if ranges is None else ranges
    return df.withColumns(
        {
            bounds.column_name: F.col(bounds.column_name).cast(bounds.narrow_type)
            for bounds in ranges
        }
    )


def cast_32bit(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cast 64-bit columns to 32-bit, limited to ``columns`` if given. Overflow raises an error in ANSI mode."""
    target_types = {"bigint": "int", "double": "float"}
    selected = set(df.columns if columns is None else columns)
    return df.selectExpr(
        *[
            (
                f"{target_types[dtype]}(`{name}`) AS `{name}`"
                if name in selected and dtype in target_types
                else f"`{name}`"
            )
            for name, dtype in df.dtypes
        ]
    )


def profile_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Summarize a left join's cardinality in one row, using per-key counts instead of running the join."""
    left_counts = left.groupBy(*keys).agg(F.count("*").alias("n"))
    right_counts = right.groupBy(*keys).agg(F.count("*").alias("matches"))
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    summary = left_counts.join(right_counts, list(keys), "left").selectExpr(
        "sum(n) AS rows_before",
        "sum(n * coalesce(matches, 1)) AS rows_after",
        "sum(n) FILTER (WHERE matches IS NULL) AS rows_unmatched",
        f"count_if(matches IS NULL AND {keys_not_null}) AS keys_unmatched",
        "sum(n) FILTER (WHERE matches > 1) AS rows_multiplied",
    )
    return summary.fillna(0).withColumn(
        "preserved", F.col("rows_after") == F.col("rows_before")
    )


def crosstabs(
    df: DataFrame,
    attributes: Mapping[str, Column],
    label: str,
    weight: str | None = None,
) -> DataFrame:
    """Count rows as ``n`` by attribute, category and label. A null category excludes a row from that attribute only."""
    categories = df.select(
        label,
        (F.col(weight) if weight else F.lit(1)).alias("n"),
        *[value.cast("string").alias(name) for name, value in attributes.items()],
    )
    unpivoted = categories.unpivot(
        [label, "n"], list(attributes), "attribute", "category"
    ).dropna()
    return unpivoted.groupBy("attribute", "category", label).agg(F.sum("n").alias("n"))


def day_extent(df: DataFrame, day_col: str = "day") -> DataFrame:
    """Return a single row with the row count and the first and last day."""
    return df.agg(
        F.count("*").alias("n_rows"),
        F.min(day_col).alias("first_day"),
        F.max(day_col).alias("last_day"),
    )
