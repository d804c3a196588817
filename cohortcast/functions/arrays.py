"""Arithmetic on array columns."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if it is referenced inside a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def literal_vector(values: Iterable[float]) -> Column:
    """A constant ``array<double>`` of finite numbers."""
    return F.expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")


def array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def norm(values: Column | str) -> Column:
    """Return the Euclidean (L2) norm."""
    return F.sqrt(F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x))


def distance(left: Column | str, right: Column | str) -> Column:
    """Return the Euclidean distance between two vectors."""
    return norm(F.zip_with(left, right, lambda a, b: a - b))


def array_stats(values: Column | str, prefix: str) -> list[Column]:
    """Return each array's min, max, mean and population standard deviation; all 0 for an empty array."""
    values = as_column(values)
    filled = F.when(F.array_size(values) == 0, F.array(F.lit(0.0))).otherwise(values)
    count = F.array_size(filled)
    mean = array_sum(filled) / count
    deviations = bind_once(
        mean, lambda row_mean: F.transform(filled, lambda x: x - row_mean)
    )
    return [
        F.array_min(filled).alias(f"{prefix}_min"),
        F.array_max(filled).alias(f"{prefix}_max"),
        mean.alias(f"{prefix}_mean"),
        (norm(deviations) / F.sqrt(count)).alias(f"{prefix}_std"),
    ]


def mean_vector(column: str, dim: int, weight: str = "1") -> Column:
    """Aggregate a group's vectors into their element-wise weighted mean, using map-side partial aggregation."""
    means = (f"sum({column}[{i}] * {weight}) / sum({weight})" for i in range(dim))
    return F.expr(f"array({', '.join(means)})").cast("array<double>")
