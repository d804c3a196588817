"""Deterministic random numbers hashed from a row key and seed, reproducible across retries and reruns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(key: Column | str, seed: int | str) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 12)
    return (bits + 0.5) / float(1 << 52)


def normal(key: Column | str, seed: int | str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log(uniform(key, f"radius {seed}")))
    return radius * F.cos(2 * math.pi * uniform(key, f"angle {seed}"))
