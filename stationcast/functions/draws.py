"""Deterministic pseudorandom values derived by hashing key columns.

Unlike `rand`, they are stable across repartitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import floor, shiftrightunsigned, xxhash64


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) * 2.0**-53


def uniform_index(count: int, *keys: Column | str) -> Column:
    """Hash the keys to a uniform integer in [0, `count`)."""
    return floor(uniform(*keys) * count)
