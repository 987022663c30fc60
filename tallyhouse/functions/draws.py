"""Deterministic hash-based random numbers, independent of row order, partitioning and retries."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def uniform(key: Column | str, seed: int = 0) -> Column:
    """Return a uniform value in [0, 1) that is deterministic for a given key and seed."""
    return shiftrightunsigned(xxhash64(lit(seed).cast("long"), key), 11) / 2**53
