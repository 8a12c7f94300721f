"""Integer arithmetic and deterministic pseudo-random values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide by a positive integer, with exact results over the full 64-bit range."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def add_totals(left: Column, right: Column) -> Column:
    """Add two totals, treating null as 0."""
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


def hash_bucket(n_buckets: int | Column, *columns: Column | str) -> Column:
    """Hash the columns to a uniformly distributed bucket number from 0 to ``n_buckets - 1``."""
    return F.pmod(F.xxhash64(*columns), F.lit(n_buckets)).cast("int")


def hash_fraction(*columns: Column | str) -> Column:
    """Hash the columns to a uniformly distributed value in [0, 1).

    Unlike ``rand``, this does not depend on partitioning, so it is stable across task retries.
    """
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)
