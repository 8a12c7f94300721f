"""Arithmetic on feature arrays, in double precision regardless of element type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NOISE_FLOOR = 1e-9


def dot(left: str, right: str, rank: int) -> Column:
    """Return the dot product of two columns, summed in element order; null if either is null.

    The sum is unrolled so that it benefits from codegen, unlike ``aggregate`` over the arrays.
    """
    return F.expr(
        " + ".join(
            ["0D", *(f"double({left}[{i}]) * {right}[{i}]" for i in range(rank))]
        )
    )


def squared_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance between two vectors."""
    squared_diffs = F.zip_with(left, right, lambda a, b: F.pow(a.cast("double") - b, 2))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)


def is_nonzero(vector: Column) -> Column:
    """Return whether the vector has any non-zero element."""
    return F.exists(vector, lambda value: value != 0)


def l2_normalize(vector: Column) -> Column:
    """Scale a non-zero vector to unit length."""
    return F.aggregate(
        vector,
        F.lit(0.0),
        lambda acc, value: acc + value.cast("double") * value,
        lambda squared_norm: F.transform(
            vector, lambda value: value / F.sqrt(squared_norm)
        ),
    )


def denoise(value: Column) -> Column:
    """Replace near-zero values with 0 to remove a solver's floating-point noise."""
    return F.when(F.abs(value) < _NOISE_FLOOR, 0.0).otherwise(value)
