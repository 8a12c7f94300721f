"""Fit one side of a factor model while holding the other side fixed.

Spark's ALS can neither warm-start from saved factors nor fit individual authors, and it collects
all ratings of a community in one task. Ridge regression needs only the sums that make up its
normal equations, which can be computed with an ordinary distributed aggregation.

An *equations* table has a key, ``n_ratings`` and ``sums``: the upper triangle of the Gram matrix
in row-major order, followed by the right-hand side.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.operators.vector_search import as_matrix


def normal_equations(
    ratings: DataFrame, key: str, rank: int, implicit_alpha: float | None = None
) -> DataFrame:
    """Build normal equations from ``(key, rating, features)`` rows with the fixed side's features.

    With ``implicit_alpha``, ratings are confidences as in Hu, Koren and Volinsky (2008), and the
    sums hold only what the rated pairs add to :func:`implicit_gram_matrix`.
    """
    weight, target = "1D", "rating"
    if implicit_alpha is not None:
        weight = f"{implicit_alpha}D * rating"
        target = f"if(rating > 0, 1 + {weight}, 0)"
    gram = [
        f"sum({weight} * features[{i}] * features[{j}])"
        for i, j in _upper_triangle(rank)
    ]
    rhs = [f"sum(double({target}) * features[{i}])" for i in range(rank)]
    return ratings.groupBy(key).agg(
        F.count("*").alias("n_ratings"), _sql_array(gram + rhs)
    )


def implicit_gram_matrix(factors: DataFrame, rank: int) -> Column:
    """Compute the sums shared by all implicit-feedback fits, with every fixed factor rated 0."""
    zero_ratings = factors.select("features", F.lit(0).alias("rating"))
    return F.lit(normal_equations(zero_ratings, "rating", rank).first()["sums"])


def prior_equations(
    priors: DataFrame, key: str, rank: int, strength: float
) -> DataFrame:
    """Build equations that regularize each key's solution toward its prior ``features``."""
    gram = [f"{strength if i == j else 0.0}D" for i, j in _upper_triangle(rank)]
    rhs = [f"{strength}D * features[{i}]" for i in range(rank)]
    return priors.select(
        key, "features", F.lit(0).alias("n_ratings"), _sql_array(gram + rhs)
    )


def negate_equations(equations: DataFrame) -> DataFrame:
    """Negate equations so that adding them removes the contribution of their source rows."""
    negated = {
        "n_ratings": -F.col("n_ratings"),
        "sums": F.transform("sums", lambda term: -term),
    }
    return equations.withColumns(negated)


def add_equations(parts: Sequence[DataFrame], key: str, rank: int) -> DataFrame:
    """Sum multiple equations tables element-wise by key."""
    terms = [
        f"sum(sums[{index}])" for index in range(len(_upper_triangle(rank)) + rank)
    ]
    combined = reduce(
        DataFrame.union, [part.select(key, "n_ratings", "sums") for part in parts]
    )
    return combined.groupBy(key).agg(
        F.sum("n_ratings").alias("n_ratings"), _sql_array(terms)
    )


def solve_equations(
    equations: DataFrame, rank: int, regularization: float
) -> DataFrame:
    """Solve the equations with an L2 penalty scaled by ``n_ratings``, adding ``features``."""
    penalties = regularization * F.col("n_ratings")
    if rank == 1:
        gram_scalar = F.col("sums")[0]
        rhs = F.col("sums")[1]
        return equations.withColumn(
            "features", F.array(rhs / (gram_scalar + penalties))
        )

    @F.arrow_udf("array<double>")
    def solve(sums: pa.Array, penalty: pa.Array) -> pa.Array:
        terms = as_matrix(sums)
        row_idx, col_idx = np.triu_indices(rank)
        gram = np.empty((len(terms), rank, rank))
        gram[:, row_idx, col_idx] = gram[:, col_idx, row_idx] = terms[:, :-rank]
        gram += np.asarray(penalty)[:, None, None] * np.eye(rank)
        solution = np.linalg.solve(gram, terms[:, -rank:, None]).ravel()
        return pa.ListArray.from_arrays(np.arange(0, len(solution) + 1, rank), solution)

    return equations.withColumn("features", solve("sums", penalties))


def _upper_triangle(rank: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(rank) for j in range(i, rank)]


def _sql_array(terms: list[str]) -> Column:
    """Build ``sums`` as one SQL expression, which is far faster than creating dozens of Columns."""
    return F.expr(f"array({', '.join(terms)})").alias("sums")
