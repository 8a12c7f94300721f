"""Recommender training with alternating least squares (Zhou et al., 2008).

All data sizes use the same solver: normal equations built with standard aggregations. Factors are
initialized from a hash of each author's name, so results depend only on the ratings and settings.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.concurrency import map_concurrently
from threadmill.functions.numbers import hash_fraction
from threadmill.operators.dictionaries import (
    build_dictionary,
    encode,
    extend_dictionary,
)
from threadmill.operators.least_squares import (
    implicit_gram_matrix,
    normal_equations,
    solve_equations,
)
from threadmill.operators.skew import KeySalter
from threadmill.sources.models import FactorModel
from threadmill.sources.scratch import Snapshot, materialize, create_snapshot

_ID_COLUMNS = ("author_id", "subreddit_id")


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters.

    With ``implicit_alpha``, ratings represent confidence in a preference rather than its strength.

    At the default rank of 1, all authors get the same community ranking or its reverse.
    Personalized recommendations require a higher rank.
    """

    rank: int = 1
    iterations: int = 5
    regularization: float = 0.01
    implicit_alpha: float | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 1 or self.regularization <= 0:
            raise ValueError("rank, iterations and regularization must be positive")


@dataclass(frozen=True)
class TrainingSet:
    """Materialized ``(author_id, subreddit_id, rating)`` triples with their id dictionaries."""

    author_ids: DataFrame
    community_ids: DataFrame
    triples: Snapshot

    @classmethod
    def prepare(
        cls, ratings: DataFrame, saved_ids: DataFrame | None = None
    ) -> "TrainingSet":
        """Encode materialized ratings, reusing author ids from ``saved_ids`` if provided."""
        if saved_ids is None:
            author_ids = build_dictionary(ratings, "author")
        else:
            author_ids = extend_dictionary(saved_ids, ratings, "author").drop("is_new")
        author_ids, community_ids = map_concurrently(
            ratings.sparkSession,
            materialize,
            [author_ids, build_dictionary(ratings, "subreddit")],
        )
        encoded = encode(ratings, author_ids, community_ids)
        return cls(author_ids, community_ids, create_snapshot(encoded))

    def fit(self, settings: AlsSettings) -> FactorModel:
        """Train a model from seeded initial factors."""
        seeds = [
            F.lit([settings.seed, dimension]) for dimension in range(settings.rank)
        ]
        values = [hash_fraction(seed, "author") for seed in seeds]
        initial_factors = self.author_ids.select(
            "author_id", F.array(*values).alias("features")
        )
        return self._alternate(initial_factors, settings)

    def resume(self, author_factors: DataFrame, settings: AlsSettings) -> FactorModel:
        """Warm-start training from ``author_factors``, initializing missing authors to zero."""
        zeros = F.lit([0.0] * settings.rank)
        initial_factors = self.author_ids.join(
            author_factors, "author_id", "left"
        ).select("author_id", F.coalesce("features", zeros).alias("features"))
        return self._alternate(initial_factors, settings)

    def _alternate(self, authors: DataFrame, settings: AlsSettings) -> FactorModel:
        """Run the ALS loop, materializing only the community factors in every iteration.

        Ratings stay partitioned by author, so author factors are co-located for the next join.
        """
        author_salter, community_salter = (
            KeySalter(self.triples.rows, key) for key in _ID_COLUMNS
        )
        with author_salter.pinned() as triples:
            for n_remaining in reversed(range(settings.iterations)):
                joined = triples.join(authors)
                communities = materialize(
                    self._refit("subreddit_id", joined, authors, settings)
                )
                joined = community_salter.join(triples.rows, communities)
                authors = self._refit("author_id", joined, communities, settings)
                # Also materialize for implicit feedback, which reads the author factors twice.
                if not n_remaining or settings.implicit_alpha is not None:
                    authors = materialize(authors)
        return FactorModel(self.author_ids, self.community_ids, authors, communities)

    def _refit(
        self,
        key: str,
        joined_ratings: DataFrame,
        fixed_factors: DataFrame,
        settings: AlsSettings,
    ) -> DataFrame:
        equations = normal_equations(
            joined_ratings, key, settings.rank, settings.implicit_alpha
        )
        if settings.implicit_alpha is not None and self.triples.n_rows:
            gram_matrix = implicit_gram_matrix(fixed_factors, settings.rank)
            equations = equations.withColumn(
                "sums", F.zip_with("sums", gram_matrix, F.try_add)
            )
        solved = solve_equations(equations, settings.rank, settings.regularization)
        return solved.select(key, "features")


def train_model(
    ratings: DataFrame, settings: AlsSettings = AlsSettings()
) -> FactorModel:
    """Fit a new model to materialized ``(author, subreddit, rating)`` rows.

    Author factors are solved last.
    """
    return TrainingSet.prepare(ratings).fit(settings)


def continue_training(
    ratings: DataFrame, model: FactorModel, settings: AlsSettings
) -> FactorModel:
    """Warm-start training on materialized ratings from a saved model's author factors.

    ``settings.rank`` must match the rank of the saved model.
    """
    return TrainingSet.prepare(ratings, model.author_ids).resume(
        model.author_factors, settings
    )


def fold_in(ratings: DataFrame, model: FactorModel, settings: AlsSettings) -> DataFrame:
    """Fit ``(author, features, n_ratings)`` for new authors using the model's community factors."""
    new_author_ratings = KeySalter(ratings, "author").join(
        ratings, model.authors, "left_anti"
    )
    joined = KeySalter(ratings, "subreddit").join(
        new_author_ratings, model.stored_communities()
    )
    equations = normal_equations(joined, "author", settings.rank)
    return solve_equations(equations, settings.rank, settings.regularization).drop(
        "sums"
    )
