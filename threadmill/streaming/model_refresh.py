"""Incrementally update a factor model between full training runs.

Each batch refits the authors who posted in it, and then their communities. Every fit uses the
saved vector as a prior, so a few posts adjust the trained factors instead of replacing them.

A large community is affected by every batch, and rereading all its ratings would cost as much as
training. Each community's normal equations are therefore persisted, and a batch replaces only the
terms of the authors that changed. It reads only the stored partitions that contain its authors and
their communities. To allow this, the first batch copies the saved vectors into the stream's tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadmill.operators.least_squares import (
    add_equations,
    prior_equations,
    negate_equations,
    normal_equations,
    solve_equations,
)
from threadmill.operators.ratings import PAIR, RATING_FIELDS, activity_ratings
from threadmill.operators.skew import lookup_join
from threadmill.operators.training import AlsSettings
from threadmill.sources.models import FactorModel
from threadmill.sources.scratch import materialize
from threadmill.sources.tables import union_sources
from threadmill.sources.versions import TableSpec, TableStore
from threadmill.streaming.sinks import Changes, commit_derived_changes

# Weight of the saved vector as a prior, roughly equivalent to this many ratings per dimension.
ANCHOR_REGULARIZATION = 1.0

_FIT_SCHEMA = "n_ratings bigint, features array<double>"
_AUTHOR, _COMMUNITY = ("author",), ("subreddit",)
_TABLES = {
    "ratings": TableSpec(
        "author string, subreddit string, rating bigint", PAIR, _AUTHOR
    ),
    "author": TableSpec(f"author string, {_FIT_SCHEMA}", _AUTHOR, _AUTHOR),
    "subreddit": TableSpec(
        f"subreddit string, {_FIT_SCHEMA}, sums array<double>", _COMMUNITY, _COMMUNITY
    ),
    "saved_author": TableSpec("author string, features array<double>", (), _AUTHOR),
    "saved_subreddit": TableSpec(
        "subreddit string, features array<double>", (), _COMMUNITY
    ),
}


class StreamingModel:
    """A saved model, updated incrementally from new posts. Its rank must match ``settings``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        saved_model: FactorModel,
        settings: AlsSettings,
    ):
        self._store = TableStore(spark, folder, _TABLES)
        self._saved = {
            "author": saved_model.authors,
            "subreddit": saved_model.communities,
        }
        self._settings = settings

    def start(
        self, comments: DataFrame, submissions: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on streams of decoded comments and submissions."""
        posts = union_sources(comments, submissions).select(*RATING_FIELDS)
        return commit_derived_changes(posts, self._store, self._absorb, interval)

    def authors(self) -> DataFrame:
        """Return ``(author, n_ratings, features)``; ``n_ratings`` is 0 if never refitted."""
        return self._current("author")

    def communities(self) -> DataFrame:
        """Return ``(subreddit, n_ratings, features)``, like :meth:`authors`."""
        return self._current("subreddit")

    def _absorb(self, posts: DataFrame) -> Changes:
        rating_deltas = materialize(activity_ratings(posts))
        author_priors = self._starts(rating_deltas, "author")
        old_ratings = materialize(self._store.lookup("ratings", author_priors))
        old_authors = self._store.lookup("author", author_priors)
        new_ratings = materialize(
            old_ratings.unionByName(rating_deltas)
            .groupBy(*PAIR)
            .agg(F.sum("rating").alias("rating"))
        )
        old_communities = self._standing_communities(new_ratings)
        authors = self._solve(
            "author",
            self._anchors(author_priors, "author"),
            self._terms(new_ratings, "author", old_communities),
        )
        communities = self._solve(
            "subreddit",
            old_communities,
            negate_equations(self._terms(old_ratings, "subreddit", old_authors)),
            self._terms(new_ratings, "subreddit", authors),
        )
        changed_ratings = new_ratings.join(rating_deltas, list(PAIR), "left_semi")
        changes = {
            "ratings": changed_ratings,
            "author": authors,
            "subreddit": communities,
        }
        if not self._store.next_version():
            changes |= {f"saved_{key}": vectors for key, vectors in self._saved.items()}
        return changes

    def _starts(self, ratings: DataFrame, key: str) -> DataFrame:
        """Return each key's saved vector. Cold-start keys get one that predicts a rating of 1."""
        rank = self._settings.rank
        saved_factors = self._saved[key]
        if self._store.next_version():
            saved_factors = self._store.lookup(f"saved_{key}", ratings)
        priors = ratings.select(key).distinct().join(saved_factors, key, "left")
        features_or_default = F.coalesce("features", F.lit([rank**-0.5] * rank))
        return materialize(priors.withColumn("features", features_or_default))

    def _standing_communities(self, ratings: DataFrame) -> DataFrame:
        """Return each rated community's vector and normal equations from before this batch."""
        priors = self._starts(ratings, "subreddit")
        stored = self._store.lookup("subreddit", priors)
        unseen = self._anchors(
            priors.join(stored, "subreddit", "left_anti"), "subreddit"
        )
        return materialize(stored.unionByName(unseen))

    def _anchors(self, priors: DataFrame, key: str) -> DataFrame:
        return prior_equations(priors, key, self._settings.rank, ANCHOR_REGULARIZATION)

    def _terms(
        self, ratings: DataFrame, key: str, fixed_factors: DataFrame
    ) -> DataFrame:
        (join_key,) = set(PAIR) - {key}
        joined = lookup_join(
            ratings, fixed_factors.select(join_key, "features"), join_key
        )
        return normal_equations(joined, key, self._settings.rank)

    def _solve(self, key: str, *terms: DataFrame) -> DataFrame:
        rank = self._settings.rank
        regularization = self._settings.regularization
        return materialize(
            solve_equations(add_equations(terms, key, rank), rank, regularization)
        )

    def _current(self, key: str) -> DataFrame:
        refitted = self._store.read(key).select(key, "n_ratings", "features")
        unchanged = self._saved[key].join(refitted, key, "left_anti")
        return refitted.unionByName(unchanged.withColumn("n_ratings", F.lit(0)))
