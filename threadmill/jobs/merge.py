"""Incrementally merge a new crawl into stored comments and ratings.

Merges write only the changed rows and commit atomically. They are idempotent: merging the same
lines again changes nothing.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadmill.functions.numbers import add_totals
from threadmill.functions.posts import activity_weight
from threadmill.operators.decoding import decode_lines
from threadmill.operators.fetches import latest_fetch, find_upserts
from threadmill.operators.ratings import PAIR, RATING_FIELDS, activity_ratings
from threadmill.operators.skew import lookup_join
from threadmill.sources.scratch import materialize, scratch_scope
from threadmill.sources.tables import SCHEMAS
from threadmill.sources.versions import TableSpec, TableStore

_COMMENT_TABLES = {
    "comments": TableSpec(
        f"{SCHEMAS['forum_comments']}, action string, version int", ("name",)
    ),
    "set_aside": TableSpec(SCHEMAS["comment_lines"], ("dump_file", "line_id")),
}
_RATING_TABLES = {
    "ratings": TableSpec(
        "author string, subreddit string, rating_before bigint, n_new_lines bigint,"
        " rating bigint, version int",
        PAIR,
    ),
    "counted": TableSpec("name string"),
}


class StoredComments:
    """A table holding the most recently fetched record for each comment."""

    def __init__(self, spark: SparkSession, path: str):
        self._store = TableStore(spark, path, _COMMENT_TABLES)
        self._fields = StructType.fromDDL(SCHEMAS["forum_comments"]).fieldNames()

    def create(self, comments: DataFrame) -> None:
        """Initialize the store with the latest fetch of each decoded comment."""
        latest = latest_fetch(comments, *self._fields[1:])
        initial = latest.withColumns({"action": F.lit("inserted"), "version": F.lit(0)})
        self._store.create({"comments": initial})

    def merge(self, lines: DataFrame, line_order: Sequence[str] = ("line_id",)) -> None:
        """Upsert new and refetched comments, keeping the last line when fetch times tie."""
        is_valid = F.isnotnull("name") & F.isnotnull("retrieved_on")
        decoded = decode_lines(lines, self._fields)
        with scratch_scope(self._store.spark):
            decoded = materialize(
                decoded.withColumn("line", F.when(~is_valid, F.col("line")))
            )
            incoming = latest_fetch(
                decoded.filter(is_valid),
                *self._fields[1:],
                newest_by=("retrieved_on", *line_order),
            )
            upserts = find_upserts(incoming, self._store.read("comments"))
            versioned = upserts.withColumn("version", F.lit(self._store.next_version()))
            self._store.commit(
                {"comments": versioned, "set_aside": decoded.filter(~is_valid)}
            )

    def read(self) -> DataFrame:
        """Return the comments with the last merge's ``action``: inserted, updated or kept."""
        is_latest_version = F.col("version") == self._store.next_version() - 1
        action = F.when(is_latest_version, F.col("action")).otherwise("kept")
        return self._store.read("comments").withColumn("action", action).drop("version")

    def set_aside(self) -> DataFrame:
        """Return the lines rejected for a missing name or fetch time."""
        return self._store.read("set_aside")


class StoredRatings:
    """The rating table, together with the names of the posts already counted in it."""

    def __init__(self, spark: SparkSession, path: str):
        self._store = TableStore(spark, path, _RATING_TABLES)

    def create(self, posts: DataFrame) -> None:
        """Initialize the store from decoded posts."""
        ratings = activity_ratings(posts, n_new_lines=F.count("*")).withColumn(
            "version", F.lit(0)
        )
        self._store.create(
            {"ratings": ratings, "counted": posts.select("name").distinct()}
        )

    def merge(self, lines: DataFrame) -> None:
        """Add posts not yet counted to the ratings. Duplicates within the dump are all counted."""
        posts = decode_lines(lines, RATING_FIELDS).dropna(subset=list(RATING_FIELDS))
        with scratch_scope(self._store.spark):
            post_counts = materialize(posts.groupBy(*RATING_FIELDS).count())
            counted = self._store.read("counted")
            new_posts = materialize(
                lookup_join(post_counts, counted, "name", how="left_anti")
            )
            deltas = new_posts.groupBy(*PAIR).agg(
                F.sum("count").alias("n_new_lines"),
                F.sum(activity_weight(F.col("name")) * F.col("count")).alias("gain"),
            )
            existing = self._store.read("ratings").selectExpr(
                *PAIR, "rating AS rating_before"
            )
            ratings = deltas.join(existing, list(PAIR), "left").withColumns(
                {
                    "rating": add_totals(F.col("rating_before"), F.col("gain")),
                    "version": F.lit(self._store.next_version()),
                }
            )
            self._store.commit(
                {"ratings": ratings, "counted": new_posts.select("name").distinct()}
            )

    def read(self) -> DataFrame:
        """Return the ratings, with ``rating_before`` and ``n_new_lines`` for the last merge."""
        is_latest_version = F.col("version") == self._store.next_version() - 1
        previous = F.when(is_latest_version, F.col("rating_before")).otherwise(
            F.col("rating")
        )
        n_new_lines = F.when(is_latest_version, F.col("n_new_lines")).otherwise(0)
        ratings = self._store.read("ratings")
        return ratings.withColumns(
            {"rating_before": previous, "n_new_lines": n_new_lines}
        ).drop("version")
