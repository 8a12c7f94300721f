"""Implicit ratings based on each author's activity in each community. Votes are not used."""

from collections.abc import Sequence
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.functions.epoch import utc_year
from threadmill.functions.numbers import add_totals
from threadmill.functions.posts import (
    activity_weight,
    is_comment_name,
    is_submission_name,
)
from threadmill.operators.ordering import with_running_total
from threadmill.operators.skew import KeySalter
from threadmill.sources.scratch import materialize, create_snapshot
from threadmill.sources.tables import COMMENTS, SUBMISSIONS

PAIR = ("author", "subreddit")
RATING_FIELDS = ("name", *PAIR)

# A k-core iteration broadcasts up to this many pruned nodes to avoid shuffling the remaining pairs.
_MAX_BROADCAST_KEYS = 200_000


def has_author_and_community() -> Column:
    """Return whether both ``author`` and ``subreddit`` are non-null."""
    return F.isnotnull("author") & F.isnotnull("subreddit")


def pair_totals(posts: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Compute ``(author, subreddit, rating)`` and any extra aggregates, keeping null keys."""
    aggs = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    return posts.groupBy(*PAIR).agg(
        F.sum(activity_weight(F.col("name"))).alias("rating"), *aggs
    )


def activity_ratings(posts: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Apply :func:`pair_totals` to a batch or stream, dropping null keys but not zero ratings."""
    return pair_totals(posts.filter(has_author_and_community()), **extra_aggs)


def materialize_ratings(posts: DataFrame) -> DataFrame:
    """Materialize :func:`activity_ratings` for operators that read them more than once."""
    return materialize(activity_ratings(posts))


def memberships(posts: DataFrame) -> DataFrame:
    """Return the distinct ``(author, subreddit)`` pairs with at least one post."""
    return posts.filter(has_author_and_community()).select(*PAIR).distinct()


def totals_by_source(posts: DataFrame, by: Sequence[str] = PAIR) -> DataFrame:
    """Compute comment and submission totals (null if a group has no such posts) and their sum.

    This is equivalent to a full outer join of the two totals, but needs only one shuffle.
    """

    def source_total(source: str) -> Column:
        return F.sum(F.when(F.col("source") == source, activity_weight(F.col("name"))))

    return posts.groupBy(*by).agg(
        source_total(COMMENTS).alias("comment_total"),
        source_total(SUBMISSIONS).alias("submission_total"),
        add_totals(source_total(COMMENTS), source_total(SUBMISSIONS)).alias("rating"),
    )


def yearly_activity(posts: DataFrame) -> DataFrame:
    """Aggregate posts, rating, authors and new authors by community and UTC year; rank by rating."""
    name = F.col("name")
    author = F.col("author")
    year = F.col("year")
    author_years = (
        posts.filter(F.isnotnull("subreddit") & F.isnotnull("created_utc"))
        .groupBy(*PAIR, utc_year(F.col("created_utc")).alias("year"))
        .agg(
            F.count_if(is_comment_name(name)).alias("n_comments"),
            F.count_if(is_submission_name(name)).alias("n_submissions"),
            F.sum(activity_weight(name)).alias("rating"),
        )
        .withColumn("is_new", year == F.min(year).over(Window.partitionBy(*PAIR)))
    )
    yearly_totals = author_years.groupBy("subreddit", year).agg(
        *[
            F.sum(column).alias(column)
            for column in ("n_comments", "n_submissions", "rating")
        ],
        F.count(author).alias("n_authors"),
        F.count(F.when(F.col("is_new"), author)).alias("n_new_authors"),
    )
    # The ascending running count includes ties, so the remainder have strictly higher ratings.
    running_counts = with_running_total(yearly_totals, F.lit(1), ["rating"], ["year"])
    rank = F.col("group_total") - F.col("running_total") + 1
    return running_counts.select(
        *yearly_totals.columns, rank.cast("int").alias("year_rank")
    )


def k_core(ratings: DataFrame, min_degree: int = 3) -> DataFrame:
    """Return the k-core of the graph of positive ratings, with k equal to ``min_degree``.

    Author and community degrees are computed once, then updated incrementally: each iteration
    takes only the edges of the pruned nodes and decrements their neighbors' degrees. The edge
    snapshot is rewritten whenever half of its edges have been removed.
    """
    edges = create_snapshot(ratings.filter(F.col("rating") > 0))
    degree = F.col("degree")
    is_below_k = F.col("degree") < min_degree
    metrics = {"n_sparse": F.count_if(is_below_k), "n_ends": F.sum(degree)}
    deltas = [_degree_deltas(edges.rows, side, 1) for side in PAIR]
    degrees = create_snapshot(_sum_degrees(deltas), **metrics)

    def filter_edges(df: DataFrame, side: str, condition: Column) -> DataFrame:
        keys = degrees.rows.filter((F.col("side") == side) & condition).selectExpr(
            f"value AS {side}"
        )
        if (
            condition is is_below_k
            and degrees.measures["n_sparse"] <= _MAX_BROADCAST_KEYS
        ):
            return df.join(F.broadcast(keys), side, "left_semi")
        return KeySalter(edges.rows, side).join(df, keys, "left_semi")

    def get_remaining_edges() -> DataFrame:
        return filter_edges(
            filter_edges(edges.rows, "author", ~is_below_k), "subreddit", ~is_below_k
        )

    while degrees.measures["n_sparse"]:
        deltas = [
            _degree_deltas(filter_edges(edges.rows, side, is_below_k), other_side, -1)
            for side, other_side in permutations(PAIR)
        ]
        # Previously pruned nodes have only negative deltas, so the filter drops them again.
        new_degrees = _sum_degrees([degrees.rows.filter(~is_below_k), *deltas]).filter(
            degree > 0
        )
        stale_snapshots = [degrees]
        if degrees.measures["n_ends"] <= edges.n_rows:
            stale_snapshots, edges = [degrees, edges], create_snapshot(
                get_remaining_edges()
            )
        degrees = create_snapshot(new_degrees, **metrics)
        for snapshot in stale_snapshots:
            snapshot.folder.discard()
    return get_remaining_edges().select(*ratings.columns)


def _degree_deltas(edges: DataFrame, side: str, delta: int) -> DataFrame:
    return edges.select(F.lit(side), side, F.lit(delta)).toDF("side", "value", "degree")


def _sum_degrees(deltas: Sequence[DataFrame]) -> DataFrame:
    by_node = reduce(DataFrame.union, deltas).groupBy("side", "value")
    return by_node.agg(F.sum("degree").alias("degree"))
