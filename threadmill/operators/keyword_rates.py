"""Keyword match rates by comment creation time and position in the reply tree."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.epoch import month_label, utc_month_number
from threadmill.functions.keywords import DEFAULT_KEYWORDS, has_keyword
from threadmill.functions.posts import is_submission_name
from threadmill.operators.ancestry import ReplyForest
from threadmill.operators.fetches import latest_fetch
from threadmill.operators.reply_trees import with_parent
from threadmill.operators.walks import keyword_links
from threadmill.sources.scratch import materialize, create_snapshot


def flag_keyword_comments(
    comments: DataFrame, keywords: Sequence[str], *columns: str
) -> DataFrame:
    """Return the latest fetch of each comment, with an ``is_match`` flag instead of its body."""
    return latest_fetch(
        comments, has_keyword(F.col("body"), keywords).alias("is_match"), *columns
    )


def monthly_trend(
    comments: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Compute the match rate per UTC month and over a trailing window of 12 calendar months."""
    flagged = flag_keyword_comments(comments, keywords, "created_utc").filter(
        F.isnotnull("created_utc")
    )
    monthly_rates = _match_rates(
        flagged, utc_month_number(F.col("created_utc")).alias("month")
    )
    is_window_end = F.col("age") == 0
    # Each month contributes to its own window and the next 11, even for months with no comments.
    return (
        monthly_rates.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(11))))
        .groupBy(month_label(F.col("month") + F.col("age")).alias("month"))
        .agg(
            *[
                F.max(F.when(is_window_end, F.col(name))).alias(name)
                for name in monthly_rates.columns[1:]
            ],
            (F.sum("n_matches") / F.sum("n_comments")).alias("rate_12m"),
        )
        .filter(F.isnotnull("n_comments"))
    )


def rate_by_depth(
    comments: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Compute the match rate by depth; depth is null for comments not rooted at a submission."""
    forest = ReplyForest(
        create_snapshot(keyword_links(comments, keywords)), carry=["is_match"]
    )
    depth = F.when(is_submission_name(F.col("top_parent_id")), F.col("depth"))
    return _match_rates(forest.tops(), depth.alias("depth"))


def rate_by_distance(
    comments: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Compute the match rate and mean score by distance to the nearest matching ancestor.

    Distance is null if no ancestor matches. Each match is detached from its parent, so a
    comment's root is the nearest match among itself and its ancestors.
    """
    flagged = materialize(
        flag_keyword_comments(comments, keywords, "parent_id", "score")
    )
    is_match = F.col("is_match")
    # Exclude non-matching comments with no parent, so a null parent always indicates a match.
    links = flagged.filter(is_match | F.isnotnull("parent_id")).select(
        "name", F.when(~is_match, F.col("parent_id")).alias("parent_id")
    )
    match_subtrees = (
        ReplyForest(create_snapshot(links)).tops().filter(F.isnull("top_parent_id"))
    )
    joined = with_parent(flagged, match_subtrees, "depth", "top_name", how="left")
    # Prevent the only match in a cycle from counting as its own ancestor.
    distance = F.when(F.col("parent.top_name") != F.col("name"), F.col("parent.depth"))
    return _match_rates(
        joined, distance.alias("distance"), F.avg("score").alias("avg_score")
    )


def _match_rates(
    comments: DataFrame, group_key: Column, *extra_aggs: Column
) -> DataFrame:
    n_comments = F.count("*")
    n_matches = F.count_if("is_match")
    return comments.groupBy(group_key).agg(
        n_comments.alias("n_comments"),
        n_matches.alias("n_matches"),
        (n_matches / n_comments).alias("rate"),
        *extra_aggs,
    )
