"""Recommendations from a factor model, for all its authors or for a table of requests.

A request has an ``author``, the number ``n`` of communities to recommend, and any other columns
that identify it. Authors are matched exactly, without normalization.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.labels import report_entry, report_header
from threadmill.operators.ordering import with_position
from threadmill.operators.ratings import memberships
from threadmill.operators.scoring import Catalog, rank_top_items, explode_matches
from threadmill.operators.skew import lookup_join
from threadmill.operators.timing import best_hours
from threadmill.operators.vector_search import CellSearch, ExactSearch
from threadmill.sources.models import FactorModel
from threadmill.sources.scratch import materialize, create_snapshot


def top_communities(
    model: FactorModel, n: int = 10, approximate: bool = False
) -> DataFrame:
    """Return ``(author, position, subreddit, score)`` per known author, including seen items."""
    search = CellSearch if approximate else ExactSearch
    return explode_matches(
        rank_top_items(model.authors, model.communities, n, search=search)
    )


def unseen_communities(model: FactorModel, posts: DataFrame, n: int = 10) -> DataFrame:
    """Like :func:`top_communities`, but exclude communities the author has already posted in."""
    return explode_matches(
        rank_top_items(model.authors, model.communities, n, exclude=memberships(posts))
    )


def likely_members(model: FactorModel, posts: DataFrame, n: int = 20) -> DataFrame:
    """Return ``(subreddit, position, author, score)`` for the top authors with no posts there."""
    # The catalog here is the authors table, which grows with the data, so disable broadcasting.
    rankings = rank_top_items(
        model.communities,
        model.authors,
        n,
        exclude=memberships(posts),
        max_broadcast_items=0,
    )
    return explode_matches(rankings)


def with_author_id(
    requests: DataFrame, model: FactorModel, how: str = "inner"
) -> DataFrame:
    """Add the ``author_id`` and a ``has_factors`` flag to each request."""
    factor_flags = model.author_factors.select(
        "author_id", F.lit(True).alias("has_factors")
    )
    lookup = model.author_ids.join(factor_flags, "author_id", "left").fillna(
        {"has_factors": False}
    )
    return lookup_join(requests, lookup, "author", how=how)


def with_request_status(requests: DataFrame, model: FactorModel) -> DataFrame:
    """Add ``author_id`` and ``status`` (``ok`` or the rejection reason) to every request."""
    status = (
        F.when(F.isnull("author"), "no_author")
        .when(F.isnull("author_id"), "unknown_author")
        .when(~F.col("has_factors"), "no_factors")
        .when(F.isnull("n") | (F.col("n") < 1), "bad_n")
        .otherwise("ok")
    )
    resolved = with_author_id(requests, model, "left")
    return resolved.select(*requests.columns, "author_id", status.alias("status"))


def build_recommendation_lists(
    requests: DataFrame, model: FactorModel, communities: Catalog | None = None
) -> DataFrame:
    """Return each valid request with its ``matches``: communities and scores, highest first.

    For repeated calls, prepare the model's ``communities`` catalog once and pass it in.
    """
    queries = lookup_join(requests, model.authors, "author").select(
        *requests.columns, "features"
    )
    return rank_top_items(queries, communities or model.communities, F.col("n"))


def answer_requests(requests: DataFrame, model: FactorModel) -> DataFrame:
    """Explode :func:`build_recommendation_lists` into ``position``, ``subreddit`` and ``score``."""
    return explode_matches(build_recommendation_lists(requests, model))


def format_text_reports(recommendations: DataFrame) -> DataFrame:
    """Format each :func:`build_recommendation_lists` row as a ``report`` of LF-terminated lines."""
    entries = F.transform(
        "matches.subreddit", lambda name, position: report_entry(position, name)
    )
    report = F.concat_ws("\n", report_header(F.col("author")), entries, F.lit(""))
    return recommendations.withColumn("report", report).drop("matches")


def posting_plans(
    requests: DataFrame, model: FactorModel, submissions: DataFrame
) -> DataFrame:
    """Enrich :func:`answer_requests` with each community's ``best_hour`` and ``hour_avg_score``."""
    hours = best_hours(submissions).select(
        "subreddit", "best_hour", F.col("avg_score").alias("hour_avg_score")
    )
    recommendations = materialize(answer_requests(requests, model))
    return lookup_join(recommendations, materialize(hours), "subreddit", how="left")


def popular_fallback(
    requests: DataFrame, model: FactorModel, posts: DataFrame
) -> DataFrame:
    """Recommend the communities with the most authors for cold-start requests."""
    author_counts = (
        posts.filter(F.isnotnull("subreddit"))
        .groupBy("subreddit")
        .agg(F.count_distinct("author").alias("n_authors"))
    )
    ranking = create_snapshot(
        with_position(author_counts, [F.desc("n_authors"), "subreddit"])
    )
    is_cold_start = F.col("status").isin("no_author", "unknown_author", "no_factors")
    last_position = F.least("n", F.lit(ranking.n_rows)) - 1
    request_positions = materialize(
        with_request_status(requests, model)
        .filter(is_cold_start & (F.col("n") > 0) & (last_position >= 0))
        .select(
            *requests.columns,
            F.explode(F.sequence(F.lit(0), last_position)).alias("position")
        )
    )
    return lookup_join(request_positions, ranking.rows.drop("group_total"), "position")
