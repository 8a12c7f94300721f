"""Recommendation queries based on the saved model or on item-item similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.labels import report_entry, report_header
from threadmill.jobs.recommender import write_reports
from threadmill.operators import recommendations, similarity
from threadmill.operators.dictionaries import decode
from threadmill.operators.ratings import materialize_ratings
from threadmill.operators.scoring import rank_top_items, explode_matches
from threadmill.plans.sql_parts import BEST_HOURS, POSTS, RANKED, RATINGS, SCORES
from threadmill.sources.results import write_result
from threadmill.sources.scratch import materialize, new_scratch_path
from threadmill.sources.tables import ForumTables

_NEIGHBORS = f"""{RATINGS},
norms AS (SELECT subreddit, sqrt(sum(rating * rating)) AS norm FROM ratings GROUP BY ALL),
cells AS (FROM ratings JOIN norms USING (subreddit) WHERE rating > 0),
cosines AS (
    SELECT a.subreddit, b.subreddit AS neighbor, count(*) AS n_shared,
        sum(a.rating * b.rating) / any_value(a.norm * b.norm) AS similarity
    FROM cells AS a JOIN cells AS b ON a.author = b.author AND a.subreddit <> b.subreddit
    GROUP BY ALL
),
neighbors AS (
    SELECT *, row_number() OVER (
        PARTITION BY subreddit ORDER BY round(similarity, 9) DESC, neighbor
    )::INTEGER - 1 AS position
    FROM cosines
)"""


def lookup_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up the saved author ID for each request, dropping requests with no match."""
    tables = ForumTables(spark, tables_dir)
    matched_requests = recommendations.with_author_id(
        _select_requests(tables), tables.model
    )
    return matched_requests.select("request_id", "author", "author_id")


LOOKUP_AUTHOR_SQL = """
SELECT request_id, author, author_id
FROM recommendation_requests JOIN saved_author_ids USING (author)
"""


def resolve_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate each request against the saved model, returning ``ok`` or a failure reason."""
    tables = ForumTables(spark, tables_dir)
    return recommendations.with_request_status(
        _select_requests(tables), tables.model
    ).drop("n")


RESOLVE_REQUESTS_SQL = """
SELECT request_id, author, author_id,
    CASE
        WHEN author IS NULL THEN 'no_author'
        WHEN author_id IS NULL THEN 'unknown_author'
        WHEN features IS NULL THEN 'no_factors'
        WHEN n IS NULL OR n < 1 THEN 'bad_n'
        ELSE 'ok'
    END AS status
FROM recommendation_requests
LEFT JOIN saved_author_ids USING (author) LEFT JOIN saved_author_factors USING (author_id)
"""


def decode_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each author's top 10 communities using IDs only, then decode the IDs to names."""
    model = ForumTables(spark, tables_dir).model
    ranked_ids = materialize(
        explode_matches(
            rank_top_items(model.author_factors, model.community_factors, 10)
        )
    )
    return decode(ranked_ids, model.author_ids, model.community_ids)


DECODE_COMMUNITIES_SQL = """
WITH by_id AS (
    SELECT author_id, subreddit_id,
        list_dot_product(a.features::DOUBLE[], c.features::DOUBLE[]) AS score,
        row_number() OVER (PARTITION BY author_id ORDER BY score DESC, subreddit_id) AS number
    FROM saved_author_factors AS a, saved_community_factors AS c QUALIFY number <= 10
)
SELECT author, subreddit, number::INTEGER - 1 AS position, score
FROM by_id JOIN saved_author_ids USING (author_id) JOIN saved_community_ids USING (subreddit_id)
"""


def top_n_by_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 10 communities for each author in the saved model."""
    return recommendations.top_communities(ForumTables(spark, tables_dir).model)


TOP_N_BY_FACTORS_SQL = f"""
WITH {RANKED} SELECT author, position, subreddit, score FROM ranked WHERE position < 10
"""


def number_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one ranked list per requesting author, limited to their largest requested ``n``."""
    tables = ForumTables(spark, tables_dir)
    max_n_per_author = tables.requests.groupBy("author").agg(F.max("n").alias("n"))
    return recommendations.answer_requests(max_n_per_author, tables.model).drop("n")


NUMBER_RECOMMENDATIONS_SQL = f"""
WITH {RANKED} SELECT DISTINCT author, position, subreddit, score FROM answers
"""


def recommend_for_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the saved model's recommendations for each request to a table and return it."""
    tables = ForumTables(spark, tables_dir)
    recs = recommendations.answer_requests(
        _select_requests(tables, "email"), tables.model
    )
    columns = ["request_id", "position", "author", "email", "subreddit", "score"]
    return write_result(recs.select(*columns), new_scratch_path(spark, "answers"))


RECOMMEND_FOR_REQUESTS_SQL = f"""
WITH {RANKED} SELECT request_id, position, author, email, subreddit, score FROM answers
"""


def format_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format the report header and entry for each recommendation."""
    tables = ForumTables(spark, tables_dir)
    return recommendations.answer_requests(
        _select_requests(tables), tables.model
    ).select(
        "request_id",
        report_header(F.col("author")).alias("header"),
        report_entry(F.col("position"), F.col("subreddit")).alias("entry"),
    )


FORMAT_LABELS_SQL = f"""
WITH {RANKED}
SELECT request_id, 'Recommendations for /u/' || author || ':' AS header,
    position || ': /r/' || subreddit AS entry
FROM answers
"""


def recommendation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return a plain-text report for each request the saved model can serve."""
    tables = ForumTables(spark, tables_dir)
    return write_reports(
        _select_requests(tables), tables.model, new_scratch_path(spark, "reports")
    ).drop("n")


RECOMMENDATION_REPORT_SQL = f"""
WITH {RANKED}
SELECT request_id, author,
    'Recommendations for /u/' || author || ':' || chr(10)
        || string_agg(position || ': /r/' || subreddit || chr(10), '' ORDER BY position) AS report
FROM answers GROUP BY request_id, author
"""


def posting_plan_for_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each request's recommended communities with their best posting hours."""
    tables = ForumTables(spark, tables_dir)
    plans = recommendations.posting_plans(
        _select_requests(tables), tables.model, tables.submissions
    )
    return plans.select(
        "request_id", "position", "subreddit", "best_hour", "hour_avg_score"
    )


POSTING_PLAN_FOR_REQUESTS_SQL = f"""
WITH {RANKED}, {BEST_HOURS}
SELECT request_id, position, subreddit, best_hour, avg_score AS hour_avg_score
FROM answers LEFT JOIN best_hours USING (subreddit)
"""


def popular_fallback_for_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommend the most popular communities to cold-start requesters not in the saved model."""
    tables = ForumTables(spark, tables_dir)
    recs = recommendations.popular_fallback(
        _select_requests(tables), tables.model, tables.posts
    )
    return recs.select("request_id", "position", "subreddit", "n_authors")


POPULAR_FALLBACK_FOR_REQUESTS_SQL = f"""
WITH {POSTS}, {SCORES},
chart AS (
    SELECT subreddit, count(DISTINCT author) AS n_authors,
        row_number() OVER (ORDER BY n_authors DESC, subreddit)::INTEGER - 1 AS position
    FROM posts WHERE subreddit IS NOT NULL GROUP BY subreddit
)
SELECT request_id, position, subreddit, n_authors
FROM recommendation_requests ANTI JOIN authors USING (author) JOIN chart ON position < n
"""


def recommend_unseen_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 10 communities per known author, excluding those they have posted in."""
    tables = ForumTables(spark, tables_dir)
    return recommendations.unseen_communities(tables.model, tables.posts)


RECOMMEND_UNSEEN_COMMUNITIES_SQL = f"""
WITH {POSTS}, {SCORES}
SELECT author,
    row_number() OVER (PARTITION BY author ORDER BY score DESC, subreddit)::INTEGER - 1 AS position,
    subreddit, score
FROM scores ANTI JOIN posts USING (author, subreddit) QUALIFY position < 10
"""


def community_audience_by_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 20 authors per known community, excluding those who have posted in it."""
    tables = ForumTables(spark, tables_dir)
    return recommendations.likely_members(tables.model, tables.posts)


COMMUNITY_AUDIENCE_BY_FACTORS_SQL = f"""
WITH {POSTS}, {SCORES}
SELECT subreddit,
    row_number() OVER (PARTITION BY subreddit ORDER BY score DESC, author)::INTEGER - 1 AS position,
    author, score
FROM scores ANTI JOIN posts USING (author, subreddit) QUALIFY position < 20
"""


def similar_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each community's 10 nearest neighbors by cosine similarity of author ratings."""
    return similarity.nearest_communities(
        materialize_ratings(ForumTables(spark, tables_dir).posts)
    )


SIMILAR_COMMUNITIES_SQL = f"""
WITH {_NEIGHBORS}
SELECT subreddit, position, neighbor, similarity, n_shared FROM neighbors WHERE position < 10
"""


def neighbor_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommend up to 10 unseen communities per author by item-based collaborative filtering."""
    return similarity.recommend_by_neighbors(
        materialize_ratings(ForumTables(spark, tables_dir).posts)
    )


NEIGHBOR_RECOMMENDATIONS_SQL = f"""
WITH {_NEIGHBORS},
votes AS (
    SELECT author, neighbor AS subreddit, sum(rating * similarity) AS score
    FROM cells JOIN neighbors USING (subreddit) WHERE position < 20 GROUP BY author, neighbor
)
SELECT author,
    row_number() OVER (PARTITION BY author ORDER BY round(score, 9) DESC, subreddit)::INTEGER - 1
        AS position,
    subreddit, score
FROM votes ANTI JOIN ratings USING (author, subreddit) QUALIFY position < 10
"""


def _select_requests(tables: ForumTables, *extra_columns: str) -> DataFrame:
    return tables.requests.select("request_id", "author", "n", *extra_columns)
