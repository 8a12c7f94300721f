"""Activity ratings and the ID dictionaries used to encode them as training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.posts import activity_weight, post_kind
from threadmill.jobs.merge import StoredRatings
from threadmill.operators import ratings
from threadmill.operators.dictionaries import (
    build_dictionary,
    distinct_values,
    encode,
    extend_dictionary,
    union_authors_and_communities,
)
from threadmill.plans.sql_parts import DECODED, POSTS, RATINGS, WEIGHT, YEAR
from threadmill.sources.results import write_result
from threadmill.sources.scratch import new_scratch_path
from threadmill.sources.tables import ForumTables


def reshape_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union comments and submissions on their shared columns."""
    return ForumTables(spark, tables_dir).posts.drop("retrieved_on")


RESHAPE_COLUMNS_SQL = f"WITH {POSTS} SELECT * FROM posts"


def post_kind_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each post's kind and its weight in the author's rating."""
    name = F.col("name")
    return ForumTables(spark, tables_dir).posts.select(
        name, post_kind(name).alias("kind"), activity_weight(name).alias("weight")
    )


POST_KIND_WEIGHT_SQL = f"""
WITH {POSTS}
SELECT name, ['other', 'comment', 'submission'][{WEIGHT} + 1] AS kind, {WEIGHT} AS weight FROM posts
"""


def activity_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute ratings as weighted post counts per author and community."""
    return ratings.activity_ratings(ForumTables(spark, tables_dir).posts)


ACTIVITY_TOTALS_SQL = f"WITH {RATINGS} SELECT * FROM ratings"


def merge_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return comment, submission and combined activity totals, including null keys."""
    return ratings.totals_by_source(ForumTables(spark, tables_dir).posts)


MERGE_ACTIVITY_SQL = f"""
WITH
c AS (SELECT author, subreddit, sum({WEIGHT})::BIGINT AS total FROM forum_comments GROUP BY ALL),
s AS (SELECT author, subreddit, sum({WEIGHT})::BIGINT AS total FROM forum_submissions GROUP BY ALL)
SELECT coalesce(c.author, s.author) AS author, coalesce(c.subreddit, s.subreddit) AS subreddit,
    c.total AS comment_total, s.total AS submission_total,
    coalesce(c.total, 0) + coalesce(s.total, 0) AS rating
FROM c FULL JOIN s
    ON c.author IS NOT DISTINCT FROM s.author AND c.subreddit IS NOT DISTINCT FROM s.subreddit
"""


def null_safe_add(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum each author's activity across communities, counting a missing post kind as zero."""
    return ratings.totals_by_source(ForumTables(spark, tables_dir).posts, by=["author"])


NULL_SAFE_ADD_SQL = f"""
SELECT author, sum(comment_total)::BIGINT AS comment_total,
    sum(submission_total)::BIGINT AS submission_total, sum(rating)::BIGINT AS rating
FROM ({MERGE_ACTIVITY_SQL}) GROUP BY author
"""


def merge_new_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge previously uncounted posts from the raw dumps into the stored ratings."""
    tables = ForumTables(spark, tables_dir)
    target = StoredRatings(spark, new_scratch_path(spark, "ratings"))
    target.create(tables.posts)
    target.merge(tables.lines)
    return target.read()


MERGE_NEW_ACTIVITY_SQL = f"""
WITH {RATINGS}, {DECODED},
gains AS (
    SELECT author, subreddit, count(*) AS n_lines, sum({WEIGHT})::BIGINT AS gain
    FROM decoded ANTI JOIN posts USING (name)
    WHERE name IS NOT NULL AND author IS NOT NULL AND subreddit IS NOT NULL GROUP BY ALL
)
SELECT author, subreddit, ratings.rating AS rating_before, coalesce(n_lines, 0) AS n_new_lines,
    coalesce(ratings.rating, 0) + coalesce(gain, 0) AS rating
FROM ratings FULL JOIN gains USING (author, subreddit)
"""


def community_year_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each community's yearly activity, author counts and rank to track growth."""
    return ratings.yearly_activity(ForumTables(spark, tables_dir).posts)


COMMUNITY_YEAR_ACTIVITY_SQL = f"""
WITH {POSTS},
dated AS (
    SELECT *, {YEAR} AS year, min({YEAR}) OVER (PARTITION BY subreddit, author) AS first_year
    FROM posts WHERE subreddit IS NOT NULL AND created_utc IS NOT NULL
)
SELECT subreddit, year, count(*) FILTER (name[:3] = 't1_') AS n_comments,
    count(*) FILTER (name[:3] = 't3_') AS n_submissions, n_comments + 2 * n_submissions AS rating,
    count(DISTINCT author) AS n_authors,
    count(DISTINCT author) FILTER (year = first_year) AS n_new_authors,
    (rank() OVER (PARTITION BY year ORDER BY rating DESC))::INTEGER AS year_rank
FROM dated GROUP BY subreddit, year
"""


def rating_core(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the k-core in which every author and community has at least three ratings."""
    return ratings.k_core(
        ratings.activity_ratings(ForumTables(spark, tables_dir).posts)
    )


def distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the distinct authors and communities that have at least one post."""
    posts = ForumTables(spark, tables_dir).posts
    return union_authors_and_communities(
        *[distinct_values(posts, column) for column in ratings.PAIR]
    )


DISTINCT_KEYS_SQL = f"""
WITH {POSTS}
SELECT 'author' AS kind, author AS value FROM posts WHERE author IS NOT NULL
UNION SELECT 'subreddit', subreddit FROM posts WHERE subreddit IS NOT NULL
"""


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the author and community ID dictionaries from the posts."""
    posts = ForumTables(spark, tables_dir).posts
    out_dir = new_scratch_path(spark, "dictionaries")

    def write_ids(column: str) -> DataFrame:
        return write_result(build_dictionary(posts, column), f"{out_dir}/{column}")

    return union_authors_and_communities(write_ids("author"), write_ids("subreddit"))


def extend_saved_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extend the saved ID dictionaries with new authors and communities, and write the result."""
    tables = ForumTables(spark, tables_dir)
    model = tables.model
    out_dir = new_scratch_path(spark, "dictionaries")

    def write_ids(saved: DataFrame, column: str) -> DataFrame:
        return write_result(
            extend_dictionary(saved, tables.posts, column), f"{out_dir}/{column}"
        )

    all_ids = union_authors_and_communities(
        write_ids(model.author_ids, "author"),
        write_ids(model.community_ids, "subreddit"),
    )
    saved_id = F.when(~F.col("is_new"), F.col("id")).alias("saved_id")
    return all_ids.select("kind", "value", saved_id, "id")


def encode_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode ratings as integer triples, dropping keys missing from the saved dictionaries."""
    tables = ForumTables(spark, tables_dir)
    model = tables.model
    return encode(
        ratings.materialize_ratings(tables.posts), model.author_ids, model.community_ids
    )


ENCODE_RATINGS_SQL = f"""
WITH {RATINGS}
SELECT author_id, subreddit_id, rating
FROM ratings JOIN saved_author_ids USING (author) JOIN saved_community_ids USING (subreddit)
"""
