"""Backfill each stream from the tables, with intermediate restarts, and return its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadmill.operators.dictionaries import union_authors_and_communities
from threadmill.operators.training import AlsSettings
from threadmill.operators.word_lists import WordLists
from threadmill.plans.sql_parts import (
    DECODED,
    HOUR,
    IS_MATCH,
    LINKS,
    POSTS,
    RANKED,
    SCORE_TOTALS,
    WALKS,
    WEIGHT,
    YEAR,
)
from threadmill.session import with_settings
from threadmill.sizing import SHUFFLE_PARTITIONS_SETTING, estimate_partition_count
from threadmill.sources.scratch import new_scratch_path, scratch_scope
from threadmill.sources.tables import ForumTables
from threadmill.streaming.archive import StreamingArchive
from threadmill.streaming.backfill import backfill
from threadmill.streaming.events import FirstHourReplies, KeywordAlerts
from threadmill.streaming.keyword_depth import StreamingKeywordDepth
from threadmill.streaming.model_refresh import StreamingModel
from threadmill.streaming.outbox import RequestOutbox
from threadmill.streaming.totals import (
    StreamingHourlyProfile,
    StreamingKeywordCounts,
    StreamingRatings,
)


def stream_hourly_score_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incrementally update the hourly score profile from a stream of raw submission lines."""
    pipeline = StreamingHourlyProfile(spark, new_scratch_path(spark, "stream"))
    _run_backfill(
        pipeline.start,
        ForumTables(spark, tables_dir).submission_lines,
        order_by="line_id",
    )
    return pipeline.read()


STREAM_HOURLY_SCORE_PROFILE_SQL = f"""
WITH {DECODED}
SELECT {HOUR} AS hour, {SCORE_TOTALS}
FROM decoded WHERE source = 'submissions' AND created_utc IS NOT NULL AND score IS NOT NULL
GROUP BY ALL
"""


def stream_yearly_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive streamed submission lines from 2006 to 2015 exactly once, partitioned by year."""
    pipeline = StreamingArchive(spark, new_scratch_path(spark, "stream"))
    _run_backfill(
        pipeline.start,
        ForumTables(spark, tables_dir).submission_lines,
        order_by="line_id",
    )
    return pipeline.read()


STREAM_YEARLY_ARCHIVE_SQL = f"""
WITH {DECODED}
SELECT {YEAR} AS year, line FROM decoded WHERE source = 'submissions' AND year BETWEEN 2006 AND 2015
"""


def stream_rating_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert ratings from the comment and submission streams."""
    tables = ForumTables(spark, tables_dir)
    pipeline = StreamingRatings(spark, new_scratch_path(spark, "stream"))
    _run_backfill(pipeline.start, *_drop_text_columns(tables))
    return pipeline.read()


STREAM_RATING_UPSERT_SQL = f"""
WITH {POSTS}
SELECT author, subreddit, sum({WEIGHT})::BIGINT AS rating, count(*) AS n_rows,
    max(created_utc) AS last_active_utc
FROM posts WHERE author IS NOT NULL AND subreddit IS NOT NULL GROUP BY ALL
"""


def stream_keyword_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count keyword comments per day and community, updating past days as late data arrives."""
    pipeline = StreamingKeywordCounts(spark, new_scratch_path(spark, "stream"))
    _run_backfill(pipeline.start, ForumTables(spark, tables_dir).comments)
    return pipeline.read()


STREAM_KEYWORD_DAILY_COUNTS_SQL = f"""
SELECT floor(created_utc / 86400)::BIGINT * 86400 AS day_start, subreddit, count(*) AS n_rows,
    count(*) FILTER ({IS_MATCH}) AS n_matches
FROM forum_comments WHERE created_utc IS NOT NULL GROUP BY ALL
"""


def stream_keyword_thread_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update the keyword depth histogram, handling replies that arrive before their parents."""
    pipeline = StreamingKeywordDepth(spark, new_scratch_path(spark, "stream"))
    _run_backfill(pipeline.start, ForumTables(spark, tables_dir).comments)
    return pipeline.read()


STREAM_KEYWORD_THREAD_DEPTH_SQL = f"""
WITH RECURSIVE {LINKS}, {WALKS} SELECT * FROM histogram WHERE n > 0
"""


def stream_keyword_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emit one alert per word list and matching comment, deduplicating repeated fetches."""
    tables = ForumTables(spark, tables_dir)
    word_lists = WordLists.prepare(tables.keyword_lists)
    pipeline = KeywordAlerts(spark, new_scratch_path(spark, "stream"), word_lists)
    _run_backfill(pipeline.start, tables.comments)
    return pipeline.read()


def stream_first_hour_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join streamed submissions to the streamed comments posted within their first hour."""
    tables = ForumTables(spark, tables_dir)
    pipeline = FirstHourReplies(spark, new_scratch_path(spark, "stream"))
    _run_backfill(pipeline.start, *_drop_text_columns(tables))
    return pipeline.read()


STREAM_FIRST_HOUR_REPLIES_SQL = """
SELECT DISTINCT link_id, reply.name, reply.created_utc - submission.created_utc AS delay_seconds
FROM forum_comments AS reply JOIN forum_submissions AS submission ON submission.name = link_id
WHERE delay_seconds BETWEEN 0 AND 3600
"""


def stream_recommend_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one outbox message per distinct request the saved model can serve."""
    tables = ForumTables(spark, tables_dir)
    pipeline = RequestOutbox(spark, new_scratch_path(spark, "stream"), tables.model)
    _run_backfill(pipeline.start, tables.requests, order_by="requested_utc")
    return pipeline.read()


STREAM_RECOMMEND_REQUESTS_SQL = f"""
WITH {RANKED}
SELECT DISTINCT author, email, n, string_agg(subreddit, ',' ORDER BY position) AS communities
FROM answers WHERE contains(email, '@') GROUP BY request_id, author, email, n
"""


def stream_model_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit the saved model on streamed posts and return all of its factors."""
    tables = ForumTables(spark, tables_dir)
    settings = AlsSettings(rank=tables.model.rank())
    pipeline = StreamingModel(
        spark, new_scratch_path(spark, "stream"), tables.model, settings
    )
    _run_backfill(pipeline.start, *_drop_text_columns(tables))
    factors = F.posexplode("features").alias("dim", "factor")
    factor_vectors = union_authors_and_communities(
        pipeline.authors(), pipeline.communities()
    )
    return factor_vectors.select("kind", "value", factors, "n_ratings")


def _run_backfill(
    start: Callable[..., StreamingQuery],
    *tables: DataFrame,
    order_by: str = "retrieved_on",
) -> None:
    spark = tables[0].sparkSession

    def start_with_estimated_partitions(*streams: DataFrame) -> StreamingQuery:
        # The input is bounded, so the state partition count needs no headroom for growth.
        shuffle_settings = {
            SHUFFLE_PARTITIONS_SETTING: str(estimate_partition_count(*tables))
        }
        return start(*[with_settings(stream, shuffle_settings) for stream in streams])

    with scratch_scope(spark):
        backfill(
            start_with_estimated_partitions,
            {new_scratch_path(spark, "inbox"): table for table in tables},
            order_by,
        )


def _drop_text_columns(tables: ForumTables) -> tuple[DataFrame, DataFrame]:
    return tables.comments.drop("body"), tables.submissions.drop("title", "selftext")
