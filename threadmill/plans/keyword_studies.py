"""Queries for keyword matching and match rate analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.keywords import has_keyword
from threadmill.operators import keyword_rates, keyword_threads
from threadmill.operators.related_words import related_words
from threadmill.operators.word_lists import WordLists, count_list_matches
from threadmill.plans.sql_parts import (
    HAS_WORD,
    IS_MATCH,
    LINKS,
    SINGLE_LINE,
    TOPS,
    WORDS,
    latest_fetch_sql,
)
from threadmill.sources.tables import ForumTables

_FLAGGED = f"flagged AS (SELECT *, {IS_MATCH} AS is_match FROM {latest_fetch_sql('forum_comments')})"
_THREADS = f"""{_FLAGGED},
members AS (
    SELECT *,
        row_number() OVER (PARTITION BY link_id ORDER BY created_utc NULLS LAST, name) AS number
    FROM flagged WHERE link_id IS NOT NULL
),
threads AS (
    SELECT link_id, count(*) AS size, count(*) FILTER (is_match) AS n_matches,
        min(number) FILTER (is_match) AS first_position
    FROM members GROUP BY link_id
)"""
_MATCH_RATE = """count(*) AS n_comments, count(*) FILTER (is_match) AS n_matches,
    avg(is_match::INTEGER) AS rate"""


def keyword_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag keyword matches for each fetched comment in single-line and whole-body modes."""
    return ForumTables(spark, tables_dir).comments.select(
        "name",
        has_keyword(F.col("body")).alias("single_line"),
        has_keyword(F.col("body"), single_line=False).alias("whole_body"),
    )


KEYWORD_FLAG_SQL = f"""
SELECT name, {IS_MATCH} AS single_line, {HAS_WORD} AS whole_body FROM forum_comments
"""


def filter_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the fetched comments with a single-line body that contains a keyword."""
    comments = ForumTables(spark, tables_dir).comments
    return comments.filter(has_keyword(F.col("body"))).select(
        "name", "parent_id", "body"
    )


FILTER_KEYWORDS_SQL = (
    f"SELECT name, parent_id, body FROM forum_comments WHERE {IS_MATCH}"
)


def keyword_list_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag comments with each word list they match, and flag single-line bodies."""
    tables = ForumTables(spark, tables_dir)
    return count_list_matches(tables.comments, WordLists.prepare(tables.keyword_lists))


KEYWORD_LIST_MATCHES_SQL = f"""
WITH {WORDS}
SELECT list_name, name, count(*)::INTEGER AS n_words, {SINGLE_LINE} AS single_line
FROM {latest_fetch_sql("forum_comments")} JOIN words ON contains(lower(body), word) GROUP BY ALL
"""


def suggest_related_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest the 10 new words most similar in usage to the words in each list."""
    tables = ForumTables(spark, tables_dir)
    return related_words(tables.comments, WordLists.prepare(tables.keyword_lists))


def suggest_topical_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest related keywords from the topical comments, which have no thread or author."""
    tables = ForumTables(spark, tables_dir)
    return related_words(
        tables.read("topical_comments"), WordLists.prepare(tables.keyword_lists)
    )


def keyword_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the monthly keyword match rate and a trailing 12-month rate."""
    return keyword_rates.monthly_trend(ForumTables(spark, tables_dir).comments)


KEYWORD_MONTHLY_TREND_SQL = f"""
WITH {_FLAGGED},
months AS (
    SELECT date_trunc('month', epoch_ms(created_utc * 1000)) AS first_day, {_MATCH_RATE}
    FROM flagged WHERE created_utc IS NOT NULL GROUP BY ALL
)
SELECT strftime(first_day, '%Y-%m') AS month, n_comments, n_matches, rate,
    sum(n_matches) OVER recent / sum(n_comments) OVER recent AS rate_12m
FROM months WINDOW recent AS (ORDER BY first_day RANGE INTERVAL 11 MONTHS PRECEDING)
"""


def keyword_rate_by_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the keyword match rate by comment depth, measured from the thread root."""
    return keyword_rates.rate_by_depth(ForumTables(spark, tables_dir).comments)


KEYWORD_RATE_BY_DEPTH_SQL = f"""
WITH RECURSIVE {LINKS}, {TOPS}
SELECT depth, {_MATCH_RATE}
FROM links LEFT JOIN (FROM tops WHERE starts_with(root, 't3_')) USING (name) GROUP BY depth
"""


def keyword_spread_by_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the keyword match rate by distance from the nearest matching ancestor."""
    return keyword_rates.rate_by_distance(ForumTables(spark, tables_dir).comments)


KEYWORD_SPREAD_BY_DISTANCE_SQL = f"""
WITH RECURSIVE {_FLAGGED},
below AS (
    SELECT name, name AS origin, 0 AS distance, true AS goes_on FROM flagged WHERE is_match
    UNION ALL
    SELECT reply.name, origin, distance + 1, NOT reply.is_match
    FROM below JOIN flagged AS reply ON reply.parent_id = below.name WHERE goes_on
)
SELECT distance, {_MATCH_RATE}, avg(score) AS avg_score
FROM flagged LEFT JOIN (FROM below WHERE name <> origin) USING (name) GROUP BY distance
"""


def keyword_rate_by_thread_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the share of threads with a keyword to that expected by chance, by thread size."""
    return keyword_threads.rate_by_thread_size(ForumTables(spark, tables_dir).comments)


KEYWORD_RATE_BY_THREAD_SIZE_SQL = f"""
WITH {_THREADS}
SELECT pow(2, floor(log2(size)))::BIGINT AS size_from, count(*) AS n_threads,
    count(first_position) AS n_with_match, count(first_position) / count(*) AS share,
    avg(1 - pow(1 - (SELECT sum(n_matches) / sum(size) FROM threads), size)) AS chance_share
FROM threads GROUP BY size_from
"""


def first_keyword_in_thread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each thread's first keyword match, its position and the seconds since submission."""
    tables = ForumTables(spark, tables_dir)
    return keyword_threads.time_to_first_keyword(tables.comments, tables.submissions)


FIRST_KEYWORD_IN_THREAD_SQL = f"""
WITH {_THREADS}
SELECT link_id, members.name AS first_name, first_position, size AS n_comments, n_matches,
    members.created_utc - submission.created_utc AS seconds_to_first
FROM threads JOIN members USING (link_id)
LEFT JOIN {latest_fetch_sql("forum_submissions")} AS submission ON submission.name = link_id
WHERE number = first_position
"""


def keyword_survival_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the probability that a thread has a keyword by its kth comment (Kaplan-Meier)."""
    return keyword_threads.survival_curve(ForumTables(spark, tables_dir).comments)


KEYWORD_SURVIVAL_CURVE_SQL = f"""
WITH {_THREADS},
events AS (
    SELECT position, count(*) AS n_at_risk, count(*) FILTER (first_position = position) AS n_first
    FROM (SELECT DISTINCT first_position AS position FROM threads)
    JOIN threads ON coalesce(first_position, size) >= position GROUP BY position
)
SELECT *, 1 - product(1 - n_first / n_at_risk) OVER (ORDER BY position) AS probability FROM events
"""


def keyword_odds_by_thread_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model the probability that a thread contains a keyword as a function of thread size."""
    return keyword_threads.odds_by_thread_size(ForumTables(spark, tables_dir).comments)
