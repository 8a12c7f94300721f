"""The keyword depth study and its stages. See ``operators.walks`` for the traversal rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.jobs.archive import ARCHIVE_YEARS
from threadmill.jobs.keyword_depth import write_depth_study, write_keyword_depth
from threadmill.operators import walks
from threadmill.operators.word_lists import WordLists
from threadmill.plans.sql_parts import (
    DECODED,
    HAS_WORD,
    IS_MATCH,
    LINKS,
    SINGLE_LINE,
    WALK_TOTALS,
    WALKS,
    WORDS,
    YEAR,
)
from threadmill.sources.dumps import as_dump_files
from threadmill.sources.scratch import new_scratch_path, create_snapshot
from threadmill.sources.tables import ForumTables


def keyword_thread_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the depth histogram from the raw comment dumps, with summary stats on each row."""
    with as_dump_files(ForumTables(spark, tables_dir).comment_lines) as files:
        result = write_keyword_depth(spark, files, new_scratch_path(spark, "depth"))
    summary_row = result.summary.first()
    return result.histogram.withColumns(
        {
            field.name: F.lit(summary_row[field.name]).cast(field.dataType)
            for field in result.summary.drop("max_depth").schema
        }
    )


KEYWORD_THREAD_DEPTH_SQL = f"""
WITH RECURSIVE {DECODED},
links AS (
    SELECT '' AS study, name, min(parent_id) AS parent_id, bool_or({IS_MATCH}) AS is_match
    FROM decoded WHERE source = 'comments' AND name IS NOT NULL GROUP BY name
),
{WALKS}
SELECT * FROM histogram, (SELECT {WALK_TOTALS} FROM walks)
"""


def ancestor_walk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the depth, last comment and stop reason of the walk from each keyword match."""
    return _build_walks(spark, tables_dir).outcomes()


ANCESTOR_WALK_SQL = f"""
WITH RECURSIVE {LINKS}, {WALKS}
SELECT seed, stop_depth, last_name,
    CASE
        WHEN stop_depth IS NULL THEN 'truncated'
        WHEN parent_id IN (SELECT name FROM links) THEN 'visited'
        ELSE 'top'
    END AS outcome
FROM walks JOIN links ON name = last_name
"""


def exclude_visited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the steps of each walk, excluding those that reach an already visited comment."""
    return _build_walks(spark, tables_dir).trail.select("seed", "step", "name")


EXCLUDE_VISITED_SQL = (
    f"WITH RECURSIVE {LINKS}, {WALKS} SELECT seed, step, name FROM trail"
)


def union_visited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the final visited set, with the step at which each comment was first reached."""
    return _build_walks(spark, tables_dir).visited


UNION_VISITED_SQL = (
    f"WITH RECURSIVE {LINKS}, {WALKS} SELECT DISTINCT name, step FROM trail"
)


def frontier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count active walks, frontier comments and cumulative visited comments after each step."""
    return _build_walks(spark, tables_dir).frontier().withColumnRenamed("step", "round")


FRONTIER_COUNTS_SQL = f"""
WITH RECURSIVE {LINKS}, {WALKS}
SELECT steps.number::INTEGER AS round, count(seed) AS n_walks, count(DISTINCT name) AS n_comments,
    (sum(count(DISTINCT name)) OVER (ORDER BY steps.number))::BIGINT AS n_visited
FROM range(101) AS steps(number) LEFT JOIN trail ON step = steps.number
WHERE steps.number <= (SELECT coalesce(max(step) + 1, 0) FROM trail) GROUP BY steps.number
"""


def depth_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the walks that stop at each depth, using the parsed comments."""
    return walks.histogram(_build_walks(spark, tables_dir).depth_counts())


DEPTH_HISTOGRAM_SQL = f"WITH RECURSIVE {LINKS}, {WALKS} SELECT * FROM histogram"


def mean_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of keyword matches and their mean and maximum walk depth."""
    return walks.summary(_build_walks(spark, tables_dir).depth_counts())


MEAN_DEPTH_SQL = f"""
WITH RECURSIVE {LINKS}, {WALKS} SELECT {WALK_TOTALS}, max(stop_depth) AS max_depth FROM walks
"""


def sink_depth_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the parsed comments' depth histogram and summary as JSON, and return the summary."""
    comments = ForumTables(spark, tables_dir).comments
    return write_depth_study(
        comments, new_scratch_path(spark, "depth"), file_format="json"
    ).summary


SINK_DEPTH_SUMMARY_SQL = MEAN_DEPTH_SQL


def keyword_depth_by_match_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare keyword depth with and without matches in multiline comments."""
    return walks.depth_by_match_mode(ForumTables(spark, tables_dir).comments)


KEYWORD_DEPTH_BY_MATCH_MODE_SQL = f"""
WITH RECURSIVE modes(study) AS (VALUES ('single_line'), ('whole_body')),
links AS (
    SELECT study, name, min(parent_id) AS parent_id,
        bool_or(if(study = 'whole_body', {HAS_WORD}, {IS_MATCH})) AS is_match
    FROM forum_comments, modes GROUP BY study, name
),
{WALKS}
SELECT study AS mode, {WALK_TOTALS}, max(stop_depth) AS max_depth
FROM modes LEFT JOIN walks USING (study) GROUP BY study
"""


def keyword_depth_by_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run an independent depth study for each word list."""
    tables = ForumTables(spark, tables_dir)
    return walks.depth_by_list(tables.comments, WordLists.prepare(tables.keyword_lists))


KEYWORD_DEPTH_BY_LIST_SQL = f"""
WITH RECURSIVE {WORDS},
links AS (
    SELECT list_name AS study, name, min(parent_id) AS parent_id,
        bool_or(contains(lower(body), word) AND {SINGLE_LINE}) AS is_match
    FROM forum_comments, words GROUP BY list_name, name
),
{WALKS}
SELECT list_name, {WALK_TOTALS}
FROM (SELECT DISTINCT list_name FROM words) LEFT JOIN walks ON study = list_name GROUP BY list_name
"""


def keyword_depth_by_community(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute keyword match counts and mean depth per community."""
    return walks.depth_by_community(ForumTables(spark, tables_dir).comments)


KEYWORD_DEPTH_BY_COMMUNITY_SQL = f"""
WITH RECURSIVE {LINKS}, {WALKS}
SELECT subreddit, count(*) AS n_comments, {WALK_TOTALS}
FROM links LEFT JOIN walks ON seed = name GROUP BY subreddit
"""


def keyword_depth_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run an independent depth study for each year from 2006 to 2015."""
    return walks.depth_by_year(ForumTables(spark, tables_dir).comments, ARCHIVE_YEARS)


KEYWORD_DEPTH_BY_YEAR_SQL = f"""
WITH RECURSIVE links AS (
    SELECT {YEAR} AS study, name, min(parent_id) AS parent_id, bool_or({IS_MATCH}) AS is_match
    FROM forum_comments WHERE study BETWEEN 2006 AND 2015 GROUP BY ALL
),
{WALKS}
SELECT links.study AS year, count(*) AS n_comments, {WALK_TOTALS}
FROM links LEFT JOIN walks ON walks.study = links.study AND seed = name GROUP BY links.study
"""


def keyword_context_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the chain of up to 100 ancestor comments for each keyword match."""
    return walks.context_paths(ForumTables(spark, tables_dir).comments)


KEYWORD_CONTEXT_PATHS_SQL = f"""
WITH RECURSIVE {LINKS}, {WALKS}
SELECT seed, min(step) AS step, name, is_match FROM paths JOIN links USING (name) GROUP BY ALL
"""


def _build_walks(spark: SparkSession, tables_dir: str) -> walks.Walks:
    links = walks.keyword_links(ForumTables(spark, tables_dir).comments)
    return walks.Walks.from_matches(create_snapshot(links))
