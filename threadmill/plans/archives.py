"""Yearly archives of the raw dumps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions import epoch
from threadmill.jobs.archive import ARCHIVE_YEARS, DEFAULT_YEAR, archive_year
from threadmill.operators.decoding import decode_lines, filter_lines_by_year
from threadmill.operators.timing import rank_hours
from threadmill.plans.sql_parts import DECODED, HOUR, POSTS, YEAR
from threadmill.sources.archives import Archive
from threadmill.sources.dumps import as_dump_files
from threadmill.sources.scratch import new_scratch_path
from threadmill.sources.tables import ForumTables


def utc_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the UTC calendar year of each post."""
    year = epoch.utc_year(F.col("created_utc")).alias("year")
    return ForumTables(spark, tables_dir).posts.select("name", "created_utc", year)


UTC_YEAR_SQL = f"WITH {POSTS} SELECT name, created_utc, {YEAR} AS year FROM posts"


def filter_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter both dumps to 2006 and return each line's location and timestamp."""
    lines = filter_lines_by_year(ForumTables(spark, tables_dir).lines, [DEFAULT_YEAR])
    return lines.select("source", "line_id", "dump_file", "created_utc")


FILTER_YEAR_SQL = f"""
WITH {DECODED} SELECT source, line_id, dump_file, created_utc FROM decoded WHERE {YEAR} = 2006
"""


def yearly_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the 2006 submission lines from the dump files into a single gzip file."""
    path = new_scratch_path(spark, "archive")
    with as_dump_files(ForumTables(spark, tables_dir).submission_lines) as files:
        archive_year(spark, files, path)
    return Archive(spark, path).read()


YEARLY_ARCHIVE_SQL = f"""
WITH {DECODED}
SELECT {YEAR} AS year, line FROM decoded WHERE source = 'submissions' AND year = 2006
"""


def sink_year_gzip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the comment lines from 2006 to 2015 as gzip files partitioned by year."""
    return _write_archive(ForumTables(spark, tables_dir).comment_lines).read()


SINK_YEAR_GZIP_SQL = f"""
WITH {DECODED}
SELECT {YEAR} AS year, line FROM decoded WHERE source = 'comments' AND year BETWEEN 2006 AND 2015
"""


def hourly_profile_from_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank each year's hours by mean submission score, reading from the yearly archives."""
    lines = _write_archive(ForumTables(spark, tables_dir).submission_lines).read(
        ARCHIVE_YEARS
    )
    return rank_hours(decode_lines(lines, ["created_utc", "score"]), "year").drop(
        "score_sum"
    )


HOURLY_PROFILE_FROM_ARCHIVE_SQL = f"""
WITH {DECODED},
hours AS (
    SELECT {YEAR} AS year, {HOUR} AS hour, count(*) AS n_posts, avg(score) AS avg_score
    FROM decoded WHERE source = 'submissions' AND score IS NOT NULL AND year BETWEEN 2006 AND 2015
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY year ORDER BY avg_score DESC, hour)::INTEGER AS hour_rank
FROM hours
"""


def _write_archive(lines: DataFrame) -> Archive:
    archive = Archive(
        lines.sparkSession, new_scratch_path(lines.sparkSession, "archive")
    )
    archive.add(filter_lines_by_year(lines, ARCHIVE_YEARS))
    return archive
