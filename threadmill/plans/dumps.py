"""Queries that parse, validate and merge the raw dumps."""

from pyspark.sql import DataFrame, SparkSession

from threadmill.jobs.ingest import ingest_lines, store_forum_tables, validate_lines
from threadmill.jobs.merge import StoredComments
from threadmill.operators.decoding import (
    FETCH_FIELDS,
    POST_FIELDS,
    decode_lines,
    extract_fields,
)
from threadmill.operators.reply_trees import thread_report
from threadmill.plans.sql_parts import (
    DECODED,
    HOUR,
    IS_MATCH,
    LINKS,
    TOPS,
    YEAR,
    latest_fetch_sql,
)
from threadmill.sources.dumps import as_dump_files, read_dump
from threadmill.sources.results import write_result
from threadmill.sources.scratch import materialize, new_scratch_path
from threadmill.sources.tables import ForumTables


def scan_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the posts in both dumps from JSON Lines files."""
    with as_dump_files(ForumTables(spark, tables_dir).lines) as files:
        posts = decode_lines(read_dump(spark, files)).filter("is_object")
        return materialize(posts.select(*POST_FIELDS))


SCAN_JSON_LINES_SQL = f"""
WITH {DECODED}
SELECT name, parent_id, body, author, subreddit, created_utc, score
FROM decoded WHERE doc IS NOT NULL
"""


def extract_json_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag dump lines that are a single JSON object and extract name, author and subreddit."""
    fields = extract_fields(
        ForumTables(spark, tables_dir).lines, ["name", "author", "subreddit"]
    )
    return fields.drop("dump_file", "line")


EXTRACT_JSON_FIELDS_SQL = f"""
WITH {DECODED}
SELECT source, line_id, doc IS NOT NULL AS is_object, name, author, subreddit FROM decoded
"""


def coerce_integers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coerce each dump line's timestamp and score to integers, regardless of source format."""
    decoded = decode_lines(
        ForumTables(spark, tables_dir).lines, ["created_utc", "score"]
    )
    return decoded.select("source", "line_id", "created_utc", "score")


COERCE_INTEGERS_SQL = (
    f"WITH {DECODED} SELECT source, line_id, created_utc, score FROM decoded"
)


def ingest_dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest both dumps into one typed posts table, partitioned by year."""
    result = ingest_lines(
        ForumTables(spark, tables_dir).lines, new_scratch_path(spark, "posts")
    )
    return result.posts.drop(*FETCH_FIELDS)


INGEST_DUMP_LINES_SQL = f"""
WITH {DECODED}
SELECT source, line_id, name,
    CASE name[:3] WHEN 't1_' THEN 'comment' WHEN 't3_' THEN 'submission' ELSE 'other' END AS kind,
    parent_id, body, author, subreddit, created_utc, score, {YEAR} AS year, {HOUR} AS hour
FROM decoded WHERE doc IS NOT NULL
"""


def validate_dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the dumps and return the quarantined lines with their rejection reasons."""
    result = validate_lines(
        ForumTables(spark, tables_dir).lines, new_scratch_path(spark, "checked")
    )
    return result.quarantine.select("source", "line_id", "dump_file", "reason", "line")


VALIDATE_DUMP_LINES_SQL = f"""
WITH {DECODED}
SELECT source, line_id, dump_file,
    CASE
        WHEN trim(line, ' ' || chr(9)) = '' THEN 'blank'
        WHEN doc IS NULL THEN 'not_object'
        WHEN created_utc IS NULL THEN 'bad_created_utc'
        WHEN score IS NULL THEN 'bad_score'
        WHEN name IS NULL THEN 'no_name'
        WHEN author IS NULL THEN 'no_author'
        WHEN subreddit IS NULL THEN 'no_subreddit'
        WHEN source = 'comments' AND parent_id IS NULL THEN 'no_parent_id'
        WHEN source = 'comments' AND body IS NULL THEN 'no_body'
    END AS reason,
    line
FROM decoded WHERE reason IS NOT NULL
"""


def upsert_refetched_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the comment dump into the stored comments and return the merged table."""
    tables = ForumTables(spark, tables_dir)
    target = StoredComments(spark, new_scratch_path(spark, "comments"))
    target.create(tables.comments)
    target.merge(tables.comment_lines)
    columns = ["name", "parent_id", "author", "body", "score", "retrieved_on", "action"]
    return target.read().select(*columns)


UPSERT_REFETCHED_COMMENTS_SQL = f"""
WITH {DECODED},
stored AS {latest_fetch_sql("forum_comments")},
candidates AS (
    SELECT name, parent_id, author, body, score, retrieved_on, 'kept' AS action, NULL AS line_id
    FROM stored
    UNION ALL
    SELECT name, parent_id, author, body, score, retrieved_on,
        if(name IN (SELECT name FROM stored), 'updated', 'inserted'), line_id
    FROM decoded WHERE source = 'comments' AND name IS NOT NULL AND retrieved_on IS NOT NULL
)
SELECT * EXCLUDE (line_id) FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY name ORDER BY retrieved_on DESC, line_id DESC NULLS FIRST
) = 1
"""


def thread_report_from_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the dumps into forum tables and report each thread's size, depth and match count."""
    lines = ForumTables(spark, tables_dir).lines
    tables = store_forum_tables(lines, new_scratch_path(spark, "tables"))
    report = thread_report(tables.comments, tables.submissions)
    return write_result(report, new_scratch_path(spark, "report"))


THREAD_REPORT_FROM_DUMPS_SQL = f"""
WITH RECURSIVE {DECODED},
stored AS (
    SELECT *, doc ->> 'link_id' AS link_id, doc ->> 'title' AS title FROM decoded
    WHERE name IS NOT NULL AND retrieved_on IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY source, name, retrieved_on)
),
forum_comments AS (FROM stored WHERE source = 'comments'),
starts AS (FROM stored WHERE source = 'submissions'),
{LINKS}, {TOPS},
shapes AS (
    SELECT root, count(*) AS n_comments, max(depth) AS max_depth
    FROM tops WHERE starts_with(root, 't3_') GROUP BY root
),
matches AS (
    SELECT link_id AS root, count(*) AS n FROM {latest_fetch_sql("forum_comments")}
    WHERE {IS_MATCH} GROUP BY ALL
)
SELECT root, title, score, n_comments, max_depth, coalesce(n, 0) AS n_matches
FROM shapes LEFT JOIN matches USING (root) LEFT JOIN {latest_fetch_sql("starts")} ON name = root
"""
