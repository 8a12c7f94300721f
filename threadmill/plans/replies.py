"""Queries over reply trees and the author reply graph."""

from pyspark.sql import DataFrame, SparkSession

from threadmill.operators import reply_graph, reply_trees
from threadmill.operators.ancestry import build_reply_links
from threadmill.plans.sql_parts import IS_MATCH, LINKS, TOPS, latest_fetch_sql
from threadmill.sources.tables import ForumTables

_COMMENTS = f"comments AS {latest_fetch_sql('forum_comments')}"
_PARENTS = f"""{_COMMENTS},
parents AS (
    SELECT name, link_id AS thread, author, created_utc FROM comments
    UNION ALL
    SELECT name, name, author, created_utc
    FROM {latest_fetch_sql("forum_submissions")} ANTI JOIN comments USING (name)
)"""
# Requires _COMMENTS. UNION deduplicates pairs, so the recursion terminates on cycles.
_ANCESTORS = """
ancestors AS (
    SELECT name, parent_id AS ancestor FROM comments
    UNION
    SELECT ancestors.name, parent_id FROM ancestors JOIN comments ON comments.name = ancestor
)"""


def project_reply_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one ``(name, parent_id)`` reply edge per comment."""
    return build_reply_links(ForumTables(spark, tables_dir).comments)


PROJECT_REPLY_EDGES_SQL = f"WITH {LINKS} SELECT name, parent_id FROM links"


def parent_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each reply to its parent comment."""
    return reply_trees.replies_to_comments(ForumTables(spark, tables_dir).comments)


PARENT_LOOKUP_SQL = f"""
WITH {_COMMENTS}
SELECT reply.name, reply.parent_id, parent.parent_id AS grandparent_id,
    parent.author AS parent_author, reply.created_utc - parent.created_utc AS delay_seconds
FROM comments AS reply JOIN comments AS parent ON parent.name = reply.parent_id
"""


def comment_root_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each comment's depth and topmost ancestor, with no depth limit."""
    return reply_trees.root_depths(ForumTables(spark, tables_dir).comments)


COMMENT_ROOT_DEPTH_SQL = f"""
WITH RECURSIVE {LINKS}, {TOPS}
SELECT name, depth, top_name,
    CASE WHEN depth IS NULL THEN 'loop' WHEN root[:3] = 't3_' THEN 'rooted' ELSE 'orphaned' END
        AS status
FROM links LEFT JOIN tops USING (name)
"""


def reply_subtree_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute reply and descendant counts, height and total score for each comment's subtree."""
    return reply_trees.subtree_totals(ForumTables(spark, tables_dir).comments)


REPLY_SUBTREE_TOTALS_SQL = f"""
WITH RECURSIVE links AS {latest_fetch_sql("forum_comments")}, {TOPS},
subtrees AS (
    SELECT name AS head, name, 0 AS distance, score FROM links SEMI JOIN tops USING (name)
    UNION ALL
    SELECT head, links.name, distance + 1, links.score
    FROM subtrees JOIN links ON links.parent_id = subtrees.name
)
SELECT head AS name, count(*) FILTER (distance = 1) AS n_replies, count(*) - 1 AS n_descendants,
    max(distance) AS height, coalesce(sum(score), 0)::BIGINT AS subtree_score
FROM subtrees GROUP BY head
"""


def thread_shape_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the size, depth, width and leaf count of each thread's reply tree."""
    return reply_trees.thread_shapes(ForumTables(spark, tables_dir).comments)


THREAD_SHAPE_SUMMARY_SQL = f"""
WITH RECURSIVE {LINKS}, {TOPS},
placed AS (
    SELECT *, count(*) OVER (PARTITION BY root, depth) AS width,
        NOT EXISTS (FROM links WHERE links.parent_id = tops.name) AS is_leaf
    FROM tops WHERE starts_with(root, 't3_')
)
SELECT root, count(*) AS n_comments, count(*) FILTER (depth = 1) AS n_top_level,
    count(*) FILTER (is_leaf) AS n_leaves, max(depth) AS max_depth, avg(depth) AS avg_depth,
    max(width) AS max_width
FROM placed GROUP BY root
"""


def reply_link_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report invalid reply links that distort depth results, one row per comment and problem."""
    tables = ForumTables(spark, tables_dir)
    return reply_trees.audit_reply_links(tables.comments, tables.submissions)


REPLY_LINK_AUDIT_SQL = f"""
WITH RECURSIVE {_PARENTS}, {_ANCESTORS},
pairs AS (
    SELECT reply.*, parent.name AS found, thread, parent.created_utc AS parent_utc
    FROM comments AS reply LEFT JOIN parents AS parent ON parent.name = reply.parent_id
)
SELECT name, 'no_parent_id' AS problem FROM pairs WHERE parent_id IS NULL
UNION ALL SELECT name, 'parent_absent' FROM pairs WHERE parent_id IS NOT NULL AND found IS NULL
UNION ALL SELECT name, 'other_thread' FROM pairs WHERE link_id <> thread
UNION ALL SELECT name, 'before_parent' FROM pairs WHERE created_utc < parent_utc
UNION ALL SELECT name, 'on_loop' FROM ancestors WHERE name = ancestor
UNION ALL
SELECT name, 'parent_changed' FROM forum_comments GROUP BY name HAVING count(DISTINCT parent_id) > 1
"""


def author_reply_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count total, keyword and reciprocal replies per author pair to help detect disputes."""
    tables = ForumTables(spark, tables_dir)
    return reply_graph.author_pairs(tables.comments, tables.submissions)


AUTHOR_REPLY_GRAPH_SQL = f"""
WITH {_PARENTS},
pairs AS (
    SELECT reply.author, parent.author AS parent_author, count(*) AS n_replies,
        count(*) FILTER ({IS_MATCH}) AS n_keyword_replies
    FROM comments AS reply JOIN parents AS parent ON parent.name = reply.parent_id
    WHERE reply.author <> parent.author GROUP BY ALL
)
SELECT pairs.*, coalesce(back.n_replies, 0) AS n_returned
FROM pairs LEFT JOIN pairs AS back
    ON back.author = pairs.parent_author AND back.parent_author = pairs.author
"""


def author_reply_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank authors by replies received, weighted by the influence of the replying authors."""
    return reply_graph.author_influence(ForumTables(spark, tables_dir).comments)
