"""Reply tree metrics and integrity checks for parent links."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.keywords import DEFAULT_KEYWORDS, has_keyword
from threadmill.functions.posts import is_submission_name
from threadmill.operators.ancestry import ReplyForest, build_reply_links, subtree_sums
from threadmill.operators.fetches import latest_fetch
from threadmill.operators.skew import lookup_join
from threadmill.sources.scratch import materialize, create_snapshot


def with_parent(
    replies: DataFrame, posts: DataFrame, *columns: Column | str, how: str = "inner"
) -> DataFrame:
    """Add a ``parent`` struct with the given columns from each reply's parent post."""
    parents = posts.select(
        F.col("name").alias("parent_id"), F.struct(*columns).alias("parent")
    )
    return lookup_join(replies, parents, "parent_id", how=how)


def materialize_latest_posts(
    comments: DataFrame,
    submissions: DataFrame,
    *columns: Column | str,
    **fetch_aggs: Column
) -> DataFrame:
    """Materialize the union of comments and submissions, with ``is_comment`` and ``parent_id``.

    Posts are deduplicated by name, preferring comments over submissions and then the latest fetch.
    """
    posts = comments.withColumn("is_comment", F.lit(True)).unionByName(
        submissions.withColumn("is_comment", F.lit(False)), allowMissingColumns=True
    )
    precedence = ("is_comment", "retrieved_on")
    return materialize(
        latest_fetch(
            posts,
            "is_comment",
            "parent_id",
            *columns,
            newest_by=precedence,
            **fetch_aggs
        )
    )


def replies_to_comments(comments: DataFrame) -> DataFrame:
    """Return each reply to a comment with its grandparent ID, parent author and reply delay."""
    latest = materialize(latest_fetch(comments, "parent_id", "author", "created_utc"))
    joined = with_parent(
        latest.drop("author"), latest, "parent_id", "author", "created_utc"
    )
    return joined.select(
        "name",
        "parent_id",
        F.col("parent.parent_id").alias("grandparent_id"),
        F.col("parent.author").alias("parent_author"),
        (F.col("created_utc") - F.col("parent.created_utc")).alias("delay_seconds"),
    )


def root_depths(comments: DataFrame) -> DataFrame:
    """Return each comment's depth, topmost ancestor and ``status`` (rooted, orphaned or loop)."""
    status = (
        F.when(F.isnull("depth"), "loop")
        .when(is_submission_name(F.col("top_parent_id")), "rooted")
        .otherwise("orphaned")
    )
    ancestry = ReplyForest(create_snapshot(build_reply_links(comments))).tops()
    return ancestry.select("name", "depth", "top_name", status.alias("status"))


def subtree_totals(comments: DataFrame) -> DataFrame:
    """Compute subtree size, height and total score for each comment unaffected by cycles."""
    links = materialize(latest_fetch(comments, "parent_id", "score"))
    return subtree_sums(links, "score").withColumnRenamed("total", "subtree_score")


def thread_shapes(comments: DataFrame) -> DataFrame:
    """Compute the size, depth, width and leaf count of each submission's reply tree."""
    links = create_snapshot(
        build_reply_links(comments).withColumn("answers", F.col("parent_id"))
    )
    ancestry = (
        ReplyForest(links, carry=["answers"])
        .tops()
        .withColumnRenamed("top_parent_id", "root")
    )
    levels = (
        ancestry.filter(is_submission_name(F.col("root")))
        .groupBy("root", "depth")
        .agg(
            F.count("*").alias("width"), F.count_distinct("answers").alias("n_parents")
        )
    )
    width, depth = F.col("width"), F.col("depth")
    return levels.groupBy("root").agg(
        F.sum(width).alias("n_comments"),
        F.min_by(width, depth).alias("n_top_level"),
        # Subtract one for the submission, the only parent that is not a comment in the tree.
        (F.sum(width) - (F.sum("n_parents") - 1)).alias("n_leaves"),
        F.max(depth).alias("max_depth"),
        (F.sum(width * depth) / F.sum(width)).alias("avg_depth"),
        F.max(width).alias("max_width"),
    )


def thread_report(
    comments: DataFrame,
    submissions: DataFrame,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
) -> DataFrame:
    """Report each thread's size, depth, submission details and count of keyword comments."""
    is_match = has_keyword(F.col("body"), keywords).alias("is_match")
    matching = latest_fetch(comments, F.col("link_id").alias("root"), is_match).filter(
        "is_match"
    )
    match_counts = matching.groupBy("root").agg(F.count("*").alias("n_matches"))
    root_posts = latest_fetch(submissions, "title", "score").withColumnRenamed(
        "name", "root"
    )
    return (
        thread_shapes(comments)
        .join(root_posts, "root", "left")
        .join(match_counts, "root", "left")
        .fillna(0, ["n_matches"])
        .select("root", "title", "score", "n_comments", "max_depth", "n_matches")
    )


def audit_reply_links(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Validate each comment's parent link and return ``(name, problem)`` per failed check."""
    thread = F.when(F.col("is_comment"), F.col("link_id")).otherwise(F.col("name"))
    posts = materialize_latest_posts(
        comments,
        submissions,
        thread.alias("thread"),
        "created_utc",
        parent_changed=F.min("parent_id") != F.max("parent_id"),
    )
    replies = posts.filter("is_comment")
    checks = {
        "no_parent_id": F.isnull("parent_id"),
        "parent_absent": F.isnotnull("parent_id") & F.isnull("parent"),
        "other_thread": F.col("thread") != F.col("parent.thread"),
        "before_parent": F.col("created_utc") < F.col("parent.created_utc"),
        "parent_changed": F.col("parent_changed"),
    }
    problems = F.array_compact(
        F.array(*[F.when(check, name) for name, check in checks.items()])
    )
    link_problems = with_parent(
        replies, posts, "thread", "created_utc", how="left"
    ).select("name", F.explode(problems).alias("problem"))
    cycle_nodes = ReplyForest(
        create_snapshot(replies.select("name", "parent_id"))
    ).on_loops()
    return link_problems.unionByName(
        cycle_nodes.withColumn("problem", F.lit("on_loop"))
    )
