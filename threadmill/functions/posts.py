"""Classify and weight posts by their name prefix."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The name prefix of each post type, and the weight one post adds to its author's rating.
COMMENT_PREFIX = "t1_"
SUBMISSION_PREFIX = "t3_"
COMMENT_WEIGHT = 1
SUBMISSION_WEIGHT = 2


def is_comment_name(name: Column) -> Column:
    """Return whether the name identifies a comment."""
    return name.startswith(COMMENT_PREFIX)


def is_submission_name(name: Column) -> Column:
    """Return whether the name identifies a submission, the root post of a thread."""
    return name.startswith(SUBMISSION_PREFIX)


def post_kind(name: Column) -> Column:
    """Classify a post as ``comment``, ``submission`` or ``other`` (unrecognized or null name)."""
    return (
        F.when(is_comment_name(name), "comment")
        .when(is_submission_name(name), "submission")
        .otherwise("other")
    )


def activity_weight(name: Column) -> Column:
    """Return a post's weight in its author's community rating, or 0 for unknown post types."""
    return (
        F.when(is_comment_name(name), COMMENT_WEIGHT)
        .when(is_submission_name(name), SUBMISSION_WEIGHT)
        .otherwise(0)
    )
