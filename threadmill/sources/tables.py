"""Schemas and readers for the forum tables, each stored as ``<table>.parquet`` in one folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadmill.sources.dumps import BATCH_BYTES, create_stream_reader
from threadmill.sources.models import FactorModel, require_model

COMMENTS = "comments"
SUBMISSIONS = "submissions"
# Config key for a model path that queries use instead of the four saved_* tables.
MODEL_SETTING = "spark.threadmill.model"

_LINES_SCHEMA = "line_id bigint, dump_file string, line string"

SCHEMAS = {
    "comment_lines": _LINES_SCHEMA,
    "submission_lines": _LINES_SCHEMA,
    "forum_comments": (
        "name string, parent_id string, link_id string, body string, author string,"
        " subreddit string, created_utc bigint, score bigint, retrieved_on bigint"
    ),
    "forum_submissions": (
        "name string, author string, subreddit string, created_utc bigint, score bigint,"
        " title string, selftext string, retrieved_on bigint"
    ),
    "saved_author_ids": "author_id bigint, author string",
    "saved_community_ids": "subreddit_id bigint, subreddit string",
    "saved_author_factors": "author_id bigint, features array<float>",
    "saved_community_factors": "subreddit_id bigint, features array<float>",
    "recommendation_requests": (
        "request_id bigint, author string, email string, n int, requested_utc bigint"
    ),
    "keyword_lists": "list_name string, word string",
    "topical_comments": "comment_id bigint, body string",
}


def union_sources(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Union comments and submissions on their common columns, adding a ``source`` column."""
    common_columns = [
        column for column in comments.columns if column in submissions.columns
    ]
    return comments.select(
        F.lit(COMMENTS).alias("source"), *common_columns
    ).unionByName(
        submissions.select(F.lit(SUBMISSIONS).alias("source"), *common_columns)
    )


def stream_table(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream."""
    return create_stream_reader(spark, schema, batch_bytes).parquet(path)


@dataclass(frozen=True)
class ForumTables:
    """Reader for the forum tables in one folder, using their declared schemas."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        """Read a table listed in :data:`SCHEMAS`."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            f"{self.folder}/{table}.parquet"
        )

    @property
    def comments(self) -> DataFrame:
        """Comments, with one row per fetch, so ``name`` is not unique."""
        return self.read("forum_comments")

    @property
    def submissions(self) -> DataFrame:
        """Submissions, with one row per fetch."""
        return self.read("forum_submissions")

    @property
    def posts(self) -> DataFrame:
        """The union of comments and submissions."""
        return union_sources(self.comments, self.submissions)

    @property
    def comment_lines(self) -> DataFrame:
        """The raw comment dumps, one row per line."""
        return self.read("comment_lines")

    @property
    def submission_lines(self) -> DataFrame:
        """The raw submission dumps, one row per line."""
        return self.read("submission_lines")

    @property
    def lines(self) -> DataFrame:
        """The union of the raw comment and submission lines."""
        return union_sources(self.comment_lines, self.submission_lines)

    @property
    def requests(self) -> DataFrame:
        """Raw, user-entered recommendation requests."""
        return self.read("recommendation_requests")

    @property
    def keyword_lists(self) -> DataFrame:
        """Manually curated keyword lists, one row per entry."""
        return self.read("keyword_lists")

    @property
    def model(self) -> FactorModel:
        """The recommender model, from :data:`MODEL_SETTING` if set, otherwise from this folder."""
        if path := self.spark.conf.get(MODEL_SETTING, None):
            return require_model(self.spark, path)
        return FactorModel(
            author_ids=self.read("saved_author_ids"),
            community_ids=self.read("saved_community_ids"),
            author_factors=self.read("saved_author_factors"),
            community_factors=self.read("saved_community_factors"),
        )
