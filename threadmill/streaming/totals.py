"""Streaming aggregates. Each batch upserts only the groups it changes, regardless of their age."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadmill.functions.epoch import utc_day_start
from threadmill.functions.keywords import DEFAULT_KEYWORDS, has_keyword
from threadmill.operators.decoding import decode_lines
from threadmill.operators.ratings import PAIR, activity_ratings
from threadmill.operators.timing import hourly_profile
from threadmill.sources.tables import union_sources
from threadmill.sources.versions import TableSpec, TableStore
from threadmill.streaming.sinks import upsert_stream


class _StreamingAggregate:
    table: TableSpec

    def __init__(self, spark: SparkSession, folder: str):
        self._store = TableStore(spark, folder, {"totals": self.table})

    def read(self) -> DataFrame:
        """Return the totals as of the last batch."""
        return self._store.read("totals")

    def _keep(self, totals: DataFrame, interval: str | None) -> StreamingQuery:
        return upsert_stream(totals, self._store, "totals", interval)


class StreamingHourlyProfile(_StreamingAggregate):
    """Mean score per UTC hour over all dump lines processed so far."""

    table = TableSpec(
        "hour int, score_sum bigint, n_posts bigint, avg_score double", ("hour",)
    )

    def start(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on a stream of dump lines, skipping any missing a timestamp or score."""
        return self._keep(
            hourly_profile(decode_lines(lines, ["created_utc", "score"])), interval
        )


class StreamingRatings(_StreamingAggregate):
    """Recommender ratings, with the post count and latest activity per author and subreddit."""

    table = TableSpec(
        "author string, subreddit string, rating bigint, n_rows bigint, last_active_utc bigint",
        PAIR,
    )

    def start(
        self, comments: DataFrame, submissions: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on streams of decoded comments and submissions."""
        posts = union_sources(comments, submissions)
        ratings = activity_ratings(
            posts, n_rows=F.count("*"), last_active_utc=F.max("created_utc")
        )
        return self._keep(ratings, interval)


class StreamingKeywordCounts(_StreamingAggregate):
    """Total and keyword-matching comment counts per UTC day and community."""

    table = TableSpec(
        "day_start bigint, subreddit string, n_rows bigint, n_matches bigint",
        ("day_start", "subreddit"),
    )

    def __init__(
        self, spark: SparkSession, folder: str, words: Sequence[str] = DEFAULT_KEYWORDS
    ):
        super().__init__(spark, folder)
        self._words = words

    def start(self, comments: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on a stream of decoded comments."""
        counts = (
            comments.filter(F.isnotnull("created_utc"))
            .groupBy(
                utc_day_start(F.col("created_utc")).alias("day_start"), "subreddit"
            )
            .agg(
                F.count("*").alias("n_rows"),
                F.count_if(has_keyword(F.col("body"), self._words)).alias("n_matches"),
            )
        )
        return self._keep(counts, interval)
