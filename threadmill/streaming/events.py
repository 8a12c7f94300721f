"""Streaming event detection, with each event appended to a table exactly once."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadmill.functions.epoch import SECONDS_PER_HOUR
from threadmill.functions.numbers import hash_bucket
from threadmill.operators.skew import lookup_join
from threadmill.operators.word_lists import WordLists
from threadmill.sources.filesystem import Location
from threadmill.sources.scratch import materialize
from threadmill.sources.versions import TableSpec, TableStore
from threadmill.streaming.sinks import (
    Changes,
    commit_derived_changes,
    create_stream_writer,
)

DEFAULT_SHARDS = 4

_FIRST_HOUR_TABLES = {
    "replies": TableSpec(
        "link_id string, shard int, name string, created_utc bigint",
        looked_up_by=("link_id", "shard"),
    ),
    "starts": TableSpec(
        "link_id string, started_utc bigint", looked_up_by=("link_id",)
    ),
    "pairs": TableSpec(
        "link_id string, name string, delay_seconds bigint", looked_up_by=("name",)
    ),
}


class KeywordAlerts:
    """Emit one alert per word list and comment, on the first matching fetch."""

    schema = "list_name string, name string, retrieved_on bigint, body string"

    def __init__(self, spark: SparkSession, folder: str, word_lists: WordLists):
        self._spark = spark
        self._folder = folder
        self._lists = word_lists

    def start(self, comments: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on a stream of decoded comments. Only alert keys are kept as state."""
        matches = self._lists.single_line_hits(
            comments.select("name", "retrieved_on", "body")
        )
        alerts = _deduplicate_stream(matches.drop("word"), "list_name", "name")
        writer = create_stream_writer(alerts, self._folder, interval)
        return writer.start(f"{self._folder}/events", "parquet")

    def read(self) -> DataFrame:
        """Return all alerts from committed batches."""
        return self._spark.read.schema(self.schema).parquet(f"{self._folder}/events")


class FirstHourReplies:
    """Track comments written within an hour of their thread's submission.

    Posts can never be evicted, and a stream-stream join would scan its unbounded state row by row.
    Instead, posts are appended to tables, and each batch is joined to the partitions that contain
    its threads.

    A thread's comments are salted across ``n_shards`` keys to avoid partition skew from very large
    threads. The shard count is persisted in ``folder`` because the table layout depends on it.
    """

    def __init__(self, spark: SparkSession, folder: str, n_shards: int | None = None):
        self._store = TableStore(spark, folder, _FIRST_HOUR_TABLES)
        self._root = Location(spark, folder)
        markers = self._root.complete_folders("shards-*")
        stored_counts = [int(marker.removeprefix("shards-")) for marker in markers]
        self._n_shards = (
            (stored_counts or [DEFAULT_SHARDS])[0] if n_shards is None else n_shards
        )
        if self._n_shards < 1 or stored_counts not in ([], [self._n_shards]):
            raise ValueError(
                f"n_shards must be positive, and what {folder} was started with"
            )

    def start(
        self, comments: DataFrame, submissions: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on both streams. Either side of a pair may arrive arbitrarily late."""
        if not self._root.complete_folders("shards-*"):
            (self._root / f"shards-{self._n_shards}").mark_complete()
        replies = comments.select("link_id", "name", "created_utc").dropna()
        thread_starts = submissions.selectExpr(
            "name AS link_id", "created_utc"
        ).dropna()
        posts = replies.unionByName(thread_starts, allowMissingColumns=True)
        return commit_derived_changes(posts, self._store, self._absorb, interval)

    def read(self) -> DataFrame:
        """Return ``(link_id, name, delay_seconds)`` for all pairs from committed batches."""
        return self._store.read("pairs")

    def _absorb(self, posts: DataFrame) -> Changes:
        """Compute the table changes for a batch. Rows with a null ``name`` are submissions."""
        shard = hash_bucket(self._n_shards, "name")
        replies = materialize(posts.dropna().distinct().withColumn("shard", shard))
        stored_starts = materialize(self._store.lookup("starts", posts))
        batch_starts = posts.filter("name IS NULL").selectExpr(
            "link_id", "created_utc AS started_utc"
        )
        new_starts = materialize(
            batch_starts.distinct().join(
                stored_starts, stored_starts.columns, "left_anti"
            )
        )

        all_shards = F.explode(F.sequence(F.lit(0), F.lit(self._n_shards - 1)))
        sharded_starts = new_starts.withColumn("shard", all_shards)
        pending_replies = materialize(self._store.lookup("replies", sharded_starts))
        matched = _filter_first_hour_replies(
            replies, stored_starts.union(new_starts)
        ).union(_filter_first_hour_replies(pending_replies, new_starts))
        pairs = materialize(matched.distinct())
        new_pairs = pairs.join(
            self._store.lookup("pairs", pairs), pairs.columns, "left_anti"
        )
        return {"replies": replies, "starts": new_starts, "pairs": new_pairs}


def _filter_first_hour_replies(
    replies: DataFrame, thread_starts: DataFrame
) -> DataFrame:
    return (
        lookup_join(replies, thread_starts, "link_id")
        .selectExpr(
            "link_id", "name", "try_subtract(created_utc, started_utc) AS delay_seconds"
        )
        .filter(F.col("delay_seconds").between(0, SECONDS_PER_HOUR))
    )


def _deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate on ``keys`` (all columns by default) over the lifetime of the stream.

    Streaming ``dropDuplicates`` shuffles every duplicate of a key to one task, so rows are first
    deduplicated map-side.
    """
    return _deduplicate_within_batches(stream, *keys).dropDuplicates(
        list(keys or stream.columns)
    )


def _deduplicate_within_batches(stream: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate on ``keys`` (all columns by default) within each Arrow batch."""
    key_columns = list(keys or stream.columns)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch).append_column("_row", [np.arange(batch.num_rows)])
            first_rows = indexed.group_by(key_columns, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema)
