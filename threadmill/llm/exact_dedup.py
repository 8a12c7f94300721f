"""Streaming exact deduplication with state that never expires.

For each digest, the RocksDB state store holds the id of the first document with that digest and a
*locator*: its file path and row index. Texts are not copied into the state. When a document matches
a known digest, both texts are fetched through their locators and compared in full, so the result is
exact even if digests collide.
"""

import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadmill.llm.selection import (
    document_key,
    join_groups,
    deduplicate_documents,
    filter_by_key,
)
from threadmill.llm.text import ascii_lower, text_or_empty
from threadmill.operators.skew import KeySalter, lookup_join
from threadmill.session import with_settings
from threadmill.sizing import SHUFFLE_PARTITIONS_SETTING, estimate_partition_count
from threadmill.sources.scratch import (
    materialize,
    new_scratch_folder,
    new_scratch_path,
    create_snapshot,
)
from threadmill.sources.tables import stream_table
from threadmill.sources.versions import TableSpec, TableStore
from threadmill.streaming.sinks import commit_derived_changes

_UNLOAD_STATE_SETTING = "spark.sql.streaming.stateStore.unloadOnCommit"
_DOCUMENT_SCHEMA = "doc_id bigint, text string"
_LOCATOR_TYPE = "struct<file: string, row: bigint>"
_SEEN_TABLE = TableSpec(
    f"key struct<doc_id: bigint, text_hash: bigint>, locator {_LOCATOR_TYPE}, digest string,"
    " copy_of bigint, is_copy boolean, colliding_text string"
)


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 bytes as a lowercase hex string."""
    return F.sha2(text, 256)


def stream_documents(spark: SparkSession, path: str) -> DataFrame:
    """Stream documents from a Parquet file, or from files as they arrive in a folder."""
    # A streaming source accepts a single file only as a glob pattern.
    folder, slash, name = _escape_glob(path.rstrip("/")).rpartition("/")
    return stream_table(spark, f"{folder}{slash}{{{name}}}", _DOCUMENT_SCHEMA).select(
        "*", _locator().alias("locator")
    )


class StreamingExactDedup:
    """Incrementally groups documents whose texts are equal after ``normalize`` as files arrive.

    Source files must not be moved or deleted, because locators reference them. Null text is treated
    as empty. Always reuse a folder with its original ``normalize`` and ``digest`` functions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        normalize: Callable[[Column], Column] = ascii_lower,
        digest: Callable[[Column], Column] = sha256,
    ):
        self._store = TableStore(spark, folder, {"seen": _SEEN_TABLE})
        self._normalize = normalize
        self._digest = digest

    def start(
        self, documents: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start consuming :func:`stream_documents`, resuming where the last run stopped."""
        digest = self._digest(self._normalize(text_or_empty()))
        # Both branches below reuse this shuffle, so each text is hashed only once.
        incoming = documents.select(
            document_key().alias("key"), "locator", digest.alias("digest")
        ).repartition("locator")
        # Partial aggregation reduces hot digests before the shuffle. The timestamp is per batch.
        timestamped = incoming.withColumn("seen_at", F.current_timestamp())
        first_seen = F.min(F.struct("seen_at", "key", "locator")).alias("first")
        digest_state = timestamped.groupBy("digest").agg(
            first_seen, F.count("*").alias("n_seen")
        )
        combined = incoming.unionByName(digest_state, allowMissingColumns=True)
        return commit_derived_changes(combined, self._store, self._check_hits, interval)

    def seen(self) -> DataFrame:
        """Return ``(doc_id, locator, is_copy, copy_of)``, each row's duplicate status at ingestion.

        A row is a duplicate if it equals the first row with its digest, whose id is ``copy_of``.
        """
        return self._store.read("seen").select(
            "key.doc_id", "locator", "is_copy", "copy_of"
        )

    def read(self) -> DataFrame:
        """Return ``(doc_id, keep_id, group_size, kept, digest, key)`` for every ingested row.

        Exactly one row per group is kept: the one with the largest id, with nulls sorting lowest.
        Ties go to the last row.
        """
        seen = self._store.read("seen").withColumn(
            "content", F.struct("digest", "colliding_text")
        )
        sort_key = F.struct("key", "locator")
        groups = seen.groupBy("content").agg(
            F.max(sort_key).alias("keeper"), F.count("*").alias("group_size")
        )
        # Most rows have no duplicates, so they default to being canonical without a lookup.
        canonical = F.coalesce("keeper", sort_key)
        return join_groups(
            seen, groups.filter("group_size > 1"), "content", "left"
        ).select(
            "key.doc_id",
            canonical["key"]["doc_id"].alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (canonical == sort_key).alias("kept"),
            "digest",
            "key",
        )

    def _check_hits(self, batch: DataFrame) -> dict[str, DataFrame]:
        """Flag duplicates in a micro-batch, which holds new rows and the state of their digests."""
        incoming = batch.filter(F.isnull("first")).select("key", "locator", "digest")
        repeated_digests = batch.filter("n_seen > 1").select("digest", "first")
        is_hit = F.coalesce(F.col("locator") != F.col("first.locator"), F.lit(False))
        matched = materialize(
            lookup_join(incoming, repeated_digests, "digest", how="left")
        )
        collisions = self._collisions(matched.filter(is_hit), repeated_digests)
        is_duplicate = is_hit & F.isnull("colliding_text")
        flagged = matched.join(collisions, "locator", "left").withColumns(
            {
                "is_copy": is_duplicate,
                "copy_of": F.when(is_duplicate, F.col("first.key.doc_id")),
            }
        )
        return {"seen": flagged}

    def _collisions(self, hits: DataFrame, repeated_digests: DataFrame) -> DataFrame:
        """Return ``(locator, colliding_text)`` for hits differing from their digest's first text."""
        first_seen = repeated_digests.select("digest", "first.locator")
        hits = hits.select("digest", "locator")
        texts = self._fetch(hits.union(first_seen).select("locator"))
        originals = first_seen.join(texts, "locator").select(
            "digest", F.col("text").alias("original")
        )
        text_pairs = KeySalter(hits, "digest").join(
            hits.join(texts, "locator"), originals
        )
        return text_pairs.filter("text != original").select(
            "locator", F.col("text").alias("colliding_text")
        )

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Return ``(locator, text)`` for at least the requested rows, reading only their files."""
        requested = create_snapshot(
            locators.select(F.xxhash64("locator").alias("key"), "locator.file")
        )
        files = [
            _escape_glob(unquote(row.file))
            for row in requested.rows.select("file").distinct().collect()
        ]
        documents = self._store.spark.read.schema(_DOCUMENT_SCHEMA).parquet(*files)
        texts = documents.select(_locator().alias("locator"), "text")
        matched = filter_by_key(texts, F.xxhash64("locator"), requested)
        return materialize(matched.withColumn("text", self._normalize(text_or_empty())))


def group_exact_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Stream a Parquet file or folder to completion and return :meth:`StreamingExactDedup.read`.

    Texts are equal if they are identical after ASCII lowercasing. Null is treated as empty, and
    texts of any length are compared in full. Repeated rows count as duplicates of each other. Other
    columns are not read, and empty input produces empty output.
    """
    # The input is bounded, so the state store needs no headroom and does not have to stay loaded.
    n_partitions = estimate_partition_count(
        spark.read.schema(_DOCUMENT_SCHEMA).parquet(_escape_glob(path))
    )
    settings = {
        SHUFFLE_PARTITIONS_SETTING: str(n_partitions),
        _UNLOAD_STATE_SETTING: "true",
    }
    stream = with_settings(stream_documents(spark, path), settings)
    dedup = StreamingExactDedup(spark, new_scratch_path(spark, "stream"))
    dedup.start(stream).awaitTermination()
    return dedup.read()


def drop_exact_copies(documents: DataFrame) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`group_exact_duplicates`.

    Texts are staged in temporary files for as long as the stream needs to fetch them by locator.
    """
    spark = documents.sparkSession
    with new_scratch_folder(spark, "texts") as folder:
        documents.select(F.col("doc_id").cast("long"), "text").write.parquet(
            folder.path
        )
        return deduplicate_documents(
            documents, group_exact_duplicates(spark, folder.path)
        )


def _locator() -> Column:
    metadata = F.col("_metadata")
    return F.struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)
