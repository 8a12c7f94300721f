"""Start streaming queries and commit their micro-batches exactly once."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from threadmill.session import with_settings
from threadmill.sources.filesystem import Location
from threadmill.sources.scratch import materialize, scratch_scope
from threadmill.sources.versions import TableStore

Changes = Mapping[str, DataFrame]

_CHECKPOINT_DIR = "checkpoint"
# No stream drops late rows, so state is unbounded and must be kept off the JVM heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise every partition preallocates megabytes of local disk, regardless of its state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def create_stream_writer(
    stream: DataFrame, folder: str, interval: str | None
) -> DataStreamWriter:
    """Create a writer that triggers every ``interval``, or uses ``availableNow`` if it is None.

    The stream runs in its own session. It uses the RocksDB state store unless the caller's
    session configures another provider.
    """
    configured_stream = with_settings(
        stream, {**_ROCKSDB_STATE_SETTINGS, **stream.sparkSession.conf.getAll}
    )
    writer = configured_stream.writeStream.option(
        "checkpointLocation", f"{folder}/{_CHECKPOINT_DIR}"
    )
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


def upsert_stream(
    stream: DataFrame, store: TableStore, table: str, interval: str | None
) -> StreamingQuery:
    """Upsert each batch's updated rows into ``table``."""
    return _commit_batches(stream, store, lambda batch: {table: batch}, interval)


def commit_derived_changes(
    stream: DataFrame,
    store: TableStore,
    compute_changes: Callable[[DataFrame], Changes],
    interval: str | None,
) -> StreamingQuery:
    """Commit ``compute_changes(batch)`` for each batch, materialized to allow repeated reads."""

    def process_batch(batch: DataFrame) -> Changes:
        # Adaptive query execution is disabled in the stream's session, so read in the caller's.
        return compute_changes(materialize(batch, reader=store.spark))

    return _commit_batches(stream, store, process_batch, interval)


def _commit_batches(
    stream: DataFrame,
    store: TableStore,
    compute_changes: Callable[[DataFrame], Changes],
    interval: str | None,
) -> StreamingQuery:
    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        next_version = store.next_version()
        if batch_id == next_version:
            with scratch_scope(store.spark):
                store.commit(compute_changes(batch))
        elif batch_id == next_version - 1:
            # The query stopped just after this commit. Replay the batch to update the state store.
            batch.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"the checkpoint in {store.path} does not belong to its tables"
            )

    if (
        store.next_version()
        and not (Location(store.spark, store.path) / _CHECKPOINT_DIR).exists()
    ):
        raise RuntimeError(f"{store.path} has tables but has lost their checkpoint")
    writer = create_stream_writer(stream, store.path, interval)
    return writer.outputMode("update").foreachBatch(commit_batch).start()
