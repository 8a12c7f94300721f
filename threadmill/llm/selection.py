"""Apply keep/drop decisions computed on narrow tables to the full documents.

Documents are keyed by id and text hash, so ids may be duplicated or null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.operators.skew import lookup_join
from threadmill.sizing import estimate_partition_count
from threadmill.sources.scratch import Snapshot, materialize, create_snapshot

# Maximum number of keys to broadcast. Broadcasting avoids shuffling the document text.
BROADCAST_KEYS_SETTING = "spark.threadmill.maxBroadcastKeys"
_DEFAULT_BROADCAST_KEYS = 500_000


def document_key() -> Column:
    """Return the composite document key, shared by rows with equal ``doc_id`` and ``text``."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def join_groups(
    members: DataFrame, groups: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join the rows of a materialized table to their group aggregates.

    Joining directly to the aggregation would force each group into one task. Materializing it first
    gives Spark its size, so Spark can either broadcast it or split skewed groups by byte size.
    """
    return lookup_join(
        members,
        materialize(groups.coalesce(estimate_partition_count(members))),
        on,
        how=how,
    )


def join_lookup(df: DataFrame, key: Column, lookup: DataFrame, how: str) -> DataFrame:
    """Pack ``df`` into a ``row`` struct and join it to a lookup table with one row per ``key``.

    The struct prevents column name collisions with the lookup table. Hot keys are salted.
    """
    return lookup_join(_pack_rows(df, key), lookup, "key", how=how)


def can_broadcast(lookup: Snapshot) -> bool:
    """Return whether a table with one fixed-width row per key is small enough to broadcast."""
    limit = lookup.rows.sparkSession.conf.get(BROADCAST_KEYS_SETTING, None)
    return lookup.n_rows <= int(limit or _DEFAULT_BROADCAST_KEYS)


def filter_by_key(
    df: DataFrame, key: Column, lookup: Snapshot, keep: bool = True
) -> DataFrame:
    """Keep the rows whose fixed-width key is in the ``key`` column of ``lookup`` (semi join).

    With ``keep=False``, drop those rows instead (anti join).
    """
    how = "left_semi" if keep else "left_anti"
    keys = lookup.rows.select("key")
    if can_broadcast(lookup):
        return _pack_rows(df, key).join(F.broadcast(keys), "key", how).select("row.*")
    return join_lookup(df, key, keys, how).select("row.*")


def deduplicate_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked as kept, with all their columns and one row per document key.

    ``decisions`` must have a ``key`` and a ``kept`` flag for every row of ``documents``.
    """
    by_key = decisions.groupBy("key").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n")
    )
    flagged = create_snapshot(
        by_key.filter("NOT kept OR n > 1"), n_repeated=F.count_if("kept")
    )
    unique = filter_by_key(documents, document_key(), flagged, keep=False)
    if not flagged.measures["n_repeated"]:
        return unique
    duplicates = filter_by_key(
        documents, document_key(), create_snapshot(flagged.rows.filter("kept"))
    )
    # Compare rows as JSON, because not every column type is orderable.
    min_row = F.min_by("row", F.to_json("row")).alias("row")
    return unique.union(
        _pack_rows(duplicates, document_key())
        .groupBy("key")
        .agg(min_row)
        .select("row.*")
    )


def _pack_rows(df: DataFrame, key: Column) -> DataFrame:
    return df.select(F.struct("*").alias("row"), key.alias("key"))
