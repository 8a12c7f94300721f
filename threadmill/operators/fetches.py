"""Deduplicate posts to their latest version, since a post may change between repeated fetches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_fetch(
    posts: DataFrame,
    *columns: Column | str,
    newest_by: Sequence[str] = ("retrieved_on",),
    **extra_aggs: Column,
) -> DataFrame:
    """Return one row per ``name``, with the given columns taken from its most recent fetch.

    Keyword arguments add aggregates over all fetches of a name. Expressions are evaluated before
    any sort, so a predicate on the body shuffles a boolean instead of the text. Aggregating
    instead of ranking over a window lets duplicates be combined map-side.
    """
    grouped = posts.withColumn("_state", F.struct(*columns)).groupBy("name")
    latest_state = F.max_by("_state", F.struct(*newest_by)).alias("_newest")
    agg_exprs = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    return grouped.agg(latest_state, *agg_exprs).select(
        "name", "_newest.*", *extra_aggs
    )


def find_upserts(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the incoming posts to upsert, with ``action`` set to inserted or updated.

    Both tables must have one row per name. Fetches that are not strictly newer are ignored.
    """
    existing_ts = F.col("_stored_on")
    existing_versions = existing.select(
        "name", F.col("retrieved_on").alias("_stored_on")
    )
    action = F.when(existing_ts.isNull(), "inserted").otherwise("updated")
    return (
        incoming.join(existing_versions, "name", "left")
        .filter(existing_ts.isNull() | (F.col("retrieved_on") > existing_ts))
        .select(*incoming.columns, action.alias("action"))
    )
