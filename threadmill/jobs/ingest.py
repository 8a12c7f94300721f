"""Ingest dump lines into typed tables and quarantine invalid lines.

All jobs here take ``(source, line_id, dump_file, line)`` rows.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadmill.concurrency import map_concurrently
from threadmill.operators.decoding import (
    FETCH_FIELDS,
    decode_lines,
    find_invalid_lines,
    decode_posts,
)
from threadmill.operators.skew import lookup_join
from threadmill.sources.filesystem import Location
from threadmill.sources.results import write_result
from threadmill.sources.scratch import materialize, scratch_scope
from threadmill.sources.tables import COMMENTS, SCHEMAS, SUBMISSIONS, ForumTables

log = logging.getLogger(__name__)

POST_COLUMNS = (
    "source",
    "line_id",
    "name",
    "kind",
    "parent_id",
    "body",
    "author",
    "subreddit",
    "created_utc",
    "score",
    "year",
    "hour",
    *FETCH_FIELDS,
)


class InvalidLinesError(ValueError):
    """Raised by strict validation, after the invalid lines have been quarantined."""


@dataclass(frozen=True)
class IngestResult:
    """The written tables: typed posts, and rejected lines that are not JSON objects."""

    posts: DataFrame
    set_aside: DataFrame


@dataclass(frozen=True)
class ValidationResult:
    """The invalid lines and their counts by source, dump file and reason."""

    quarantine: DataFrame
    counts: DataFrame


def ingest_lines(lines: DataFrame, output_path: str) -> IngestResult:
    """Write ``table=posts``, partitioned by year, and ``table=set_aside`` in a single pass."""
    is_post = F.col("is_object")
    decoded = decode_posts(lines).select(
        *POST_COLUMNS,
        *[
            F.when(~is_post, F.col(column)).alias(column)
            for column in ("dump_file", "line")
        ],
        F.when(is_post, "posts").otherwise("set_aside").alias("table"),
    )
    decoded.write.partitionBy("table", "year").parquet(output_path)

    stored = lines.sparkSession.read.schema(decoded.schema).parquet(output_path)
    posts = stored.filter(F.col("table") == "posts").select(*POST_COLUMNS)
    rejected = stored.filter(F.col("table") == "set_aside").select(*lines.columns)
    n_lines = lines.count()
    n_posts = posts.count()
    n_rejected = rejected.count()
    if n_posts + n_rejected != n_lines:
        raise RuntimeError(
            f"read {n_lines} lines but wrote {n_posts} and set aside {n_rejected}"
        )
    log.info("wrote %d posts and set aside %d lines", n_posts, n_rejected)
    return IngestResult(posts, rejected)


def store_forum_tables(
    lines: DataFrame, tables_path: str, line_order: Sequence[str] = ("line_id",)
) -> ForumTables:
    """Decode both dumps once, into the tables that the named queries read.

    Lines are deduplicated by name and fetch time, keeping the last by ``line_order``. Rejected
    lines are written to ``set_aside`` with a ``reason`` of ``unusable`` or ``superseded``.
    """
    spark = lines.sparkSession
    Location(spark, tables_path).require_absent()
    dedup_keys = ["name", "retrieved_on"]
    is_valid = F.isnotnull("name") & F.isnotnull("retrieved_on")

    def write_source(source: str) -> None:
        fields = StructType.fromDDL(SCHEMAS[f"forum_{source}"]).fieldNames()
        decoded = materialize(
            decode_lines(lines.filter(F.col("source") == source), fields)
        )
        # Find duplicates using only the keys, which avoids shuffling text when duplicates are rare.
        grouped = decoded.filter(is_valid).groupBy(dedup_keys)
        latest = grouped.agg(
            F.max(F.struct(*line_order)).alias("last"), F.count("*").alias("n")
        )
        joined = lookup_join(
            decoded, materialize(latest.filter("n > 1")), *dedup_keys, how="left"
        )
        is_superseded = F.col("last") != F.struct(*line_order)
        reason = (
            F.when(~is_valid, "unusable")
            .when(is_superseded, "superseded")
            .alias("reason")
        )
        deduplicated = joined.filter(reason.isNull()).select(fields)
        deduplicated.write.parquet(f"{tables_path}/forum_{source}.parquet")
        rejected = joined.filter(reason.isNotNull()).select(
            "line_id", "dump_file", "line", reason
        )
        rejected.write.parquet(f"{tables_path}/set_aside/source={source}")

    with scratch_scope(spark):
        map_concurrently(spark, write_source, [COMMENTS, SUBMISSIONS])
    return ForumTables(spark, tables_path)


def validate_lines(
    lines: DataFrame, output_path: str, strict: bool = False
) -> ValidationResult:
    """Write ``quarantine`` and ``counts``. With ``strict``, then fail if any line is invalid."""
    Location(lines.sparkSession, output_path).require_absent()
    quarantine = write_result(find_invalid_lines(lines), f"{output_path}/quarantine")
    n_lines = F.count("*").alias("n_lines")
    counts_by_file = quarantine.groupBy("source", "dump_file", "reason").agg(n_lines)
    counts = write_result(counts_by_file, f"{output_path}/counts")
    if strict and (row := quarantine.first()):
        raise InvalidLinesError(
            f"{row.dump_file} has a faulty line ({row.reason}); see {output_path}/quarantine"
        )
    return ValidationResult(quarantine, counts)
