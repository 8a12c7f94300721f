"""Compute and write the mean score per UTC hour from dump files, to find the best time to post."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.operators.decoding import decode_lines
from threadmill.operators.timing import hourly_totals
from threadmill.sources.dumps import Paths, read_dump
from threadmill.sources.filesystem import Location
from threadmill.sources.results import write_result
from threadmill.sources.scratch import scratch_scope, create_snapshot

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ProfileResult:
    """The written profile and the number of lines without a valid timestamp or score."""

    profile: DataFrame
    n_skipped: int


def write_hourly_profile(
    spark: SparkSession,
    input_path: Paths,
    output_path: str,
    file_format: str = "parquet",
) -> ProfileResult:
    """Write ``(hour, score_sum, n_posts, avg_score)`` for the posts in the dumps."""
    Location(spark, output_path).require_absent()
    posts = decode_lines(read_dump(spark, input_path), ["created_utc", "score"])
    with scratch_scope(spark):
        skipped_count = F.sum(F.when(F.isnull("hour"), F.col("n_posts")))
        totals = create_snapshot(hourly_totals(posts), n_skipped=skipped_count)
        profile = write_result(
            totals.rows.filter(F.isnotnull("hour")), output_path, file_format
        )
    n_skipped = totals.measures["n_skipped"] or 0
    log.info("skipped %d lines without a usable time and score", n_skipped)
    return ProfileResult(profile, n_skipped)
