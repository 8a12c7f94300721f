"""Compute and write the keyword depth histogram and summary from comment dumps."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.keywords import DEFAULT_KEYWORDS
from threadmill.operators.decoding import decode_lines
from threadmill.operators.walks import (
    MAX_DEPTH,
    Walks,
    histogram,
    keyword_links,
    summary,
)
from threadmill.sources.dumps import Paths, read_dump
from threadmill.sources.filesystem import Location
from threadmill.sources.results import write_result
from threadmill.sources.scratch import materialize, scratch_scope, create_snapshot

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DepthResult:
    """The written histogram and summary, and the number of lines without a comment name."""

    histogram: DataFrame
    summary: DataFrame
    n_skipped: int


def write_keyword_depth(
    spark: SparkSession,
    input_path: Paths,
    output_path: str,
    words: Sequence[str] = DEFAULT_KEYWORDS,
    max_depth: int = MAX_DEPTH,
    single_line: bool = True,
    file_format: str = "parquet",
) -> DepthResult:
    """Run :func:`write_depth_study` on comment dumps."""
    comments = decode_lines(read_dump(spark, input_path), ["name", "parent_id", "body"])
    return write_depth_study(
        comments, output_path, words, max_depth, single_line, file_format
    )


def write_depth_study(
    comments: DataFrame,
    output_path: str,
    words: Sequence[str] = DEFAULT_KEYWORDS,
    max_depth: int = MAX_DEPTH,
    single_line: bool = True,
    file_format: str = "parquet",
) -> DepthResult:
    """Write the ``histogram`` and ``summary`` folders. The summary always has exactly one row."""
    spark = comments.sparkSession
    Location(spark, output_path).require_absent()
    has_null_name = F.isnull("name")
    # Rows with a null name are grouped into one link, which is counted but never traversed.
    links = keyword_links(
        comments, words, single_line, n_skipped=F.count_if(has_null_name)
    )
    links = links.withColumn("is_match", F.col("is_match") & ~has_null_name)
    with scratch_scope(spark):
        snapshot = create_snapshot(links, n_skipped=F.sum("n_skipped"))
        counts = materialize(
            Walks.from_matches(snapshot, max_depth=max_depth).depth_counts()
        )
        depths = write_result(
            histogram(counts, max_depth), f"{output_path}/histogram", file_format
        )
        totals = write_result(summary(counts), f"{output_path}/summary", file_format)
    n_skipped = snapshot.measures["n_skipped"] or 0
    log.info("skipped %d lines that are no comment with a name", n_skipped)
    return DepthResult(depths, totals, n_skipped)
