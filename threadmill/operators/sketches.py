"""Single-pass, bounded-memory approximate aggregations using mergeable sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.epoch import utc_year
from threadmill.functions.posts import activity_weight
from threadmill.operators.ratings import PAIR, has_author_and_community
from threadmill.operators.timing import filter_scored_posts

# 2**14 registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# A quantile's rank error is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 1_000
_MERGE_TASKS = 256


def audience_sketches(posts: DataFrame) -> DataFrame:
    """Return ``(subreddit, year, n_rows, sketch)`` with a HyperLogLog sketch of the authors."""
    posts_with_year = posts.filter(has_author_and_community()).withColumn(
        "year", utc_year(F.col("created_utc"))
    )
    # Hash the author first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("author"), _HLL_LOG_REGISTERS)
    return (
        posts_with_year.filter(F.isnotnull("year"))
        .groupBy("subreddit", "year")
        .agg(F.count("*").alias("n_rows"), sketch.alias("sketch"))
    )


def audience_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors per community and year; a null in either column marks a total."""
    return sketches.cube("subreddit", "year").agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_authors"),
    )


def score_quantiles(
    posts: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate score percentiles per community and UTC hour."""
    fractions = [percent / 100 for percent in percents]
    quantiles = F.percentile_approx("score", fractions, _QUANTILE_ACCURACY)
    return (
        filter_scored_posts(posts.filter(F.isnotnull("subreddit")))
        .groupBy("subreddit", "hour")
        .agg(
            F.count("*").alias("n_posts"),
            *[
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(percents)
            ],
        )
    )


def heavy_hitter_ratings(posts: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find author-community pairs with at least ``min_share`` of all rating points.

    Uses a frequent-items sketch to avoid shuffling the pairs. Its error is below
    ``0.25 * min_share``, so a cutoff of ``0.75 * min_share`` returns every heavy hitter and no
    pair below ``0.5 * min_share``.
    """
    n_tracked = F.lit(math.ceil(10 / min_share))
    n_reported = F.lit(math.ceil(2 / min_share))
    repeated_pair = F.array_repeat(
        F.to_json(F.struct(*PAIR)), activity_weight(F.col("name"))
    )
    points = posts.filter(has_author_and_community()).select(
        (F.spark_partition_id() % _MERGE_TASKS).alias("merger"),
        F.explode(repeated_pair).alias("pair"),
    )
    # Sketches are merged in two stages, so that no task receives one from every input split.
    sketches = points.groupBy("merger").agg(
        F.call_function("approx_top_k_accumulate", "pair", n_tracked).alias("sketch"),
        F.count("*").alias("n_points"),
    )
    # Group by a constant so empty input yields no rows; a global aggregate would fail to combine.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_combine", "sketch", n_tracked).alias("sketch"),
        F.sum("n_points").alias("total_rating"),
    )
    top_items = F.inline(F.call_function("approx_top_k_estimate", "sketch", n_reported))
    return (
        merged.select(top_items, "total_rating")
        .filter(F.col("count") >= 0.75 * min_share * F.col("total_rating"))
        .withColumn("pair", F.from_json("item", "author string, subreddit string"))
        .select("pair.*", F.col("count").alias("approx_rating"), "total_rating")
    )
