"""Approximate queries that are much cheaper than their exact equivalents."""

from pyspark.sql import DataFrame, SparkSession

from threadmill.operators import sketches
from threadmill.operators.decoding import decode_lines, sample_lines
from threadmill.operators.recommendations import top_communities
from threadmill.operators.similarity import audience_overlap
from threadmill.operators.tastes import similar_authors
from threadmill.operators.timing import hourly_profile
from threadmill.sources.results import write_result
from threadmill.sources.scratch import new_scratch_path
from threadmill.sources.tables import ForumTables


def sampled_hourly_score_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the hourly profile by parsing only a 10% random sample of the dump lines."""
    sample = sample_lines(ForumTables(spark, tables_dir).lines, fraction=0.1)
    profile = hourly_profile(decode_lines(sample, ["created_utc", "score"]))
    return profile.drop("score_sum").withColumnRenamed("n_posts", "n_sampled")


def approx_distinct_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct authors per community and year, with totals, by merging stored sketches."""
    sketch_df = sketches.audience_sketches(ForumTables(spark, tables_dir).posts)
    return sketches.audience_estimates(
        write_result(sketch_df, new_scratch_path(spark, "audiences"))
    )


def approx_hourly_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of comment scores per community and hour."""
    return sketches.score_quantiles(ForumTables(spark, tables_dir).comments)


def approx_heavy_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find heavy hitters (bots and placeholder authors) whose ratings would dominate training."""
    return sketches.heavy_hitter_ratings(ForumTables(spark, tables_dir).posts)


def approx_top_n_by_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the approximate top 10 communities per author, scoring only likely candidates."""
    return top_communities(ForumTables(spark, tables_dir).model, approximate=True)


def approx_similar_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find five approximate nearest neighbors for each author in the saved model."""
    return similar_authors(ForumTables(spark, tables_dir).model.authors)


def approx_audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find community pairs whose author sets have a Jaccard similarity of at least 0.05."""
    return audience_overlap(ForumTables(spark, tables_dir).posts)
