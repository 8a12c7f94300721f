"""Score and reply statistics by UTC hour of day."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.functions.epoch import utc_hour, utc_weekday
from threadmill.functions.numbers import floor_div
from threadmill.operators.fetches import latest_fetch
from threadmill.operators.ordering import order_statistics
from threadmill.operators.skew import lookup_join
from threadmill.sources.scratch import materialize


def filter_scored_posts(posts: DataFrame) -> DataFrame:
    """Keep posts that have both a timestamp and a score, and add an ``hour`` column."""
    valid_posts = posts.filter(F.isnotnull("created_utc") & F.isnotnull("score"))
    return valid_posts.withColumn("hour", utc_hour(F.col("created_utc")))


def hourly_totals(posts: DataFrame, *by: str) -> DataFrame:
    """Aggregate batch or streaming posts into ``(*by, hour, score_sum, n_posts, avg_score)``.

    Posts missing a timestamp or a score are counted under a null hour.
    """
    hour = F.when(F.isnotnull("score"), utc_hour(F.col("created_utc")))
    totals = posts.groupBy(*by, hour.alias("hour")).agg(
        F.sum(F.when(F.isnotnull("created_utc"), F.col("score"))).alias("score_sum"),
        F.count("*").alias("n_posts"),
    )
    return _with_avg_score(totals)


def hourly_profile(posts: DataFrame, *by: str) -> DataFrame:
    """Compute :func:`hourly_totals` for posts that have a timestamp and a score."""
    return hourly_totals(filter_scored_posts(posts), *by)


def rank_hours(posts: DataFrame, by: str) -> DataFrame:
    """Return each group's hourly profile with an ``hour_rank`` column.

    Rank 1 has the highest mean score; ties go to the earlier hour.
    """
    rank_window = Window.partitionBy(by).orderBy(F.desc("avg_score"), "hour")
    profile = hourly_profile(posts.withColumn("score", _widened_score()), by)
    return profile.withColumn("hour_rank", F.row_number().over(rank_window))


def best_hours(posts: DataFrame) -> DataFrame:
    """Return each community's top hour by mean score, along with its overall mean score."""
    community_window = Window.partitionBy("subreddit")
    overall_sum = F.sum("score_sum").over(community_window).cast("double")
    overall_mean = overall_sum / F.sum("n_posts").over(community_window)
    return (
        rank_hours(posts.filter(F.isnotnull("subreddit")), "subreddit")
        .withColumn("community_avg", overall_mean)
        .filter(F.col("hour_rank") == 1)
        .withColumnRenamed("hour", "best_hour")
        .select("subreddit", "best_hour", "n_posts", "avg_score", "community_avg")
    )


def weekday_hour_grid(posts: DataFrame) -> DataFrame:
    """Compute mean score per source, weekday and hour; a null weekday or hour marks a subtotal."""
    profile = hourly_profile(
        posts.withColumn("weekday", utc_weekday(F.col("created_utc"))),
        "source",
        "weekday",
    )
    levels = [
        ["source", "weekday", "hour"],
        ["source", "weekday"],
        ["source", "hour"],
        ["source"],
    ]
    grid = profile.groupingSets(levels, "source", "weekday", "hour").agg(
        F.sum("n_posts").alias("n_posts"), F.sum("score_sum").alias("score_sum")
    )
    return _with_avg_score(grid)


def hourly_percentiles(
    posts: DataFrame, percents: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Compute exact nearest-rank score percentiles per source and hour."""

    def make_rank_fn(percent: int) -> Callable[[Column], Column]:
        return lambda size: floor_div(size * percent + 99, 100)

    rank_fns = {f"p{percent}": make_rank_fn(percent) for percent in percents}
    percentiles = order_statistics(
        filter_scored_posts(posts), "score", ["source", "hour"], rank_fns
    )
    return percentiles.withColumnRenamed("n_values", "n_posts")


def hourly_lift(posts: DataFrame, min_expected: float = 1e-6) -> DataFrame:
    """Compute the ratio of each hour's mean score to the score expected from its community mix.

    A ``lift`` near 1 means the hour's score is explained by which communities are active. Posts
    are scanned once; each hour's variance is pooled from the per-community variances.
    """
    n, score_sum = F.col("n"), F.col("score_sum")
    window = Window.partitionBy("source", "subreddit")
    community_stats = materialize(
        filter_scored_posts(posts)
        .groupBy("source", "subreddit", "hour")
        .agg(
            F.count("*").alias("n"),
            F.sum(_widened_score()).cast("double").alias("score_sum"),
            F.var_pop("score").alias("variance"),
        )
        .withColumn("baseline", F.sum(score_sum).over(window) / F.sum(n).over(window))
    )
    hourly_stats = community_stats.groupBy("source", "hour").agg(
        F.sum(n).alias("n_posts"),
        (F.sum(score_sum) / F.sum(n)).alias("avg_score"),
        (F.sum(n * F.col("baseline")) / F.sum(n)).alias("expected_score"),
    )
    n_posts = F.col("n_posts")
    mean = F.col("avg_score")
    expected = F.col("expected_score")
    sum_of_squares = F.sum(n * (F.col("variance") + F.pow(score_sum / n - mean, 2)))
    return (
        community_stats.join(
            F.broadcast(hourly_stats), ["source", "hour"]
        )  # 24 rows per source
        .groupBy(*hourly_stats.columns)
        .agg(
            F.when(expected > min_expected, mean / expected).alias("lift"),
            F.sqrt(F.try_divide(sum_of_squares, n_posts - 1) / n_posts).alias(
                "std_error"
            ),
        )
    )


def first_reply_delays(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Compute reply statistics per submission hour.

    Includes the number of answered submissions, mean reply count and median time to first reply.
    """
    submission_times = materialize(
        latest_fetch(submissions, F.col("created_utc").alias("asked_utc"))
        .filter(F.isnotnull("asked_utc"))
        .withColumnRenamed("name", "parent_id")
    )
    replies = materialize(latest_fetch(comments, "parent_id", "created_utc"))
    reply_stats = (
        lookup_join(replies, submission_times, "parent_id")
        .filter(F.col("created_utc") >= F.col("asked_utc"))
        .groupBy("parent_id")
        .agg(
            F.count("*").alias("n_answers"),
            F.min(F.col("created_utc") - F.col("asked_utc")).alias("delay"),
        )
    )
    submission_stats = materialize(
        submission_times.join(reply_stats, "parent_id", "left").select(
            utc_hour(F.col("asked_utc")).alias("hour"), "n_answers", "delay"
        )
    )
    totals = submission_stats.groupBy("hour").agg(
        F.count("*").alias("n_submissions"),
        F.count("delay").alias("n_answered"),
        F.avg(F.coalesce("n_answers", F.lit(0))).alias("avg_answers"),
    )
    rank_fns = {
        "low": lambda n: floor_div(n + 1, 2),
        "high": lambda n: floor_div(n, 2) + 1,
    }
    medians = order_statistics(submission_stats, "delay", ["hour"], rank_fns).select(
        "hour", (F.col("low") / 2 + F.col("high") / 2).alias("median_delay")
    )
    return totals.join(medians, "hour", "left")


def _widened_score() -> Column:
    """Cast the score to decimal so sums cannot overflow, for results that report only means."""
    return F.col("score").cast("decimal(28,0)")


def _with_avg_score(totals: DataFrame) -> DataFrame:
    return totals.withColumn(
        "avg_score", F.col("score_sum").cast("double") / F.col("n_posts")
    )
