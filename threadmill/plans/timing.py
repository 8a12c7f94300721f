"""Queries that analyze scores and replies by posting time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions import epoch
from threadmill.jobs.hourly_profile import write_hourly_profile
from threadmill.operators import timing
from threadmill.operators.score_model import (
    fit_score_model,
    predict_scores,
    build_score_examples,
)
from threadmill.plans.sql_parts import (
    BEST_HOURS,
    DECODED,
    HOUR,
    POSTS,
    SCORE_TOTALS,
    latest_fetch_sql,
)
from threadmill.plans.training import HOLDOUT_UTC
from threadmill.sources.dumps import as_dump_files
from threadmill.sources.results import write_result
from threadmill.sources.scratch import materialize, new_scratch_path
from threadmill.sources.tables import ForumTables

_SCORED = f"""{POSTS},
scored AS (
    SELECT *, {HOUR} AS hour FROM posts WHERE created_utc IS NOT NULL AND score IS NOT NULL
)"""


def hourly_score_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute and write the mean score per UTC hour from the raw comment and submission dumps."""
    with as_dump_files(ForumTables(spark, tables_dir).lines) as files:
        return write_hourly_profile(
            spark, files, new_scratch_path(spark, "profile")
        ).profile


HOURLY_SCORE_PROFILE_SQL = f"""
WITH {DECODED}
SELECT {HOUR} AS hour, {SCORE_TOTALS}
FROM decoded WHERE created_utc IS NOT NULL AND score IS NOT NULL GROUP BY ALL
"""


def utc_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the UTC hour of day for each post."""
    hour = epoch.utc_hour(F.col("created_utc")).alias("hour")
    return ForumTables(spark, tables_dir).posts.select("name", "created_utc", hour)


UTC_HOUR_SQL = f"WITH {POSTS} SELECT name, created_utc, {HOUR} AS hour FROM posts"


def avg_score_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean score per UTC hour over the parsed comments and submissions."""
    return timing.hourly_profile(ForumTables(spark, tables_dir).posts)


AVG_SCORE_BY_HOUR_SQL = (
    f"WITH {_SCORED} SELECT hour, {SCORE_TOTALS} FROM scored GROUP BY ALL"
)


def sink_hourly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the hourly score profiles for comments and submissions to CSV."""
    profiles = timing.hourly_profile(ForumTables(spark, tables_dir).posts, "source")
    return write_result(profiles, new_scratch_path(spark, "profiles"), "csv")


SINK_HOURLY_SCORES_SQL = f"""
WITH {_SCORED} SELECT source, hour, {SCORE_TOTALS} FROM scored GROUP BY ALL
"""


def best_hour_per_community(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the UTC hour with the highest mean submission score for each community."""
    return timing.best_hours(ForumTables(spark, tables_dir).submissions)


BEST_HOUR_PER_COMMUNITY_SQL = f"WITH {BEST_HOURS} SELECT * FROM best_hours"


def weekday_hour_score_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean score by weekday and hour, with subtotals."""
    return timing.weekday_hour_grid(ForumTables(spark, tables_dir).posts)


WEEKDAY_HOUR_SCORE_GRID_SQL = f"""
WITH {_SCORED}
SELECT source, isodow(epoch_ms(created_utc * 1000))::INTEGER AS weekday, hour,
    count(*) AS n_posts, sum(score)::BIGINT AS score_sum, avg(score) AS avg_score
FROM scored GROUP BY source, CUBE (weekday, hour)
"""


def hourly_score_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute exact hourly score percentiles, which are more robust to outliers than the mean."""
    return timing.hourly_percentiles(ForumTables(spark, tables_dir).posts)


HOURLY_SCORE_PERCENTILES_SQL = f"""
WITH {_SCORED},
sorted AS (
    SELECT source, hour, count(*) AS n_posts, list(score ORDER BY score) AS scores
    FROM scored GROUP BY ALL
)
SELECT source, hour, n_posts,
    scores[(25 * n_posts + 99) // 100] AS p25, scores[(50 * n_posts + 99) // 100] AS p50,
    scores[(75 * n_posts + 99) // 100] AS p75, scores[(99 * n_posts + 99) // 100] AS p99
FROM sorted
"""


def hourly_score_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each hour's score lift over community baselines to control for community mix."""
    return timing.hourly_lift(ForumTables(spark, tables_dir).posts)


HOURLY_SCORE_LIFT_SQL = f"""
WITH {_SCORED}
SELECT source, hour, count(*) AS n_posts, avg(score) AS avg_score, avg(baseline) AS expected_score,
    CASE WHEN expected_score > 0.000001 THEN avg_score / expected_score END AS lift,
    stddev_samp(score) / sqrt(count(*)) AS std_error
FROM (SELECT *, avg(score) OVER (PARTITION BY source, subreddit) AS baseline FROM scored)
GROUP BY source, hour
"""


def compute_first_reply_delay_by_hour(
    spark: SparkSession, tables_dir: str
) -> DataFrame:
    """Count submissions with replies and compute the median first-reply delay per posting hour."""
    tables = ForumTables(spark, tables_dir)
    return timing.first_reply_delays(tables.comments, tables.submissions)


FIRST_REPLY_DELAY_BY_HOUR_SQL = f"""
WITH outcomes AS (
    SELECT asked.name, asked.created_utc, count(reply.name) AS n_answers,
        min(reply.created_utc - asked.created_utc) AS delay
    FROM {latest_fetch_sql("forum_submissions")} AS asked
    LEFT JOIN {latest_fetch_sql("forum_comments")} AS reply
        ON reply.parent_id = asked.name AND reply.created_utc >= asked.created_utc
    WHERE asked.created_utc IS NOT NULL GROUP BY ALL
)
SELECT {HOUR} AS hour, count(*) AS n_submissions, count(delay) AS n_answered,
    avg(n_answers) AS avg_answers, median(delay) AS median_delay
FROM outcomes GROUP BY ALL
"""


def predict_submission_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save a model on pre-2015 data; return actual and predicted holdout log scores."""
    examples = materialize(
        build_score_examples(ForumTables(spark, tables_dir).submissions)
    )
    is_train = F.col("created_utc") < HOLDOUT_UTC
    fitted_model = fit_score_model(examples.filter(is_train))
    saved_model = write_result(fitted_model, new_scratch_path(spark, "score-model"))
    return predict_scores(examples.filter(~is_train), saved_model).select(
        "name", "actual", "predicted"
    )
