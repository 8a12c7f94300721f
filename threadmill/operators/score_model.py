"""Predict a submission's score from its community, weekday and hour.

The model adds one effect per factor to the global mean log score. Each effect is the mean residual
after the preceding factors, shrunk toward 0 for levels with few submissions. The model is stored as
a ``(factor, level, effect)`` table, so it scales to any number of communities.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.epoch import utc_weekday
from threadmill.operators.fetches import latest_fetch
from threadmill.operators.skew import KeySalter
from threadmill.operators.timing import filter_scored_posts
from threadmill.sources.scratch import materialize, create_snapshot

FACTORS = ("subreddit", "hour", "weekday")
_MEAN = "mean"


def build_score_examples(submissions: DataFrame) -> DataFrame:
    """Return the time, factors and log score (``actual``) from each submission's latest fetch."""
    latest = filter_scored_posts(
        latest_fetch(submissions, "subreddit", "created_utc", "score")
    )
    weekday = utc_weekday(F.col("created_utc"))
    log_score = F.log1p(F.greatest("score", F.lit(0)))
    return latest.withColumns({"weekday": weekday, "actual": log_score}).drop("score")


def fit_score_model(examples: DataFrame, shrinkage: float = 10.0) -> DataFrame:
    """Fit the model, regularizing each effect with ``shrinkage`` pseudo-observations of 0."""
    n, total = F.col("n"), F.col("total")
    group_stats = create_snapshot(
        examples.groupBy(*FACTORS).agg(
            F.count("*").alias("n"), F.sum("actual").alias("total")
        ),
        mean=F.sum(total) / F.sum(n),
    )
    mean = F.lit(group_stats.measures["mean"]).cast("double")
    intercept_cols = [
        F.lit(_MEAN).alias("factor"),
        F.lit("").alias("level"),
        mean.alias("effect"),
    ]
    effect_dfs = [examples.sparkSession.range(1).select(*intercept_cols)]
    fitted = group_stats.rows.withColumn("predicted", mean)
    for factor in FACTORS:
        effect = F.sum(total - n * F.col("predicted")) / (F.sum(n) + shrinkage)
        by_level = fitted.groupBy(F.lit(factor).alias("factor"), _factor_level(factor))
        effect_dfs.append(materialize(by_level.agg(effect.alias("effect"))))
        fitted = _add_effect(fitted, effect_dfs[-1], factor, stored=group_stats.rows)
    return reduce(DataFrame.unionByName, effect_dfs)


def predict_scores(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted`` to materialized examples. It is null only if the training set was empty."""
    mean = model.filter(F.col("factor") == _MEAN).first()["effect"]
    predictions = examples.withColumn("predicted", F.lit(mean).cast("double"))
    for factor in FACTORS:
        predictions = _add_effect(predictions, model, factor, stored=examples)
    return predictions


def _factor_level(factor: str) -> Column:
    """Encode the factor's value as JSON to get a null-safe join key."""
    return F.to_json(F.array(factor)).alias("level")


def _add_effect(
    df: DataFrame, model: DataFrame, factor: str, stored: DataFrame
) -> DataFrame:
    effects = model.filter(F.col("factor") == factor).drop("factor")
    with_level = df.select("*", _factor_level(factor))
    if factor == "subreddit":
        salter = KeySalter(stored.select("*", _factor_level(factor)), "level")
        joined = salter.join(with_level, effects, "left")
    else:
        joined = with_level.join(
            F.broadcast(effects), "level", "left"
        )  # 24 hours or 7 weekdays
    predicted = F.col("predicted") + F.coalesce("effect", F.lit(0.0))
    return joined.withColumn("predicted", predicted).select(*df.columns)
