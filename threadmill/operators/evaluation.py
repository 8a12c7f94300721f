"""Evaluation metrics and hyperparameter search for factor models."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.concurrency import map_concurrently
from threadmill.functions.vectors import dot
from threadmill.operators.dictionaries import join_authors_and_communities
from threadmill.operators.ratings import PAIR, activity_ratings, memberships
from threadmill.operators.recommendations import top_communities
from threadmill.operators.scoring import rank_top_items, explode_matches
from threadmill.operators.training import AlsSettings, TrainingSet, train_model
from threadmill.sources.models import FactorModel
from threadmill.sources.scratch import materialize, create_snapshot

IMPLICIT_SETTINGS = AlsSettings(
    rank=8, iterations=8, regularization=0.1, implicit_alpha=2.0
)


def with_predictions(pairs: DataFrame, model: FactorModel) -> DataFrame:
    """Add a ``predicted`` rating to materialized pairs; null for unknown authors or communities."""
    return _predict(pairs, model.authors, model.stored_communities(), model.rank())


def rating_errors(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Compute RMSE and MAE on materialized ratings, per community and overall (null community)."""
    scored = with_predictions(ratings, model).select(
        "subreddit", _prediction_error().alias("error")
    )
    error_sums = materialize(
        scored.groupBy("subreddit").agg(
            F.count("*").alias("n_pairs"),
            F.count("error").alias("n_scored"),
            F.sum(F.pow("error", 2)).alias("squared"),
            F.sum(F.abs("error")).alias("absolute"),
        )
    )
    overall = error_sums.agg(
        *[F.sum(column).alias(column) for column in error_sums.columns[1:]]
    )
    return (
        error_sums.unionByName(overall, allowMissingColumns=True)
        .fillna(0, ["n_pairs", "n_scored"])
        .select(
            "subreddit",
            "n_pairs",
            "n_scored",
            F.sqrt(F.try_divide("squared", "n_scored")).alias("rmse"),
            F.try_divide("absolute", "n_scored").alias("mae"),
        )
    )


def evaluate_ranking(posts: DataFrame, model: FactorModel, n: int = 10) -> DataFrame:
    """Compute recall and NDCG at ``n`` per author, against the known communities they post in."""
    communities = model.stored_communities()
    top_n = rank_top_items(model.authors, communities, n).selectExpr(
        "author", "matches.subreddit top"
    )
    relevant = join_authors_and_communities(
        materialize(memberships(posts)), top_n, communities.drop("features")
    )

    def discounted_gain(position: Column) -> Column:
        return F.when(position > 0, 1 / F.log2(position + 1)).otherwise(0.0)

    position = F.array_position("top", F.col("subreddit"))
    n_relevant = F.count("*")
    ideal_positions = F.sequence(F.lit(1), F.least(n_relevant, F.lit(n)))
    ideal_dcg = F.aggregate(
        ideal_positions, F.lit(0.0), lambda acc, x: acc + discounted_gain(x)
    )
    return relevant.groupBy("author").agg(
        n_relevant.alias("n_relevant"),
        F.count_if(position > 0).alias("n_hits"),
        (F.count_if(position > 0) / n_relevant).alias("recall"),
        (F.sum(discounted_gain(position)) / ideal_dcg).alias("ndcg"),
    )


def coverage(model: FactorModel, n: int = 10) -> DataFrame:
    """Compute each known community's frequency and mean position in authors' top ``n`` lists."""
    community_stats = create_snapshot(
        top_communities(model, n)
        .groupBy("subreddit")
        .agg(
            F.count("*").alias("n_listed"),
            F.count_if(F.col("position") == 0).alias("n_first"),
            F.avg("position").alias("avg_position"),
        ),
        n_authors=F.sum("n_first"),
    )
    share = F.col("n_listed") / F.lit(community_stats.measures["n_authors"])
    return (
        model.communities.join(community_stats.rows, "subreddit", "left")
        .fillna(0, ["n_listed", "n_first"])
        .select(
            "subreddit", "n_listed", "n_first", share.alias("share"), "avg_position"
        )
    )


def backtest_implicit(
    posts: DataFrame,
    cutoff_utc: int,
    n: int = 10,
    settings: AlsSettings = IMPLICIT_SETTINGS,
) -> DataFrame:
    """Recommend new communities from pre-cutoff posts and flag those the author later joined."""
    is_train = F.col("created_utc") < cutoff_utc
    train_ratings = materialize(
        activity_ratings(posts.filter(is_train)).filter(F.col("rating") > 0)
    )
    model = train_model(train_ratings, settings)
    recommendations = explode_matches(
        rank_top_items(model.authors, model.communities, n, train_ratings.select(*PAIR))
    )
    test_pairs = memberships(posts.filter(~is_train)).withColumn(
        "joined_later", F.lit(True)
    )
    labeled = recommendations.join(test_pairs, list(PAIR), "left").fillna(
        {"joined_later": False}
    )
    return labeled.select(*recommendations.columns, "joined_later")


def compare_settings(
    posts: DataFrame, cutoff_utc: int, grid: Sequence[AlsSettings]
) -> DataFrame:
    """Compute train and test RMSE for each hyperparameter setting in ``grid``.

    Pairs first seen at or after the cutoff are held out. ``baseline_rmse`` is the test error of
    always predicting the mean training rating.
    """
    is_test = F.col("is_test")
    is_holdout = F.coalesce(F.min("created_utc") >= cutoff_utc, F.lit(False))
    pairs = create_snapshot(
        activity_ratings(posts, is_test=is_holdout),
        mean=F.avg(F.when(~is_test, F.col("rating"))),
    )
    training = TrainingSet.prepare(pairs.rows.filter(~is_test))
    encoded = join_authors_and_communities(
        pairs.rows, training.author_ids, training.community_ids
    )
    eval_pairs = materialize(encoded.drop(*PAIR))

    def rmse(error: Column, condition: Column) -> Column:
        return F.sqrt(F.avg(F.when(condition, F.pow(error, 2))))

    def run_trial(settings: AlsSettings) -> DataFrame:
        model = training.fit(settings)
        scored = _predict(
            eval_pairs, model.author_factors, model.community_factors, settings.rank
        )
        metrics = scored.agg(
            F.lit(settings.rank).alias("rank"),
            F.lit(settings.regularization).alias("regularization"),
            F.count_if(~is_test).alias("n_train"),
            F.count_if(is_test).alias("n_test"),
            rmse(F.col("rating") - pairs.measures["mean"], is_test).alias(
                "baseline_rmse"
            ),
            rmse(_prediction_error(), ~is_test).alias("train_rmse"),
            rmse(_prediction_error(), is_test).alias("test_rmse"),
        )
        return materialize(metrics)

    trials = reduce(
        DataFrame.unionByName, map_concurrently(posts.sparkSession, run_trial, grid)
    )
    # Structs sort field by field: by test error, then by rank and regularization.
    sorted_trials = F.array_sort(
        F.collect_list(F.struct(F.col("test_rmse").alias("_first"), "*"))
    )
    ranked = trials.agg(sorted_trials.alias("trials")).select(F.posexplode("trials"))
    return ranked.select("col.*", (F.col("pos") == 0).alias("is_best")).drop("_first")


def _predict(
    pairs: DataFrame, authors: DataFrame, communities: DataFrame, rank: int
) -> DataFrame:
    authors = authors.withColumnRenamed("features", "_author")
    communities = communities.withColumnRenamed("features", "_community")
    predicted = dot("_author", "_community", rank).alias("predicted")
    return join_authors_and_communities(pairs, authors, communities, "left").select(
        *pairs.columns, predicted
    )


def _prediction_error() -> Column:
    return F.col("predicted") - F.col("rating")


def compare_models(ratings: DataFrame, n: int = 10, **models: FactorModel) -> DataFrame:
    """Add each model's ``<name>_score`` and top-``n`` ``<name>_position`` to materialized ratings.

    Both are null if the author or community is unknown to the model.
    """
    result = ratings
    for name, model in models.items():
        scores = with_predictions(ratings, model).selectExpr(
            *PAIR, f"predicted AS {name}_score"
        )
        positions = top_communities(model, n).selectExpr(
            *PAIR, f"position AS {name}_position"
        )
        result = result.join(scores, list(PAIR), "left").join(
            positions, list(PAIR), "left"
        )
    return result
