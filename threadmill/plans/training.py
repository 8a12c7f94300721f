"""Queries that train, refresh and evaluate the recommender."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.epoch import year_start
from threadmill.functions.vectors import denoise
from threadmill.jobs.recommender import (
    publish_model,
    refresh_model,
    write_recommendations,
)
from threadmill.operators import evaluation
from threadmill.operators.dictionaries import (
    join_authors_and_communities,
    union_authors_and_communities,
)
from threadmill.operators.ratings import materialize_ratings
from threadmill.operators.tastes import cluster_authors
from threadmill.operators.training import AlsSettings, fold_in
from threadmill.plans.sql_parts import RANKED, RATINGS, SCORES
from threadmill.sources.dumps import as_dump_files
from threadmill.sources.models import FactorModel, save_model
from threadmill.sources.scratch import materialize, new_scratch_path
from threadmill.sources.tables import ForumTables

# Train/test cutoff: models evaluated on later posts train only on posts before this time.
HOLDOUT_UTC = year_start(2015)
TUNING_GRID = [
    AlsSettings(rank=rank, regularization=regularization)
    for rank in (1, 4, 8)
    for regularization in (0.01, 0.1)
]

_FACTORS = ("author_factor", "community_factor")


def recommend_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save a rank-1 model on the raw dumps, then recommend communities per request."""
    tables = ForumTables(spark, tables_dir)
    requests = tables.requests.select("request_id", "author", "n")
    output_path = new_scratch_path(spark, "recommender")
    with (
        as_dump_files(tables.comment_lines) as comment_files,
        as_dump_files(tables.submission_lines) as submission_files,
    ):
        result = write_recommendations(
            spark, comment_files, submission_files, output_path, requests
        )
    columns = ["request_id", "position", "author", "subreddit", "score"]
    return _join_factors(result.answers, result.source.model).select(
        *columns, *_FACTORS
    )


def train_als(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save a rank-1 ALS model and return the factor for each author and community."""
    ratings = materialize_ratings(ForumTables(spark, tables_dir).posts)
    model = publish_model(ratings, new_scratch_path(spark, "model"))

    def join_rating_counts(factors: DataFrame, join_key: str) -> DataFrame:
        counts = ratings.groupBy(join_key).agg(F.count("*").alias("n_ratings"))
        return counts.join(
            factors.select(join_key, F.col("features")[0].alias("factor")), join_key
        )

    authors = join_rating_counts(model.authors, "author")
    return union_authors_and_communities(
        authors, join_rating_counts(model.communities, "subreddit")
    )


def publish_retrained_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a retrained model and compare old and new scores and top-10 positions per rating."""
    tables = ForumTables(spark, tables_dir)
    ratings = materialize_ratings(tables.posts)
    model = publish_model(ratings, new_scratch_path(spark, "model"))
    ratings_with_factors = materialize(_join_factors(ratings, model))
    comparison = evaluation.compare_models(
        ratings_with_factors, new=model, old=tables.model
    )
    metric_columns = ["new_score", "old_score", "new_position", "old_position"]
    return comparison.select(*ratings.columns, *_FACTORS, *metric_columns)


def save_recommender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the four model tables to a model directory and return the reloaded factors."""
    model = save_model(
        ForumTables(spark, tables_dir).model, new_scratch_path(spark, "model")
    )
    factor_vectors = union_authors_and_communities(model.authors, model.communities)
    return factor_vectors.select(
        "kind", "value", F.posexplode("features").alias("dim", "factor")
    )


SAVE_RECOMMENDER_SQL = f"""
WITH {SCORES}
SELECT kind, value, generate_subscripts(features, 1)::INTEGER - 1 AS dim,
    unnest(features)::DOUBLE AS factor
FROM (
    SELECT 'author' AS kind, author AS value, features FROM authors
    UNION ALL SELECT 'subreddit', subreddit, features FROM communities
)
"""


def refresh_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a new model version on the current ratings and return them with its predictions."""
    tables = ForumTables(spark, tables_dir)
    ratings = materialize_ratings(tables.posts)
    model = refresh_model(ratings, tables.model, new_scratch_path(spark, "model"))
    predictions = evaluation.with_predictions(ratings, model)
    return predictions.withColumn("predicted", denoise(F.col("predicted")))


def fold_in_new_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute factors for authors missing from the saved model, without retraining it."""
    tables = ForumTables(spark, tables_dir)
    settings = AlsSettings(rank=tables.model.rank())
    new_author_vectors = fold_in(
        materialize_ratings(tables.posts), tables.model, settings
    )
    factors = F.posexplode(F.transform("features", denoise)).alias("dim", "factor")
    return new_author_vectors.select("author", factors, "n_ratings")


def train_implicit_recommender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on pre-2015 implicit feedback and backtest each author's top 10 unseen communities."""
    return evaluation.backtest_implicit(
        ForumTables(spark, tables_dir).posts, HOLDOUT_UTC
    )


def tune_recommender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid search rank and regularization, evaluating on pairs first seen in 2015 or later."""
    posts = ForumTables(spark, tables_dir).posts
    trials = evaluation.compare_settings(posts, HOLDOUT_UTC, TUNING_GRID)
    reg_percent = (
        F.round(100 * F.col("regularization")).cast("int").alias("reg_percent")
    )
    return trials.select(
        "rank", reg_percent, *trials.drop("rank", "regularization").columns
    )


def cluster_authors_by_taste(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster the saved model's authors into eight segments by factor vector direction."""
    return cluster_authors(ForumTables(spark, tables_dir).model.authors)


def evaluate_saved_model_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the saved model's RMSE and MAE on current ratings to inform retraining."""
    tables = ForumTables(spark, tables_dir)
    return evaluation.rating_errors(materialize_ratings(tables.posts), tables.model)


SAVED_MODEL_ERROR_SQL = f"""
WITH {RATINGS}, {SCORES}
SELECT subreddit, count(*) AS n_pairs, count(score) AS n_scored,
    sqrt(avg(pow(score - rating, 2))) AS rmse, avg(abs(score - rating)) AS mae
FROM ratings LEFT JOIN scores USING (author, subreddit) GROUP BY ROLLUP (subreddit)
"""


def evaluate_saved_model_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the saved model's recall@10 and NDCG@10 against each author's actual communities."""
    tables = ForumTables(spark, tables_dir)
    return evaluation.evaluate_ranking(tables.posts, tables.model)


SAVED_MODEL_RANKING_QUALITY_SQL = f"""
WITH {RATINGS}, {RANKED}
SELECT author, count(*) AS n_relevant, count(*) FILTER (position < 10) AS n_hits,
    n_hits / n_relevant AS recall,
    sum(if(position < 10, 1 / log2(position + 2), 0))
        / list_sum([1 / log2(p + 2) FOR p IN range(least(count(*), 10))]) AS ndcg
FROM ratings JOIN ranked USING (author, subreddit) GROUP BY author
"""


def compute_recommendation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how often the saved model recommends each community to detect popularity bias."""
    return evaluation.coverage(ForumTables(spark, tables_dir).model)


RECOMMENDATION_COVERAGE_SQL = f"""
WITH {RANKED}
SELECT subreddit, count(position) AS n_listed, count(*) FILTER (position = 0) AS n_first,
    count(position) / (SELECT nullif(count(*), 0) FROM authors) AS share,
    avg(position) AS avg_position
FROM communities LEFT JOIN (FROM ranked WHERE position < 10) USING (subreddit) GROUP BY subreddit
"""


def _join_factors(pairs: DataFrame, model: FactorModel) -> DataFrame:
    """Join materialized pairs to the author and community factors of a rank-1 model."""
    author_factor, community_factor = (
        F.col("features")[0].alias(name) for name in _FACTORS
    )
    communities = model.stored_communities().select("subreddit", community_factor)
    return join_authors_and_communities(
        pairs, model.authors.select("author", author_factor), communities
    )
