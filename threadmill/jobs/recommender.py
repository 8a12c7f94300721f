"""Community recommendation jobs: read dumps, train or load a model, and write recommendations."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.operators.decoding import decode_lines
from threadmill.operators.ratings import (
    RATING_FIELDS,
    has_author_and_community,
    pair_totals,
)
from threadmill.operators.recommendations import (
    build_recommendation_lists,
    format_text_reports,
)
from threadmill.operators.scoring import explode_matches
from threadmill.operators.training import AlsSettings, continue_training, train_model
from threadmill.sources.dumps import Paths, read_dump
from threadmill.sources.filesystem import Location
from threadmill.sources.models import FactorModel, load_model, save_model
from threadmill.sources.results import write_result
from threadmill.sources.scratch import materialize, scratch_scope, create_snapshot
from threadmill.sources.versions import new_version

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelResult:
    """A saved model, whether it was ``trained`` or ``loaded``, and the number of skipped posts."""

    model: FactorModel
    action: str
    n_skipped: int


@dataclass(frozen=True)
class RecommendationResult:
    """The saved recommendations, their output directory, and the model that produced them."""

    answers: DataFrame
    folder: str
    source: ModelResult


def load_or_train(
    spark: SparkSession,
    model_path: str,
    read_posts: Callable[[], DataFrame],
    settings: AlsSettings = AlsSettings(),
    retrain: bool = False,
) -> ModelResult:
    """Load the saved model, or train and save one if none exists or ``retrain`` is set.

    ``read_posts`` is only called when training. Partial output from an interrupted save is ignored
    and needs no cleanup.
    """
    saved_model = None if retrain else load_model(spark, model_path)
    if saved_model is not None:
        log.info("loaded the model from %s", model_path)
        return ModelResult(saved_model, "loaded", 0)
    with scratch_scope(spark):
        totals = create_snapshot(
            pair_totals(
                read_posts(), n_skipped=F.count_if(~has_author_and_community())
            ),
            n_skipped=F.sum("n_skipped"),
        )
        model = save_model(
            train_model(totals.rows.filter(has_author_and_community()), settings),
            model_path,
        )
    n_skipped = totals.measures["n_skipped"] or 0
    log.info(
        "trained a model, skipping %d lines without an author and a community",
        n_skipped,
    )
    return ModelResult(model, "trained", n_skipped)


def publish_model(
    ratings: DataFrame, model_path: str, settings: AlsSettings = AlsSettings()
) -> FactorModel:
    """Train from scratch on stored ratings, save the model as a new version, and return it."""
    with scratch_scope(ratings.sparkSession):
        return save_model(train_model(ratings, settings), model_path)


def refresh_model(
    ratings: DataFrame, saved_model: FactorModel, model_path: str
) -> FactorModel:
    """Continue training a model on stored ratings, and save the result as a new version."""
    with scratch_scope(ratings.sparkSession):
        refreshed_model = continue_training(
            ratings, saved_model, AlsSettings(rank=saved_model.rank())
        )
        return save_model(refreshed_model, model_path)


def write_recommendations(
    spark: SparkSession,
    comment_path: Paths,
    submission_path: Paths,
    output_path: str,
    requests: DataFrame,
    settings: AlsSettings = AlsSettings(),
    retrain: bool = False,
) -> RecommendationResult:
    """Write recommendations for ``(request_id, author, n)`` rows.

    A model is trained only if ``output_path`` has none yet or ``retrain`` is set. Each run adds a
    versioned directory under ``recommendations`` with an ``answers`` table and human-readable
    ``reports``.
    """

    def read_posts() -> DataFrame:
        lines = read_dump(spark, comment_path).union(read_dump(spark, submission_path))
        return decode_lines(lines, RATING_FIELDS)

    model_result = load_or_train(
        spark, f"{output_path}/model", read_posts, settings, retrain
    )
    runs_location = Location(spark, f"{output_path}/recommendations")
    with scratch_scope(spark), new_version(runs_location) as run_dir:
        recommendation_lists = materialize(
            build_recommendation_lists(requests, model_result.model)
        )
        recommendations = write_result(
            explode_matches(recommendation_lists), f"{run_dir}/answers"
        )
        format_text_reports(recommendation_lists).select("report").write.text(
            f"{run_dir}/reports"
        )
    log.info("wrote the recommendations to %s", run_dir)
    return RecommendationResult(recommendations, run_dir, model_result)


def write_reports(
    requests: DataFrame, model: FactorModel, output_path: str
) -> DataFrame:
    """Write a UTF-8 report for each request the model can serve, and return the saved reports.

    ``by_request`` contains JSON lines that pair each report with its request. ``text`` contains
    only the report text, with an empty line after each report.
    """
    Location(requests.sparkSession, output_path).require_absent()
    with scratch_scope(requests.sparkSession):
        reports = format_text_reports(build_recommendation_lists(requests, model))
        saved_reports = write_result(reports, f"{output_path}/by_request", "json")
    saved_reports.select("report").write.text(f"{output_path}/text")
    return saved_reports
