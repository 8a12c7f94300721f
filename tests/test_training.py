import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import RATING_SCHEMA, assert_rows, comments, create_df, run_sql
from threadmill.operators.evaluation import compare_settings
from threadmill.operators.score_model import (
    fit_score_model,
    predict_scores,
    build_score_examples,
)
from threadmill.operators.training import AlsSettings, TrainingSet, train_model
from threadmill.plans import training as plans
from threadmill.plans.sql_parts import DECODED
from threadmill.plans.timing import predict_submission_score


@pytest.fixture(scope="module")
def small_ratings():
    rng = random.Random(4)
    random_ratings = {
        (f"u{u}", f"c{c}"): rng.randint(1, 6)
        for u in range(30)
        for c in rng.sample(range(9), 3)
    }
    return random_ratings | {(f"u{u}", "hot"): 2 for u in range(30)}


@pytest.fixture(scope="module")
def training_set(spark, small_ratings):
    rows = [(*pair, rating) for pair, rating in small_ratings.items()]
    return TrainingSet.prepare(create_df(spark, RATING_SCHEMA, rows))


@pytest.fixture(scope="module")
def posts(tables):
    return tables.posts.collect()


@pytest.fixture(scope="module")
def ratings(posts):
    return brute_force.compute_ratings(posts)


def test_training_is_deterministic_and_solves_author_factors_last(
    training_set, small_ratings
):
    settings = AlsSettings(rank=2, iterations=2)
    model = training_set.fit(settings)
    authors = dict(model.authors.collect())
    communities = dict(model.communities.collect())
    retrained_authors = dict(training_set.fit(settings).authors.collect())
    for author, solution in brute_force.refit_factors(
        small_ratings, 0, communities
    ).items():
        assert authors[author] == pytest.approx(solution, rel=1e-4, abs=1e-6)
        assert retrained_authors[author] == pytest.approx(authors[author])


def test_implicit_feedback_includes_unrated_pairs(training_set, small_ratings):
    settings = AlsSettings(rank=2, iterations=1, regularization=0.1, implicit_alpha=3.0)
    model = training_set.fit(settings)
    communities, features = zip(*model.communities.collect())
    matrix = np.array(features)
    for author, vector in model.authors.collect():
        author_ratings = np.array(
            [small_ratings.get((author, community), 0) for community in communities]
        )
        gradient = matrix.T @ (
            (1 + 3 * author_ratings) * (matrix @ vector - (author_ratings > 0))
        )
        assert gradient == pytest.approx(
            -0.1 * np.count_nonzero(author_ratings) * np.array(vector), abs=1e-4
        )


@pytest.mark.parametrize("rank", [1, 3])
def test_factors_are_independent_of_partitioning_and_ids(
    strained_spark, training_set, small_ratings, rank
):
    settings = AlsSettings(rank=rank, iterations=2)
    rows = [(*pair, rating) for pair, rating in reversed(small_ratings.items())]
    bigint_ids = create_df(
        strained_spark, "author_id bigint, author string", [(2**40, "u7")]
    )
    repartitioned_set = TrainingSet.prepare(
        create_df(strained_spark, RATING_SCHEMA, rows).repartition(5), bigint_ids
    )
    assert repartitioned_set.author_ids.filter(F.col("author_id") >= 2**40).count()
    expected = dict(training_set.fit(settings).authors.collect())
    actual = dict(repartitioned_set.fit(settings).authors.collect())
    assert actual == {
        author: pytest.approx(vector) for author, vector in expected.items()
    }


def test_training_handles_empty_and_all_zero_ratings(spark):
    settings = AlsSettings(iterations=1)
    assert_rows(train_model(create_df(spark, RATING_SCHEMA, []), settings).authors, [])
    zero_ratings = create_df(spark, RATING_SCHEMA, [("ann", "cats", 0)])
    assert_rows(train_model(zero_ratings, settings).authors, [("ann", [0.0])])


def test_published_factors_fit_ratings(spark, tables_dir, ratings):
    rows = plans.train_als(spark, tables_dir).collect()
    authors, communities = (
        {row.value: [row.factor] for row in rows if row.kind == kind}
        for kind in ("author", "subreddit")
    )
    assert sum(row.n_ratings for row in rows) == 2 * len(ratings)
    for author, solution in brute_force.refit_factors(ratings, 0, communities).items():
        assert authors[author] == pytest.approx(solution, rel=1e-4, abs=1e-6)
    squared_error = sum(
        (r - authors[a][0] * communities[c][0]) ** 2 for (a, c), r in ratings.items()
    )
    assert squared_error < sum(rating**2 for rating in ratings.values())


def test_publish_compares_retrained_and_previous_models(
    spark, tables, tables_dir, ratings
):
    rows = plans.publish_retrained_model(spark, tables_dir).collect()
    assert_rows(
        [row[:3] for row in rows], [(*pair, rating) for pair, rating in ratings.items()]
    )
    new_factors = [{row[axis]: [row[3 + axis]] for row in rows} for axis in (0, 1)]
    old_factors = [
        dict(df.collect()) for df in (tables.model.authors, tables.model.communities)
    ]
    for version, (authors, communities) in {
        "new": new_factors,
        "old": old_factors,
    }.items():
        top_matches = brute_force.top_n_matches(authors, communities, 10)
        positions = {
            (author, community): position
            for author, position, community, _ in top_matches
        }
        for row in rows:
            is_known = row.author in authors and row.subreddit in communities
            score = (
                np.dot(authors[row.author], communities[row.subreddit])
                if is_known
                else None
            )
            assert row[f"{version}_score"] == pytest.approx(score)
            assert row[f"{version}_position"] == positions.get(row[:2])


def test_end_to_end_recommender_serves_every_requester_with_ratings(
    spark, tables, tables_dir
):
    rated_pairs_sql = (
        "SELECT author, subreddit FROM decoded WHERE author || subreddit IS NOT NULL"
    )
    authors, communities = map(
        set, zip(*run_sql(tables_dir, f"WITH {DECODED} {rated_pairs_sql}")[1])
    )
    recommendations = defaultdict(list)
    for row in sorted(plans.recommend_communities(spark, tables_dir).collect()):
        assert row.score == row.author_factor * row.community_factor
        assert row.position == len(recommendations[row.request_id])
        recommendations[row.request_id].append((-row.score, row.subreddit))
    assert all(entries == sorted(entries) for entries in recommendations.values())
    assert {
        request_id: len(entries) for request_id, entries in recommendations.items()
    } == {
        request.request_id: min(request.n, len(communities))
        for request in tables.requests.filter("n > 0").collect()
        if request.author in authors
    }


def test_refresh_warm_starts_from_saved_author_factors(
    spark, tables, tables_dir, ratings
):
    authors = defaultdict(lambda: np.zeros(8), tables.model.authors.collect())
    for _ in range(5):
        communities = brute_force.refit_factors(ratings, 1, authors)
        authors = brute_force.refit_factors(ratings, 0, communities)
    expected = [(a, c, r, authors[a] @ communities[c]) for (a, c), r in ratings.items()]
    refreshed_df = plans.refresh_saved_model(spark, tables_dir)
    assert_rows(refreshed_df, expected, tolerance=1e-7)


def test_fold_in_fits_only_unknown_authors(spark, tables, tables_dir, ratings):
    known_authors = dict(tables.model.authors.collect())
    communities = dict(tables.model.communities.collect())
    fold_in_ratings = {
        (a, c): r
        for (a, c), r in ratings.items()
        if a not in known_authors and c in communities
    }
    rating_counts = Counter(author for author, _ in fold_in_ratings)
    expected = [
        (author, dim, factor, rating_counts[author])
        for author, solution in brute_force.refit_factors(
            fold_in_ratings, 0, communities
        ).items()
        for dim, factor in enumerate(solution)
    ]
    assert_rows(plans.fold_in_new_authors(spark, tables_dir), expected)


def test_implicit_recommender_beats_random_baseline_on_holdout(
    spark, tables_dir, posts
):
    dated_posts = [post for post in posts if post.created_utc is not None]
    train = +brute_force.compute_ratings(
        p for p in dated_posts if p.created_utc < plans.HOLDOUT_UTC
    )
    holdout = brute_force.compute_ratings(
        p for p in dated_posts if p.created_utc >= plans.HOLDOUT_UTC
    )
    rating_counts = Counter(author for author, _ in train)
    communities = {community for _, community in train}
    eligible_pair_authors = [
        a
        for a, c in holdout
        if a in rating_counts and c in communities and (a, c) not in train
    ]
    expected_random_hits = sum(
        10 / (len(communities) - rating_counts[author])
        for author in eligible_pair_authors
    )

    rows = plans.train_implicit_recommender(spark, tables_dir).collect()
    assert Counter(row.author for row in rows) == dict.fromkeys(rating_counts, 10)
    assert not any((row.author, row.subreddit) in train for row in rows)
    assert all(
        row.joined_later == ((row.author, row.subreddit) in holdout) for row in rows
    )
    assert sum(row.joined_later for row in rows) > 4 * expected_random_hits


def test_tuning_selects_lowest_test_rmse(spark, tables_dir, posts, ratings):
    first_post_utc = {}
    dated_posts = [post for post in posts if post.created_utc is not None]
    for post in sorted(dated_posts, key=lambda post: post.created_utc):
        first_post_utc.setdefault((post.author, post.subreddit), post.created_utc)
    train = {
        pair: r
        for pair, r in ratings.items()
        if first_post_utc.get(pair, 0) < plans.HOLDOUT_UTC
    }
    authors, communities = map(set, zip(*train))
    test = [
        rating
        for (author, community), rating in ratings.items()
        if (author, community) not in train
        and author in authors
        and community in communities
    ]
    baseline_rmse = math.sqrt(
        np.mean((np.array(test) - np.mean([*train.values()])) ** 2)
    )

    rows = plans.tune_recommender(spark, tables_dir).collect()
    grid = [
        (rank, reg, len(train), len(test), baseline_rmse)
        for rank in (1, 4, 8)
        for reg in (1, 10)
    ]
    assert_rows([row[:5] for row in rows], grid)
    assert all(
        row.train_rmse**2 < np.mean(np.square([*train.values()])) for row in rows
    )
    assert [row for row in rows if row.is_best] == [
        min(rows, key=lambda row: row.test_rmse)
    ]


def test_tuning_selects_lowest_rank_when_test_set_is_empty(spark):
    train_posts = comments(
        spark, [{"name": "t1_a", "author": "ann", "subreddit": "cats"}]
    )
    trials = compare_settings(
        train_posts, 100, [AlsSettings(rank, iterations=1) for rank in (2, 1)]
    )
    actual_df = trials.select("rank", "n_test", "baseline_rmse", "test_rmse", "is_best")
    assert_rows(actual_df, [(1, 0, None, None, True), (2, 0, None, None, False)])


def test_score_model_beats_mean_baseline_on_holdout(spark, tables, tables_dir):
    train_df = build_score_examples(tables.submissions).filter(
        F.col("created_utc") < plans.HOLDOUT_UTC
    )
    train_mean = train_df.agg(F.avg("actual")).first()[0]
    rows = predict_submission_score(spark, tables_dir).collect()
    squared_error = sum((row.actual - row.predicted) ** 2 for row in rows)
    assert squared_error < sum((row.actual - train_mean) ** 2 for row in rows)


def test_score_model_handles_null_or_unseen_communities_and_empty_training_set(spark):
    schema = "subreddit string, hour int, weekday int, actual double"
    train_df = create_df(spark, schema, [(None, 1, 1, 3.0), ("null", 1, 1, 1.0)] * 10)
    test_df = create_df(
        spark, schema, [(None, 1, 1, 0.0), ("null", 1, 1, 0.0), ("new", 5, 6, 0.0)]
    )

    def fit_and_predict(examples):
        return predict_scores(test_df, fit_score_model(examples)).select(
            "subreddit", "predicted"
        )

    assert_rows(fit_and_predict(train_df), [(None, 2.5), ("null", 1.5), ("new", 2.0)])
    assert_rows(
        fit_and_predict(train_df.limit(0)),
        [(None, None), ("null", None), ("new", None)],
    )
