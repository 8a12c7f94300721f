"""Tests that compare approximate results with exact results."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest

from tests import brute_force
from tests.helpers import assert_rows, comments, run_sql, create_vectors_df
from threadmill.operators.similarity import audience_overlap
from threadmill.operators.sketches import (
    audience_estimates,
    audience_sketches,
    heavy_hitter_ratings,
)
from threadmill.operators.tastes import similar_authors, cluster_authors
from threadmill.plans import estimates
from threadmill.plans.sql_parts import DECODED, HOUR, POSTS, YEAR
from threadmill.plans.training import cluster_authors_by_taste


def make_posts(pairs, name="t1_x"):
    return [
        {"name": name, "author": a, "subreddit": c, "created_utc": 0} for a, c in pairs
    ]


@pytest.fixture(scope="module")
def directions(tables):
    author_factors = tables.model.authors.collect()
    return {
        author: np.array(v) / np.linalg.norm(v)
        for author, v in author_factors
        if any(v)
    }


def test_sampled_profile_is_deterministic_and_close_to_exact(spark, tables_dir):
    scores_sql = f"""WITH {DECODED} SELECT {HOUR}, list(score) FROM decoded
        WHERE created_utc IS NOT NULL AND score IS NOT NULL GROUP BY ALL"""
    scores = dict(run_sql(tables_dir, scores_sql)[1])
    sampled = estimates.sampled_hourly_score_profile(spark, tables_dir).collect()
    assert_rows(estimates.sampled_hourly_score_profile(spark, tables_dir), sampled)
    assert len(sampled) == 24
    for hour, n_sampled, mean in sampled:
        assert abs(n_sampled - len(scores[hour]) / 10) <= 2 + 1.5 * math.sqrt(
            len(scores[hour])
        )
        standard_error = statistics.pstdev(scores[hour]) / math.sqrt(n_sampled)
        assert abs(mean - statistics.mean(scores[hour])) <= 4 * standard_error


def test_approx_distinct_authors_at_every_grouping_level(spark, tables_dir):
    posts_sql = f"""WITH {POSTS} SELECT subreddit, {YEAR}, author FROM posts
        WHERE author || subreddit || created_utc IS NOT NULL"""
    groups = defaultdict(list)
    for subreddit, year, author in run_sql(tables_dir, posts_sql)[1]:
        for group in product((subreddit, None), (year, None)):
            groups[group].append(author)
    rows = estimates.approx_distinct_authors(spark, tables_dir).collect()
    assert {row[:2]: row.n_rows for row in rows} == {
        key: len(a) for key, a in groups.items()
    }
    for row in rows:
        assert row.approx_authors == pytest.approx(
            len(set(groups[row[:2]])), rel=0.05, abs=2
        )


def test_merged_sketches_do_not_double_count_authors(spark):
    pairs = [(f"u{n}", "a") for n in range(30_000)]
    pairs += [(f"u{n}", "b") for n in range(20_000, 40_000)]
    merged = audience_estimates(
        audience_sketches(comments(spark, make_posts([*pairs, ("", "c")])))
    )
    sizes = dict(
        merged.filter("year IS NULL").select("subreddit", "approx_authors").collect()
    )
    assert sizes == pytest.approx(
        {"a": 30_000, "b": 20_000, "c": 1, None: 40_000}, rel=0.03
    )


def test_approx_quantiles_are_observed_scores_within_rank_error(spark, tables_dir):
    scores_sql = f"""SELECT subreddit, {HOUR}, list(score ORDER BY score) FROM forum_comments
        WHERE subreddit || created_utc || score IS NOT NULL GROUP BY ALL"""
    groups = {
        (name, hour): scores
        for name, hour, scores in run_sql(tables_dir, scores_sql)[1]
    }
    rows = estimates.approx_hourly_score_quantiles(spark, tables_dir).collect()
    assert {row[:2]: row.n_posts for row in rows} == {
        key: len(s) for key, s in groups.items()
    }
    for row in rows:
        scores = groups[row[:2]]
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            assert value in scores
            assert bisect_left(scores, value) <= (quantile + 0.01) * len(scores) + 1
            assert bisect_right(scores, value) >= (quantile - 0.01) * len(scores) - 1


def test_finds_heavy_hitters_when_pairs_exceed_sketch_capacity(spark):
    long_tail = make_posts((f"u{n}", "cats") for n in range(60_000))
    frequent = make_posts(
        [(f'b"ot{n}', "") for n in range(1, 60) for _ in range(n)], name="t3_x"
    )
    posts = (
        frequent[::2] + long_tail + frequent[1::2] + make_posts([(None, "cats")] * 500)
    )
    exact = brute_force.compute_ratings(posts)
    total = exact.total()
    rows = heavy_hitter_ratings(comments(spark, posts).coalesce(2)).collect()
    assert {row[:2] for row in rows} >= {
        pair for pair, r in exact.items() if r >= total / 1000
    }
    for row in rows:
        assert row.total_rating == total
        assert exact[row[:2]] >= total / 2000
        assert abs(row.approx_rating - exact[row[:2]]) <= total / 2000


def test_no_heavy_hitters_when_total_rating_is_zero(spark):
    assert_rows(
        heavy_hitter_ratings(
            comments(spark, make_posts([("ann", "cats")], name="t5_x"))
        ),
        [],
    )


def test_audience_overlap_approximates_jaccard_beyond_sketch_capacity(spark):
    audiences = {
        "a": range(20_000),
        "b": range(17_000, 30_000),
        "copy of b": range(17_000, 30_000),
        "inside a": range(1_600),
        "small": range(50_000, 50_004),
        "tiny": range(50_003, 50_005),
    }
    pairs = [(f"u{n}", name) for name, members in audiences.items() for n in members]
    exact = {
        (a, b): len(set(x) & set(y)) / len(set(x) | set(y))
        for (a, x), (b, y) in combinations(audiences.items(), 2)
    }
    actual = {
        (a, b): v
        for a, b, v in audience_overlap(comments(spark, make_posts(pairs))).collect()
    }
    assert actual == pytest.approx(
        {pair: v for pair, v in exact.items() if v}, abs=0.015
    )
    assert (actual["small", "tiny"], actual["b", "copy of b"]) == (0.2, 1.0)


def test_approx_top_n_has_high_recall(spark, tables, tables_dir):
    authors = dict(tables.model.authors.collect())
    communities = dict(tables.model.communities.collect())
    matrix = np.array([*communities.values()])
    cutoffs = {
        author: np.sort(matrix @ vector)[-10] for author, vector in authors.items()
    }
    rows = estimates.approx_top_n_by_factors(spark, tables_dir).collect()
    distinct_pairs = {(row.author, row.subreddit) for row in rows}
    assert Counter(author for author, _ in distinct_pairs) == dict.fromkeys(authors, 10)
    for row in rows:
        assert row.score == pytest.approx(
            np.dot(authors[row.author], communities[row.subreddit])
        )
    assert np.mean([row.score >= cutoffs[row.author] - 1e-6 for row in rows]) > 0.97


def test_similar_authors_has_high_recall_with_small_blocks(tables, directions):
    matrix = np.array([*directions.values()])
    cutoffs = {
        author: np.sort(matrix @ vector)[-6] for author, vector in directions.items()
    }
    rows = similar_authors(tables.model.authors, block_size=64).collect()
    neighbor_pairs = {
        (row.author, row.neighbor) for row in rows if row.author != row.neighbor
    }
    assert Counter(author for author, _ in neighbor_pairs) == dict.fromkeys(
        directions, 5
    )
    for row in rows:
        assert row.similarity == pytest.approx(
            directions[row.author] @ directions[row.neighbor]
        )
    assert np.mean([row.similarity >= cutoffs[row.author] - 1e-6 for row in rows]) > 0.9


@pytest.mark.parametrize(("count", "n_each"), [(0, 0), (1, 0), (4, 3), (100, 5)])
def test_similar_authors_handles_few_or_identical_vectors(spark, count, n_each):
    authors = {f"u{n}": [1.0, 2.0] for n in range(count)} | {"zero": [0.0, 0.0]}
    rows = similar_authors(
        create_vectors_df(spark, "author", authors), block_size=1
    ).collect()
    assert len({row[:3:2] for row in rows if row.author != row.neighbor}) == len(rows)
    assert len(rows) == count * n_each


def lloyd_cost(points, k, rng):
    centers = points[rng.choice(len(points), k, replace=False)]
    for _ in range(100):
        distances = ((points[:, None] - centers) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        centers = np.array(
            [points[nearest == c].mean(axis=0) for c in np.unique(nearest)]
        )
    return distances.min(axis=1).sum()


def test_clustering_has_low_cost_and_is_deterministic(
    spark, strained_spark, tables_dir, directions
):
    rows = cluster_authors_by_taste(spark, tables_dir).collect()
    assert sorted(row.author for row in rows) == sorted(directions)
    points = np.array([directions[row.author] for row in rows])
    segments = np.array([row.segment for row in rows])
    centers = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(8)]
    )
    distances = ((points[:, None] - centers) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(rows)), segments]
    assert [row.squared_distance for row in rows] == pytest.approx(assigned_distances)
    assert np.mean(distances.argmin(axis=1) == segments) > 0.97
    rng = np.random.default_rng(0)
    assert assigned_distances.sum() < 1.1 * min(
        lloyd_cost(points, 8, rng) for _ in range(10)
    )
    assert_rows(cluster_authors_by_taste(strained_spark, tables_dir), rows)


@pytest.mark.parametrize("n_directions", [0, 1, 3, 9])
def test_cluster_count_is_capped_by_distinct_unit_vectors(spark, n_directions):
    authors = {
        f"{d}x{scale}": [0.1 * scale, 10.0**-d * scale * (-1 if d else 1)]
        for d in range(n_directions)
        for scale in (1, 3)
    }
    vectors_df = create_vectors_df(spark, "author", authors | {"zero": [0.0, 0.0]})
    segments = dict(
        cluster_authors(vectors_df, restarts=1).drop("squared_distance").collect()
    )
    assert set(segments.values()) == set(range(min(8, n_directions)))
    assert all(segments[f"{d}x1"] == segments[f"{d}x3"] for d in range(n_directions))
