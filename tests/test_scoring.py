import random

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import assert_rows, create_factor_model, create_df, create_vectors_df
from threadmill.operators import scoring
from threadmill.operators.recommendations import (
    build_recommendation_lists,
    with_request_status,
    format_text_reports,
)
from threadmill.operators.vector_search import CellSearch

BROADCAST_AND_TILED = pytest.mark.parametrize(
    "limit", [1000, 0], ids=["broadcast", "tiled"]
)


def coarse_vectors(prefix, count):
    """Generate vectors with few distinct values so that many scores tie."""
    rng = random.Random(prefix)
    vectors = {
        f"{prefix}{n}": [rng.randint(-2, 2) / 2 for _ in range(3)] for n in range(count)
    }
    return vectors | {f"{prefix} zero": [0.0] * 3, "\uff5e": [1.0] * 3, "😀": [1.0] * 3}


SEEKERS = coarse_vectors("s", 25)
ITEMS = coarse_vectors("i", 40)


def top_n_match_rows(*args, **kwargs):
    return scoring.explode_matches(scoring.rank_top_items(*args, **kwargs))


@pytest.fixture(autouse=True)
def small_tiles(monkeypatch):
    monkeypatch.setattr(scoring, "TILE_ROWS", 10)


@BROADCAST_AND_TILED
@pytest.mark.parametrize("n", [1, 7, 5000])
def test_top_n_with_ties_and_exclusions(spark, limit, n):
    excluded_pairs = {("s0", item) for item in ITEMS} | {
        ("s1", f"i{k}") for k in range(38)
    }
    excluded_pairs |= {
        ("s zero", "i zero"),
        ("s2", "unknown item"),
        ("unknown seeker", "i3"),
    }
    actual_df = top_n_match_rows(
        create_vectors_df(spark, "seeker", SEEKERS),
        create_vectors_df(spark, "item", ITEMS),
        n,
        exclude=create_df(spark, "seeker string, item string", excluded_pairs),
        max_broadcast_items=limit,
    )
    assert_rows(actual_df, brute_force.top_n_matches(SEEKERS, ITEMS, n, excluded_pairs))


@BROADCAST_AND_TILED
def test_top_n_supports_per_row_limits(spark, limit):
    limits_df = create_df(
        spark, "seeker string, n int", [("s0", 2), ("s1", 99), ("s2", 0), ("s3", None)]
    )
    queries_df = create_vectors_df(spark, "seeker", SEEKERS).join(limits_df, "seeker")
    actual_df = top_n_match_rows(
        queries_df,
        create_vectors_df(spark, "item", ITEMS),
        F.col("n"),
        max_broadcast_items=limit,
    )
    expected = brute_force.top_n_matches({"s0": SEEKERS["s0"]}, ITEMS, 2)
    expected += brute_force.top_n_matches({"s1": SEEKERS["s1"]}, ITEMS, 99)
    assert_rows(actual_df.drop("n"), expected)


@BROADCAST_AND_TILED
@pytest.mark.parametrize(("seekers", "items"), [(SEEKERS, {}), ({}, ITEMS)])
def test_empty_input_returns_no_matches(spark, limit, seekers, items):
    input_dfs = create_vectors_df(spark, "seeker", seekers), create_vectors_df(
        spark, "item", items
    )
    assert_rows(top_n_match_rows(*input_dfs, 3, max_broadcast_items=limit), [])


@pytest.mark.parametrize("tile_rows", [1000, 300])
def test_broadcast_and_tiled_approximate_search_results_match(
    spark, monkeypatch, tile_rows
):
    monkeypatch.setattr(scoring, "TILE_ROWS", tile_rows)
    rng = random.Random(0)
    queries_df, items_df = (
        create_vectors_df(
            spark,
            key,
            {f"{key}{n}": [rng.gauss(0, 1) for _ in range(8)] for n in range(count)},
        )
        for key, count in (("seeker", 300), ("item", 900))
    )
    broadcast, tiled = (
        sorted(
            top_n_match_rows(
                queries_df, items_df, 10, None, CellSearch, limit
            ).collect()
        )
        for limit in (1000, 0)
    )
    assert (
        broadcast
        == tiled
        != sorted(top_n_match_rows(queries_df, items_df, 10).collect())
    )


def test_validates_requests_and_formats_reports(spark):
    model = create_factor_model(
        spark,
        {"ann": [2.0], "zoë": [-1.0]},
        {"cats": [1.5], "dogs": [1.0], "fish": [-0.5]},
    )
    request_rows = [
        (1, "ann", 2),
        (2, "zoë", 9),
        (3, "Ann", 2),
        (4, None, 2),
        (5, "ann", 0),
    ]
    requests = create_df(spark, "request_id int, author string, n int", request_rows)
    assert_rows(
        with_request_status(requests, model).select("request_id", "status"),
        [(1, "ok"), (2, "ok"), (3, "unknown_author"), (4, "no_author"), (5, "bad_n")],
    )
    assert_rows(
        format_text_reports(build_recommendation_lists(requests, model)).select(
            "request_id", "report"
        ),
        [
            (1, "Recommendations for /u/ann:\n0: /r/cats\n1: /r/dogs\n"),
            (2, "Recommendations for /u/zoë:\n0: /r/fish\n1: /r/dogs\n2: /r/cats\n"),
        ],
    )


def test_report_is_header_only_when_model_has_no_communities(spark):
    requests = create_df(spark, "author string, n int", [("ann", 3)])
    recommendations = build_recommendation_lists(
        requests, create_factor_model(spark, {"ann": [1.0]}, {})
    )
    assert_rows(
        format_text_reports(recommendations),
        [("ann", 3, "Recommendations for /u/ann:\n")],
    )
