import math
import random
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.helpers import RATING_SCHEMA, assert_rows, create_df, run_sql
from threadmill.operators.dictionaries import build_dictionary, extend_dictionary
from threadmill.operators.ratings import k_core
from threadmill.operators.similarity import _multiply_tiles, shared_author_stats
from threadmill.plans.ratings import (
    ACTIVITY_TOTALS_SQL,
    DISTINCT_KEYS_SQL,
    assign_ids,
    extend_saved_ids,
    rating_core,
)


def authors(spark, names):
    return create_df(spark, "author string", [(name,) for name in names])


def test_ids_are_unique_compact_and_independent_of_input_order(spark, strained_spark):
    names = [f"u{n}" for n in range(40_000)] + ["", "U1", "u1 "]
    ids = dict(
        build_dictionary(authors(spark, [*names, None, "u1"]), "author").collect()
    )
    reordered = authors(strained_spark, reversed(names)).repartition(5)
    assert ids == dict(build_dictionary(reordered, "author").collect())
    assert len(set(ids.values())) == len(names)
    assert 0 <= min(ids.values()) and max(ids.values()) < 8 * len(names)


@pytest.mark.parametrize(
    "saved_rows", [[], [("ann", 2**40), ("gone", 3)], [("ann", -7)]]
)
def test_extend_dictionary_preserves_saved_ids_and_is_idempotent(spark, saved_rows):
    posts = authors(spark, ["ann", "Ann", "bob", "bob", None])
    saved_df = create_df(spark, "author string, author_id bigint", saved_rows)
    extended_df = extend_dictionary(saved_df, posts, "author")
    assert_rows(extended_df.filter("NOT is_new").drop("is_new"), saved_rows)
    new_ids = dict(extended_df.filter("is_new").drop("is_new").collect())
    assert new_ids.keys() == {"ann", "Ann", "bob"} - dict(saved_rows).keys()
    assert min(new_ids.values()) > max([-1, *dict(saved_rows).values()])
    rerun_df = extend_dictionary(extended_df.drop("is_new"), posts, "author")
    assert_rows(rerun_df.drop("is_new"), extended_df.drop("is_new").collect())


@pytest.mark.parametrize("query", [assign_ids, extend_saved_ids])
def test_stored_dictionaries_cover_all_posts_with_unique_ids(spark, tables_dir, query):
    rows = query(spark, tables_dir).collect()
    _, keys = run_sql(tables_dir, DISTINCT_KEYS_SQL)
    assert {(row.kind, row.value) for row in rows} >= set(keys)
    assert len({(row.kind, row.id) for row in rows}) == len(rows)


def test_k_core_handles_cascading_removals(strained_spark):
    core_edges = [(f"a{a}", f"c{c}", 1 + a) for a in range(3) for c in range(3)]
    chain_edges = [(f"b{n}", f"d{n + step}", 1) for n in range(8) for step in range(3)]
    bridge_edges = [("a0", "d0", 1), ("b0", "c0", 0)]
    ratings = create_df(
        strained_spark, RATING_SCHEMA, core_edges + chain_edges + bridge_edges
    )
    assert_rows(k_core(ratings), core_edges)


def test_k_core_can_be_empty(spark):
    assert_rows(k_core(create_df(spark, RATING_SCHEMA, [("ann", "cats", 5)])), [])


def test_rating_core_matches_brute_force(spark, tables_dir):
    _, ratings = run_sql(tables_dir, ACTIVITY_TOTALS_SQL)
    assert_rows(rating_core(spark, tables_dir), brute_force.compute_k_core(ratings, 3))


@pytest.mark.parametrize("block_size", [100, 4])
def test_shared_author_stats_with_single_and_multiple_blocks(
    strained_spark, block_size
):
    rng = random.Random(3)
    vectors = {
        f"c{c}": {f"u{u}": rng.randint(1, 9) for u in rng.sample(range(40), 4)}
        for c in range(15)
    }
    for name in list(vectors)[:12]:
        vectors[name]["bot"] = 2
    rows = [
        (author, name, r)
        for name, vector in vectors.items()
        for author, r in vector.items()
    ]
    expected = [
        (
            a,
            b,
            len(shared),
            sum(x[u] * y[u] for u in shared),
            math.hypot(*x.values()),
            len(y),
        )
        for (a, x), (b, y) in combinations(sorted(vectors.items()), 2)
        if (shared := x.keys() & y.keys())
    ]
    pairs = shared_author_stats(
        create_df(strained_spark, RATING_SCHEMA, rows), block_size
    )
    actual = pairs.select(
        "subreddit", "neighbor", "n_shared", "dot", "own.norm", "other.n_authors"
    )
    assert_rows(actual, expected)


def test_multiply_tiles_peak_memory_does_not_grow_with_author_count():
    def generate_batches(n_authors):
        # Every author rates three communities, so most batch boundaries split an author's rows.
        for start in range(0, 3 * n_authors, 1000):
            author, position = np.divmod(np.arange(start, start + 1000), 3)
            tile = dict.fromkeys(["low", "high"], np.zeros(1000, int))
            columns = {
                "author": author.astype(str),
                "position": position,
                "rating": position + 1,
            }
            yield pa.RecordBatch.from_pydict(tile | columns)

    def measure_peak_bytes(n):
        tracemalloc.start()
        sums = pa.Table.from_batches(
            _multiply_tiles(3, generate_batches(n))
        ).to_pylist()
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        expected = [(0, 1, n, 2 * n), (0, 2, n, 3 * n), (1, 2, n, 6 * n)]
        assert_rows([row.values() for row in sums], expected)
        return peak

    assert 2 * measure_peak_bytes(2_000) > measure_peak_bytes(100_000)
