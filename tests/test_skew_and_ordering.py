import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows, create_df
from threadmill.operators.ordering import (
    order_statistics,
    with_position,
    with_running_total,
)
from threadmill.operators.skew import KeySalter, lookup_join


@pytest.fixture(scope="module")
def skewed(strained_spark):
    keys = ["hot"] * 600 + [None] * 200 + [f"cold{n}" for n in range(100)]
    return create_df(strained_spark, "id int, key string", enumerate(keys))


@pytest.fixture(scope="module")
def lookup(strained_spark):
    rows = [("hot", 1), ("hot", 2), ("cold3", 3), (None, 4), ("unused", 5)]
    return create_df(strained_spark, "key string, found int", rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, how):
    salted_df = lookup_join(skewed, lookup, "key", how=how)
    unsalted_df = skewed.join(lookup, "key", how)
    assert salted_df.columns == unsalted_df.columns
    assert_rows(salted_df, unsalted_df.collect())


def test_hot_and_null_keys_are_spread_across_partitions(skewed, lookup):
    def get_max_partition_fraction(joined_df):
        sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        return max(sizes) / sum(sizes)

    assert get_max_partition_fraction(skewed.join(lookup, "key", "left")) > 0.8
    assert (
        get_max_partition_fraction(lookup_join(skewed, lookup, "key", how="left")) < 0.6
    )


def test_pinned_salter_join_matches_unsalted_join(skewed, lookup):
    with KeySalter(skewed, "key").pinned() as salter:
        assert_rows(salter.join(lookup), skewed.join(lookup, "key").collect())


def test_join_keys_match_across_integer_types(strained_spark):
    df = create_df(strained_spark, "key int, id int", [(1, n) for n in range(50)])
    assert (
        lookup_join(df, create_df(strained_spark, "key bigint", [(1,)]), "key").count()
        == 50
    )


def test_salted_join_rejects_full_outer_join(skewed, lookup):
    with pytest.raises(ValueError, match="full"):
        lookup_join(skewed, lookup, "key", how="full")


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(1)
    return {"big": rng.sample(range(1000), 300), None: [5, 2, 9], "one": [4]}


@pytest.fixture(scope="module")
def grouped(strained_spark, groups):
    rows = [(group, value) for group, values in groups.items() for value in values]
    return create_df(strained_spark, "label string, value int", rows)


def test_positions_continue_across_range_partitions(grouped, groups):
    expected = [
        (group, value, position, len(values))
        for group, values in groups.items()
        for position, value in enumerate(sorted(values, reverse=True))
    ]
    assert_rows(with_position(grouped, [F.desc("value")], ["label"]), expected)


def test_running_totals_continue_across_range_partitions(grouped, groups):
    expected = [
        (group, value, total, sum(values))
        for group, values in groups.items()
        for value, total in zip(sorted(values), accumulate(sorted(values)))
    ]
    assert_rows(
        with_running_total(grouped, F.col("value"), ["value"], ["label"]), expected
    )


def test_order_statistics_count_duplicates_and_skip_nulls(strained_spark):
    df = create_df(
        strained_spark, "label string, v int", [("a", v) for v in (7, 1, None, 7, 7, 9)]
    )
    ranks = {
        "first": lambda n: F.lit(1),
        "fourth": lambda n: n - 1,
        "last": lambda n: n,
    }
    assert_rows(order_statistics(df, "v", ["label"], ranks), [("a", 5, 1, 7, 9)])
