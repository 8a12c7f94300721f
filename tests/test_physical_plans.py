"""Tests for physical plan properties that affect performance at scale but not query results."""

import re

import pytest

from threadmill.operators.decoding import find_invalid_lines, filter_lines_by_year
from threadmill.operators.related_words import distinct_bodies
from threadmill.operators.walks import keyword_links
from threadmill.plans.catalog import QUERIES


@pytest.fixture
def explain(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def shuffled_columns(plan):
    return re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)


def sorted_columns(plan):
    return re.findall(r"\(\d+\) Sort\nInput \[\d+\]: \[(.*)\]", plan)


@pytest.mark.parametrize(
    ("name", "n_shuffles", "columns_read"),
    [
        ("filter_keywords", 0, {"name", "parent_id", "body"}),
        ("avg_score_by_hour", 1, {"created_utc", "score"}),
        ("merge_activity", 1, {"name", "author", "subreddit"}),
        ("best_hour_per_community", 2, {"subreddit", "created_utc", "score"}),
        ("approx_hourly_score_quantiles", 1, {"subreddit", "created_utc", "score"}),
    ],
)
def test_column_pruning_and_shuffle_count(
    spark, tables_dir, explain, name, n_shuffles, columns_read
):
    plan = explain(QUERIES[name](spark, tables_dir))
    assert (
        set(re.findall(r"(\w+):", "".join(re.findall("ReadSchema: (.*)", plan))))
        == columns_read
    )
    assert len(shuffled_columns(plan)) == n_shuffles
    assert "Python" not in plan


def test_null_filters_are_pushed_down(spark, tables_dir, explain):
    plan = explain(QUERIES["avg_score_by_hour"](spark, tables_dir))
    assert plan.count("PushedFilters: [IsNotNull(created_utc), IsNotNull(score)]") == 2


def test_each_line_is_parsed_and_converted_once(tables, explain):
    year_filter_plan = explain(filter_lines_by_year(tables.comment_lines, [2006]))
    assert year_filter_plan.count("substring_index(") == 1
    for plan in (year_filter_plan, explain(find_invalid_lines(tables.lines))):
        # Any additional from_json call is guarded by the check for a rounded fraction.
        assert plan.count("from_json(") - plan.count("= 0.0)) THEN from_json(") == 1


def test_keyword_matching_does_not_sort_or_shuffle_bodies(
    spark, tables, tables_dir, explain
):
    queries = [
        QUERIES[name] for name in ("keyword_monthly_trend", "keyword_list_matches")
    ]
    for df in (
        keyword_links(tables.comments),
        *(query(spark, tables_dir) for query in queries),
    ):
        plan = explain(df)
        assert shuffled_columns(plan)
        assert not any(
            "body" in cols for cols in shuffled_columns(plan) + sorted_columns(plan)
        )
    assert sorted_columns(explain(keyword_links(tables.comments)))


def test_deduplication_does_not_shuffle_unique_bodies(tables, explain, monkeypatch):
    expected = sorted(
        tables.comments.selectExpr("lower(body)").dropna().distinct().collect()
    )
    bodies = distinct_bodies(tables.comments)
    assert not shuffled_columns(explain(bodies))
    assert sorted(bodies.collect()) == expected
    monkeypatch.setattr("threadmill.operators.related_words._MAX_BROADCAST_HASHES", 0)
    assert sorted(distinct_bodies(tables.comments).collect()) == expected


def test_partial_top_n_limit_is_applied_before_shuffle(spark, tables_dir, explain):
    plan = explain(QUERIES["similar_communities"](spark, tables_dir))
    assert "row_number(), 10, Partial" in plan
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition", plan)
