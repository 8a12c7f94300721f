"""Tests for parsing numbers and objects from JSON lines. All lines are synthetic; some are deliberately malformed."""

from tests.helpers import assert_rows, comments, create_lines_df
from threadmill.operators.decoding import with_created_time, decode_lines
from threadmill.operators.timing import best_hours, hourly_lift
from threadmill.sources.tables import union_sources


def test_unquoted_decimals_are_truncated_without_rounding(spark):
    expected = {
        "1167609599.99999999": 1_167_609_599,
        "9007199254740993.5": 9_007_199_254_740_993,
        "-0.99999999999999999999": 0,
        "9.223372036854775807e18": 2**63 - 1,
        "12.0": 12,
        "1e400": None,
    }
    templates = [
        '{"score":%s}',
        '{"score":"%s"}',
        '{"b":"\\": 1.5,\\\\","m":[-2e1],"\\u0073core": %s }',
    ]
    scores_by_line = {
        template % text: value
        for text, value in expected.items()
        for template in templates
    }
    scores_by_line[
        '{"body":"%s","score":2.99999999999999999999}' % ("\\n" * 200_000)
    ] = 2
    assert_rows(
        decode_lines(create_lines_df(spark, scores_by_line)).select("line", "score"),
        scores_by_line.items(),
    )


def test_year_end_timestamp_does_not_round_into_next_year(spark):
    lines_df = create_lines_df(spark, ['{"created_utc":1167609599.99999999}'])
    assert_rows(with_created_time(lines_df).select("year"), [(2006,)])


def test_rejects_line_with_injected_end_of_line_sentinel(spark):
    lines_df = create_lines_df(spark, ['{"name":"a"},{"__end_of_line__":""}] junk'])
    assert_rows(decode_lines(lines_df).select("is_object", "name"), [(False, None)])


def test_mean_of_large_scores_does_not_overflow(spark):
    posts_df = comments(
        spark, [{"subreddit": "cats", "created_utc": 0, "score": 2**62}] * 2
    )
    assert_rows(best_hours(posts_df), [("cats", 0, 2, 2.0**62, 2.0**62)])
    lift_df = hourly_lift(union_sources(posts_df, posts_df))
    assert_rows(lift_df.select("avg_score", "lift"), [(2.0**62, 1.0)] * 2)
