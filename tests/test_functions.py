from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import assert_rows, create_df
from threadmill.functions import epoch
from threadmill.functions.json_text import parse_line, extract_single_object, to_integer
from threadmill.functions.keywords import has_keyword
from threadmill.functions.numbers import floor_div
from threadmill.functions.posts import activity_weight, post_kind

LONG_MAX, LONG_MIN = 2**63 - 1, -(2**63)


def evaluate(spark, data_type, values, expression):
    df = create_df(spark, f"v {data_type}", [(value,) for value in values])
    return dict(df.select(F.col("v"), expression).collect())


def parsed_object_column():
    return extract_single_object(parse_line(F.col("v"), ["a"]))


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-3 * 10**10, 2 * 10**11), min_size=50, max_size=50))
def test_date_parts_use_utc_regardless_of_session_timezone(spark, random_seconds):
    seconds = [*random_seconds, -1, 0, 951_782_400, 1_136_073_599, 1_136_073_600]
    parts_df = create_df(spark, "v bigint", [(value,) for value in seconds]).select(
        epoch.utc_year(F.col("v")),
        epoch.month_label(epoch.utc_month_number(F.col("v"))),
        epoch.utc_weekday(F.col("v")),
        epoch.utc_hour(F.col("v")),
        epoch.utc_day_start(F.col("v")),
    )
    times = [
        (datetime(1970, 1, 1) + timedelta(seconds=value), value) for value in seconds
    ]
    assert_rows(
        parts_df,
        [
            (t.year, f"{t:%Y-%m}", t.isoweekday(), t.hour, s - s % 86_400)
            for t, s in times
        ],
    )


def test_extreme_epochs_do_not_raise(spark):
    extremes = [LONG_MIN, LONG_MAX, None]
    years = evaluate(spark, "bigint", extremes, epoch.utc_year(F.col("v")))
    assert years == dict.fromkeys(extremes)
    hours = evaluate(spark, "bigint", extremes, epoch.utc_hour(F.col("v")))
    assert hours == {LONG_MIN: 8, LONG_MAX: 15, None: None}
    quotients = evaluate(spark, "bigint", [LONG_MIN], floor_div(F.col("v"), 7))
    assert quotients == {LONG_MIN: LONG_MIN // 7}


def test_to_integer_truncates_toward_zero(spark):
    expected = {
        "0": 0,
        "-3": -3,
        "2.9": 2,
        "-2.9": -2,
        "-0.5": 0,
        "0.99999999999999999999999": 0,
        "1.1360736005E9": 1_136_073_600,
        "-25e-1": -2,
        "7e-1": 0,
        "1e-999999999": 0,
        str(LONG_MAX): LONG_MAX,
        str(LONG_MIN): LONG_MIN,
    }
    assert evaluate(spark, "string", expected, to_integer(F.col("v"))) == expected


def test_to_integer_returns_null_for_invalid_or_out_of_range_input(spark):
    texts = [
        "",
        "n/a",
        "1,204",
        "12 pts",
        " 1",
        "1\n",
        "+1",
        "007",
        "1.",
        ".5",
        "true",
        "NaN",
        "٣",
    ]
    texts += ["0x10", "1d", "1e19", "1e999999999", str(LONG_MAX + 1), None]
    assert evaluate(spark, "string", texts, to_integer(F.col("v"))) == dict.fromkeys(
        texts
    )


def test_parsing_requires_exactly_one_json_object(spark):
    # Synthetic, deliberately malformed lines.
    lines = [
        "",
        " ",
        "null",
        "7",
        '"a"',
        '[{"a":1}]',
        '{"a":1',
        '{"a":"x',
        "{'a':1}",
        '{"a":NaN}',
    ]
    lines += [
        '{"a":1,}',
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1}]',
        '{"z":tru}',
    ]
    assert evaluate(spark, "string", lines, parsed_object_column()) == dict.fromkeys(
        lines
    )


def test_parses_top_level_fields_as_strings(spark):
    expected = {
        ' \t{"a": "caf\\u00e9\\n"} ': ("café\n",),
        '{"inner":{"a":"no"},"A":"no"}': (None,),
        '{"a":null}': (None,),
        '{"a":""}': ("",),
        '{"a":12}': ("12",),
        '{"a":[true,{"b":"}"}]}': ('[true,{"b":"}"}]',),
        "{}": (None,),
    }
    records = evaluate(spark, "string", expected, parsed_object_column())
    assert {line: (record.a,) for line, record in records.items()} == expected


def test_has_keyword_in_single_line_and_multiline_modes(spark):
    expected = {
        "ALPHA x": (True, True),
        "alphabet": (True, True),
        "omega\n": (True, True),
        "x\ralpha": (True, True),
        "x\u2028é\u0085alpha\n": (True, True),
        "alpha\n\n": (False, True),
        "x\nalpha": (False, True),
        "alpha\nx": (False, True),
        "álpha al pha": (False, False),
        "": (False, False),
        None: (False, False),
    }
    match_columns = [
        has_keyword(F.col("v"), ["alpha", "Omega"], mode) for mode in (True, False)
    ]
    assert evaluate(spark, "string", expected, F.struct(*match_columns)) == expected


def test_has_keyword_matches_literally(spark):
    expected = {"a.c": True, "abc": False, "ÖL+": True, "öll": False}
    assert (
        evaluate(spark, "string", expected, has_keyword(F.col("v"), ["a.c", "öl+"]))
        == expected
    )


@pytest.mark.parametrize("words", [[], [""], "alpha"])
def test_has_keyword_rejects_invalid_word_lists(spark, words):
    with pytest.raises(ValueError, match="non-empty"):
        has_keyword(F.col("v"), words)


def test_post_kind_and_weight_are_derived_from_name_prefix(spark):
    expected = {"t1_a": ("comment", 1), "t3_a": ("submission", 2)}
    expected |= dict.fromkeys(["T1_a", "t5_a", "t1a", "", None], ("other", 0))
    kind_and_weight = F.struct(post_kind(F.col("v")), activity_weight(F.col("v")))
    assert evaluate(spark, "string", expected, kind_and_weight) == expected
