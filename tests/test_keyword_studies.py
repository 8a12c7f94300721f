import math
import random

import pytest

from tests.helpers import assert_rows, comments, create_df
from tests.tangled_forum import WORD_LISTS
from threadmill.operators.keyword_threads import odds_by_thread_size, survival_curve
from threadmill.operators.related_words import related_words
from threadmill.operators.word_lists import WordLists
from threadmill.plans.keyword_studies import keyword_odds_by_thread_size
from threadmill.sources.tables import SCHEMAS


def create_word_lists(spark, entries, **options):
    return WordLists.prepare(
        create_df(spark, SCHEMAS["keyword_lists"], entries), **options
    )


def create_threads(spark, *patterns):
    """Create one thread per pattern, using each character as the body of one comment."""
    rows = [
        {
            "name": f"{thread}.{index}",
            "link_id": f"{thread}",
            "body": body,
            "created_utc": index,
        }
        for thread, pattern in enumerate(patterns)
        for index, body in enumerate(pattern)
    ]
    return comments(spark, [row | {"retrieved_on": 1} for row in rows])


@pytest.mark.parametrize("max_inline", [100, 0], ids=["searched", "joined"])
def test_word_lists_match_literally_when_inlined_or_joined(spark, max_inline):
    bodies = ["Plain, plain", "qq+ az", "Q++\n\\o/", "😀 öl Vak", "", None]
    bodies_df = create_df(spark, "id int, body string", enumerate(bodies))
    assert_rows(
        create_word_lists(spark, WORD_LISTS, max_inline=max_inline)
        .hits(bodies_df)
        .drop("body"),
        [
            (0, "nested", "plain"),
            (0, "nested", "lai"),
            (2, "symbols", "q++"),
            (2, "symbols", "\\o/"),
            (2, "accents", "q++"),
            (3, "accents", "öl vak"),
        ],
    )


def test_survival_curve_handles_censored_threads_and_can_reach_one(spark):
    curve = survival_curve(create_threads(spark, "x", ".", ".xx", "..", "...x"), ["x"])
    assert_rows(curve, [(1, 5, 1, 1 / 5), (2, 3, 1, 1 - 4 / 5 * 2 / 3), (4, 1, 1, 1.0)])


def test_logistic_fit_maximizes_likelihood(spark, tables_dir):
    rows = keyword_odds_by_thread_size(spark, tables_dir).collect()
    residuals = [
        (row.n_with_match - row.n_threads * row.probability, row.size) for row in rows
    ]
    assert sum(residual for residual, _ in residuals) == pytest.approx(0, abs=1e-7)
    assert sum(r * math.log(size) for r, size in residuals) == pytest.approx(
        0, abs=1e-7
    )
    assert rows[0].slope > 0


def test_logistic_fit_is_exact_for_two_sizes_with_mixed_outcomes(spark):
    fit = odds_by_thread_size(
        create_threads(spark, "x", ".", "x.", ".x", "xx", ".."), ["x"]
    )
    slope = math.log(3) / math.log(2)
    assert_rows(fit, [(1, 2, 1, 0.5, 0.0, slope), (2, 4, 3, 0.75, 0.0, slope)])


def test_logistic_fit_converges_on_imbalanced_counts(spark):
    patterns = [*"xxx...", *[".."] * 45, "x...", *["....."] * 5]
    fit = odds_by_thread_size(create_threads(spark, *patterns), ["x"]).select(
        "intercept", "slope"
    )
    assert_rows(fit.distinct(), [(-0.68063718, -3.46740099)], tolerance=1e-8)


@pytest.mark.parametrize(
    "patterns", [("x", "."), (".", ".."), (".", "..", ".x", "..x")]
)
def test_logistic_fit_is_null_when_size_separates_outcomes(spark, patterns):
    fit = odds_by_thread_size(create_threads(spark, *patterns), ["x"])
    assert {row[3:] for row in fit.collect()} == {(None, None, None)}


def test_related_words_finds_words_with_similar_contexts(spark):
    rng = random.Random(2)
    templates = {
        "you total {} go away": ["fool", "DUNCE", "q++ fan", "oaf", "clown"],
        "i ate some {} with bread": ["cheddar", "brie", "gouda"],
    }
    bodies = [
        f"{rng.randrange(10**6)} {template.format(rng.choice(words))}."
        for template, words in templates.items()
        for _ in range(100)
    ]
    entries = [
        ("rude", "fool"),
        ("rude", "Q++ fan"),
        ("food", "brie"),
        ("unheard", "xyzzy"),
    ]
    comments_df = comments(spark, [{"body": body} for body in [*bodies, None, ""]])
    suggested = related_words(
        comments_df, create_word_lists(spark, entries), n=3
    ).filter("similarity > 0.9")
    expected = [("rude", "dunce"), ("rude", "oaf"), ("rude", "clown")]
    expected += [("food", "cheddar"), ("food", "gouda")]
    assert_rows(suggested.select("list_name", "word"), expected)
