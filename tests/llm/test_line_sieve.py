import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows, create_df
from threadmill.llm import line_sieve
from threadmill.llm.line_sieve import find_lines_with_repeated_ngrams
from threadmill.sources.scratch import materialize


def make_synthetic_lines():
    """Map node ids to lines of 50 word codes, each starting with up to 20 words of a shared passage."""
    rng = random.Random(0)
    return {
        (n % 700 << 33)
        + n * 1000: [*range(n % 21), *rng.sample(range(100, 2**20), 50 - n % 21)]
        for n in range(2100)
    }


def materialize_lines(spark, lines):
    rows = [(node, len(codes), codes) for node, codes in lines.items()]
    return materialize(
        create_df(spark, "node bigint, n_words int, codes array<int>", rows)
    )


def brute_force(lines):
    def get_ngrams(codes):
        padded = [None, None, *codes, None, None]
        return list(zip(padded, padded[1:], padded[2:], padded[3:]))

    ngram_counts = Counter(
        ngram for codes in lines.values() for ngram in get_ngrams(codes)
    )
    return [
        (node,)
        for node, codes in lines.items()
        if sum(ngram_counts[ngram] == 1 for ngram in get_ngrams(codes))
        <= 4 * len(codes) // 5
    ]


@pytest.mark.parametrize("task_grams", [1000, 10**9], ids=["dealt anew", "as stored"])
def test_common_passage_is_counted_without_shard_skew(spark, monkeypatch, task_grams):
    max_shard_sizes = []
    original_repeated = line_sieve._repeated

    def spy_repeated(shards, *args):
        max_shard_sizes.append(shards.agg(F.max(F.size("entries"))).first()[0])
        return original_repeated(shards, *args)

    lines = make_synthetic_lines()
    expected = brute_force(lines)
    monkeypatch.setattr(line_sieve, "_repeated", spy_repeated)
    monkeypatch.setattr(line_sieve, "_SHARD_GRAMS", 200)
    monkeypatch.setattr(line_sieve, "_MAX_TASK_GRAMS", task_grams)
    assert len(expected) == 900
    assert_rows(
        find_lines_with_repeated_ngrams(materialize_lines(spark, lines), 0.8), expected
    )
    assert max(max_shard_sizes) < 400


def test_zero_similarity_threshold_keeps_all_lines(spark):
    assert_rows(
        find_lines_with_repeated_ngrams(
            materialize_lines(spark, {0: [1], 1: [2, 3]}), 0.0
        ),
        [(0,), (1,)],
    )
