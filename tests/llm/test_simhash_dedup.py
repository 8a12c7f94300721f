import random
from itertools import combinations

import pytest
import xxhash

from tests.helpers import assert_rows, create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    find_components,
    documents,
    simhash_from_hashes,
    random_text,
    add_placeholder_columns,
)
from threadmill.llm import queries
from threadmill.llm.components import connected_components
from threadmill.llm.simhash import simhash, with_simhash
from threadmill.llm.simhash_dedup import (
    find_near_duplicate_pairs,
    drop_near_copies,
    simhash_groups,
)

BASE_TEXT = random_text(500, 1)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[
        (10, "One"),
        (11, "oNE\x0b"),
        (12, "one two"),
        (13, "one\u00a0two"),
        (14, "É"),
        (15, "é"),
    ],
    *[
        (20, random_text(20_000, 2)),
        (21, random_text(20_000, 2) + " end"),
        (22, "a b c " * 300),
    ],
    *[(100 + n, f"{BASE_TEXT} {random_text(2, n)}") for n in range(40)],
]


def signed(value):
    return value - (value >> 63 << 64)


def fingerprint(text):
    words = ascii_lower(text).encode().split()
    shingle_starts = range(max(len(words) - 2, 1)) if words else []
    return simhash_from_hashes(
        [
            xxhash.xxh64_intdigest(b" ".join(words[n : n + 3]), 42)
            for n in shingle_starts
        ]
    )


def brute_force(rows):
    fingerprints = {id_: fingerprint(text) for id_, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return [
        (id_, fingerprints[id_], root, id_ == root)
        for id_, root in find_components(fingerprints, edges).items()
    ]


def test_simhash_matches_reference_across_array_lengths(spark):
    rng = random.Random(0)
    hash_arrays = [
        [rng.getrandbits(64) for _ in range(n)] for n in (*range(130), 254, 700)
    ]
    hash_arrays += [[2**64 - 1] * n for n in (63, 127, 400)] + [
        [2**64 - 1] * 200 + [0] * 200,
        [0] * 127,
    ]
    df = create_df(
        spark,
        "hashes array<bigint>",
        [([*map(signed, hashes)],) for hashes in hash_arrays],
    )
    expected = [(signed(simhash_from_hashes(hashes)),) for hashes in hash_arrays]
    assert [(simhash(hashes),) for hashes in hash_arrays] == expected
    assert_rows(with_simhash(df, "hashes", "fingerprint"), expected)


@pytest.mark.parametrize(
    ("max_bits", "code_order"), [(0, 5), (1, 3), (2, 5), (2, 6), (3, 5)]
)
def test_finds_each_near_duplicate_pair_exactly_once(spark, max_bits, code_order):
    rng = random.Random(max_bits)
    fingerprints = {0, 1 << 63, 1 << 63 | 1 << 62, 2**64 - 1}
    for center in [rng.getrandbits(64) for _ in range(15)]:
        for _ in range(20):
            fingerprints.add(
                center
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
            )
    expected_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_bits
    ]
    df = create_df(spark, "node bigint", [(signed(value),) for value in fingerprints])
    assert_rows(
        find_near_duplicate_pairs(df, max_bits, code_order),
        [sorted(map(signed, pair)) for pair in expected_pairs],
    )


def test_connected_components_handles_chains_hubs_self_loops_and_duplicate_edges(
    strained_spark,
):
    rng = random.Random(0)
    shuffled_nodes = rng.sample(range(1000, 1100), 100)
    edges = [(n, n + 1) for n in range(60)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(2500, n) for n in range(2400, 2600)] + [
        (-5, -7),
        (-7, -5),
        (-5, -7),
        (9000, 9000),
    ]
    expected = find_components(
        {node for edge in edges[:-1] for node in edge}, edges[:-1]
    )
    assert_rows(
        connected_components(create_df(strained_spark, "a bigint, b bigint", edges)),
        expected.items(),
    )


def test_groups_match_brute_force(unaided_spark):
    expected = [
        (id_, signed(value), root, is_canonical)
        for id_, value, root, is_canonical in brute_force(ROWS)
    ]
    assert len({row[1] for row in expected}) > len({row[2] for row in expected})
    assert_rows(simhash_groups(documents(unaided_spark, ROWS)), expected)


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    edge_case_rows = [
        (30, "x"),
        (30, "x"),
        (30, "X"),
        (30, "y"),
        (None, "y"),
        (None, "z"),
        (None, "z"),
    ]
    df = add_placeholder_columns(
        documents(spark, ROWS + edge_case_rows), "key", "node", "words", "kept"
    )
    deduplicated_df = drop_near_copies(df)
    expected_ids = [row[0] for row in brute_force(ROWS) if row[3]] + [30, 30, None]
    assert deduplicated_df.columns == df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "kept"),
        [(id_, "own kept") for id_ in expected_ids],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_copies(documents(spark, [])).count() == 0


def test_query_matches_brute_force_on_sample_data(spark, tables_dir):
    rows = (
        queries.read_table(spark, tables_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (id_, f"{value:016x}", root, is_canonical)
        for id_, value, root, is_canonical in brute_force(rows)
    ]
    assert_rows(queries.simhash_duplicates(spark, tables_dir), expected)
