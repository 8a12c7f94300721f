import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import assert_rows, create_df
from tests.llm.corpus import (
    BPE,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    tokenizer_path,
    add_placeholder_columns,
)
from threadmill.llm import queries
from threadmill.llm.packing import (
    assemble_sequences,
    balance_windows,
    tokenize_into_pieces,
    fit_windows,
    pack_pieces,
)
from threadmill.llm.token_ids import pack_token_ids

PIECE_LENGTH_SCHEMA = "doc_id bigint, start bigint, length bigint"


def expected_pieces(rows, capacity, tokenizer=BPE):
    encode = Tokenizer.from_file(tokenizer_path(tokenizer)).encode
    for id_, text in rows:
        ids = encode(text or "", add_special_tokens=False).ids + [1]
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            yield id_, start, len(piece), len(ids), pack_token_ids(piece)


def get_validated_sequence_lengths(packed_rows, capacity):
    """Return the length of each sequence, asserting that there are no overlaps, gaps or overflows."""
    lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return lengths


def test_karmarkar_karp_matches_textbook_partitions():
    assert sorted(load for load, _ in balance_windows([8, 7, 6, 5, 4], 2)) == [14, 16]
    assert sorted(load for load, _ in balance_windows([8, 7, 6, 5, 4], 3)) == [
        8,
        11,
        11,
    ]


@given(st.integers(0, 10_000), st.integers(1, 40), st.integers(2, 12))
def test_karmarkar_karp_matches_naive_tuple_merging(seed, n_lengths, n_windows):
    lengths = np.random.default_rng(seed).integers(1, 2**50, n_lengths).tolist()
    tuples = [[0] * (n_windows - 1) + [length] for length in lengths]
    while len(tuples) > 1:
        tuples.sort(key=lambda loads: loads[-1] - loads[0])
        tuples.append(
            sorted(a + b for a, b in zip(tuples.pop(), reversed(tuples.pop())))
        )
    assert sorted(load for load, _ in balance_windows(lengths, n_windows)) == list(
        filter(None, tuples[0])
    )


@given(st.lists(st.integers(1, 50), max_size=60))
def test_fit_windows_assigns_every_piece_within_capacity(lengths):
    windows = fit_windows(lengths, 50)
    assert sorted(index for _, members in windows for index in members) == list(
        range(len(lengths))
    )
    assert all(
        load == sum(lengths[i] for i in members) <= 50 for load, members in windows
    )


@pytest.mark.parametrize("tokenizer", [BPE, "word_bpe_49k.json"])
def test_edge_case_documents_round_trip_through_packing(spark, tokenizer):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x"),
        *[(50, "same row")] * 90,
        (51, random_text(30_000, 1)),
    ]
    df = add_placeholder_columns(documents(spark, rows), "ids", "length", "start")
    pieces = add_placeholder_columns(
        tokenize_into_pieces(df, tokenizer, 64, 1), "serial", "piece", "offset"
    )
    packed = pack_pieces(pieces, 64, pool_pieces=40)
    packed_rows = packed.collect()
    assert Counter(row[:5] for row in packed_rows) == Counter(
        expected_pieces(rows, 64, tokenizer)
    )
    assert {(row.serial, row.piece) for row in packed_rows} == {
        ("own serial", "own piece")
    }

    lengths = get_validated_sequence_lengths(packed_rows, 64)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, 64, pad_id=7).collect()
    }
    for row in packed_rows:
        sequence = sequences[row.sequence_id]
        assert (
            sequence.ids[4 * row.offset :].startswith(row.ids)
            and row.offset in sequence.offsets
        )
    for id_, length in lengths.items():
        assert sequences[id_].ids[4 * length :] == pack_token_ids([7] * (64 - length))


def test_packing_is_independent_of_partitioning(spark, strained_spark):
    rows = [(id_, 0, 1 + id_ * 37 % 100) for id_ in range(500)]
    expected = pack_pieces(
        create_df(spark, PIECE_LENGTH_SCHEMA, rows), 100, 64
    ).collect()
    shuffled = create_df(strained_spark, PIECE_LENGTH_SCHEMA, rows[::-1]).repartition(5)
    assert_rows(pack_pieces(shuffled, 100, 64), expected)


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(create_df(spark, PIECE_LENGTH_SCHEMA, [(1, 0, length)]), 8)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(tokenize_into_pieces(documents(spark, []), BPE, 8, 1), 8).count()
        == 0
    )


def test_query_packs_all_tokens_with_little_padding(spark, tables_dir):
    rows = (
        queries.read_table(spark, tables_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    packed_rows = queries.packed_sequences(spark, tables_dir).collect()
    assert_rows(
        [
            (row.doc_id, row.start, row.length, row.doc_tokens, row.ids_crc32)
            for row in packed_rows
        ],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(rows, 2048)],
    )
    lengths = get_validated_sequence_lengths(packed_rows, 2048)
    assert sum(lengths.values()) > 0.96 * 2048 * len(lengths)
