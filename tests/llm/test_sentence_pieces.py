from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.helpers import assert_rows, create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SENTENCEPIECE_MODEL,
    documents,
    random_text,
    tokenizer_path,
    add_placeholder_columns,
)
from threadmill.llm import queries
from threadmill.llm.piece_lattice import piece_scores
from threadmill.llm.sentence_pieces import decode, encode_n_best

MODEL = SentencePieceProcessor(model_file=tokenizer_path(SENTENCEPIECE_MODEL))
SCORES = piece_scores(MODEL)


def all_segmentation_scores(text):
    """Return the score of every possible segmentation of the text."""
    if not text:
        return [0.0]
    prefixes = [(end, MODEL.piece_to_id(text[:end])) for end in range(1, len(text) + 1)]
    return [
        SCORES[id_] + suffix_score
        for end, id_ in prefixes
        if id_ in SCORES
        for suffix_score in all_segmentation_scores(text[end:])
    ]


def group_by_document(encoded_df):
    rows_by_doc = defaultdict(list)
    for row in sorted(encoded_df.collect(), key=lambda row: row.rank):
        rows_by_doc[row.doc_id].append(row)
    return rows_by_doc


@pytest.mark.parametrize("n", [1, 2, 3, 25])
def test_n_best_matches_brute_force(spark, n):
    texts = [
        "a",
        "the cat",
        "aaaaaaaaa",
        "to to to to",
        "in  a, on é",
        *(random_text(2, seed) for seed in range(9)),
    ]
    rows_by_doc = group_by_document(
        encode_n_best(documents(spark, enumerate(texts)), SENTENCEPIECE_MODEL, n)
    )
    for id_, text in enumerate(texts):
        rows, expected_scores = (
            rows_by_doc[id_],
            sorted(all_segmentation_scores(MODEL.normalize(text)), reverse=True)[:n],
        )
        assert [row.score for row in rows] == pytest.approx(expected_scores, abs=1e-4)
        assert [sum(map(SCORES.get, row.ids)) for row in rows] == pytest.approx(
            expected_scores, abs=1e-4
        )
        assert len({tuple(row.ids) for row in rows}) == len(rows)
        assert {MODEL.decode(row.ids) for row in rows} == {text}


def test_n_best_matches_sentencepiece_for_unigram_model(spark, tmp_path):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    # The same pieces and probabilities, declared as a unigram model.
    proto = model_pb2.ModelProto.FromString(MODEL.serialized_model_proto())
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    for id_, score in SCORES.items():
        proto.pieces[id_].score = score
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    unigram = SentencePieceProcessor(model_proto=proto.SerializeToString())

    texts = [random_text(25, seed) for seed in range(20)]
    df = documents(spark, enumerate(texts))
    rows_by_doc = group_by_document(
        encode_n_best(df, str(tmp_path / "unigram.model"), 8)
    )
    for id_, text in enumerate(texts):
        expected_scores = [
            sum(map(SCORES.get, ids)) for ids in unigram.nbest_encode_as_ids(text, 8)
        ]
        assert [row.score for row in rows_by_doc[id_]] == pytest.approx(
            expected_scores, abs=1e-3
        )
        assert rows_by_doc[id_][0].ids == unigram.encode(text)


def test_edge_case_and_long_texts_round_trip(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, random_text(40_000, 1)),
        (21, "a" * 30_000),
        *[(None, " x\n")] * 2,
    ]
    df = add_placeholder_columns(documents(spark, rows), "row", "rank", "ids")
    encoded_df = encode_n_best(
        df, SENTENCEPIECE_MODEL, 2, carry=["doc_id", "text", "row"]
    )
    results = encoded_df.withColumn(
        "decoded", decode("ids", SENTENCEPIECE_MODEL)
    ).collect()
    assert all(
        row.decoded == MODEL.decode(row.ids) == (row.text or "") for row in results
    )
    assert Counter(row[:2] for row in results if row.rank == 0) == Counter(rows)
    assert [(row.score, row.ids) for row in results if not row.text] == [(0, [])] * 2


def test_decode_handles_control_tokens_invalid_bytes_and_invalid_ids(spark):
    hello_ids = MODEL.encode("hello")
    valid_ids = [
        [],
        [1, *hello_ids, 2],
        [*hello_ids, 0, *hello_ids],
        [*hello_ids, MODEL.piece_to_id("<0xFF>")],
    ]
    invalid_ids = [None, [-1], [len(MODEL)], [*hello_ids, None]]
    df = create_df(spark, "n int, ids array<int>", enumerate(valid_ids + invalid_ids))
    expected = [MODEL.decode(ids) for ids in valid_ids] + [None] * len(invalid_ids)
    assert_rows(df.select("n", decode("ids", SENTENCEPIECE_MODEL)), enumerate(expected))


def test_empty_input_returns_no_rows_and_empty_text_returns_no_ids(spark):
    assert encode_n_best(documents(spark, []), SENTENCEPIECE_MODEL).count() == 0
    assert encode_n_best(
        documents(spark, [(1, "")]), SENTENCEPIECE_MODEL
    ).collect() == [(1, 0, 0.0, [])]


def test_query_round_trips_every_document(spark, tables_dir):
    small_tables_dir = tables_dir.replace("sf0.01", "sf0.001")
    agg_exprs = F.count_distinct("doc_id"), F.max("rank"), F.bool_and("round_trip")
    n_documents = queries.read_table(spark, small_tables_dir, "documents").count()
    assert_rows(
        queries.piece_segmentations(spark, small_tables_dir).agg(*agg_exprs),
        [(n_documents, 3, True)],
    )


def test_verify_flags_only_texts_changed_by_normalization(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, random_text(20_000, 3)),
        (51, "a▁b"),
        (None, " lead"),
    ]
    df = add_placeholder_columns(documents(spark, rows), "round_trip", "row")
    encoded_df = encode_n_best(df, SENTENCEPIECE_MODEL, verify=True).withColumn(
        "text", decode("ids", SENTENCEPIECE_MODEL)
    )
    results = encoded_df.select("doc_id", "round_trip", "text").collect()
    assert {row.doc_id for row in results} == {id_ for id_, _ in rows}
    assert {row.doc_id for row in results if not row.round_trip} == {51}
    assert all(
        row.round_trip == (row.text == (dict(rows)[row.doc_id] or ""))
        for row in results
    )
