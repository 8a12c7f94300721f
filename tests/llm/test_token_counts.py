import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.helpers import assert_rows
from tests.llm.corpus import (
    BPE,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    tokenizer_path,
    add_placeholder_columns,
)
from threadmill.llm import queries
from threadmill.llm.batches import dictionary_encode_spans, flatten, read_tokenizer
from threadmill.llm.token_counts import count_tokens, running_token_counts
from threadmill.llm.token_ids import WordEncoder, pack_token_ids
from threadmill.llm.transducer import Transducer

REFERENCE_TOKENIZER = Tokenizer.from_file(tokenizer_path(BPE))
TRANSDUCER = Transducer(read_tokenizer(BPE))
ENCODER = WordEncoder(read_tokenizer(BPE))

FRAGMENTS = [
    *"'stremvld a1-=\n\t.é漢🙂\u00a0\u2028",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)


def reference_token_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def expected_counts(rows):
    return [
        (id_, len((text or "").encode()), len(reference_token_ids(text)))
        for id_, text in rows
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_per_word_ids_and_counts_match_reference_tokenizer(texts):
    assert ENCODER.encode(pa.array(texts)).to_pylist() == [
        pack_token_ids(reference_token_ids(t)) for t in texts
    ]
    data, offsets = flatten(pa.array(texts))
    words, word_indices = dictionary_encode_spans(
        data, TRANSDUCER.splitter.bounds(data, offsets)
    )
    assert sum(TRANSDUCER.count(words[index]) for index in word_indices) == sum(
        len(reference_token_ids(t)) for t in texts
    )


@pytest.mark.parametrize("chunk_bytes", [1, 7, 64])
def test_chunk_boundaries_inside_words_characters_and_special_tokens_preserve_counts(
    spark, chunk_bytes
):
    long_runs = [
        "a" * 701,
        "-" * 650 + "=" * 131,
        "0" * 333,
        " " * 99 + "x",
        random_text(90, 1).replace(" ", ""),
    ]
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *long_runs, " ".join(EDGE_CASE_TEXTS[1:]) * 4])
    )
    assert_rows(
        count_tokens(documents(spark, rows), BPE, chunk_bytes), expected_counts(rows)
    )


def test_handles_long_texts_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [
        (1, random_text(150_000, 2)),
        (2, "ab" * 100_001),
        (3, "x y"),
        (3, "x y"),
        (3, "z"),
        (None, "q"),
    ]
    df = add_placeholder_columns(
        documents(spark, rows), "n_tokens", "serial", "chunk", "start"
    )
    assert_rows(count_tokens(df, BPE), expected_counts(rows))


def test_invalid_utf8_is_read_as_replacement_character(spark):
    # Deliberately corrupted for this test.
    df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xff b").cast("string").alias("text")
    )
    assert_rows(count_tokens(df, BPE), expected_counts([(0, "a\ufffd b")]))


def test_running_counts_accumulate_to_total(spark):
    text = random_text(400, 3)
    rows = (
        running_token_counts(documents(spark, [(1, text)]), BPE, 100)
        .sort("bytes_read")
        .collect()
    )
    token_ends = [end for _, end in REFERENCE_TOKENIZER.encode(text).offsets]
    for row in rows:
        n_complete_tokens = sum(end <= row.bytes_read for end in token_ends)
        assert n_complete_tokens - 8 <= row.n_tokens <= n_complete_tokens
    assert rows[-1].n_tokens == len(token_ends)


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, []), BPE).count() == 0


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), "word_bpe_49k.json")


def test_query_matches_reference_tokenizer_on_sample_data(spark, tables_dir):
    rows = (
        queries.read_table(spark, tables_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [(*row, row[2] > 1024) for row in expected_counts(rows)]
    assert_rows(queries.token_counts(spark, tables_dir), expected)
