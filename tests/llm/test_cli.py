import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.helpers import create_arrow_table, assert_rows
from tests.llm.corpus import BPE, SENTENCEPIECE_MODEL, random_text, tokenizer_path
from tests.llm.test_toxicity import (
    TOXIC_WORDS,
    LABEL_SCHEMA,
    TRAINING_LABELS,
    TRAINING_ROWS,
)
from threadmill.llm.cli import main
from threadmill.llm.token_ids import pack_token_ids

DOCUMENT_SCHEMA = "doc_id bigint, text string"
TEXT = random_text(12, 1)
TOKEN_IDS = Tokenizer.from_file(tokenizer_path(BPE)).encode(TEXT).ids


@pytest.fixture
def store(tmp_path):
    def write_parquet(name, schema, rows):
        pq.write_table(create_arrow_table(schema, rows), tmp_path / name)
        return str(tmp_path / name)

    return write_parquet


@pytest.fixture
def run(spark, tmp_path, store):
    def run_command(command, rows, *options, schema=DOCUMENT_SCHEMA):
        output = str(tmp_path / "output")
        assert (
            main([command, store("input", schema, rows), output, *map(str, options)])
            == 0
        )
        return spark.read.parquet(output)

    return run_command


@pytest.mark.parametrize(
    ("command", "kept"),
    [
        ("drop-exact-copies", [(2, TEXT.upper()), (3, f" {TEXT}")]),
        ("drop-near-copies", [(1, TEXT)]),
        ("drop-repeated-lines", [(1, TEXT), (2, ""), (3, "")]),
    ],
)
def test_dedup_commands_remove_duplicates(run, command, kept):
    rows = [(1, TEXT), (2, TEXT.upper()), (3, f" {TEXT}")]
    assert_rows(run(command, rows).select("doc_id", "text"), kept)


def test_drop_toxic_trains_on_separate_table(run, store):
    labels = store("labels", LABEL_SCHEMA, TRAINING_LABELS)
    texts = store("texts", DOCUMENT_SCHEMA, TRAINING_ROWS)
    rows = [(1, TEXT), (2, " ".join(TOXIC_WORDS))]
    assert_rows(
        run("drop-toxic", rows, "--labels", labels, "--labeled-texts", texts), rows[:1]
    )


def test_count_tokens_command(run):
    assert_rows(
        run("count-tokens", [(1, TEXT)], "--tokenizer", BPE),
        [(1, len(TEXT), len(TOKEN_IDS))],
    )


def test_encode_command(run):
    encodings = run(
        "encode", [(1, TEXT)], "--tokenizer", SENTENCEPIECE_MODEL, "--n-best", 2
    )
    assert_rows(encodings.select("rank", "round_trip"), [(0, True), (1, True)])


def test_pack_command(run):
    options = (
        "--tokenizer",
        BPE,
        "--capacity",
        len(TOKEN_IDS) + 3,
        "--end-id",
        1,
        "--pad-id",
        7,
    )
    (sequence,) = run("pack", [(1, TEXT)], *options).collect()
    assert sequence.ids == pack_token_ids([*TOKEN_IDS, 1, 7, 7])


def test_shard_command(run):
    sharded = run("shard", list(enumerate("dcba")), "--by", "text", "--shards", 2)
    assert_rows(
        sharded.select("text", "shard"), [("a", 0), ("b", 0), ("c", 1), ("d", 1)]
    )


def test_judge_urls_command(run, tmp_path):
    (tmp_path / "rules").write_text("allow example.com/docs/\n")
    rows = [("http://www.example.com/docs/a",), ("http://example.com/",)]
    options = "--rules", tmp_path / "rules", "--default", "block"
    result = run("judge-urls", rows, *options, schema="url string")
    assert_rows(
        result.select("path", "verdict"), [("/docs/a", "allow"), ("/", "block")]
    )


def test_group_embeddings_command(run):
    rows = [(1, [1.0, 0.0], 5), (2, [2.0, 0.01], 5), (3, [1.0, 0.0], 6)]
    schema = "vec_id bigint, embedding array<float>, label int"
    groups = run("group-embeddings", rows, "--within", "label", schema=schema)
    assert_rows(groups.select("vec_id", "component_id"), [(1, 1), (2, 1), (3, 3)])


def test_rejects_existing_output_path(spark, store):
    path = store("input", DOCUMENT_SCHEMA, [(1, TEXT), (2, TEXT)])
    assert main(["drop-exact-copies", path, path]) == 1
    assert spark.read.parquet(path).count() == 2
