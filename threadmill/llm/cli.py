"""Prepare a training corpus. Each command reads a Parquet table and writes a new one."""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from threadmill.llm.embedding_dedup import (
    MIN_COSINE,
    PStableLSH,
    group_near_duplicate_embeddings,
)
from threadmill.llm.exact_dedup import drop_exact_copies
from threadmill.llm.line_dedup import MIN_SIMILARITY, drop_repeated_lines
from threadmill.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from threadmill.llm.sentence_pieces import N_BEST, encode_n_best
from threadmill.llm.sharding import assign_hilbert_shards, write_shards
from threadmill.llm.simhash_dedup import (
    MAX_HAMMING_DISTANCE,
    SHINGLE_WORDS,
    drop_near_copies,
)
from threadmill.llm.token_counts import count_tokens
from threadmill.llm.toxicity import THRESHOLD, drop_toxic, sample_labeled_examples
from threadmill.llm.url_filter import ALLOW, BLOCK, judge_urls, parse_rules
from threadmill.session import build_session
from threadmill.sources.filesystem import Location
from threadmill.sources.scratch import scratch_scope

_ARGUMENTS = {
    "table": {"help": "Parquet file or folder to read"},
    "output": {"help": "folder to write to, which must not exist"},
    "--tokenizer": {"required": True, "help": "a path, or a name within TOKENIZER_DIR"},
    "--labels": {
        "required": True,
        "help": "Parquet table of doc_id and toxic (0 or 1)",
    },
    "--labeled-texts": {
        "help": "table that holds the labeled documents, if the input does not"
    },
    "--threshold": {
        "type": float,
        "default": THRESHOLD,
        "help": "score from which a text goes",
    },
    "--shingle-words": {"type": int, "default": SHINGLE_WORDS},
    "--max-bits": {
        "type": int,
        "default": MAX_HAMMING_DISTANCE,
        "help": "bits in which fingerprints may differ",
    },
    "--min-similarity": {"type": float, "default": MIN_SIMILARITY},
    "--min-cosine": {"type": float, "default": MIN_COSINE},
    "--within": {
        "nargs": "+",
        "default": (),
        "help": "columns in which linked rows must be equal",
    },
    "--rules": {
        "required": True,
        "help": "local file of lines such as 'block example.com/ads/'",
    },
    "--default": {
        "choices": (ALLOW, BLOCK),
        "default": ALLOW,
        "help": "verdict if no rule fits",
    },
    "--n-best": {"type": int, "default": N_BEST, "help": "encodings per document"},
    "--capacity": {"type": int, "required": True, "help": "tokens per sequence"},
    "--end-id": {
        "type": int,
        "required": True,
        "help": "the id that ends each document",
    },
    "--pad-id": {"type": int, "default": 0, "help": "the id that fills up a sequence"},
    "--by": {
        "nargs": "+",
        "required": True,
        "help": "columns that readers will filter on",
    },
    "--shards": {"type": int, "required": True},
}

Command = Callable[[DataFrame, Namespace], None]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, ("table", "output", *options))
        return handler

    return register


@_command("count-tokens", "--tokenizer")
def _count_tokens(documents: DataFrame, args: Namespace) -> None:
    """Count each document's tokens using a byte-level BPE tokenizer."""
    count_tokens(documents, args.tokenizer).write.parquet(args.output)


@_command("encode", "--tokenizer", "--n-best")
def _encode(documents: DataFrame, args: Namespace) -> None:
    """List each document's n-best SentencePiece encodings, and whether they decode to its text."""
    encode_n_best(documents, args.tokenizer, args.n_best, verify=True).write.parquet(
        args.output
    )


@_command("drop-toxic", "--labels", "--labeled-texts", "--threshold")
def _drop_toxic(documents: DataFrame, args: Namespace) -> None:
    """Drop the documents that resemble those labeled toxic."""
    read_parquet = documents.sparkSession.read.parquet
    texts = read_parquet(args.labeled_texts) if args.labeled_texts else documents
    examples = sample_labeled_examples(texts, read_parquet(args.labels))
    drop_toxic(documents, examples, threshold=args.threshold).write.parquet(args.output)


@_command("judge-urls", "--rules", "--default")
def _filter_urls(pages: DataFrame, args: Namespace) -> None:
    """Allow or block each row by the longest rule that matches its URL."""
    rules = parse_rules(Path(args.rules).read_text(encoding="utf-8").splitlines())
    judge_urls(pages, rules, args.default).write.parquet(args.output)


@_command("drop-exact-copies")
def _drop_exact_duplicates(documents: DataFrame, args: Namespace) -> None:
    """Deduplicate documents by exact text match, ignoring ASCII case."""
    drop_exact_copies(documents).write.parquet(args.output)


@_command("drop-near-copies", "--shingle-words", "--max-bits")
def _drop_near_duplicates(documents: DataFrame, args: Namespace) -> None:
    """Keep one document from each cluster of SimHash near-duplicates."""
    drop_near_copies(documents, args.shingle_words, args.max_bits).write.parquet(
        args.output
    )


@_command("drop-repeated-lines", "--min-similarity")
def _drop_duplicate_lines(documents: DataFrame, args: Namespace) -> None:
    """Remove lines that are exact or near duplicates of earlier lines."""
    drop_repeated_lines(documents, min_similarity=args.min_similarity).write.parquet(
        args.output
    )


@_command("group-embeddings", "--within", "--min-cosine")
def _group_embeddings(vectors: DataFrame, args: Namespace) -> None:
    """Assign each vector to a cluster of near-duplicates."""
    lsh = PStableLSH(min_cosine=args.min_cosine)
    group_near_duplicate_embeddings(vectors, args.within, lsh).write.parquet(
        args.output
    )


@_command("pack", "--tokenizer", "--capacity", "--end-id", "--pad-id")
def _pack(documents: DataFrame, args: Namespace) -> None:
    """Tokenize the documents and pack them into padded training sequences."""
    pieces = tokenize_into_pieces(documents, args.tokenizer, args.capacity, args.end_id)
    packed = pack_pieces(pieces, args.capacity)
    assemble_sequences(packed, args.capacity, args.pad_id).write.parquet(args.output)


@_command("shard", "--by", "--shards")
def _shard(documents: DataFrame, args: Namespace) -> None:
    """Write equal-sized shards, clustered by the given columns for data skipping."""
    write_shards(assign_hilbert_shards(documents, args.by, args.shards), args.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m threadmill.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    spark = build_session(f"threadmill {args.command}")
    try:
        Location(spark, args.output).require_absent()
        with scratch_scope(spark):
            args.run(spark.read.parquet(args.table), args)
    except (FileExistsError, FileNotFoundError) as error:
        print(f"threadmill: {error}", file=sys.stderr)
        return 1
    return 0
