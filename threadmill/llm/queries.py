"""Queries that run each operator with production settings on ``<table>.parquet`` tables.

Where a result can be expressed in plain DuckDB SQL, the equivalent SQL follows the query.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.llm.embedding_dedup import group_near_duplicate_embeddings
from threadmill.llm.exact_dedup import group_exact_duplicates
from threadmill.llm.line_dedup import drop_repeated_lines
from threadmill.llm.packing import tokenize_into_pieces, pack_pieces
from threadmill.llm.sentence_pieces import encode_n_best
from threadmill.llm.sharding import assign_hilbert_shards
from threadmill.llm.simhash_dedup import simhash_groups
from threadmill.llm.text import text_or_empty
from threadmill.llm.token_counts import count_tokens
from threadmill.llm.toxicity import THRESHOLD, sample_labeled_examples, score_toxicity
from threadmill.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls

BPE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 1024
SEQUENCE_TOKENS = 2048
END_ID = 1
N_SHARDS = 16
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

_ASCII_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def read_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of ids whose labels are held out for toxicity evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the labeled training examples for toxicity scoring."""
    labels = read_table(spark, tables_dir, "labels").filter(~is_held_out())
    return sample_labeled_examples(read_table(spark, tables_dir, "documents"), labels)


def training_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit one sequence, with their ``ids`` and a checksum."""
    pieces = tokenize_into_pieces(documents, BPE_TOKENIZER, SEQUENCE_TOKENS, END_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over the context limit."""
    counts = count_tokens(read_table(spark, tables_dir, "documents"), BPE_TOKENIZER)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document to an exact-duplicate group, marking the largest id as kept."""
    groups = group_exact_duplicates(spark, f"{tables_dir}/documents.parquet")
    return groups.drop("key").withColumnRenamed("digest", "text_sha256")


EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    row_number() OVER (same ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
    sha256(folded) AS text_sha256
FROM (SELECT doc_id, {_ASCII_LOWER.format("coalesce(text, '')")} AS folded FROM documents)
WINDOW same AS (PARTITION BY folded)
"""


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the training sequence id and offset of each document piece."""
    pieces = training_pieces(read_table(spark, tables_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its supporting examples."""
    documents = read_table(spark, tables_dir, "documents")
    return score_toxicity(documents, toxicity_examples(spark, tables_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "evidence",
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign documents to equal-sized shards clustered by language, source and length."""
    metadata = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        *SHARD_DIMENSIONS,
    )
    sharded = assign_hilbert_shards(metadata, SHARD_DIMENSIONS, N_SHARDS)
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
        *SHARD_DIMENSIONS,
    )


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each embedding to a near-duplicate group within its label."""
    return group_near_duplicate_embeddings(
        read_table(spark, tables_dir, "embeddings"), within=["label"]
    )


def simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash_groups(read_table(spark, tables_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, along with the matching rule."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).drop("url")


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)}),
tails AS (
    SELECT page_id, CASE WHEN contains(url, '://') THEN url[instr(url, '://') + 3:] ELSE '' END AS tail
    FROM pages
),
parts AS (
    SELECT page_id, split_part(split_part(tail, '?', 1), '#', 1) AS located,
        {_ASCII_LOWER.format("split_part(located, '/', 1)")} AS host,
        located[length(host) + 1:] AS path
    FROM tails
)
SELECT page_id, host, path, best.rule, coalesce(best.verdict, '{ALLOW}') AS verdict
FROM parts LEFT JOIN LATERAL (
    SELECT rules.host || rules.path AS rule, verdict FROM rules
    WHERE ends_with('.' || parts.host, '.' || rules.host) AND starts_with(parts.path, rules.path)
    ORDER BY length(rule) DESC LIMIT 1
) AS best ON true
"""


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return drop_repeated_lines(
        read_table(spark, tables_dir, "documents").select("doc_id", "text")
    )


def piece_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's n-best SentencePiece encodings with a round-trip check for each."""
    documents = read_table(spark, tables_dir, "documents")
    n_pieces = F.size("ids").cast("long").alias("n_pieces")
    encodings = encode_n_best(documents, PIECE_MODEL, verify=True)
    return encodings.select("doc_id", "rank", "score", n_pieces, "ids", "round_trip")
