"""Build packed training sequences from raw documents: toxicity filter, exact and near dedup, packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables. All
but the last return the retained rows with the same columns as ``docs``. See each operator for how it
handles nulls, empty texts and duplicate rows. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from threadmill.llm.exact_dedup import drop_exact_copies
from threadmill.llm.packing import pack_pieces
from threadmill.llm.queries import (
    SEQUENCE_TOKENS,
    read_table,
    toxicity_examples,
    training_pieces,
)
from threadmill.llm.simhash_dedup import drop_near_copies
from threadmill.llm.toxicity import drop_toxic
from threadmill.sources.scratch import new_scratch_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labels in ``sf_dir`` and drop documents with a toxicity probability above 0.5."""
    return drop_toxic(docs, toxicity_examples(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_copies(docs, shingle_words=3, max_bits=2)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and assign each piece a position in a training sequence."""
    return pack_pieces(training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each result to shared scratch storage for the next."""
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        output = new_scratch_folder(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output.path)
        if previous_output:
            previous_output.discard()
        docs = spark.read.parquet(output.path)
        previous_output = output
    return docs
