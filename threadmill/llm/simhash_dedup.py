"""Near-duplicate document detection using SimHash and an anchor-point similarity join.

The anchors are the codewords of a Hamming code over the low bits of a fingerprint. The code has
covering radius 1, so every fingerprint has exactly one *home* anchor. Each fingerprint is also
replicated to every anchor within the covering radius plus the distance threshold. By the triangle
inequality these include the home anchors of all its near duplicates, so joining the replicas to the
home assignments on anchor finds every pair (Afrati et al., "Fuzzy Joins Using MapReduce", 2012).
"""

import math
import operator
from functools import reduce
from itertools import combinations, islice, repeat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from threadmill.llm.batches import limit_batch_bytes
from threadmill.llm.components import connected_components, min_per_component
from threadmill.llm.selection import document_key, join_groups, deduplicate_documents
from threadmill.llm.simhash import hamming_distance, bit_mask, simhash
from threadmill.llm.text import text_or_empty
from threadmill.sizing import get_shuffle_partitions
from threadmill.sources.scratch import materialize, create_snapshot

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

_HASH_SEED = 42
_COVERING_RADIUS = 1
# Caps the broadcast lookup table of bit-flip masks, which takes 16 bytes per row.
_MAX_FLIPS = 1_000_000
# The order-5 code has 2^26 anchors; order 6 has 2^57 but four times the replication factor.
# Order 6 is only worthwhile once order 5 would assign many fingerprints to each home anchor.
_SHORT_CODE_MAX_FINGERPRINTS = 2**30


def simhash_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id, kept)`` for every input row.

    Text is split on ASCII whitespace, with only A-Z lowercased, and shingles are weighted by
    frequency. Fingerprints are connected if their Hamming distance is at most ``max_bits``.
    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.

    Null, empty and blank texts have fingerprint 0 and are matched normally. Texts are not truncated.
    Rows that share an id are separate documents, with ties broken by text hash; duplicate rows
    produce duplicate results. Null ids sort last. Other columns are ignored, and empty input
    produces empty output.
    """
    return _assign_duplicate_groups(documents, shingle_words, max_bits).select(
        "key.doc_id", "fingerprint", "component_id", "kept"
    )


def drop_near_copies(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from :func:`simhash_groups`, preserving all columns."""
    return deduplicate_documents(
        documents, _assign_duplicate_groups(documents, shingle_words, max_bits)
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_bits: int, code_order: int
) -> DataFrame:
    """Return one ``(a, b)`` row per pair of the distinct ``node`` values within ``max_bits`` bits.

    The Hamming code has ``2 ** code_order - 1`` bits. Its order affects cost but not the result.
    """
    # Repartition first, because the small input size does not reflect the upcoming fan-out.
    repartitioned = fingerprints.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "node"
    )
    home_anchors = _expand_to_codewords(
        fingerprints, code_order, _COVERING_RADIUS
    ).toDF("anchor", "a")
    replicas = _expand_to_codewords(
        repartitioned, code_order, _COVERING_RADIUS + max_bits
    ).toDF("anchor", "b")
    is_near_duplicate = (F.col("a") < F.col("b")) & (
        hamming_distance("a", "b") <= max_bits
    )
    return (
        replicas.join(home_anchors.hint("shuffle_hash"), "anchor")
        .filter(is_near_duplicate)
        .select("a", "b")
    )


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_bits: int
) -> DataFrame:
    fingerprints = materialize(
        _compute_fingerprints(documents, shingle_words), reader=documents.sparkSession
    )
    sort_key = F.struct(F.isnull("key.doc_id").alias("lacks_id"), "key")
    # Exact duplicates share a fingerprint, so any number of them collapse into one graph node.
    nodes = create_snapshot(
        fingerprints.groupBy("node").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n")
        )
    )
    code_order = 5 if nodes.n_rows <= _SHORT_CODE_MAX_FINGERPRINTS else 6
    components = connected_components(
        find_near_duplicate_pairs(nodes.rows.select("node"), max_bits, code_order)
    )
    nodes_with_min = nodes.rows.join(
        min_per_component(nodes.rows, components, "first"), "node", "left"
    )
    # Most rows have no duplicate and are their own canonical record, so they need no lookup entry.
    canonical_lookup = nodes_with_min.filter("n > 1 OR least IS NOT NULL").select(
        "node", F.coalesce("least", "first")["key"].alias("keeper")
    )
    canonical_key = F.coalesce("keeper", "key")
    return join_groups(fingerprints, canonical_lookup, "node", "left").select(
        "key",
        F.col("node").alias("fingerprint"),
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == F.col("key")).alias("kept"),
    )


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Compute fingerprints in Python, since the JVM would interpret several lambdas per word."""

    @F.arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint_text(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    utf8 = text_or_empty().cast("binary").alias("text")
    texts = limit_batch_bytes(documents.select(document_key().alias("key"), utf8))
    return texts.select("key", fingerprint_udf("text").alias("node"))


def _fingerprint_text(text: bytes, shingle_words: int) -> int:
    # On bytes, lower() and split() only handle A-Z and ASCII whitespace.
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    return simhash(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_HASH_SEED))
    )


def _expand_to_codewords(
    fingerprints: DataFrame, code_order: int, radius: int
) -> DataFrame:
    """Return ``(anchor, node)`` for every anchor within ``radius`` bits of each fingerprint.

    XORing a bit vector with a mask yields a codeword if and only if their syndromes are equal.
    """
    positions = range(2**code_order - 1)
    if sum(math.comb(len(positions), n) for n in range(radius + 1)) > _MAX_FLIPS:
        raise ValueError(f"too many anchors lie within {radius} bits; lower max_bits")
    flip_patterns = [
        bits for n in range(radius + 1) for bits in combinations(positions, n)
    ]
    syndrome_table = pa.table(
        {
            "syndrome": [
                reduce(operator.xor, (pos + 1 for pos in bits), 0)
                for bits in flip_patterns
            ],
            "flips": [bit_mask(bits) for bits in flip_patterns],
        }
    )
    low_bits = F.col("node").bitwiseAND(bit_mask(positions))
    return (
        fingerprints.withColumn("syndrome", _syndrome(low_bits, code_order))
        .join(
            F.broadcast(fingerprints.sparkSession.createDataFrame(syndrome_table)),
            "syndrome",
        )
        .select(low_bits.bitwiseXOR(F.col("flips")).alias("anchor"), "node")
    )


def _syndrome(bits: Column, code_order: int) -> Column:
    """Compute the Hamming syndrome: the XOR of the 1-based positions of the set bits."""
    positions = range(2**code_order - 1)
    parity_masks = [
        bit_mask([pos for pos in positions if (pos + 1) >> n & 1])
        for n in range(code_order)
    ]
    return sum(
        F.bit_count(bits.bitwiseAND(mask)) % 2 * 2**n
        for n, mask in enumerate(parity_masks)
    )
