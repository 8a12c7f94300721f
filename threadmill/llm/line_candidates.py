"""Candidate generation for near-duplicate lines by prefix filtering, using only the DataFrame API.

An n-gram is ``q`` consecutive words, padded at both ends of the line. An edit changes at most ``q``
n-grams, so under a global n-gram ordering, two lines that are ``k`` edits apart share one of their
first ``q * k + 1`` n-grams (Xiao et al., "Ed-Join", 2008). Each n-gram in that prefix is a bucket
key, so similar lines are guaranteed to share a bucket. N-grams of rare words sort first, so
unrelated lines rarely do.

Words are encoded as integers in the ``codes`` column. Hash collisions only add candidates.
"""

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.sizing import estimate_partition_count
from threadmill.sources.scratch import Snapshot, materialize, create_snapshot

# Each line's word set is also stored as a bitmap, with 64 bits in each of these columns.
BITMAP_COLUMNS = [f"bits_{n}" for n in range(8)]
PROFILE_COLUMNS = ["n_words", "n_edits", "n_spare", *BITMAP_COLUMNS]

# Word frequencies are counted by hash on a sample. The weights affect performance, never results.
_SAMPLED_LINES = 100_000
_N_COUNTERS = 2**16
_WEIGHT_PER_DOUBLING = 256
# Longer n-grams are rarer but require a longer prefix. This caps the fraction of n-grams in it.
_MAX_USED_SHARE = 0.8
# The bucket assignments for all lines are larger than the text, so they are built in passes.
_N_PASSES = 3


def max_edit_distance(n_words: Column, min_similarity: float) -> Column:
    """Return the maximum edit distance between similar lines when the longer has ``n_words``."""
    return F.floor(F.round(n_words * (1 - min_similarity), 6)).cast("int")


def allows_edits(min_similarity: float) -> Column:
    """Return whether a line of ``n_words`` is long enough to be similar to a different line."""
    return max_edit_distance(F.col("n_words") + 1, min_similarity) > 0


def ngram_length(min_similarity: float) -> int:
    """Return the n-gram length, a power of two so weights can be computed by summing halves."""
    return next((n for n in (4, 2) if n * (1 - min_similarity) <= _MAX_USED_SHARE), 1)


def ngram_at(end_col: str, length: int) -> list[Column]:
    """Return the ``codes`` of the n-gram ending at the index in ``end_col``, padded with nulls."""
    return [F.get("codes", F.col(end_col) - offset) for offset in range(length)]


def max_missing_ngrams(min_similarity: float) -> Column:
    """Return how many n-grams of a line of ``n_words`` can be missing from a similar line."""
    # The bound also holds against a longer line, whose extra words offset its extra edits.
    fraction = ngram_length(min_similarity) * (1 - min_similarity)
    return F.floor(F.col("n_words") * fraction + 1e-5).cast("int")


@dataclass(frozen=True)
class GramOrder:
    """Orders n-grams by the sum of their word weights. Rarer words have lower weights."""

    weights: Column
    padding: Column
    min_similarity: float

    @classmethod
    def fit(cls, lines: Snapshot, min_similarity: float) -> "GramOrder":
        """Weight each word by its log frequency in a sample of the lines."""
        sample = lines.rows.sample(
            min(_SAMPLED_LINES / max(lines.n_rows, 1), 1.0), seed=0
        )
        sampled_codes = sample.select(F.explode("codes").alias("code"))
        # Start each counter at one so the weight array has no gaps.
        codes = sampled_codes.union(
            sampled_codes.sparkSession.range(_N_COUNTERS, numPartitions=1)
        )
        counts = codes.groupBy(
            F.col("code").bitwiseAND(_N_COUNTERS - 1).alias("counter")
        ).count()

        def to_weight(count: Column | str) -> Column:
            return F.round(F.log2(count) * _WEIGHT_PER_DOUBLING).cast("short")

        entries = F.collect_list(
            F.struct("counter", to_weight("count").alias("weight"))
        )
        summary = counts.agg(
            F.sort_array(entries)["weight"].alias("weights"), F.sum("count").alias("n")
        )
        snapshot = create_snapshot(summary, padding=to_weight(F.sum("n")))
        # Use a subquery: a literal array would be repeated in every plan description Spark retains.
        weights = snapshot.rows.select("weights").scalar()
        return cls(weights, F.lit(snapshot.measures["padding"]), min_similarity)

    def with_cutoff(self, lines: DataFrame, n_partitions: int) -> DataFrame:
        """Add ``cutoff``, the top n-gram weight in a line's prefix, in at most ``n_partitions``."""
        length = ngram_length(self.min_similarity)
        # Every line ends with an all-padding n-gram, to match similar lines that share no words.
        left_pad, right_pad = (
            F.array_repeat(self.padding, n) for n in (length - 1, length)
        )
        # A lambda can only reference a subquery through a column. Spark inlines that column instead
        # of populating it per row, as long as the coalesce keeps it out of the previous step.
        with_weights = lines.coalesce(n_partitions).withColumn("weights", self.weights)
        word_weights = F.transform(
            "codes", lambda code: self._weight(F.col("weights"), code)
        )
        sums = with_weights.select(
            *lines.columns, F.concat(left_pad, word_weights, right_pad).alias("sums")
        )
        for half in (2**exponent for exponent in range(length.bit_length() - 1)):
            halves = [
                F.slice("sums", start, F.size("sums") - half) for start in (1, 1 + half)
            ]
            # Arrays with non-nullable elements are sorted as primitive integers.
            pair_sums = F.zip_with(*halves, lambda x, y: F.coalesce(x + y, F.lit(0)))
            sums = sums.withColumn("sums", pair_sums)
        max_missing = max_missing_ngrams(self.min_similarity)
        return sums.select(
            *lines.columns, F.sort_array("sums")[max_missing].alias("cutoff")
        )

    def in_buckets(self, lines: DataFrame, shard: int, n_shards: int) -> DataFrame:
        """Return ``(bucket, node, n_words)`` for one shard of the n-grams up to each cutoff."""
        length = ngram_length(self.min_similarity)
        eligible = lines.filter(allows_edits(self.min_similarity))
        end_positions = F.explode(F.sequence(F.lit(0), F.col("n_words") + length - 1))
        ngram = ngram_at("end", length)
        weight = reduce(
            operator.add, (self._weight(self.weights, code) for code in ngram)
        )
        return (
            eligible.withColumn("end", end_positions)
            .filter(F.pmod(F.xxhash64(*ngram), n_shards) == shard)
            .filter(weight <= F.col("cutoff"))
            .select(F.xxhash64(*ngram).alias("bucket"), "node", "n_words")
        )

    def _weight(self, weights: Column, code: Column) -> Column:
        return F.coalesce(
            F.get(weights, code.bitwiseAND(_N_COUNTERS - 1)), self.padding
        )


def shared_buckets(
    lines: DataFrame, order: GramOrder, corpus_fraction: float
) -> DataFrame:
    """Return ``(bucket, node)`` for lines that share a bucket with a line of similar length.

    Identical buckets are merged. ``lines`` is a materialized table of distinct lines, each with a
    ``node`` and a ``cutoff``. Together they contain ``corpus_fraction`` of the words in the corpus.
    """
    n_passes = max(math.ceil(_N_PASSES * corpus_fraction), 1)
    by_bucket = Window.partitionBy("bucket")
    n_partitions = estimate_partition_count(lines)
    n_words = F.col("n_words")
    by_length = by_bucket.orderBy(n_words)
    prev_length = F.lag(n_words).over(by_length)
    next_length = F.lead(n_words).over(by_length)
    # Truncate the hashes to 32 bits so their sum does not overflow.
    checksum = F.sum(F.shiftrightunsigned(F.xxhash64("node"), 32))
    members_hash = F.xxhash64(F.min("node").over(by_bucket), checksum.over(by_bucket))

    def is_similar_length(shorter: Column, longer: Column) -> Column:
        return longer - shorter <= max_edit_distance(longer, order.min_similarity)

    def run_pass(pass_index: int) -> DataFrame:
        assignments = (
            order.in_buckets(lines, pass_index, n_passes)
            .withColumn(
                "has_fit",
                is_similar_length(prev_length, n_words)
                | is_similar_length(n_words, next_length),
            )
            .filter("has_fit")
            .select(members_hash.alias("bucket"), "node")
        )
        return materialize(assignments.distinct().coalesce(n_partitions))

    combined = reduce(DataFrame.union, map(run_pass, range(n_passes)))
    return (
        combined
        if n_passes == 1
        else materialize(combined.distinct().coalesce(n_partitions))
    )


def assign_candidate_buckets(
    buckets: DataFrame, lines: DataFrame, min_similarity: float
) -> DataFrame:
    """Return ``bucket``, ``node`` and :data:`PROFILE_COLUMNS` where a line has a candidate match."""
    n_partitions = estimate_partition_count(buckets, lines)
    members = materialize(
        buckets.join(_build_profiles(lines, min_similarity), "node").coalesce(
            n_partitions
        )
    )
    join_condition = (
        F.expr("a.bucket = b.bucket AND a.node != b.node") & is_candidate_pair()
    )
    # A semi join stops at the first candidate.
    candidates = members.alias("a").join(
        members.alias("b"), join_condition, "left_semi"
    )
    return materialize(candidates.coalesce(n_partitions))


def count_missing_bits(left: str, right: str) -> Column:
    """Count the bits set in ``left`` but not in ``right``. Each represents at least one word."""
    return F.expr(
        " + ".join(
            f"bit_count({left}.{column} & ~{right}.{column})"
            for column in BITMAP_COLUMNS
        )
    )


def is_candidate_pair(tolerance: Column | int = 0) -> Column:
    """Return false only if the lengths or word bitmaps prove profiles ``a`` and ``b`` dissimilar.

    ``tolerance`` is the number of missing bits to ignore.
    """
    n_edits = F.greatest("a.n_edits", "b.n_edits")
    length_diff = F.expr("a.n_words - b.n_words")
    # Some edits to the shorter line must be insertions, which remove none of its words.
    return (
        (F.abs(length_diff) <= n_edits)
        & (
            count_missing_bits("a", "b")
            <= F.least("a.n_spare", n_edits + length_diff) + tolerance
        )
        & (
            count_missing_bits("b", "a")
            <= F.least("b.n_spare", n_edits - length_diff) + tolerance
        )
    )


def _build_profiles(lines: DataFrame, min_similarity: float) -> DataFrame:
    bitmap = [
        F.expr(
            f"bit_or(if((code >> 6 & {len(BITMAP_COLUMNS) - 1}) = {n}, 1L << (code & 63), 0)) AS {name}"
        )
        for n, name in enumerate(BITMAP_COLUMNS)
    ]
    n_edits = max_edit_distance(F.col("n_words"), min_similarity)
    codes = _add_max_missing_words(lines.withColumn("n_edits", n_edits)).withColumn(
        "code", F.explode("codes")
    )
    return codes.groupBy("node", "n_words", "n_edits", "n_spare").agg(*bitmap)


def _add_max_missing_words(lines: DataFrame) -> DataFrame:
    """Add ``n_spare``, the maximum number of a line's distinct words missing from a similar line.

    Removing a word takes one edit per occurrence, so the least frequent words are removed first.
    """
    # Skip counting for lines with enough single-occurrence words to remove one per edit.
    is_repetitive = F.expr("2 * size(array_distinct(codes)) - n_words < n_edits")
    run_bounds = "filter(sequence(0, array_size(runs)), n -> NOT get(runs, n) <=> get(runs, n - 1))"
    word_counts = F.expr(
        "sort_array(transform(slice(bounds, 2, n_words), (stop, n) -> stop - bounds[n]))"
    )

    def remove_word(acc: Column, count: Column) -> Column:
        remaining_edits = acc[0] - count
        return F.array(remaining_edits, acc[1] + (remaining_edits >= 0).cast("int"))

    max_missing = F.aggregate(word_counts, F.array("n_edits", F.lit(0)), remove_word)[1]
    return (
        lines.withColumn("runs", F.when(is_repetitive, F.sort_array("codes")))
        .withColumn("bounds", F.expr(run_bounds))
        .select(*lines.columns, F.coalesce(max_missing, "n_edits").alias("n_spare"))
    )
