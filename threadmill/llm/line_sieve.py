"""A prefilter that discards lines that cannot have a near duplicate, using only the DataFrame API.

An n-gram that occurs once in the corpus is missing from every other line. A line with more such
n-grams than its allowed edits can change therefore has no match, which is true of most lines.

There is one n-gram per word, and shuffling and sorting a row for each is expensive. Instead, each
is packed into one integer, with its hash in the high bits and its line id in the low bits, and
these are shuffled as one array per hash shard. An n-gram falsely counted as repeated only leaves
more lines to compare.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.llm.line_candidates import (
    ngram_at,
    ngram_length,
    allows_edits,
    max_missing_ngrams,
)
from threadmill.session import with_settings
from threadmill.sizing import SHUFFLE_PARTITIONS_SETTING, estimate_partition_count
from threadmill.sources.scratch import materialize

# Spark cannot spill the arrays that a task collects, so tasks are sized by n-gram count.
_SHARD_GRAMS = 250_000
_TASK_GRAMS = 2_000_000
_MAX_TASK_GRAMS = 8_000_000
_COLLECTING = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(2**17),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    # Without whole-stage codegen, every row exploded from an array would carry a copy of the array.
    "spark.sql.codegen.wholeStage": "true",
}
# Frequent n-grams that would skew a shard are found by sampling. This never affects results.
_SAMPLED_GRAMS = 500_000
_COMMON_USES = 8
# ``monotonically_increasing_id`` puts the row number in this many low bits, below the partition id.
_ROW_BITS = 33


def find_lines_with_repeated_ngrams(
    lines: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the ``node`` of each line with enough repeated n-grams to be similar to another.

    ``lines`` is a materialized table of distinct lines with ``n_words``, ``codes`` and a ``node``
    generated by ``monotonically_increasing_id``.
    """
    length = ngram_length(min_similarity)
    n_words = F.col("n_words")
    # The first and last n-grams contain a single word and are assumed to be repeated.
    first_end = int(length > 2)
    last_end = n_words + length - 2 - first_end
    lines = lines.filter(allows_edits(min_similarity)).withColumn(
        "n_grams", last_end - first_end + 1
    )
    task = F.shiftright("node", _ROW_BITS)
    row = F.col("node").bitwiseAND(2**_ROW_BITS - 1)
    total_ngrams, max_partition_ngrams, max_task, max_row = _compute_size_stats(
        lines, task, row
    )
    row_bits = max_row.bit_length()
    line_bits = row_bits + max_task.bit_length()
    with_ids = lines.withColumn("line", F.shiftleft(task, row_bits) + row)

    def explode_ngrams(df: DataFrame) -> DataFrame:
        exploded = df.withColumn(
            "end", F.explode(F.sequence(F.lit(first_end), last_end))
        )
        return exploded.select(
            "line", F.xxhash64(*ngram_at("end", length)).alias("gram")
        )

    sample = explode_ngrams(
        with_ids.sample(min(_SAMPLED_GRAMS / max(total_ngrams, 1), 1.0), seed=0)
    )
    frequent = sample.groupBy("gram").count().filter(F.col("count") >= _COMMON_USES)
    n_partitions = max(
        math.ceil(total_ngrams / _TASK_GRAMS), estimate_partition_count(lines)
    )
    balanced = (
        with_ids.repartition(n_partitions, "line")
        if max_partition_ngrams > _MAX_TASK_GRAMS
        else with_ids
    )
    shards = _shard_ngrams(
        explode_ngrams(balanced),
        materialize(frequent),
        total_ngrams // _SHARD_GRAMS + 1,
        line_bits,
    )
    min_repeated = F.col("n_grams") - max_missing_ngrams(min_similarity)
    required_counts = with_ids.select("line", min_repeated.alias("n"))
    repeats = _repeated(shards, line_bits).withColumn("n", F.lit(-1))
    candidates = (
        required_counts.union(repeats)
        .groupBy("line")
        .agg(F.sum("n").alias("n"))
        .filter("n <= 0")
    )
    node = F.expr(
        f"(line >> {row_bits} << {_ROW_BITS}) + (line & {2**row_bits - 1}) AS node"
    )
    settings = {**_COLLECTING, SHUFFLE_PARTITIONS_SETTING: str(n_partitions)}
    return materialize(
        with_settings(candidates.select(node), settings), lines.sparkSession
    )


def _compute_size_stats(lines: DataFrame, task: Column, row: Column) -> list[int]:
    """Return the total and max per-partition n-gram counts, and the max ``task`` and ``row``."""
    by_partition = lines.groupBy(F.spark_partition_id()).agg(
        F.sum("n_grams").alias("n"), F.max(task).alias("task"), F.max(row).alias("row")
    )
    return [
        n or 0
        for n in by_partition.agg(F.sum("n"), *map(F.max, ("n", "task", "row"))).first()
    ]


def _shard_ngrams(
    ngrams: DataFrame, frequent: DataFrame, n_shards: int, line_bits: int
) -> DataFrame:
    """Collect each shard's sorted ``entries``. Frequent n-grams get hash 0 and shard by line."""
    is_frequent = F.col("count").isNotNull()
    shard = F.pmod(
        F.when(is_frequent, F.xxhash64("line")).otherwise(F.col("gram")), n_shards
    )
    hash_prefix = F.when(is_frequent, 0).otherwise(
        F.col("gram").bitwiseAND(-(2**line_bits))
    )
    return (
        ngrams.join(F.broadcast(frequent), "gram", "left")
        .select(
            shard.alias("shard"), hash_prefix.bitwiseOR(F.col("line")).alias("entry")
        )
        .groupBy("shard")
        .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    )


def _repeated(shards: DataFrame, line_bits: int) -> DataFrame:
    """Return the ``line`` of each entry that is frequent or shares its hash with an adjacent one."""
    entry_hash, prev_hash, next_hash = (
        F.shiftright(F.get("entries", F.col("pos") + offset), line_bits)
        for offset in (0, -1, 1)
    )
    return (
        shards.select("entries", F.posexplode("entries").alias("pos", "entry"))
        .filter(
            (entry_hash == 0) | (entry_hash == prev_hash) | (entry_hash == next_hash)
        )
        .select(F.col("entry").bitwiseAND(2**line_bits - 1).alias("line"))
    )
