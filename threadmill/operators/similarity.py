"""Community similarity based on shared authors."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.numbers import floor_div, hash_bucket, hash_fraction
from threadmill.operators.ordering import top_per_group, with_position
from threadmill.operators.ratings import PAIR, memberships
from threadmill.operators.skew import KeySalter, lookup_join
from threadmill.sizing import get_core_count, is_broadcastable, get_shuffle_partitions
from threadmill.sources.scratch import materialize, create_snapshot

BLOCK_COMMUNITIES = 2_048
SHARD_RATINGS = 1_000_000

# Round before ranking so that floating-point summation error cannot affect the order.
_RANKING_DECIMALS = 9
_PRODUCT_SCHEMA = "left bigint, right bigint, n_shared bigint, dot double"
# Approximate number of rating pairs, or output sums, that a task generates per batch.
_PAIRS_PER_BATCH = 2**16


def shared_author_stats(
    ratings: DataFrame, block_size: int = BLOCK_COMMUNITIES
) -> DataFrame:
    """Compute statistics for each community pair that shares an author in materialized ratings.

    Returns one row per pair, with ``subreddit`` sorting before ``neighbor``. Each row has the
    shared author count ``n_shared``, the ``dot`` product of the ratings, and each community's
    ``n_authors`` and ``norm`` in the structs ``own`` and ``other``.

    A self-join would emit a row for each pair of an author's communities. This uses a blocked
    sparse matrix product instead: a task processes one author shard and one tile (a pair of
    community blocks) and emits only partial sums. Highly active authors are distributed across
    tiles without dropping any ratings. Tasks stream authors in small batches, so memory usage
    depends on ``block_size`` rather than on the number of ratings.
    """
    community_stats = ratings.groupBy("subreddit").agg(
        F.count("*").alias("n_authors"), F.sqrt(F.sum(F.pow("rating", 2))).alias("norm")
    )
    communities = create_snapshot(
        with_position(community_stats, ["subreddit"]), n_ratings=F.sum("n_authors")
    )
    n_blocks = max(1, math.ceil(communities.n_rows / block_size))
    n_shards = max(
        math.ceil((communities.measures["n_ratings"] or 0) / SHARD_RATINGS),
        math.ceil(get_core_count(ratings.sparkSession) / n_blocks**2),
    )
    positions = communities.rows.select("subreddit", "position")
    indexed = lookup_join(ratings.select(*PAIR, "rating"), positions, "subreddit")
    block = floor_div(F.col("position"), block_size).cast("int").alias("block")
    blocked = indexed.select("author", "position", "rating", block)
    if n_blocks == 1:
        tiled = blocked.withColumn("partner", F.col("block"))
    else:
        blocked = materialize(blocked)
        active_blocks = blocked.select(
            "author", F.col("block").alias("partner")
        ).distinct()
        tiled = lookup_join(blocked, active_blocks, "author")
    shard = hash_bucket(n_shards, "author")
    low = F.least("block", "partner")
    high = F.greatest("block", "partner")
    # Tiles are few and expensive, so assign them round-robin; hash partitioning would cause skew.
    n_tasks = min(n_shards * n_blocks**2, get_shuffle_partitions(ratings.sparkSession))
    task = (shard + hash_bucket(n_tasks, low, high)) % n_tasks
    sort_columns = "low", "high", "author", "position"
    products = (
        tiled.withColumns({"task": task, "low": low, "high": high})
        .repartitionById(n_tasks, "task")
        .select(*sort_columns, "rating")
        .sortWithinPartitions(*sort_columns)
        .mapInArrow(
            partial(_multiply_tiles, min(block_size, communities.n_rows)),
            _PRODUCT_SCHEMA,
        )
        .groupBy("left", "right")
        .agg(F.sum("n_shared").alias("n_shared"), F.sum("dot").alias("dot"))
    )
    totals = communities.rows.select(
        "position", "subreddit", F.struct("n_authors", "norm")
    )
    return (
        products.join(totals.toDF("left", "subreddit", "own"), "left")
        .join(totals.toDF("right", "neighbor", "other"), "right")
        .select("neighbor", "subreddit", "n_shared", "dot", "own", "other")
    )


def nearest_communities(ratings: DataFrame, n: int = 10) -> DataFrame:
    """Return each community's top ``n`` neighbors by cosine similarity of materialized ratings."""
    cosine = F.col("dot") / (F.col("own.norm") * F.col("other.norm"))
    pairs = shared_author_stats(ratings.filter(F.col("rating") > 0)).withColumn(
        "similarity", cosine
    )
    sort_order = [F.round("similarity", _RANKING_DECIMALS).desc(), "neighbor"]
    stack_expr = (
        "stack(2, subreddit, neighbor, neighbor, subreddit) AS (subreddit, neighbor)"
    )
    symmetric_pairs = pairs.selectExpr(stack_expr, "similarity", "n_shared")
    nearest = top_per_group(symmetric_pairs, ["subreddit"], sort_order, n)
    return nearest.select("subreddit", "position", "neighbor", "similarity", "n_shared")


def recommend_by_neighbors(
    ratings: DataFrame, n: int = 10, n_neighbors: int = 20
) -> DataFrame:
    """Recommend new communities to each author, scored by similarity to those already rated."""
    nearest = materialize(nearest_communities(ratings, n_neighbors))
    # Self-pairs with a null similarity exclude already rated communities without another join.
    self_pairs = nearest.filter(F.col("position") == 0).select(
        "subreddit", "subreddit", F.lit(None)
    )
    neighbors = nearest.select("subreddit", "neighbor", "similarity").union(self_pairs)
    # Repartition by author first to avoid shuffling the much larger join output.
    author_ratings = (
        ratings.repartition("author") if is_broadcastable(neighbors) else ratings
    )
    contribution = F.col("rating") * F.col("similarity")
    scores = (
        KeySalter(ratings, "subreddit")
        .join(author_ratings, neighbors)
        .groupBy("author", F.col("neighbor").alias("subreddit"))
        .agg(
            F.sum(contribution).alias("score"),
            F.bool_and(contribution.isNotNull()).alias("is_new"),
        )
        .filter(F.col("is_new") & (F.col("score") > 0))
    )
    sort_order = [F.round("score", _RANKING_DECIMALS).desc(), "subreddit"]
    recommendations = top_per_group(scores, ["author"], sort_order, n)
    return recommendations.select("author", "position", "subreddit", "score")


def audience_overlap(
    posts: DataFrame, min_overlap: float = 0.05, sketch_size: int = 2_048
) -> DataFrame:
    """Estimate the Jaccard similarity of audiences, keeping pairs at or above ``min_overlap``.

    Each community samples about ``sketch_size`` authors whose hash is below a per-community
    threshold. Below the lower of two thresholds, both communities sample the same authors, so the
    shared authors are a uniform sample of the intersection. Small audiences are not downsampled.
    """
    members = materialize(memberships(posts))
    audiences = materialize(
        members.groupBy("subreddit").agg(F.count("*").alias("size"))
    )
    sketches = materialize(
        lookup_join(members, audiences, "subreddit")
        .filter(hash_fraction("author") < sketch_size / F.col("size"))
        .select(*PAIR, F.lit(1).alias("rating"))
    )
    size = F.col("size")
    other_size = F.col("other_size")
    scale_factor = F.when(size >= other_size, size / F.col("own.n_authors")).otherwise(
        other_size / F.col("other.n_authors")
    )
    intersection_size = F.least(F.col("n_shared") * scale_factor, size, other_size)
    return (
        shared_author_stats(sketches)
        .join(audiences, "subreddit")
        .join(audiences.toDF("neighbor", "other_size"), "neighbor")
        .select(
            F.col("subreddit").alias("subreddit_a"),
            F.col("neighbor").alias("subreddit_b"),
            (intersection_size / (size + other_size - intersection_size)).alias(
                "approx_overlap"
            ),
        )
        .filter(F.col("approx_overlap") >= min_overlap)
    )


def _multiply_tiles(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute a task's partial matrix product from ratings sorted by tile, author and position."""
    for (low, high), slices in groupby(_rebatch_by_author(batches), _tile_key):
        n_shared = np.zeros(width**2, np.int64)
        dot = np.zeros(width**2)
        for rows in slices:
            block, offset = np.divmod(np.asarray(rows["position"]), width)
            rating = np.asarray(rows["rating"], dtype=np.float64)
            for left_idx, right_idx in _iter_pair_indices(
                _run_end_offsets(rows, "author"), block == low, block == high
            ):
                cells = offset[left_idx] * width + offset[right_idx]
                np.add.at(n_shared, cells, 1)
                np.add.at(dot, cells, rating[left_idx] * rating[right_idx])
        for start in range(0, width**2, _PAIRS_PER_BATCH):
            cells = start + np.flatnonzero(n_shared[start : start + _PAIRS_PER_BATCH])
            left = low * width + cells // width
            right = high * width + cells % width
            sums = {
                "left": left,
                "right": right,
                "n_shared": n_shared[cells],
                "dot": dot[cells],
            }
            yield pa.RecordBatch.from_pydict(sums).filter(left < right)


def _tile_key(rows: pa.Table) -> tuple[int, int]:
    return rows["low"][0].as_py(), rows["high"][0].as_py()


def _rebatch_by_author(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted rows into slices that never span tiles or split an author's rows."""
    pending: list[pa.Table] = []
    for batch in filter(len, batches):
        rows = pa.concat_tables([*pending, pa.table(batch)])
        last_run_start = [0, *_run_end_offsets(rows, "low", "high", "author")][-2]
        for start, end in pairwise(
            [0, *_run_end_offsets(rows, "low", "high")[:-1], last_run_start]
        ):
            if start < end:
                yield rows[start:end]
        pending = [rows[last_run_start:]]
    yield from pending


def _run_end_offsets(rows: pa.Table, *columns: str) -> np.ndarray:
    """Return the exclusive end offset of each run of rows with equal values in ``columns``."""
    differs = [
        np.asarray(pc.not_equal(rows[name][1:], rows[name][:-1])) for name in columns
    ]
    return np.append(np.flatnonzero(np.any(differs, axis=0)) + 1, len(rows))


def _iter_pair_indices(
    author_ends: np.ndarray, is_low: np.ndarray, is_high: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices pairing each low-block row with the same author's later high-block rows."""
    lows = np.flatnonzero(is_low)
    highs = np.flatnonzero(is_high)
    ends = author_ends[np.searchsorted(author_ends, lows, "right")]
    starts = np.searchsorted(highs, lows, "right")
    counts = np.searchsorted(highs, ends) - starts
    splits = np.flatnonzero(np.diff(counts.cumsum() // _PAIRS_PER_BATCH)) + 1
    for left_idx, start, n in zip(
        *(np.split(column, splits) for column in (lows, starts, counts))
    ):
        yield np.repeat(left_idx, n), highs[
            np.arange(n.sum()) + np.repeat(start + n - n.cumsum(), n)
        ]
