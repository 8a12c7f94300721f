"""Author clustering and similarity search on L2-normalized factor vectors."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.concurrency import map_concurrently
from threadmill.functions.vectors import is_nonzero, squared_distance, l2_normalize
from threadmill.operators.ordering import with_position
from threadmill.operators.vector_search import as_matrix
from threadmill.sources.scratch import Snapshot, materialize, create_snapshot

# Precise enough to separate distinct directions, while scalar multiples round to the same value.
_DIRECTION_DECIMALS = 12
_POINTS_PER_TASK = 500_000
_MIN_TASKS = 4


def normalize_author_features(authors: DataFrame) -> DataFrame:
    """L2-normalize ``features`` and return ``(author, direction)``, dropping zero vectors."""
    features = F.col("features")
    # Downstream work costs far more per row than the scan, so file splits would be too coarse.
    rebalanced = authors.filter(is_nonzero(features)).hint("rebalance")
    return rebalanced.select("author", l2_normalize(features).alias("direction"))


def cluster_authors(authors: DataFrame, k: int = 8, restarts: int = 4) -> DataFrame:
    """Return ``(author, segment, squared_distance)`` from the best of several seeded k-means runs.

    There are exactly ``k`` segments, unless there are fewer distinct directions.
    """
    rounded = F.transform(
        "direction", lambda value: F.round(value, _DIRECTION_DECIMALS)
    )
    normalized = materialize(
        normalize_author_features(authors).withColumn("direction", rounded)
    )
    points = create_snapshot(normalized.groupBy("direction").count())
    k = min(k, points.n_rows)
    normalized = normalized.withColumn("features", array_to_vector("direction"))
    if k > 1:
        labeled = _fit_best_k_means(points, k, restarts).transform(normalized)
    else:
        labeled = normalized.withColumn("segment", F.lit(0))
    while True:
        mean = vector_to_array(Summarizer.mean(F.col("features"))).alias("mean")
        centroids = create_snapshot(
            labeled.groupBy("segment").agg(mean), used=F.collect_set("segment")
        )
        distances = labeled.join(
            F.broadcast(centroids.rows), "segment"
        ).withColumn(  # at most k rows
            "squared_distance", squared_distance(F.col("direction"), F.col("mean"))
        )
        empty_segments = set(range(k)) - set(centroids.measures["used"])
        if not empty_segments:
            return distances.select("author", "segment", "squared_distance")
        # K-means can leave a segment empty. Fill it with the point farthest from its centroid.
        outlier = distances.agg(
            F.max(F.struct("squared_distance", "direction"))
        ).first()[0]
        new_segment = F.when(
            F.col("direction") == F.lit(outlier.direction), min(empty_segments)
        )
        labeled = labeled.withColumn("segment", new_segment.otherwise(F.col("segment")))


def _fit_best_k_means(points: Snapshot, k: int, restarts: int) -> KMeansModel:
    # Seeded initialization samples by position, so row order must depend only on the data.
    n_tasks = max(_MIN_TASKS, math.ceil(points.n_rows / _POINTS_PER_TASK))
    ordered = (
        points.rows.repartition(n_tasks, "direction")
        .sortWithinPartitions("direction")
        .select(array_to_vector("direction").alias("features"), "count")
        .persist()
    )

    def fit(seed: int) -> KMeansModel:
        params = {"k": k, "seed": seed, "maxIter": 100, "tol": 5e-3}
        return KMeans(weightCol="count", predictionCol="segment", **params).fit(ordered)

    try:
        models = map_concurrently(ordered.sparkSession, fit, range(restarts))
    finally:
        ordered.unpersist()
    # Compare costs as float32 so numerical noise between equivalent runs cannot change segment ids.
    return min(models, key=lambda model: np.float32(model.summary.trainingCost))


def similar_authors(
    authors: DataFrame, n: int = 5, n_curves: int = 6, block_size: int = 512
) -> DataFrame:
    """Find each author's ``n`` approximate nearest neighbors by cosine similarity.

    Returns ``(author, position, neighbor, similarity)``. Authors are sorted along several randomly
    rotated Z-order curves, which tend to keep similar vectors close together, and compared only
    within blocks of each curve. Blocks are split by row count, so duplicate vectors cannot cause
    skew.
    """

    def add_z_order_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = as_matrix(batch["direction"])
            for curve in range(n_curves):
                with_curve = batch.append_column(
                    "curve", pa.repeat(curve, batch.num_rows)
                )
                yield with_curve.append_column("place", _z_order(vectors, seed=curve))

    keyed_authors = normalize_author_features(authors).mapInArrow(
        add_z_order_keys,
        "author string, direction array<double>, curve long, place binary",
    )
    # Distribute the remainder across all blocks so that each has more than n authors.
    n_blocks = F.greatest(
        F.floor(F.col("group_total") / max(block_size, 2 * n + 2)), F.lit(1)
    )
    block = F.floor(F.col("position") / F.col("group_total") * n_blocks)
    candidates = (
        with_position(keyed_authors, ["place", "author"], ["curve"])
        .select("curve", block.alias("block"), "author", "direction")
        .groupBy("block", "curve")
        .applyInArrow(
            lambda table: _nearest_in_block(table, n),
            "author string, found array<struct<similarity: double, neighbor: string>>",
        )
    )
    # Merge and deduplicate each author's candidates: one list of n per curve.
    sorted_matches = F.sort_array(
        F.array_distinct(F.flatten(F.collect_list("found"))), asc=False
    )
    return (
        candidates.groupBy("author")
        .agg(F.slice(sorted_matches, 1, n).alias("nearest"))
        .select("author", F.posexplode("nearest").alias("position", "match"))
        .select("author", "position", "match.neighbor", "match.similarity")
    )


def _z_order(vectors: np.ndarray, seed: int) -> pa.Array:
    """Compute Z-order keys by randomly rotating unit vectors and interleaving coordinate bits."""
    count, rank = vectors.shape
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(rank, rank)))[0]
    quantized = np.clip((vectors @ rotation + 1) * 2**15, 0, 2**16 - 1).astype(">u2")
    bits = np.unpackbits(quantized.view(np.uint8), axis=1).reshape(count, rank, 16)
    keys = np.packbits(bits.transpose(0, 2, 1).reshape(count, -1), axis=1)
    key_array = pa.Array.from_buffers(
        pa.binary(2 * rank), count, [None, pa.py_buffer(keys.tobytes())]
    )
    return key_array.cast(pa.binary())


def _nearest_in_block(block: pa.Table, n: int) -> pa.Table:
    vectors = as_matrix(block["direction"])
    n = min(n, len(vectors) - 1)
    distances = -(vectors @ vectors.T)
    np.fill_diagonal(distances, np.inf)
    author_idx = np.repeat(np.arange(len(vectors)), n)
    neighbor_idx = np.argpartition(distances, n, axis=1)[:, :n].ravel()
    # Unlike the matrix product, this gives a pair exactly the same similarity in every block.
    similarity = (vectors[author_idx] * vectors[neighbor_idx]).sum(axis=1).clip(-1, 1)
    names = block["author"].combine_chunks()
    fields = {"similarity": similarity, "neighbor": names.take(neighbor_idx)}
    matches = pa.record_batch(fields).to_struct_array()
    matches_by_author = pa.ListArray.from_arrays(
        n * np.arange(len(vectors) + 1), matches
    )
    return pa.table({"author": names, "found": matches_by_author})
