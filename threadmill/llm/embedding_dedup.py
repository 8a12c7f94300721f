"""Near-duplicate vector detection with p-stable LSH (Datar et al., 2004) and cosine similarity.

For unit vectors, high cosine similarity means a small Euclidean distance. Each hash table quantizes
a few random Gaussian projections into intervals, and nearby vectors are likely to match on all
intervals in at least one table. Exact similarity is only computed for vectors that share a bucket.

Identical vectors are deduplicated first. The hash tables are built a few at a time, store only ids,
and retain only buckets with multiple members. Large buckets are split into tiles, which are
multiplied in separate tasks. Tasks return link counts and a spanning forest instead of all pairs.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.numbers import hash_bucket
from threadmill.llm.components import connected_components, min_per_component
from threadmill.operators.skew import lookup_join
from threadmill.session import with_settings
from threadmill.sources.scratch import materialize, create_snapshot

MIN_COSINE = 0.98

# Interval width, as a multiple of the maximum distance between near-duplicates.
_BUCKET_WIDTH = 5.0
# Projection inputs are quantized to this step, so their sums are exact and identical across tasks.
_QUANTIZATION_STEP = 2.0**-22
# A vector's bucket assignments across all tables can take more space than the vector itself.
_TABLES_PER_PASS = 12
# Every step is materialized, so its shuffle files are not needed afterwards.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class PStableLSH:
    """LSH with enough tables to find a pair at exactly ``min_cosine`` with probability ``recall``.

    Recall is higher for closer pairs. With 12 projections, about one in six million unrelated pairs
    collides in a given table. ``tile_rows`` limits task size and does not affect results.
    """

    min_cosine: float = MIN_COSINE
    recall: float = 0.99
    n_projections: int = 12
    tile_rows: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.min_cosine < 1 and 0 < self.recall < 1):
            raise ValueError("min_cosine and recall must lie strictly between 0 and 1")

    @property
    def n_tables(self) -> int:
        """Number of tables needed for ``recall``, given one projection's collision probability."""
        boundary_term = (
            math.sqrt(2 / math.pi)
            / _BUCKET_WIDTH
            * (1 - math.exp(-(_BUCKET_WIDTH**2) / 2))
        )
        collision_prob = math.erf(_BUCKET_WIDTH / math.sqrt(2)) - boundary_term
        return math.ceil(
            math.log1p(-self.recall) / math.log1p(-(collision_prob**self.n_projections))
        )

    def buckets(
        self, unit_vectors: np.ndarray, tables: slice = slice(None)
    ) -> np.ndarray:
        """Return each unit vector's 64-bit bucket id in each of the selected tables."""
        shifts, multipliers, directions = (
            param[tables] for param in _sample_hash_tables(self, unit_vectors.shape[1])
        )
        width = _BUCKET_WIDTH * math.sqrt(2 - 2 * self.min_cosine)
        intervals = np.floor(
            np.tensordot(_quantize(unit_vectors), directions, (1, 2)) / width + shifts
        )
        return (intervals.astype(np.int64) * multipliers).sum(axis=2)


def group_near_duplicate_embeddings(
    vectors: DataFrame, within: Sequence[str] = (), lsh: PStableLSH = PStableLSH()
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for every ``(vec_id, embedding)`` row.

    Two rows are linked if they match on the ``within`` columns, share a bucket, and have a cosine
    similarity of at least ``min_cosine`` in double precision. ``n_links`` counts a row's direct
    neighbors. ``component_id`` is the minimum id in its connected component, and rows with that id
    are marked ``kept``.

    A row has no links if its id or a ``within`` column is null, or if its vector is null, empty,
    zero or has a null or non-finite element. Vectors of different dimensions are never linked.
    Duplicate rows are linked to each other. Other columns are ignored, and empty input produces
    empty output.
    """
    embedding = F.col("embedding").cast("array<double>")
    blocking_key = F.struct(
        F.size(embedding).alias("length"), F.struct(F.lit(0), *within).alias("within")
    )
    dedup_key = F.struct(
        blocking_key.alias("scope"),
        *[
            F.xxhash64(F.lit(salt), embedding).alias(f"half_{salt}")
            for salt in range(2)
        ],
    )
    keyed_vectors = vectors.select(
        "vec_id",
        "embedding",
        F.when(_can_link(embedding, within), dedup_key).alias("identity"),
    )
    nodes = _deduplicate_vectors(
        with_settings(
            keyed_vectors.filter(F.isnotnull("identity")), _SHUFFLE_CLEANUP_CONF
        )
    )
    pass_starts = range(0, lsh.n_tables, _TABLES_PER_PASS)
    collisions_by_pass = [
        _find_bucket_collisions(nodes, lsh, first_table) for first_table in pass_starts
    ]
    assignments = _drop_duplicate_buckets(
        reduce(DataFrame.union, collisions_by_pass), lsh.tile_rows
    )
    matches = materialize(
        _compare_tile_pairs(_build_tile_pairs(assignments, nodes, lsh.tile_rows), lsh)
    )
    components = connected_components(matches.select("node", "leader").toDF("a", "b"))
    results = (
        nodes.join(
            matches.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        .join(min_per_component(nodes, components, "first_id"), "node", "left")
        .select(
            "identity",
            (F.coalesce("n_links", F.lit(0)) + F.col("n_rows") - 1).alias("n_links"),
            F.coalesce("least", "first_id").alias("least"),
        )
    )
    component_id = F.coalesce("least", "vec_id")
    linked_nodes = results.filter("n_links > 0")
    return lookup_join(
        keyed_vectors.drop("embedding"), linked_nodes, "identity", how="left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _can_link(embedding: Column, within: Sequence[str]) -> Column:
    is_valid = F.forall(embedding, lambda x: F.abs(x) < math.inf) & F.exists(
        embedding, lambda x: x != 0
    )
    for column in ("vec_id", *within):
        is_valid &= F.isnotnull(column)
    return is_valid


@lru_cache(maxsize=4)
def _sample_hash_tables(
    lsh: PStableLSH, dim: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample a shift, an odd bucket hash multiplier and a direction per table and projection."""
    rng = np.random.default_rng(lsh.seed)
    shape = lsh.n_tables, lsh.n_projections
    shifts = rng.random(shape)
    multipliers = rng.integers(-(2**63), 2**63, shape) | 1
    directions = np.moveaxis(rng.standard_normal((dim, *shape)), 0, -1)
    return shifts, multipliers, np.ascontiguousarray(_quantize(directions))


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Return one row per distinct vector, materialized so that its ``node`` id is stable."""
    distinct_vectors = vectors.groupBy("identity", "embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("n_rows")
    )
    return materialize(
        distinct_vectors.withColumn("node", F.monotonically_increasing_id())
    )


def _find_bucket_collisions(
    nodes: DataFrame, lsh: PStableLSH, first_table: int
) -> DataFrame:
    """Return ``(bucket, table, node, n_seats)`` for this pass's buckets with multiple nodes."""
    n_tables = min(_TABLES_PER_PASS, lsh.n_tables - first_table)

    @F.arrow_udf("array<bigint>")
    def compute_bucket_ids(embeddings: pa.Array) -> pa.Array:
        dims = pc.list_value_length(embeddings).to_numpy()
        bucket_ids = np.empty((len(dims), n_tables), np.int64)
        for dim in np.unique(dims):
            values = embeddings.filter(dims == dim).flatten().to_numpy()
            unit_vectors = _normalize_rows(values.reshape(-1, dim))
            bucket_ids[dims == dim] = lsh.buckets(
                unit_vectors, slice(first_table, first_table + n_tables)
            )
        offsets = np.arange(len(dims) + 1, dtype=np.int32) * n_tables
        return pa.ListArray.from_arrays(offsets, bucket_ids.ravel())

    hashed = create_snapshot(
        nodes.select(
            "node", "identity.scope", compute_bucket_ids("embedding").alias("names")
        )
    )
    exploded = hashed.rows.select(
        "node", "scope", F.posexplode("names").alias("place", "name")
    )
    assignments = exploded.select(
        F.xxhash64("scope", "name").alias("bucket"),
        (F.col("place") + first_table).alias("table"),
        "node",
    )
    bucket_sizes = assignments.groupBy("bucket").agg(F.count("*").alias("n_seats"))
    collisions = materialize(
        lookup_join(
            assignments, materialize(bucket_sizes.filter("n_seats > 1")), "bucket"
        )
    )
    hashed.folder.discard()
    return collisions


def _drop_duplicate_buckets(assignments: DataFrame, tile_rows: int) -> DataFrame:
    """Drop small buckets that have exactly the same members as a bucket in an earlier table."""
    is_small = F.col("n_seats") <= tile_rows
    members = F.sort_array(F.collect_list("node")).alias("members")
    small_buckets = (
        assignments.filter(is_small).groupBy("table", "bucket", "n_seats").agg(members)
    )
    distinct_buckets = small_buckets.groupBy("members").agg(
        F.min(F.struct("table", "bucket", "n_seats")).alias("at")
    )
    return assignments.filter(~is_small).unionByName(
        distinct_buckets.select("at.*", F.explode("members").alias("node"))
    )


def _build_tile_pairs(
    assignments: DataFrame, nodes: DataFrame, tile_rows: int
) -> DataFrame:
    """Return one row per pair of tiles in each bucket, with their members' vectors."""
    n_tiles = F.ceil(F.col("n_seats") / tile_rows).cast("int")
    with_vectors = assignments.join(
        nodes.select("node", "identity.scope", "n_rows", "embedding"), "node"
    )
    replicated = with_vectors.select(
        "*",
        hash_bucket(n_tiles, "node").alias("own"),
        F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("other"),
    )
    member = F.struct(
        "node", "n_rows", F.expr("own <= other").alias("is_left"), "embedding"
    )
    tile_pair = F.least("own", "other").alias("left"), F.greatest("own", "other").alias(
        "right"
    )
    return (
        replicated.groupBy("scope", "table", "bucket", *tile_pair)
        .agg(F.collect_list(member).alias("members"))
        .select("table", F.expr("left = right").alias("is_one_tile"), "members")
    )


def _compare_tile_pairs(tile_pairs: DataFrame, lsh: PStableLSH) -> DataFrame:
    """Return ``(node, n_links, leader)`` per tile pair; ``leader`` is the local component root."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].values
            node_ids, n_rows, is_left, embeddings = (
                field.to_numpy(zero_copy_only=False) for field in members.flatten()
            )
            n_links = np.zeros(len(node_ids), np.int64)
            roots = node_ids.copy()
            member_spans = pairwise(batch["members"].offsets.to_pylist())
            pairs = zip(
                member_spans,
                batch["table"].to_pylist(),
                batch["is_one_tile"].to_pylist(),
            )
            for (start, end), table, is_same_tile in pairs:
                pair_slice = slice(start, end)
                unit_vectors = _normalize_rows(np.stack(embeddings[pair_slice]))
                a, b = _find_similar_pairs(
                    unit_vectors, is_left[pair_slice], is_same_tile, lsh.min_cosine
                )
                if not len(a):
                    continue
                # Count each pair only in the first table where it collides.
                for bucket_ids in lsh.buckets(unit_vectors, slice(table)).T:
                    is_new = bucket_ids[a] != bucket_ids[b]
                    a, b = a[is_new], b[is_new]
                src = np.concatenate([a, b])
                dst = np.concatenate([b, a])
                np.add.at(n_links[pair_slice], src, n_rows[pair_slice][dst])
                roots[pair_slice] = node_ids[pair_slice][
                    _find_component_roots(src, dst, end - start)
                ]
            results = pa.record_batch(
                {"node": node_ids, "n_links": n_links, "leader": roots}
            )
            yield results.filter(n_links > 0)

    return tile_pairs.mapInArrow(
        compare_batches, "node bigint, n_links bigint, leader bigint"
    )


def _find_similar_pairs(
    unit_vectors: np.ndarray, is_left: np.ndarray, is_same_tile: bool, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    if is_same_tile:
        return np.triu(unit_vectors @ unit_vectors.T >= min_cosine, 1).nonzero()
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(~is_left)
    a, b = (unit_vectors[left] @ unit_vectors[right].T >= min_cosine).nonzero()
    return left[a], right[b]


def _find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the minimum node index in each node's connected component."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is exact, and keeps the squares from overflowing or underflowing.
    doubles = vectors.astype(np.float64)
    scaled = np.ldexp(doubles, -np.frexp(np.abs(doubles).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
