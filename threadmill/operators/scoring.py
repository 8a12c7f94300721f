"""Top-N maximum inner product search between two tables of feature vectors.

The cross join is never materialized. Tasks multiply blocks of vectors and emit only the top
matches. A catalog within the size limit is broadcast. A larger one is partitioned, and the top
matches from each partition are merged. For approximate search, partitioning depends only on the
catalog, and only a single-partition catalog is broadcast, so both strategies return the same rows.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from threadmill.functions.numbers import hash_bucket
from threadmill.operators.ordering import top_per_group
from threadmill.operators.skew import lookup_join
from threadmill.operators.vector_search import ExactSearch, as_matrix
from threadmill.sizing import get_core_count, estimate_partition_count
from threadmill.sources.scratch import materialize, create_snapshot

MAX_BROADCAST_ITEMS = 100_000
TILE_ROWS = 50_000


@dataclass(frozen=True)
class Catalog:
    """Items with a name column and ``features``, broadcast once if within the size limit."""

    rows: DataFrame
    head: pa.Table
    shared: Broadcast | None

    @classmethod
    def prepare(
        cls, df: DataFrame, max_broadcast_items: int = MAX_BROADCAST_ITEMS
    ) -> "Catalog":
        """Build a catalog for reuse across searches, broadcasting it if it is small enough."""
        head = df.limit(max_broadcast_items + 1).toArrow()
        is_small = head.num_rows <= max_broadcast_items
        return cls(
            df, head, df.sparkSession.sparkContext.broadcast(head) if is_small else None
        )


def rank_top_items(
    queries: DataFrame,
    catalog: DataFrame | Catalog,
    n: int | Column,
    exclude: DataFrame | None = None,
    search: type[ExactSearch] = ExactSearch,
    max_broadcast_items: int = MAX_BROADCAST_ITEMS,
) -> DataFrame:
    """Return the ``n`` highest-scoring catalog items per query, or all if there are fewer.

    ``queries`` has ``features`` and other columns that together identify a query. ``catalog``
    has a name column and ``features``. ``exclude`` lists distinct pairs of query key and item
    name to filter out; these do not count toward ``n``.

    In the result, ``matches`` replaces the features: an array of each item's name and ``score``,
    sorted by descending score with ties broken by name. Queries with ``n < 1`` are dropped.
    """
    if not isinstance(catalog, Catalog):
        catalog = Catalog.prepare(catalog, max_broadcast_items)
    (item_col,) = catalog.rows.drop("features").columns
    match_type = (
        catalog.rows.select(item_col).schema.toNullable().add("score", "double")
    )
    schema = (
        queries.drop("features")
        .schema.toNullable()
        .add("matches", ArrayType(match_type))
    )
    ranker = _Ranker(item_col, search, schema)
    valid_queries = queries.withColumn("_n", F.lit(n).cast("long")).where(
        F.col("_n") > 0
    )

    if not catalog.head.num_rows:
        return valid_queries.withColumn("matches", F.array()).to(schema)
    if catalog.shared and (search.IS_EXACT or catalog.head.num_rows <= TILE_ROWS):
        return _rank_against_broadcast(valid_queries, catalog, exclude, ranker)
    partial_rankings = _rank_in_tiles(valid_queries, catalog.rows, exclude, ranker)
    return _merge_partial_rankings(partial_rankings, item_col, n)


def explode_matches(rankings: DataFrame) -> DataFrame:
    """Return one row per match: query columns, zero-based ``position``, item and ``score``."""
    query_cols = rankings.drop("matches").columns
    exploded = rankings.select(
        *query_cols, F.posexplode("matches").alias("position", "match")
    )
    return exploded.select(*query_cols, "position", "match.*")


@dataclass(frozen=True)
class _Ranker:
    """Executor-side ranking of a catalog, or one catalog partition, for batches of queries."""

    item: str
    search: type[ExactSearch]
    schema: StructType

    def rank(
        self, batches: Iterable[pa.RecordBatch], items: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        items = items.sort_by(self.item)
        names = items[self.item].combine_chunks()
        index = self.search(as_matrix(items["features"]))
        for input_batch in batches:
            for start in range(0, input_batch.num_rows, index.batch_rows):
                batch = input_batch.slice(start, index.batch_rows)
                query_idx, item_idx, scores = _select_top_pairs(batch, names, index)
                top_items = pa.record_batch(
                    {self.item: names.take(item_idx), "score": scores}
                )
                offsets = np.searchsorted(query_idx, np.arange(batch.num_rows + 1))
                matches = pa.ListArray.from_arrays(offsets, top_items.to_struct_array())
                yield batch.append_column("matches", matches).select(self.schema.names)

    def rank_tile(self, queries: pa.Table, items: pa.Table) -> pa.Table:
        if not (queries.num_rows and items.num_rows):
            return to_arrow_schema(self.schema).empty_table()
        return pa.Table.from_batches(self.rank(queries.to_batches(), items))


def _rank_against_broadcast(
    queries: DataFrame, catalog: Catalog, exclude: DataFrame | None, ranker: _Ranker
) -> DataFrame:
    spark = queries.sparkSession
    item_col = ranker.item
    # Scoring a row costs far more than reading it, so size-based input splits are too coarse.
    queries = queries.repartition(
        estimate_partition_count(queries), *queries.drop("features", "_n").columns
    )
    if exclude is not None:
        # Filtering to catalog items keeps each query's exclusion list within the broadcast limit.
        names = spark.createDataFrame(catalog.head.select([item_col]))
        queries = _with_excluded(
            queries, exclude.join(F.broadcast(names), item_col), item_col
        )
    items_bc = catalog.shared
    return queries.mapInArrow(
        lambda batches: ranker.rank(batches, items_bc.value), ranker.schema
    )


def _rank_in_tiles(
    queries: DataFrame, catalog: DataFrame, exclude: DataFrame | None, ranker: _Ranker
) -> DataFrame:
    """Rank items per query and catalog partition. A task holds one query group and partition."""
    query_snapshot = create_snapshot(queries)
    item_snapshot = create_snapshot(catalog)
    n_groups = max(1, math.ceil(query_snapshot.n_rows / TILE_ROWS))
    n_parts = math.ceil(item_snapshot.n_rows / TILE_ROWS)
    if ranker.search.IS_EXACT:
        n_tasks = min(get_core_count(queries.sparkSession), item_snapshot.n_rows)
        n_parts = max(n_parts, math.ceil(n_tasks / n_groups))

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    group_id = hash_bucket(n_groups, *queries.columns)
    part_id = hash_bucket(n_parts, ranker.item)
    left = query_snapshot.rows.withColumns(
        {"_group": group_id, "_part": explode_range(n_parts)}
    )
    right = item_snapshot.rows.withColumns(
        {"_group": explode_range(n_groups), "_part": part_id}
    )
    if exclude is not None:
        # Filtering to catalog items bounds each exclusion list by the partition size.
        excluded = lookup_join(
            materialize(exclude), item_snapshot.rows, ranker.item, how="left_semi"
        )
        left = _with_excluded(left, excluded.withColumn("_part", part_id), ranker.item)
    tiles = left.groupBy("_group", "_part").cogroup(right.groupBy("_group", "_part"))
    return tiles.applyInArrow(
        lambda group, items: ranker.rank_tile(group, items), ranker.schema
    )


def _merge_partial_rankings(
    rankings: DataFrame, item_col: str, n: int | Column
) -> DataFrame:
    keys = rankings.drop("matches").columns
    candidates = rankings.select(*keys, F.inline_outer("matches"))
    top_n = top_per_group(candidates, keys, [F.desc("score"), item_col], n)
    match = F.struct(item_col, "score").alias("match")
    entry = F.when(F.isnotnull("score"), F.struct("position", match))
    return top_n.groupBy(*keys).agg(
        F.sort_array(F.collect_list(entry))["match"].alias("matches")
    )


def _with_excluded(queries: DataFrame, exclude: DataFrame, item_col: str) -> DataFrame:
    join_keys = exclude.drop(item_col).columns
    exclusion_lists = exclude.groupBy(*join_keys).agg(
        F.collect_list(item_col).alias("_excluded")
    )
    return queries.join(exclusion_lists, join_keys, "left")


def _select_top_pairs(
    batch: pa.RecordBatch, names: pa.Array, index: ExactSearch
) -> tuple[np.ndarray, ...]:
    """Return query index, item index and score of the top pairs, by query then descending score."""
    vectors = as_matrix(batch["features"])
    n = np.asarray(batch["_n"])
    n_excluded = np.zeros_like(n)
    excluded_idx = np.empty(0, dtype=n.dtype)
    if "_excluded" in batch.column_names:
        n_excluded = np.asarray(pc.list_value_length(batch["_excluded"]).fill_null(0))
        excluded_idx = np.asarray(
            pc.index_in(pc.list_flatten(batch["_excluded"]), value_set=names)
        )
    excluded_pairs = (
        np.repeat(np.arange(len(n)), n_excluded) * len(names) + excluded_idx
    )

    query_idx, item_idx = index.shortlist(
        vectors, np.minimum(n + n_excluded, len(names))
    )
    is_allowed = ~np.isin(query_idx * len(names) + item_idx, excluded_pairs)
    query_idx = query_idx[is_allowed]
    item_idx = item_idx[is_allowed]
    # A matrix product may sum in any order. Recompute scores in a fixed order to keep ties exact.
    scores = sum(
        (vectors[query_idx] * index.items[item_idx]).T, np.zeros(len(query_idx))
    )

    order = np.lexsort((item_idx, -scores, query_idx))
    query_idx = query_idx[order]
    item_idx = item_idx[order]
    scores = scores[order]
    is_top_n = (
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < n[query_idx]
    )
    return query_idx[is_top_n], item_idx[is_top_n], scores[is_top_n]
