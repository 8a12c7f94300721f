"""Salted joins for skewed data, where one parent, thread, author or community has most rows.

Adaptive query execution splits a skewed join only when both inputs come directly from a shuffle
and nothing downstream reuses the partitioning. Salting has neither restriction.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.numbers import hash_bucket
from threadmill.sizing import (
    is_broadcastable,
    estimate_size_bytes,
    get_shuffle_partitions,
    estimate_partition_count,
)

# Row count threshold at which a join key is salted across multiple tasks.
HOT_KEY_SETTING = "spark.threadmill.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 100_000
_SAMPLED_ROWS_PER_HOT_KEY = 200
# Assumed minimum stored row size, used to skip sampling tables too small to contain a hot key.
_MIN_BYTES_PER_ROW = 8
_SHARDS_PER_PARTITION = 4


@dataclass(frozen=True)
class PartitionedCache:
    """A cached DataFrame with an inner join function that shuffles only the other side."""

    rows: DataFrame
    join: Callable[[DataFrame], DataFrame]


class KeySalter:
    """Salts the hot join keys of a materialized table; other keys join as usual.

    Hot keys are detected by sampling once, when a join first needs them. The sample affects only
    partitioning, never the join result.
    """

    def __init__(self, stored: DataFrame, *on: str):
        self._stored = stored
        self._on = list(on)

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Compute ``df.join(lookup, on, how)``, where ``df`` derives from the ``stored`` table."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a {how!r} join would repeat the replicated rows")
        if is_broadcastable(lookup):
            return df.join(lookup, self._on, how)
        return self._join_spread(self._spread(df), lookup, how)

    @contextmanager
    def pinned(self) -> Iterator[PartitionedCache]:
        """Partition, sort and cache the materialized table once for repeated joins."""
        cached = (
            self._spread(self._stored)
            .repartition(estimate_partition_count(self._stored), *self._join_columns)
            .sortWithinPartitions(*self._join_columns)
            .persist()
        )
        try:
            yield PartitionedCache(
                cached.drop("_shard"), partial(self._join_spread, cached)
            )
        finally:
            cached.unpersist()

    def _spread(self, df: DataFrame) -> DataFrame:
        """Salt each row by assigning it to one of its key's shards."""
        if self._hot_keys is None:
            return df
        # Hash only materialized columns so that the salt is deterministic across task retries.
        hash_columns = [
            column for column in df.columns if column in self._stored.columns
        ]
        salt = hash_bucket(F.col("_n_shards"), *hash_columns).cast("long")
        return self._with_n_shards(df).select(*df.columns, salt.alias("_shard"))

    def _join_spread(
        self, salted: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Replicate each lookup row to every shard of its key, then join on key and salt."""
        if self._hot_keys is None:
            return salted.join(lookup, self._on, how)
        salt = F.explode(F.sequence(F.lit(0), F.col("_n_shards") - 1))
        replicated = self._with_n_shards(lookup).select(
            *lookup.columns, salt.alias("_shard")
        )
        return salted.join(replicated, self._join_columns, how).drop("_shard")

    def _with_n_shards(self, df: DataFrame) -> DataFrame:
        joined = df.join(
            F.broadcast(self._hot_keys), self._key_hash == F.col("_hot_key"), "left"
        )
        return joined.fillna({"_n_shards": 1})

    @property
    def _join_columns(self) -> list[str]:
        return self._on if self._hot_keys is None else [*self._on, "_shard"]

    @cached_property
    def _key_hash(self) -> Column:
        """The join key hash, using the materialized table's column types on both sides.

        The cast is needed because equal numbers of different types hash differently.
        """
        schema = self._stored.schema
        return F.xxhash64(
            *[F.col(name).cast(schema[name].dataType) for name in self._on]
        )

    @cached_property
    def _hot_keys(self) -> DataFrame | None:
        """The hash and shard count of each hot key: at most a few rows per shuffle partition."""
        spark = self._stored.sparkSession
        hot_key_rows = int(
            spark.conf.get(HOT_KEY_SETTING, None) or _DEFAULT_HOT_KEY_ROWS
        )
        if estimate_size_bytes(self._stored) < hot_key_rows * _MIN_BYTES_PER_ROW:
            return None
        sample_threshold = min(_SAMPLED_ROWS_PER_HOT_KEY, hot_key_rows)
        total_shards = _SHARDS_PER_PARTITION * get_shuffle_partitions(spark)
        # Any key outside the top total_shards has less than one shard's worth of rows.
        hot_key_counts = (
            self._stored.select(self._key_hash.alias("key"))
            .sample(sample_threshold / hot_key_rows, seed=0)
            .groupBy("key")
            .agg(F.count("*").alias("n"))
            .filter(F.col("n") > sample_threshold)
            .orderBy(F.desc("n"))
            .take(total_shards)
        )
        if not hot_key_counts:
            return None
        total_rows = sum(row.n for row in hot_key_counts)
        shard_counts = {
            "_hot_key": [row.key for row in hot_key_counts],
            "_n_shards": [
                math.ceil(total_shards * row.n / total_rows) for row in hot_key_counts
            ],
        }
        return spark.createDataFrame(pa.table(shard_counts))


def lookup_join(
    df: DataFrame, lookup: DataFrame, *on: str, how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    Sampling may scan the join keys of ``df`` an extra time, so pass a materialized table.
    """
    return KeySalter(df, *on).join(df, lookup, how)
