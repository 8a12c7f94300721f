"""Versioned Parquet tables with atomic commits, so an interrupted write never affects readers.

Each commit writes a new numbered folder, which becomes visible only once it is marked complete.
Nothing is overwritten or deleted. Concurrent writers to the same path are not supported.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from threadmill.concurrency import map_concurrently
from threadmill.functions.numbers import hash_bucket
from threadmill.operators.skew import KeySalter
from threadmill.sizing import input_bytes
from threadmill.sources.filesystem import Location, generate_unique_name
from threadmill.sources.scratch import materialize, scratch_scope

# A version whose number is divisible by a power of this value compacts that many commits, ending
# with its own. The value is part of the storage format.
_FAN_IN = 8
# Config key for the target partition size of tables that have lookup columns.
BUCKET_BYTES_SETTING = "spark.threadmill.bucketBytes"
_DEFAULT_BUCKET_BYTES = 16 * 2**20
# Each version has n buckets, numbered from n to 2n - 1, where n is a power of two.
_BUCKET_COUNTS = [2**exponent for exponent in range(17)]
_BUCKET = "bucket"


def list_complete_versions(root: Location) -> dict[int, str]:
    """Return the paths of the complete versions under ``root``, keyed by number, oldest first."""
    names = root.complete_folders("v[0-9]*-*")
    return {int(name[1:].partition("-")[0]): f"{root.path}/{name}" for name in names}


def next_version(root: Location) -> int:
    """Return the next version number, starting from 0."""
    return max(list_complete_versions(root), default=-1) + 1


@contextmanager
def new_version(root: Location) -> Iterator[str]:
    """Yield the path for a new version, and commit it only if the block exits without an error."""
    folder = root / generate_unique_name(f"v{next_version(root):09d}")
    yield folder.path
    folder.mark_complete()


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and primary key. Rows are upserted by key, or appended if there is none.

    If ``looked_up_by`` is set, the table is hash-partitioned on those columns.
    """

    schema: str
    key: tuple[str, ...] = ()
    looked_up_by: tuple[str, ...] = ()


class TableStore:
    """A set of tables in one folder, updated together in atomic commits.

    A commit writes only the changed rows, so its cost does not grow with table size. Every 8th
    version also compacts the previous 7, every 64th the previous 63, and so on. This keeps both
    read and write amplification logarithmic in the number of commits.
    """

    def __init__(self, spark: SparkSession, path: str, tables: Mapping[str, TableSpec]):
        self.spark = spark
        self.path = path
        self._root = Location(spark, path)
        self._tables = tables

    def next_version(self) -> int:
        """Return the next version number, which equals the number of commits so far."""
        return next_version(self._root)

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table. Later commits do not affect the result."""
        return self._combine(name, self._scans(name, self._folders_since(0)))

    def lookup(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match ``keys_df`` on the table's lookup columns.

        ``keys_df`` must be materialized. Partitions that cannot contain a match are pruned, and
        only matching rows are compared with later versions.
        """
        join_keys = self._tables[name].looked_up_by
        scans = self._scans_for(name, keys_df)
        salter = KeySalter(reduce(DataFrame.union, scans), *join_keys)
        distinct_keys_df = keys_df.select(*join_keys).distinct()
        matches = [
            salter.join(scan, distinct_keys_df, "left_semi").to(scan.schema)
            for scan in scans
        ]
        return self._combine(name, matches)

    def partitions_for(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return the candidate rows for :meth:`lookup`, for callers that do their own join.

        If the table has a primary key, rows that do not match ``keys_df`` may be stale.
        """
        return self._combine(name, self._scans_for(name, keys_df))

    def create(self, initial_data: Mapping[str, DataFrame]) -> None:
        """Write the initial commit, or raise ``FileExistsError`` if one already exists."""
        if self.next_version():
            raise FileExistsError(f"{self.path} already holds tables")
        self.commit(initial_data)

    def commit(self, changes: Mapping[str, DataFrame]) -> None:
        """Upsert or append rows, unique by key, to each table. Missing columns become null."""
        folders_to_compact = self._folders_since(_get_first_commit(self.next_version()))
        with scratch_scope(self.spark), new_version(self._root) as folder:

            def write_table(name: str) -> None:
                empty_df = self._scan(name, [])
                df = changes.get(name, empty_df).to(empty_df.schema)
                if folders_to_compact:
                    df = materialize(df, reader=self.spark)
                    existing_df = self._combine(
                        name, self._scans(name, folders_to_compact)
                    )
                    df = self._outlasting(name, existing_df, df).union(df)
                self._writer(name, df).parquet(f"{folder}/{name}")

            map_concurrently(self.spark, write_table, list(self._tables))

    def _folders_since(self, first_commit: int) -> list[str]:
        """Return the version folders covering ``first_commit`` and later commits, oldest first."""
        versions = list_complete_versions(self._root)
        folders, version = [], max(versions, default=-1)
        while version >= first_commit:
            folders.insert(0, versions[version])
            version = _get_first_commit(version) - 1
        return folders

    def _writer(self, name: str, df: DataFrame) -> DataFrameWriter:
        if not (lookup_columns := self._tables[name].looked_up_by):
            return df.write
        n_buckets = self._bucket_count(df)
        if n_buckets == 1:
            return df.withColumn(_BUCKET, F.lit(1)).write.partitionBy(_BUCKET)
        bucketed_df = df.withColumn(
            _BUCKET, n_buckets + hash_bucket(n_buckets, *lookup_columns)
        )
        return bucketed_df.hint("rebalance", _BUCKET).write.partitionBy(_BUCKET)

    def _bucket_count(self, df: DataFrame) -> int:
        bucket_bytes = int(
            self.spark.conf.get(BUCKET_BYTES_SETTING, None) or _DEFAULT_BUCKET_BYTES
        )
        min_buckets = input_bytes(df) / bucket_bytes
        return next((n for n in _BUCKET_COUNTS if n >= min_buckets), _BUCKET_COUNTS[-1])

    def _scans_for(self, name: str, keys_df: DataFrame) -> list[DataFrame]:
        """Return one scan per version, pruned to the partitions that may contain the given keys."""
        lookup_columns = self._tables[name].looked_up_by
        folders = self._folders_since(0)
        scans = self._scans(name, folders)
        if self._bucket_count(reduce(DataFrame.union, scans)) == 1:
            return scans
        hashes = (
            keys_df.select(hash_bucket(_BUCKET_COUNTS[-1], *lookup_columns))
            .distinct()
            .collect()
        )
        # Bucket 0 never exists; it is a placeholder that keeps the IN list non-empty.
        buckets = {
            0,
            *(n + key_hash % n for (key_hash,) in hashes for n in _BUCKET_COUNTS),
        }
        # A long IN list slows down query planning, so drop buckets that exist in no version.
        files = "\n".join(file for scan in scans for file in scan.inputFiles())
        buckets &= {0, *map(int, re.findall(rf"/{_BUCKET}=(\d+)/", files))}
        return self._scans(
            name, folders, f"{_BUCKET} IN ({', '.join(map(str, buckets))})"
        )

    def _scans(
        self, name: str, folders: Sequence[str], predicate: str = "true"
    ) -> list[DataFrame]:
        return [self._scan(name, [folder], predicate) for folder in folders] or [
            self._scan(name, [])
        ]

    def _combine(self, name: str, scans: Sequence[DataFrame]) -> DataFrame:
        retained_dfs = [
            self._outlasting(name, scan, reduce(DataFrame.union, scans[next_index:]))
            for next_index, scan in enumerate(scans[:-1], start=1)
        ]
        return reduce(DataFrame.union, retained_dfs, scans[-1])

    def _outlasting(self, name: str, df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` not superseded by a row with the same key in ``updates_df``."""
        key = self._tables[name].key
        conditions = [
            F.col(f"old.{column}").eqNullSafe(F.col(f"new.{column}")) for column in key
        ]
        return (
            df.alias("old").join(updates_df.alias("new"), conditions, "left_anti")
            if key
            else df
        )

    def _scan(
        self, name: str, folders: Sequence[str], predicate: str = "true"
    ) -> DataFrame:
        reader = self.spark.read.schema(f"{self._tables[name].schema}, {_BUCKET} int")
        df = reader.parquet(*[f"{folder}/{name}" for folder in folders])
        return df.filter(predicate).drop(_BUCKET)


def _get_first_commit(version: int) -> int:
    n_commits = 1
    while version and version % (n_commits * _FAN_IN) == 0:
        n_commits *= _FAN_IN
    return version - n_commits + 1
