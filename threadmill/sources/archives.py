"""Archives of raw dump lines, stored as gzip files in ``column=value`` partitions."""

import gzip
import io
import posixpath
from collections.abc import Collection, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadmill.sources.dumps import LINE_SCHEMA
from threadmill.sources.filesystem import (
    Location,
    TemporaryFolder,
    generate_unique_name,
)

# Spark's readers skip folders whose names start with an underscore.
_STAGING = "_staging"
_UNFINISHED = "_unfinished"
_RETIRED = "_replaced"
# Subfolder of a compacted partition, with one marker folder per partition that it replaces.
_REPLACES = "_replaces"
_PUBLISHING_THREADS = 8
# Limits part file size, since the concatenating task loads one whole part into memory at a time.
_LINES_PER_PART = 100_000
# Header prefix of every part file: gzip magic number and compression method, zero flags and mtime.
_PART_START = b"\x1f\x8b\x08\x00\x00\x00\x00\x00"
_UNPACKED_BATCH_BYTES = 2 * 2**20


def line_checksum() -> Column:
    """Return an order-independent aggregate checksum of the ``line`` column."""
    return F.sum(F.xxhash64("line").cast("decimal(28,0)")).alias("checksum")


class Archive:
    """An archive of write-once partitions, each committed with a completion marker.

    ``layout`` declares the partition columns as DDL, such as ``"source string, year int"``.
    """

    def __init__(self, spark: SparkSession, path: str, layout: str = "year int"):
        self._root = Location(spark, path)
        self._layout = layout
        self._levels = StructType.fromDDL(layout).fieldNames()

    def is_complete(self, **partition_spec: object) -> bool:
        """Return whether a partition is complete, given a value for each partition column."""
        return bool(self._root.complete_folders(self._folder(**partition_spec)))

    def require_absent(self, **partition_spec: object) -> None:
        """Raise ``FileExistsError`` if the partition exists, even if it is incomplete."""
        (self._root / self._folder(**partition_spec)).require_absent()

    def mark_empty(self, **partition_spec: object) -> None:
        """Commit an empty partition, unless the partition is already complete."""
        if not self.is_complete(**partition_spec):
            self._vacate(self._folder(**partition_spec)).mark_complete()

    def add(self, lines: DataFrame) -> None:
        """Archive lines in one parallel pass, skipping partitions that are already complete."""
        with self._staging() as staging:
            writer = lines.select(*self._levels, "line").write.partitionBy(
                *self._levels
            )
            writer.text(staging.path, compression="gzip")
            replaced = self._replaced(self._folder())

            def publish_partition(partition: str) -> None:
                if partition not in replaced and not self._root.complete_folders(
                    partition
                ):
                    target = self._vacate(partition)
                    (staging / partition).move_to(target)
                    target.mark_complete()

            # Publish concurrently, since each move takes several slow file system round trips.
            with ThreadPoolExecutor(_PUBLISHING_THREADS) as pool:
                list(pool.map(publish_partition, staging.glob(self._folder())))

    def add_single_file(
        self, lines: DataFrame, file_name: str, **partition_spec: object
    ) -> None:
        """Archive lines as a single file in a new partition.

        Concatenated gzip files form a valid gzip file, so compression runs on all executors. The
        part files are merged with the file system's native concat if it has one. Otherwise a single
        task concatenates them without decompressing.
        """
        with self._staging() as staging:
            writer = lines.select("line").write.option(
                "maxRecordsPerFile", _LINES_PER_PART
            )
            writer.text(staging.path, compression="gzip")
            output_file, *other_parts = parts = [
                staging / name for name in staging.glob("part-*")
            ]
            if other_parts and staging.can_concatenate():
                output_file = staging / file_name
                output_file.concatenate(parts)
            elif other_parts:
                output_file = _concat_gzip_parts(staging)
            staged_partition = staging / "finished"
            output_file.move_to(staged_partition / file_name)
            staged_partition.mark_complete()
            staged_partition.move_to(self._root / self._folder(**partition_spec))

    def read(self, years: Collection[int] | None = None) -> DataFrame:
        """Read lines and partition columns from complete partitions, pruning by ``years``."""
        patterns = [
            self._folder(year=year) for year in (["*"] if years is None else set(years))
        ]
        return self._read(
            [path for pattern in patterns for path in self._current(pattern)]
        )

    def data_files(self, year: int) -> list[str]:
        """List the active gzip files for a year, relative to the archive root."""
        pattern = self._folder(year=year)
        active_partitions = set(self._current(pattern))
        files = self._root.glob(f"{pattern}/*.gz")
        return [file for file in files if posixpath.dirname(file) in active_partitions]

    def merge_year(self, year: int) -> None:
        """Compact a year into one file. The layout must be ``year`` followed by one other column.

        The new file is read back in parallel and validated against the originals. Its partition
        records the partitions it replaces, so a single rename both publishes it and hides them from
        :meth:`read`.
        """
        if self._levels[:-1] != ["year"]:
            raise ValueError(f"cannot merge the folders of the layout {self._layout!r}")
        partitions = self._current(self._folder(year=year))
        lines = self._read(partitions)
        partition_spec = {
            "year": year,
            self._levels[-1]: generate_unique_name("merged"),
        }
        with self._staging() as staging:
            staging_archive = Archive(staging.spark, staging.path, self._layout)
            staging_archive.add_single_file(lines, "unverified", **partition_spec)
            compacted = staging / self._folder(**partition_spec)
            if not _file_matches_lines(compacted / "unverified", lines):
                raise OSError(
                    f"the merged file of {year} differs from the files it should replace"
                )
            (compacted / "unverified").move_to(compacted / f"{year}.jsonl.gz")
            for partition in {*partitions, *self._replaced(self._folder(year=year))}:
                (compacted / _REPLACES / posixpath.basename(partition)).mark_complete()
            compacted.move_to(self._root / self._folder(**partition_spec))

    def retire_replaced(self, year: int) -> None:
        """Move a year's superseded partitions to ``_replaced``. Deletion is left to the owner."""
        pattern = self._folder(year=year)
        for partition in self._replaced(pattern).intersection(self._root.glob(pattern)):
            (self._root / partition).move_to(self._root / _RETIRED / partition)

    def _current(self, pattern: str) -> list[str]:
        return sorted(
            set(self._root.complete_folders(pattern)) - self._replaced(pattern)
        )

    def _replaced(self, pattern: str) -> set[str]:
        markers = self._root.complete_folders(f"{pattern}/{_REPLACES}/*")
        return {
            f"{parent}/{name}"
            for parent, _, _, name in (path.rsplit("/", 3) for path in markers)
        }

    def _read(self, partitions: Sequence[str]) -> DataFrame:
        spark = self._root.spark
        schema = f"{self._layout}, {LINE_SCHEMA}"
        if not any(self._root.has(f"{partition}/*.gz") for partition in partitions):
            return spark.createDataFrame([], schema)
        reader = spark.read.schema(schema).option("basePath", self._root.path)
        lines = reader.text(
            [f"{self._root.path}/{partition}" for partition in partitions]
        )
        # Partition paths do not distinguish an empty string from null.
        return lines.select(*self._levels, "line").fillna("", self._levels)

    def _folder(self, **partition_spec: object) -> str:
        return "/".join(
            f"{column}={partition_spec.get(column, '*')}" for column in self._levels
        )

    def _staging(self) -> TemporaryFolder:
        return TemporaryFolder(self._root.spark, self._root.path, _STAGING)

    def _vacate(self, partition: str) -> Location:
        """Clear a partition path, quarantining any output of an interrupted job for inspection."""
        target = self._root / partition
        if target.exists():
            target.move_to(
                self._root / f"{generate_unique_name(_UNFINISHED)}/{partition}"
            )
        return target


def _checksum(lines: DataFrame) -> Row:
    """Return the row count, total bytes and order-independent checksum, including duplicates."""
    return lines.agg(
        F.count("*"), F.sum(F.octet_length("line")), line_checksum()
    ).first()


def _file_matches_lines(file: Location, lines: DataFrame) -> bool:
    """Return whether a file of concatenated gzip parts contains exactly the given lines.

    The file name must not end in ``.gz``, so that Spark can split it into byte ranges. Each task
    decompresses the parts that start in its range. A corrupt or truncated part fails the job.
    """

    def decompress_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for payload in (value.as_py() for batch in batches for value in batch["value"]):
            if not payload:
                yield pa.record_batch({"line": pa.nulls(1, pa.binary())})
                continue
            with gzip.open(io.BytesIO(_PART_START + payload)) as part:
                while chunk := part.read(_UNPACKED_BATCH_BYTES) + part.readline():
                    yield pa.record_batch(
                        {"line": pa.array(chunk.splitlines(), pa.binary())}
                    )

    reader = file.spark.read.option("encoding", "ISO-8859-1")
    parts_df = reader.text(file.path, lineSep=_PART_START.decode("ISO-8859-1"))
    actual_df = parts_df.select(F.col("value").cast("binary")).mapInArrow(
        decompress_parts, "line binary"
    )
    # A valid file has exactly one empty record, before the first header, which is emitted as null.
    expected_df = lines.select("line").union(file.spark.sql("SELECT string(NULL)"))
    return _checksum(actual_df.select(F.col("line").cast("string"))) == _checksum(
        expected_df
    )


def _concat_gzip_parts(folder: Location) -> Location:
    """Concatenate the folder's gzip part files on an executor and return the output file.

    The text writer always appends a separator to each row. To keep the output valid, each part is
    followed by an empty gzip member whose trailing zero byte serves as that separator.
    """
    empty_member = gzip.compress(b"", mtime=0)
    parts_df = folder.spark.read.option("pathGlobFilter", "part-*").load(
        folder.path, "binaryFile"
    )
    padded_df = parts_df.select(
        F.concat("content", F.lit(empty_member[:-1])).cast("string")
    )
    output_folder = folder / "joined"
    writer = padded_df.coalesce(1).write.option("maxRecordsPerFile", 0)
    writer.text(
        output_folder.path, compression="none", lineSep=empty_member[-1:].decode()
    )
    (file_name,) = output_folder.glob("part-*")
    return output_folder / file_name
