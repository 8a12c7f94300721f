"""Split dumps into compressed yearly archives, preserving each line verbatim.

Lines are partitioned by the UTC year of their ``created_utc``, regardless of source file. An
archive is itself a dump, so every other job can read it.
"""

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.concurrency import map_concurrently
from threadmill.functions.numbers import hash_bucket
from threadmill.operators.decoding import with_created_time, filter_lines_by_year
from threadmill.operators.skew import lookup_join
from threadmill.sources.archives import Archive, line_checksum
from threadmill.sources.dumps import Paths, read_dump
from threadmill.sources.scratch import Snapshot, scratch_scope, create_snapshot
from threadmill.sources.versions import TableSpec, TableStore

log = logging.getLogger(__name__)

# Defaults for single-year extraction and multi-year archiving.
DEFAULT_YEAR = 2006
ARCHIVE_YEARS = range(2006, 2016)
DELIVERY_PARTITION_SCHEMA = "year int, dump_file string"

_LEDGER_TABLES = {
    "files": TableSpec(
        "dump_file string, n_lines bigint, checksum decimal(38,0), is_archived boolean",
        ("dump_file",),
    )
}
# Duplicate lines compress to almost nothing, so split files by line count, not shuffle size.
_LINES_PER_TASK = 1_000_000


def archive_year(
    spark: SparkSession, input_path: Paths, output_path: str, year: int = DEFAULT_YEAR
) -> int:
    """Write one year's lines to ``year=<year>/<year>.jsonl.gz``; fail if that partition exists.

    Returns the number of lines without a valid timestamp.
    """
    archive = Archive(spark, output_path)
    archive.require_absent(year=year)
    is_undated = F.isnull("created_utc")
    lines = with_created_time(read_dump(spark, input_path)).filter(
        is_undated | (F.col("year") == year)
    )
    with scratch_scope(spark):
        # Keep lines without a timestamp as nulls so that they can be counted.
        snapshot = create_snapshot(
            lines.select(F.when(~is_undated, F.col("line")).alias("line")),
            n_undated=F.count_if(F.isnull("line")),
        )
        archive.add_single_file(snapshot.rows.dropna(), f"{year}.jsonl.gz", year=year)
    log.info("%d lines had no usable time", snapshot.measures["n_undated"])
    return snapshot.measures["n_undated"]


def archive_years(
    spark: SparkSession,
    input_paths: Mapping[str, Paths],
    output_path: str,
    years: Collection[int] = ARCHIVE_YEARS,
) -> Archive:
    """Archive each named dump under ``source=<name>/year=<year>``, in one pass per dump.

    Safe to rerun after an interruption: complete years are skipped and incomplete ones rewritten.
    """
    archive = Archive(spark, output_path, "source string, year int")
    for source, path in input_paths.items():
        missing = [
            year for year in years if not archive.is_complete(source=source, year=year)
        ]
        log.info("%s: %d of %d years left to archive", source, len(missing), len(years))
        if missing:
            lines = filter_lines_by_year(read_dump(spark, path), missing)
            archive.add(lines.withColumn("source", F.lit(source)))
        for year in missing:
            archive.mark_empty(source=source, year=year)
    return archive


def merge_delivery(
    lines: DataFrame, archive_path: str, years: Collection[int] = ARCHIVE_YEARS
) -> Archive:
    """Add complete dump files to an archive partitioned as ``year=<year>/dump_file=<file>``.

    Each file and its checksum are recorded in a ledger before any data is archived. Files already
    archived are skipped, and a rerun after an interruption writes only the missing partitions.
    If a recorded file name arrives with different content, the whole delivery is rejected.
    """
    spark = lines.sparkSession
    archive = Archive(spark, archive_path, DELIVERY_PARTITION_SCHEMA)
    ledger = TableStore(spark, f"{archive_path}/_ledger", _LEDGER_TABLES)
    with scratch_scope(spark):
        files = _find_files_to_archive(lines, ledger.read("files"))
        if files.n_rows:
            ledger.commit({"files": files.rows.withColumn("is_archived", F.lit(False))})
            pending = filter_lines_by_year(
                lookup_join(lines, files.rows, "dump_file"), years
            )
            n_parts = F.ceil(F.col("n_lines") / _LINES_PER_TASK)
            salted = pending.withColumn(
                "part", hash_bucket(n_parts, "line", F.spark_partition_id())
            )
            # Rebalance to consolidate late-arriving lines spread across input partitions.
            archive.add(salted.hint("rebalance", "year", "dump_file", "part"))
            ledger.commit({"files": files.rows.withColumn("is_archived", F.lit(True))})
    log.info("took in %d new dump files", files.n_rows)
    return archive


def compact_archive(
    spark: SparkSession, archive_path: str, years: Collection[int] = ARCHIVE_YEARS
) -> Archive:
    """Compact each year's delivered files into a single file, preserving all lines.

    Years with one file are not rewritten. Old files move to ``_replaced/``, which no job reads.
    If interrupted, rerun before reading the archive as a plain dump: until then, a year may
    contain both its old files and the compacted one.
    """
    archive = Archive(spark, archive_path, DELIVERY_PARTITION_SCHEMA)

    def compact_year(year: int) -> None:
        if (n_files := len(archive.data_files(year))) > 1:
            archive.merge_year(year)
            log.info("%d: merged %d files", year, n_files)
        archive.retire_replaced(year)

    map_concurrently(spark, compact_year, sorted(set(years)))
    return archive


def _find_files_to_archive(lines: DataFrame, ledger: DataFrame) -> Snapshot:
    files = lines.groupBy("dump_file").agg(
        F.count("*").alias("n_lines"), line_checksum()
    )
    recorded = ledger.select(
        "dump_file", "is_archived", F.col("checksum").alias("listed_checksum")
    )
    has_conflict = F.col("checksum") != F.col("listed_checksum")
    is_pending = ~F.coalesce("is_archived", F.lit(False))
    candidates = files.join(recorded, "dump_file", "left").filter(
        has_conflict | is_pending
    )
    snapshot = create_snapshot(
        candidates, clash=F.min(F.when(has_conflict, F.col("dump_file")))
    )
    if (name := snapshot.measures["clash"]) is not None:
        raise FileExistsError(
            f"{name} was delivered before with other content; give it a new name"
        )
    return snapshot
