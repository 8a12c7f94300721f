"""Raw dump files: newline-delimited JSON, plain or compressed."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from threadmill.operators.skew import lookup_join
from threadmill.sources.scratch import materialize, new_scratch_folder

LINE_SCHEMA = "line string"
# Process a backlog in micro-batches, so an interruption only loses the batch in progress.
BATCH_BYTES = 256 * 2**30
# Sort key that puts the output of read_numbered_dump in file order.
FILE_ORDER = ("dump_file", "line_id")

Paths = str | Sequence[str]


def read_dump(spark: SparkSession, paths: Paths) -> DataFrame:
    """Return ``(dump_file, line)`` for every line in the given files, folders or globs.

    Lines are read as text and parsed later, because Spark's JSON source silently drops blank lines
    and cannot return the raw line. ``dump_file`` is the file name.
    """
    return _read_text(spark, paths).select(
        F.col("_metadata.file_name").alias("dump_file"), "line"
    )


def read_numbered_dump(spark: SparkSession, paths: Paths) -> DataFrame:
    """Return ``(line_id, dump_file, line)`` with each line's zero-based number and file path.

    Both are stable regardless of how the files are split or which are read together. A task cannot
    know how many lines precede its split, so the lines are materialized and then counted.
    """
    lines_df = materialize(
        _read_text(spark, paths).select(
            F.col("_metadata.file_path").alias("dump_file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("serial"),
            "line",
        )
    )
    split_stats_df = lines_df.groupBy("dump_file", "split").agg(
        F.count("*").alias("n_lines"), F.max("serial").alias("last")
    )
    running_count = F.sum("n_lines").over(
        Window.partitionBy("dump_file").orderBy("split")
    )
    offsets_df = materialize(
        split_stats_df.withColumn("shift", running_count - 1 - F.col("last"))
    )
    joined_df = lookup_join(lines_df, offsets_df, "dump_file", "split")
    return joined_df.select(
        F.expr("serial + shift").alias("line_id"), "dump_file", "line"
    )


def create_stream_reader(
    spark: SparkSession, schema: str | StructType, batch_bytes: int | None
) -> DataStreamReader:
    """Create a recursive file stream reader, limited to ``batch_bytes`` per micro-batch if set."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader


def stream_dump(
    spark: SparkSession, path: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Read the dump files arriving in a folder as a stream with a single ``line`` column."""
    return create_stream_reader(spark, LINE_SCHEMA, batch_bytes).text(path)


@contextmanager
def as_dump_files(lines: DataFrame) -> Iterator[str]:
    """Write the raw lines as dump files in a scratch folder and yield its path."""
    with new_scratch_folder(lines.sparkSession, "dump") as folder:
        lines.select("line").write.text(folder.path)
        yield folder.path


def _read_text(spark: SparkSession, paths: Paths) -> DataFrame:
    reader = spark.read.schema(LINE_SCHEMA).option("recursiveFileLookup", True)
    return reader.text([paths] if isinstance(paths, str) else list(paths))
