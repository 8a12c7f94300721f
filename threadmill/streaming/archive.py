"""Stream incoming dump lines into compressed archives partitioned by year."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from threadmill.jobs.archive import ARCHIVE_YEARS
from threadmill.operators.decoding import with_created_time
from threadmill.streaming.sinks import create_stream_writer


class StreamingArchive:
    """A gzip archive under ``lines/status=archived/year=<year>`` and ``lines/status=undated``.

    Spark's file sink records committed files in its metadata log. Read through this class, or
    point Spark at the ``lines`` folder, so that partial output from failed batches is ignored.
    """

    def __init__(
        self, spark: SparkSession, folder: str, years: Collection[int] = ARCHIVE_YEARS
    ):
        self._spark = spark
        self._folder = folder
        self._years = list(years)

    def start(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start archiving a stream of dump lines, dropping those outside the configured years."""
        status = F.when(F.isnull("created_utc"), "undated").when(
            F.col("year").isin(self._years), "archived"
        )
        routed_df = with_created_time(lines).select(
            status.alias("status"), "year", "line"
        )
        writer = create_stream_writer(
            routed_df.filter(F.isnotnull("status")), self._folder, interval
        )
        return writer.start(
            f"{self._folder}/lines",
            "text",
            partitionBy=["status", "year"],
            compression="gzip",
        )

    def read(self) -> DataFrame:
        """Return ``(year, line)`` for all archived lines."""
        return self._with_status("archived").select("year", "line")

    def set_aside(self) -> DataFrame:
        """Return the lines that have no valid timestamp."""
        return self._with_status("undated").select("line")

    def _with_status(self, status: str) -> DataFrame:
        lines = self._spark.read.text(f"{self._folder}/lines")
        # The partition columns are missing until the first line has been written.
        typed_df = lines.to(StructType.fromDDL("value string, status string, year int"))
        return typed_df.withColumnRenamed("value", "line").filter(
            F.col("status") == status
        )
