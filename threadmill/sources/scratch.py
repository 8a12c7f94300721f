"""Intermediate tables in the cluster's shared checkpoint directory.

Operators that iterate or reuse an expensive result materialize it here as Parquet. This truncates
the lineage, survives executor loss, and gives the planner the accurate size statistics it needs to
choose between a broadcast join and a shuffle join.

Scratch data is deleted when its :func:`scratch_scope` ends, or at process exit if it has no scope.
"""

import atexit
import shutil
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from threadmill.sources.filesystem import TemporaryFolder

_SETTING = "spark.checkpoint.dir"
# Scratch data is mostly unique names, which do not benefit from dictionary encoding.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_process_folders: dict[str, TemporaryFolder] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without."""
    context = spark.sparkContext
    folder = spark.conf.get(_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="threadmill-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def new_scratch_folder(spark: SparkSession, prefix: str) -> TemporaryFolder:
    """Return a unique folder under the checkpoint directory. It is created on first write."""
    return TemporaryFolder(
        spark, _current_scope.get() or _get_process_folder(spark), prefix
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Like :func:`new_scratch_folder`, but return the path as a string."""
    return new_scratch_folder(spark, prefix).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch data created in the block on exit. Write results before the block ends."""
    with new_scratch_folder(spark, "scope") as folder:
        token = _current_scope.set(folder.path)
        try:
            yield
        finally:
            _current_scope.reset(token)


@dataclass(frozen=True)
class Snapshot:
    """A materialized intermediate table and the metrics observed while writing it."""

    rows: DataFrame
    n_rows: int
    measures: Mapping[str, Any]
    folder: TemporaryFolder


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, in the ``reader`` session if given."""
    return _store(rows, new_scratch_folder(reader or rows.sparkSession, "table"))


def create_snapshot(rows: DataFrame, **metrics: Column) -> Snapshot:
    """Like :func:`materialize`, but also collect the row count and ``metrics`` in the same pass."""
    folder = new_scratch_folder(rows.sparkSession, "table")
    observation = Observation()
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    stored_df = _store(
        rows.observe(observation, F.count("*").alias("n_rows"), *agg_exprs), folder
    )
    observed_metrics = observation.get
    return Snapshot(stored_df, observed_metrics.pop("n_rows"), observed_metrics, folder)


def _get_process_folder(spark: SparkSession) -> str:
    """Return the folder for unscoped scratch data, which lazy DataFrames may need until exit."""
    checkpoint_dir = get_checkpoint_dir(spark)
    if checkpoint_dir not in _process_folders:
        folder = _process_folders[checkpoint_dir] = TemporaryFolder(
            spark, checkpoint_dir, "threadmill"
        )
        atexit.register(_discard_if_reachable, folder)
    return _process_folders[checkpoint_dir].path


def _discard_if_reachable(folder: TemporaryFolder) -> None:
    with suppress(OSError, Py4JError):
        folder.discard()


def _store(rows: DataFrame, folder: TemporaryFolder) -> DataFrame:
    rows.write.options(**_WRITE_OPTIONS).parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)
