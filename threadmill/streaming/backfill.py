"""Backfill a stream by replaying stored tables before live files arrive."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadmill.functions.numbers import floor_div
from threadmill.operators.ordering import order_statistics
from threadmill.sources.dumps import stream_dump
from threadmill.sources.filesystem import (
    Location,
    TemporaryFolder,
    generate_unique_name,
)
from threadmill.sources.tables import stream_table


def backfill(
    start_query: Callable[..., StreamingQuery],
    inputs_by_path: Mapping[str, DataFrame],
    order_by: str,
    n_batches: int = 3,
) -> None:
    """Replay each DataFrame into its input folder in batches, running the query after each batch.

    Batches are roughly equal in size and ordered by the numeric column ``order_by``. They are split
    at its exact quantiles and each is ingested whole, so batching depends only on the data. A
    DataFrame with a ``line`` column is written as dump files, and any other as Parquet.

    ``start_query`` takes one stream per input folder and returns a query that stops once all
    available input is processed. Each run resumes from the previous run's checkpoint, as it would
    under a scheduler.
    """
    with ExitStack() as stack:
        publishers = [
            stack.enter_context(
                _stage_batches(
                    input_path, df, _assign_batch_number(df, order_by, n_batches)
                )
            )
            for input_path, df in inputs_by_path.items()
        ]
        for batch in range(n_batches):
            start_query(
                *[publish_batch(batch) for publish_batch in publishers]
            ).awaitTermination()


def _assign_batch_number(df: DataFrame, order_by: str, n_batches: int) -> Column:
    quantile_positions = {
        f"cut_{batch}": lambda n_values, batch=batch: floor_div(
            n_values * batch, n_batches
        )
        for batch in range(1, n_batches)
    }
    quantiles = (
        order_statistics(df, order_by, [], quantile_positions).drop("n_values").first()
    )
    bounds = [bound for bound in quantiles if bound is not None]
    return sum(
        (F.when(F.col(order_by) > bound, 1).otherwise(0) for bound in bounds), F.lit(0)
    )


@contextmanager
def _stage_batches(
    input_path: str, df: DataFrame, batch_expr: Column
) -> Iterator[Callable[[int], DataFrame]]:
    """Stage a DataFrame as batches of files, and yield a function that publishes a given batch."""
    spark = df.sparkSession
    is_dump = "line" in df.columns
    batched_df = df.select("line" if is_dump else "*", batch_expr.alias("batch"))
    # The file stream source ignores folders whose names start with an underscore.
    with TemporaryFolder(spark, input_path, "_waiting") as staging:
        batched_df.write.partitionBy("batch").save(
            staging.path, "text" if is_dump else "parquet"
        )

        def publish_batch(batch: int) -> DataFrame:
            batch_folder = staging / f"batch={batch}"
            if batch_folder.exists():
                batch_folder.move_to(
                    Location(spark, input_path) / generate_unique_name("backfill")
                )
            if is_dump:
                return stream_dump(spark, input_path, batch_bytes=None)
            return stream_table(spark, input_path, df.schema, batch_bytes=None)

        yield publish_batch
