"""Row numbers, running totals and exact quantiles for groups too large to sort in one task.

Rows are range-partitioned evenly by sort key. Each partition is processed independently, then
offset by the cumulative total of the preceding partitions.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder, n: int | Column
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a zero-based ``position``.

    For a literal ``n``, Spark also applies the limit before the shuffle, so each map task emits
    at most ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    top_rows = df.withColumn("position", row_number).filter(F.col("position") <= n)
    return top_rows.withColumn("position", F.col("position") - 1)


def with_position(
    df: DataFrame, order_by: SortOrder, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group and the group size as ``group_total``."""
    sorted_df = _range_partition(df, order_by, group_by).sortWithinPartitions(
        *group_by, *order_by
    )
    partitioned = materialize(
        sorted_df.withColumn("_serial", F.monotonically_increasing_id())
    )
    offsets = _range_offsets(
        partitioned, F.count("*"), F.min("_serial").alias("_first")
    )
    if not group_by:
        # Small enough to broadcast: one row per shuffle partition.
        offsets = F.broadcast(offsets)
    position = F.col("_offset") + F.col("_serial") - F.col("_first")
    return partitioned.join(offsets, ["_group", "_range"]).select(
        *df.columns, position.alias("position"), "group_total"
    )


def with_running_total(
    df: DataFrame, weight: Column, order_by: SortOrder, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add the ``running_total`` of ``weight``, including tied rows, and its ``group_total``."""
    partitioned = materialize(_range_partition(df, order_by, group_by))
    local_total = F.sum(weight).over(
        Window.partitionBy("_range", "_group").orderBy(*order_by)
    )
    return partitioned.join(
        _range_offsets(partitioned, F.sum(weight)), ["_group", "_range"]
    ).select(
        *df.columns,
        (F.col("_offset") + local_total).alias("running_total"),
        "group_total"
    )


def order_statistics(
    df: DataFrame,
    value_col: str,
    group_by: Sequence[str],
    rank_fns: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Compute ``n_values`` and exact order statistics over each group's non-null values.

    ``rank_fns`` maps each output column to a function from the group size to a one-based rank.
    Value counts are aggregated first, so only distinct values are sorted.
    """

    def value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("running_total") >= rank, F.col(value_col)))

    counts = df.filter(F.isnotnull(value_col)).groupBy(*group_by, value_col).count()
    ranked = with_running_total(counts, F.col("count"), [value_col], group_by)
    aggs = [
        value_at(fn(F.col("group_total"))).alias(name) for name, fn in rank_fns.items()
    ]
    return ranked.groupBy(*group_by).agg(F.sum("count").alias("n_values"), *aggs)


def _range_partition(
    df: DataFrame, order_by: SortOrder, group_by: Sequence[str]
) -> DataFrame:
    """Range-partition rows. Bounds are resampled on every run, so materialize before reuse."""
    # Give each group a non-null join key, even if the grouping columns are null or absent.
    group_key = F.struct(F.lit(0).alias("_all"), *group_by)
    partitioned = df.repartitionByRange(*group_by, *order_by)
    return partitioned.withColumns(
        {"_group": group_key, "_range": F.spark_partition_id()}
    )


def _range_offsets(
    partitioned: DataFrame, total: Column, *extra_aggs: Column
) -> DataFrame:
    """Compute offsets and group totals, windowing over only one row per group and partition."""
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = partitioned.groupBy("_group", "_range").agg(
        total.alias("_total"), *extra_aggs
    )
    return totals.withColumns(
        {
            "_offset": F.coalesce(F.sum("_total").over(preceding_window), F.lit(0)),
            "group_total": F.sum("_total").over(group_window),
        }
    )
