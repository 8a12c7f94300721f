"""Hilbert curve sharding using only DataFrame operations.

Each clustering column is quantized by its exact quantiles, the grid cells are indexed along the
curve, and the sorted rows are split into equal-sized ranges. Rows that are close on the curve are
close in every clustering column, so a filter on any of them can skip most files using min/max
statistics.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.concurrency import map_concurrently
from threadmill.operators.ordering import with_position, with_running_total

GRID_BITS = 8

_MAX_DIMENSIONS = 8
_MAX_GRID_BITS = 12
_ADDED_COLUMNS = ("curve_index", "shard", "slot")


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    tie_breakers: Sequence[str] = ("doc_id",),
    grid_bits: int = GRID_BITS,
) -> DataFrame:
    """Assign each row a ``curve_index``, a ``shard`` and a ``slot`` within it, all zero-based.

    Shard row counts differ by at most one, even if all rows fall into one cell. Nulls sort first.
    Within a cell, rows are ordered by ``tie_breakers``; rows that still tie get adjacent slots in
    arbitrary order. If there are fewer rows than shards, some shards are empty. Other columns pass
    through regardless of size, unless they share a name with an output column.
    """
    n_dimensions = len(dimensions)
    if not (0 < n_dimensions <= _MAX_DIMENSIONS and 0 < grid_bits <= _MAX_GRID_BITS):
        raise ValueError(
            f"use 1 to {_MAX_DIMENSIONS} dimensions of 1 to {_MAX_GRID_BITS} bits"
        )
    if n_dimensions * grid_bits > 63 or n_shards < 1:
        raise ValueError("the curve index must fit 63 bits, and there must be a shard")
    cells = map_concurrently(
        df.sparkSession,
        lambda name: _quantize_dimension(df, name, grid_bits),
        dimensions,
    )
    quantized = df.drop(*_ADDED_COLUMNS).select(
        F.struct("*").alias("row"), F.array(*cells).alias("cell")
    )
    indexed = quantized.select(
        "row",
        hilbert_index("cell", n_dimensions, grid_bits).alias("curve_index"),
        # Allows range partitioning to split a large group of rows with equal sort keys.
        F.spark_partition_id().alias("origin"),
    )
    sort_keys = [
        "curve_index",
        *[F.col("row")[name] for name in tie_breakers],
        "origin",
    ]
    shard = F.expr(f"position * {n_shards} div group_total")
    first_position = F.expr(f"(shard * group_total + {n_shards - 1}) div {n_shards}")
    return (
        with_position(indexed, sort_keys)
        .withColumn("shard", shard.cast("int"))
        .select(
            "row.*",
            "curve_index",
            "shard",
            (F.col("position") - first_position).alias("slot"),
        )
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write Parquet partitioned by ``shard``, with each file covering a contiguous curve range."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").option(
        "maxRecordsPerFile", rows_per_file
    ).parquet(path)


def shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's ``n_rows`` and per-dimension ``(low, high)`` bounds used for pruning."""
    bounds = [
        F.struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    ]
    return sharded.groupBy("shard").agg(F.count("*").alias("n_rows"), *bounds)


def hilbert_index(cell_col: str, n_dimensions: int, grid_bits: int) -> Column:
    """Compute the Hilbert index of the coordinate array in ``cell_col``.

    From the coarsest level down, the point's corner is reflected and rotated into the frame of the
    current sub-cube, then ranked in Gray code order (Hamilton, "Compact Hilbert Indices", 2006).
    """
    n_corners = 2**n_dimensions
    ranks = sorted(range(n_corners), key=_gray_code)
    entry_points = [_gray_code((rank - 1) & ~1) if rank else 0 for rank in ranks]
    rotations = [
        1 + (_count_trailing_ones((rank - 1) | 1) if rank else 0) for rank in ranks
    ]

    def rotate_right(corner: Column, n_bits: Column) -> Column:
        doubled = corner * (n_corners + 1)
        return _shift_right(doubled, F.pmod(n_bits, n_dimensions)) % n_corners

    def descend(state: Column, level: Column) -> Column:
        corner = sum(
            _shift_right(F.col(cell_col)[axis], level) % 2 * 2**axis
            for axis in range(n_dimensions)
        )
        local_corner = rotate_right(corner.bitwiseXOR(state["entry"]), state["turn"])
        return _frame_struct(
            state["index"] * n_corners + F.lit(ranks)[local_corner],
            state["entry"].bitwiseXOR(
                rotate_right(F.lit(entry_points)[local_corner], -state["turn"])
            ),
            state["turn"] + F.lit(rotations)[local_corner],
        )

    levels = F.sequence(F.lit(grid_bits - 1), F.lit(0), F.lit(-1))
    return F.aggregate(levels, _frame_struct(F.lit(0), F.lit(0), F.lit(1)), descend)[
        "index"
    ]


def _quantize_dimension(df: DataFrame, name: str, grid_bits: int) -> Column:
    """Map each value to a cell: the fraction of rows with a lower value, scaled to the grid."""
    counts = df.groupBy(F.col(name).alias("value")).count()
    ranked = with_running_total(counts, F.col("count"), ["value"])
    cell = F.expr(f"(running_total - count) * {2**grid_bits} div group_total").cast(
        "int"
    )
    # At most one row per cell, so this is safe to collect.
    cell_bounds = (
        ranked.dropna().groupBy(cell.alias("cell")).agg(F.min("value").alias("low"))
    )
    bound_rows = sorted(cell_bounds.collect(), key=lambda row: row.cell)
    if not bound_rows:
        return F.lit(0)
    lower_bounds = F.array(
        *[F.lit(row.low).cast(counts.schema["value"].dataType) for row in bound_rows]
    )
    strides = F.lit([2**bit for bit in reversed(range(grid_bits + 1))])

    def bisect(n_below: Column, stride: Column) -> Column:
        can_advance = F.try_element_at(lower_bounds, n_below + stride) <= F.col(name)
        return F.when(can_advance, n_below + stride).otherwise(n_below)

    return F.lit([0] + [row.cell for row in bound_rows])[
        F.aggregate(strides, F.lit(0), bisect)
    ]


def _frame_struct(index: Column, entry_point: Column, rotation: Column) -> Column:
    return F.struct(
        index.cast("long").alias("index"),
        entry_point.cast("int").alias("entry"),
        rotation.alias("turn"),
    )


def _shift_right(value: Column, n_bits: Column) -> Column:
    return F.call_function("shiftright", value, n_bits)


def _gray_code(rank: int) -> int:
    return rank ^ rank >> 1


def _count_trailing_ones(value: int) -> int:
    return (value ^ value + 1).bit_length() - 1
