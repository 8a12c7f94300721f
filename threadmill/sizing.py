"""Table and cluster size estimates for decisions that adaptive query execution cannot make."""

import math

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STORED_BYTES_PER_TASK = 16 * 2**20


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for a stored table."""
    return _get_plan_size_bytes(rows._jdf.queryExecution().optimizedPlan())


def input_bytes(rows: DataFrame) -> int:
    """Sum the size estimates of the plan's leaf nodes, which are not inflated by joins."""
    leaf_nodes = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        _get_plan_size_bytes(leaf_nodes.apply(index))
        for index in range(leaf_nodes.size())
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast join threshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently (its default parallelism)."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def estimate_partition_count(*tables: DataFrame) -> int:
    """Estimate a partition count from input size, capped at the session's shuffle partitions."""
    spark = tables[0].sparkSession
    required_partitions = math.ceil(
        sum(map(input_bytes, tables)) / _STORED_BYTES_PER_TASK
    )
    return min(
        get_shuffle_partitions(spark), max(required_partitions, get_core_count(spark))
    )


def _get_plan_size_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))
