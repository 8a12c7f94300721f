from pyspark.sql import functions as F

from threadmill.llm.selection import join_groups
from threadmill.session import clone_session
from threadmill.sources.scratch import materialize

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.minPartitionNum": "8",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


def test_skewed_group_below_salting_threshold_is_split_across_partitions(spark):
    ids = clone_session(spark, NO_BROADCAST_CONF).range(30_000, numPartitions=8)
    members = materialize(ids.selectExpr("id", "if(id % 3 = 0, 0, id) AS root"))
    joined = join_groups(members, members.groupBy("root").count(), "root")
    pdf = joined.withColumn("task", F.spark_partition_id()).toPandas()
    assert sorted(pdf["id"]) == list(range(30_000))
    assert (pdf["count"] == 1 + 9_999 * (pdf["id"] % 3 == 0)).all()
    assert pdf["task"].value_counts().max() < 5_000
