"""Build the CLI's Spark session and clone it for work that needs isolated settings."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Performance tuning for large inputs; these settings never affect results.
_DEFAULT_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
_REJECT_CORE_CONFS_SETTING = "spark.sql.legacy.setCommandRejectsSparkCoreConfs"


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Cluster configuration and ``settings`` override the defaults."""
    builder = SparkSession.builder.appName(app_name)
    # Capturing the call site of each column expression makes plan building several times slower.
    builder.config("spark.python.sql.dataFrameDebugging.enabled", "false")
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in _DEFAULT_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session with ``settings`` applied, leaving other threads unaffected."""
    cloned_session = spark.newSession()
    # Allow copying core configs that the caller set at runtime, such as spark.checkpoint.dir.
    cloned_session.conf.set(_REJECT_CORE_CONFS_SETTING, "false")
    inherited_settings = cloned_session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if key != _REJECT_CORE_CONFS_SETTING and inherited_settings.get(key) != value:
            cloned_session.conf.set(key, value)
    return cloned_session


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind a batch or streaming DataFrame to a new session created by :func:`clone_session`."""
    spark = df.sparkSession
    cloned_session = clone_session(spark, settings)
    view_name = f"threadmill_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return cloned_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
