"""Spark session configuration for the jobs in this package."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_PARTITIONS = "spark.sql.shuffle.partitions"
_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One player or clan can skew a join; splitting the skewed partition is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Event keys never expire, so keep streaming state on disk and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Every micro-batch rebuilds the same plans: cache generated code and skip call-site tracing.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from ``spark-submit``."""
    options = _SETTINGS | dict(settings or {})
    spark = SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    # Spark's default of 200 shuffle partitions would create 200 state stores on a single machine.
    if spark.sparkContext.master.startswith("local") and not spark.conf.get(
        _PARTITIONS, None
    ):
        spark.conf.set(_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark
