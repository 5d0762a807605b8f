"""SparkSession setup tuned for these jobs. All library functions also accept any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from reelwise.workspace import is_local_mode

STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site adds milliseconds to every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job has more distinct stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Applied only when neither the cluster nor the caller has set a value.
SQL_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state grows with the feed, so store it on disk rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str | int] | None = None) -> SparkSession:
    """Get or create a SparkSession, with ``settings`` overriding the cluster configuration."""
    builder = SparkSession.builder.appName("reelwise")
    spark = builder.config(map={**STARTUP_CONFIG, **(settings or {})}).getOrCreate()
    defaults = dict(SQL_DEFAULTS)
    if is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
