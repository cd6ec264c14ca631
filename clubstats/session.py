"""SparkSession builder with configuration tuned for these jobs. The settings never affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings, which cannot be changed once a session has started.
STATIC_CONFIG = {
    # A micro-batch compiles more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Defaults that apply unless overridden by the cluster or the caller.
DEFAULT_CONFIG = {
    # One club can hold a third of all rows, so splitting a skewed join is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Wide rows generate methods above this size, which the JVM does not JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The streaming jobs never drop late rows, so their state outgrows the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "clubstats", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STATIC_CONFIG, **(settings or {})})
        .getOrCreate()
    )
    for key, value in DEFAULT_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
