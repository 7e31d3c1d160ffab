"""SparkSession builders with the recommended configuration for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# None of these settings affect query results.
RECOMMENDED_SETTINGS = {
    # Joins rely on adaptive query execution to broadcast small tables and split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when lookup partitions are this small, to avoid sorting wide rows.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A single feature plan generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every expression doubles the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

# In local mode one JVM is both driver and executor, so it needs extra memory for generated code.
LOCAL_JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn1g -XX:MetaspaceSize=256m -XX:ReservedCodeCacheSize=512m "
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resource sizing come from `settings` or spark-submit."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def local_session(
    cores: int | str = "*",
    memory: str = "4g",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a local-mode session for development and tests."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": LOCAL_JVM_OPTIONS,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("clickodds", {**local_settings, **(settings or {})})
