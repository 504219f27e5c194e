"""SparkSession builder with recommended settings. The jobs also work with any other session."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The streaming jobs never drop late data, so their state keeps growing and belongs on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Clean up checkpoints from factor models and k-means once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "reelkin", overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and memory come from ``spark-submit`` or ``overrides``."""
    conf = RECOMMENDED_SETTINGS | (overrides or {})
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
