"""Build a Spark session tuned for these jobs. None of the settings affects query results."""

from __future__ import annotations

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Keeps skewed shuffle blocks visible to adaptive execution beyond 2,000 partitions.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Keeps per-user streaming state on disk and off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A run or micro-batch compiles more classes than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("playmart").config(
        map=_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
