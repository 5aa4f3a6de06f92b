"""SparkSession builder with recommended settings. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile methods over 8000 bytes, so cap whole-stage codegen at that size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Cache generated classes, and their JIT optimizations, across reports and micro-batches.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the call site of every column operator makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Use RocksDB: late rows must never be dropped, so streaming state outgrows the heap.
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "tillbook", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master, resources and ``spark.checkpoint.dir`` come from the cluster config."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
