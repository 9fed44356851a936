"""SparkSession factory and the default configuration that the jobs expect."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Write clean and issue rows concurrently to avoid sorting by output partition first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state is never evicted, so it must be able to grow beyond the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Keep Arrow batches small: source files expand to many times their size when parsed into cells.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # A refresh compiles more distinct stages than the default cache size of 100 and reuses many.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds session artifacts, and per-session class loaders force recompilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # The JVM's built-in lowercasing is sufficient, and loading ICU tables takes seconds per JVM.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("starloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
