"""SparkSession factory with the default configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Adaptive query execution handles skewed joins and sizes the files of partitioned tables.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming deduplication retains every event ID; RocksDB keeps that state off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Each load or micro-batch uses a few hundred generated classes, which the next one reuses.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site costs a dozen JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; ``conf`` overrides ``DEFAULT_SPARK_CONF``."""
    builder = SparkSession.builder.appName("marklake").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
