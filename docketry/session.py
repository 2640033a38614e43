"""SparkSession builders tuned for this library's jobs. Results do not depend on these settings."""

from pyspark.sql import SparkSession

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Per-case streaming state never expires, so it would outgrow the executor heap.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The parsing expressions are large, so capturing call sites and rendering verbose plans is slow.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Successive batches and micro-batches run the same plans, so they can reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Case tables have one partition per month, too few to justify the overhead of a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}

_LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
}


def get_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a job's session. Master, memory and partition settings come from ``spark-submit``."""
    return (
        SparkSession.builder.appName("docketry")
        .config(map=_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def get_local_session(
    cores: int | str = "*", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session for tests and experiments."""
    return get_session(
        {"spark.master": f"local[{cores}]"} | _LOCAL_SETTINGS | (settings or {})
    )
