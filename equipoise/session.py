"""SparkSession helpers for the CLI and local runs.

The library works with any session and does not depend on these settings for correctness.
"""

import os

from pyspark.sql import SparkSession

APP_NAME = "equipoise"

# In local mode, fixed overhead dominates the runtime of small Spark jobs. These settings reduce
# it by disabling per-column call-site capture, caching generated code and sharing it with
# streaming queries, and listing files on the driver.
LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


def local_session(
    cores: int | None = None, memory: str = "4g", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode SparkSession, using all cores by default."""
    cores = cores or os.cpu_count()
    resource_settings = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
    }
    builder = SparkSession.builder.appName(APP_NAME).master(f"local[{cores}]")
    spark = builder.config(
        map=LOCAL_SETTINGS | resource_settings | (settings or {})
    ).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def submitted_or_local_session() -> SparkSession:
    """Return the active or ``spark-submit`` session, falling back to a local one."""
    if SparkSession.getActiveSession() or "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.getOrCreate()
    return local_session()
