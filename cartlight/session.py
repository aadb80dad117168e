"""SparkSession creation and configuration.

Results never depend on these settings, so the library also works with an externally created session.
"""

import os
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 6

# Static settings that cannot change after the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Applied only if not already set by the cluster or the caller.
RUNTIME_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Parquet keeps no min/max statistics for Spark's default INT96 timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Use RocksDB because per-user streaming state outgrows the JVM heap. Streaming jobs apply these
# defaults in any session.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On small data, first-touch memory allocation dominates the runtime. Small pages and a fixed-size
# young generation avoid that overhead.
LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn768m -XX:MetaspaceSize=512m",
    "spark.buffer.pageSize": "2m",
    "spark.ui.showConsoleProgress": "false",
}


def get_or_create_session(
    app_name: str = "cartlight",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return the active session or create one. `master` defaults to the spark-submit setting."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_defaults(spark, RUNTIME_DEFAULTS)
    return spark


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply each default whose key is not already set in the session config."""
    current_conf = spark.conf.getAll
    for key, value in defaults.items():
        if key not in current_conf:
            spark.conf.set(key, value)


def get_local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session sized for development and tests."""
    shuffle_partitions = os.cpu_count() if cores == "*" else cores
    local_settings = {
        **LOCAL_SETTINGS,
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
    }
    return get_or_create_session(
        master=f"local[{cores}]", settings={**local_settings, **(settings or {})}
    )


def run_concurrently[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that straggler tasks do not idle the cluster.

    Waits for all jobs to finish, then raises the first error, if any.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
