"""Recommended Spark session settings. Job results do not depend on them."""

import os
import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Observations compress so well that a fraction of a megabyte justifies a separate task. With
# Spark's defaults, a million-row table would be written by only two tasks.
SMALL_TASK_SETTINGS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

RECOMMENDED_SETTINGS = {
    **SMALL_TASK_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Fit one sketch per country in a task's hash table to avoid the sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Cache enough generated classes to avoid recompilation when a session runs many jobs.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Checkpoints store binary rows, so Java serialization only adds overhead.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Number of active `default_settings` contexts using each temporarily applied setting.
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_setting_ref_counts_lock = threading.Lock()


def session_builder(app_name: str = "tourcube") -> SparkSession.Builder:
    """A builder with each recommended setting that `spark-submit` has not been given otherwise."""
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        # Launched by spark-submit, whose settings are not visible until its JVM is connected.
        SparkContext._ensure_initialized()
    conf = SparkConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.appName(app_name).config(conf=conf)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for a stateful streaming query. Spark pins them on the query's first run.

    State is stored in RocksDB because the IDs of all streamed records would not fit on the heap.
    Each state store adds a commit per micro-batch, so there is one per core. On a cluster, Spark's
    default partition count is the minimum because some executors may not have started yet.
    """
    cores = spark.sparkContext.defaultParallelism
    return {
        "spark.sql.shuffle.partitions": str(
            cores if is_local(spark) else max(cores, 200)
        ),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session.

    Contexts may overlap across threads. The last one to exit restores the original configuration.
    """
    with _setting_ref_counts_lock:
        acquired_keys = [
            key
            for key in settings
            if _setting_ref_counts[spark, key] or not spark.conf.get(key, None)
        ]
        for key in acquired_keys:
            _setting_ref_counts[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _setting_ref_counts_lock:
            for key in acquired_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)
