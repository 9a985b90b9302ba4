"""Utilities that limit the size of sort and aggregation tasks, regardless of table size.

Spark sizes tasks by compressed bytes. An observation takes about 6 bytes on disk and 40 in a
shuffle, but over 200 in memory, so the default sizes make a single task hold or spill gigabytes.
"""

import math
import re
import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tourcube import storage
from tourcube.session import default_settings

MAX_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
}
FILE_BYTES_PER_PARTITION = 2 << 20
ROWS_PER_TASK = 250_000

_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_MAX_SAMPLED_FILES = 64

# Per session: the number of active `bounded_tasks` contexts and the original settings to restore.
_active_context_counts: Counter[SparkSession] = Counter()
_before: dict[SparkSession, dict[str, str | None]] = {}
_lock = threading.Lock()


@contextmanager
def bounded_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily cap partition sizes so the task count scales with the input size of `rows`.

    Shuffle files are cleaned up as soon as their query ends. Smaller partition sizes already set on
    the session are preserved. Contexts may overlap across threads; the last one to exit restores
    the original session settings.
    """
    spark = rows.sparkSession
    conf = rows.sparkSession.conf
    target_partitions = _estimate_input_bytes(rows) // FILE_BYTES_PER_PARTITION
    with _lock:
        if not _active_context_counts[spark]:
            _before[spark] = {
                key: conf.get(key, None)
                for key in (*MAX_TASK_BYTES, _INITIAL_PARTITIONS_SETTING)
            }
        for key, max_bytes in MAX_TASK_BYTES.items():
            conf.set(
                key,
                min(max_bytes, _parse_byte_size(conf.get(key, None) or str(max_bytes))),
            )
        current_partitions = conf.get(_INITIAL_PARTITIONS_SETTING, None) or conf.get(
            "spark.sql.shuffle.partitions"
        )
        if target_partitions > int(current_partitions):
            conf.set(_INITIAL_PARTITIONS_SETTING, target_partitions)
        _active_context_counts[spark] += 1
    try:
        with default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            yield
    finally:
        with _lock:
            _active_context_counts[spark] -= 1
            if not _active_context_counts[spark]:
                del _active_context_counts[spark]
                for key, value in _before.pop(spark).items():
                    if value is None:
                        conf.unset(key)
                    else:
                        conf.set(key, value)


def compute_task_count(rows: DataFrame) -> int | None:
    """Return a task count that keeps each task within `ROWS_PER_TASK`, or None if one is enough.

    Triggers a count action, but does not depend on compression ratio or adaptive query execution.
    """
    min_tasks = math.ceil(rows.count() / ROWS_PER_TASK)
    return (
        max(min_tasks, rows.sparkSession.sparkContext.defaultParallelism)
        if min_tasks > 1
        else None
    )


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the input files of `rows` from a bounded sample."""
    files = sorted(rows.inputFiles())
    sampled_files = files[:: len(files) // _MAX_SAMPLED_FILES + 1]
    sampled_bytes = sum(
        storage.size_in_bytes(rows.sparkSession, unquote(path))
        for path in sampled_files
    )
    return sampled_bytes * len(files) // max(len(sampled_files), 1)


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")
