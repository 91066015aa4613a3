"""Spark session helpers. Jobs accept any session; ``build_session`` provides suitable defaults."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs reuse more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording Python call sites costs several JVM calls for each column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Without its native library, Hadoop spawns a process for each local file that it creates or
# renames. In local mode, skip the checksum sidecar files and use the plain POSIX rename.
# Listing a local directory on the driver is also faster than scheduling a job to list it.
LOCAL_DISK_SETTINGS = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}
_SETTINGS_LOCK = Lock()


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session: local if ``local_cores`` is set, else on the spark-submit master."""
    builder = SparkSession.builder.appName("tagtide").config(map=DEFAULT_SETTINGS)
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config(map=LOCAL_DISK_SETTINGS)
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a block and restore the previous values on exit.

    Settings that already match are skipped, so that concurrent blocks don't leak overrides.
    """
    with _SETTINGS_LOCK:
        previous = {name: spark.conf.get(name, None) for name in settings}
        changed = [name for name in settings if previous[name] != settings[name]]
        for name in changed:
            spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in changed:
            if previous[name] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous[name])


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first exception, if any, is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
