"""Spark session setup and the configuration that the jobs depend on."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

import playshelf

# Pickle the Arrow helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(playshelf)

# JSON allows duplicate keys; without this setting, Spark treats such documents as malformed.
_REQUIRED_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Applied only to keys that are not already set on the cluster.
_DEFAULT_CONF = {
    # Split skewed join keys across tasks even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the legacy default, this encoding lets timestamp filters skip Parquet row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Use RocksDB because streaming state has one entry per key and may not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These can only be set at session startup.
_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's configuration to an existing session. Idempotent; called by every reader."""
    for key, value in _REQUIRED_CONF.items():
        spark.conf.set(key, value)
    # In local mode, Spark's default of 200 shuffle partitions adds files and state stores but no parallelism.
    local_conf = (
        {"spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism}
        if is_local(spark)
        else {}
    )
    for key, value in (_DEFAULT_CONF | local_conf).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("playshelf").config(
        map={**_STARTUP_CONF, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a stage that is expensive relative to its input size.

    Adaptive query execution sizes stages by input bytes and would coalesce such a stage into too few partitions.
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(int(shuffle_partitions or 0), spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    `max_workers` optionally limits concurrency. Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=max_workers or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
