"""SparkSession setup for the CLI, and helpers for running actions concurrently in one session."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Beyond 2000 partitions, map outputs report only average block sizes, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Observed metrics from table writes arrive through this queue, which drops events when full.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "100000",
    # Iterative and streaming jobs reuse more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state grows with key cardinality, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with `DEFAULT_SETTINGS`. Only `overrides` take precedence over them.

    Set the master, memory and jars through `overrides` or `spark-submit`.
    """
    conf = {**DEFAULT_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("scorebook").config(map=conf).getOrCreate()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def call_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run unrelated zero-argument callables using `run_concurrently`."""
    return run_concurrently(spark, lambda action: action(), actions)
