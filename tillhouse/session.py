"""Helpers for configuring Spark sessions and running independent actions concurrently."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_ROWS_PER_TASK = 500_000

# These settings do not affect query results.
_SETTINGS = {
    "spark.ui.enabled": "false",
    # Prefer shuffled hash join to sort-merge when AQE finds every partition of one side is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The data compresses well, so even a small shuffle has enough rows to keep all cores busy.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A load runs many short queries, so cache generated code and minimize explain/debug overhead.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master and resources come from ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName("tillhouse")
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def tasks_sized_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily scale scan and shuffle parallelism to the row count given by ``rows``.

    Spark sizes tasks by compressed bytes. Narrow rows of ids compress so well that one task may
    sort or hash millions of them. The settings apply session-wide and are restored on exit.
    """
    num_tasks = math.ceil(rows / _ROWS_PER_TASK)
    overrides = {}
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if num_tasks > min(spark.sparkContext.defaultParallelism, shuffle_partitions):
        overrides = {
            "spark.sql.shuffle.partitions": str(max(num_tasks, shuffle_partitions)),
            "spark.sql.files.minPartitionNum": str(max(num_tasks, shuffle_partitions)),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    with ExitStack() as stack:
        for name, value in overrides.items():
            if (previous := spark.conf.get(name, None)) is None:
                stack.callback(spark.conf.unset, name)
            else:
                stack.callback(spark.conf.set, name, previous)
            spark.conf.set(name, value)
        yield


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle.

    Results preserve the order of ``actions``. The first failure is raised after all have finished.
    """
    with ThreadPoolExecutor() as pool:
        targets = [inheritable_thread_target(spark)(action) for action in actions]
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
