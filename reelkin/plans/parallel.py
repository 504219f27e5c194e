"""Helpers for sizing partitions, broadcasting objects and running Spark actions concurrently."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from reelkin.settings import ROWS_PER_TASK

_MIN_TASKS, _MAX_TASKS = 4, 200_000

# Below this fraction of ROWS_PER_TASK, a task's startup overhead outweighs the added parallelism.
_MIN_TASK_FRACTION = 0.05

T = TypeVar("T")


def estimate_task_count(spark: SparkSession, n_rows: float) -> int:
    """Estimate how many tasks are needed to process ``n_rows`` in memory, preferring full waves."""
    n_cores = spark.sparkContext.defaultParallelism
    required_tasks = n_rows / ROWS_PER_TASK.of(spark)
    full_wave_tasks = n_cores * max(1, math.ceil(required_tasks / n_cores))
    max_useful_tasks = max(_MIN_TASKS, math.ceil(required_tasks / _MIN_TASK_FRACTION))
    return min(full_wave_tasks, max_useful_tasks, _MAX_TASKS)


def repartition_for_output(
    df: DataFrame, n_rows: float, *keys: Column | str
) -> DataFrame:
    """Repartition by ``keys`` ahead of a step that will produce about ``n_rows`` rows.

    Adaptive query execution sizes partitions by their input, so it would coalesce a small input
    with a large output into too few tasks.
    """
    return df.repartition(estimate_task_count(df.sparkSession, n_rows), *keys)


def share(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a Python object of bounded size, and return a getter for tasks to call.

    Unlike a plain broadcast, this also supports classes that are pickled by value. Each worker
    process deserializes the object once and caches it across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get_value():
        cache = broadcast.value
        if "packed" in cache:
            cache["value"] = cloudpickle.loads(cache.pop("packed"))
        return cache["value"]

    return get_value


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent actions concurrently in the caller's job group, and return their results."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
