"""Create a Spark session and run independent jobs on it concurrently."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

K = TypeVar("K")
T = TypeVar("T")

# These settings only affect performance: every job returns the same rows with Spark's defaults.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A single feature matrix generates more classes than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, which whole-stage codegen would produce for wide projections.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    app_name: str = "riskframe",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, jobs: Mapping[K, Callable[[], T]]
) -> dict[K, T]:
    """Run independent Spark jobs concurrently and return their results keyed by name.

    The jobs inherit the caller's scratch scope, job group and tags, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = {
            name: pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
        return {name: future.result() for name, future in futures.items()}


def pickle_once(func: Callable[..., T]) -> Callable[..., T]:
    """Serialize ``func`` up front so that many short jobs do not each re-pickle it and all the code it calls."""
    pickled = cloudpickle.dumps(func)
    return lambda *args: pickle.loads(pickled)(*args)
