"""Run independent Spark jobs concurrently so that short stages do not leave cores idle."""

import contextvars
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from ebbtide.sources.scratch import ensure_checkpoint_dir


def run_concurrently[T](
    spark: SparkSession, jobs: Sequence[Callable[[], T]], max_workers: int | None = None
) -> list[T]:
    """Run ``jobs`` in a thread pool and return their results in order.

    The threads inherit the caller's job group and scratch scope.
    """
    ensure_checkpoint_dir(spark)
    make_inheritable = inheritable_thread_target(spark)
    targets = [
        partial(contextvars.copy_context().run, make_inheritable(job)) for job in jobs
    ]
    with ThreadPoolExecutor(max_workers or len(jobs)) as pool:
        return list(pool.map(lambda target: target(), targets))
