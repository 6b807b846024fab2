"""Spark session helpers. The rest of the library uses the caller's session as is."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def create_local_session(
    cores: int | str = "*", memory: str = "8g", task_attempts: int = 1, **settings: str
) -> SparkSession:
    """Create a local Spark session for tests and experiments."""
    defaults = {
        "spark.checkpoint.dir": settings.get("spark.checkpoint.dir")
        or tempfile.mkdtemp(prefix="stepgate-"),
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores},{task_attempts}]").appName(
        "stepgate"
    )
    return builder.config(map=defaults | settings).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply session settings for the duration of the block, then restore the previous values."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def side_by_side(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 8,
) -> list[Result]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave executors idle."""
    with ThreadPoolExecutor(threads) as pool:
        # Each call gets its own copy of the caller's job group, other local properties and scratch scope.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
