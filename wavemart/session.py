"""Spark session setup and concurrent job execution."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

# The JVM does not JIT-compile methods over 8,000 bytes, which whole-stage codegen exceeds when
# casting and labelling twenty columns. With this limit Spark uses smaller methods for such stages.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

Result = TypeVar("Result")

_conf_override_lock = threading.Lock()
_conf_override_counts = Counter()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI and tests. The library works with any session."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        **CODEGEN_SETTINGS,
    }
    builder = SparkSession.builder.appName("wavemart").config(
        map=defaults | dict(conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    The jobs inherit the caller's job group and scheduler pool. If one fails, the others finish
    before its error is raised, so no writes are left in progress.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session.

    Overrides are reference-counted: a setting shared by concurrent jobs stays until the last exits.
    """
    with _conf_override_lock:
        override_keys = [
            key
            for key in settings
            if _conf_override_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in override_keys:
            spark.conf.set(key, settings[key])
            _conf_override_counts[spark, key] += 1
    try:
        yield
    finally:
        with _conf_override_lock:
            for key in override_keys:
                _conf_override_counts[spark, key] -= 1
                if not _conf_override_counts[spark, key]:
                    del _conf_override_counts[spark, key]
                    spark.conf.unset(key)
