"""Helpers for creating Spark sessions and applying defaults without overriding user settings."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from threading import RLock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

Settings = Mapping[str, str | int | bool]

_SESSION_DEFAULTS_LOCK = RLock()


def start_session(
    app_name: str, master: str | None = None, settings: Settings | None = None
) -> SparkSession:
    """Get or create a session. Cluster size and storage credentials come from spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            # Capturing a Python call site for every column expression dominates planning time.
            "spark.python.sql.dataFrameDebugging.enabled": False,
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def default_settings(spark: SparkSession, settings: Settings) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session.

    A lock is held for the whole block so that a thread cannot mistake another thread's temporary
    defaults for explicit session settings.
    """
    with _SESSION_DEFAULTS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def clone_session(spark: SparkSession, settings: Settings) -> SparkSession:
    """Create a session with the same SparkContext and config as `spark`, overridden by `settings`."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Spark rejects application-level settings, which had no effect in `spark` either.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that a small one does not leave the cluster idle."""
    inherit_thread_context = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(inherit_thread_context(step)) for step in steps]
        return [future.result() for future in futures]
