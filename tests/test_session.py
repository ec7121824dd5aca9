"""Tests for sharing a SparkSession with the application that owns it."""

import time
from threading import Barrier

import pytest

from tests.support import settings
from tripflow.session import (
    default_settings,
    run_concurrently,
    start_session,
    clone_session,
)


def test_default_settings_preserve_existing_config_and_are_unset_on_exit(spark):
    defaults = {"example.chosen": "default", "example.open": "default"}
    with settings(spark, {"example.chosen": "own"}):
        with default_settings(spark, defaults):
            assert [spark.conf.get(key) for key in defaults] == ["own", "default"]
        assert [spark.conf.get(key, None) for key in defaults] == ["own", None]


def test_default_settings_are_isolated_between_threads(spark):
    def read_config_with_default(value):
        with default_settings(spark, {"example.open": value}):
            time.sleep(0.2)
            return spark.conf.get("example.open", None)

    assert run_concurrently(
        spark,
        lambda: read_config_with_default("a"),
        lambda: read_config_with_default("b"),
    ) == ["a", "b"]


def test_cloned_session_inherits_runtime_config(spark):
    start_session(
        "fetched again", settings={"example.late": "yes", "spark.executor.memory": "1g"}
    )
    cloned = clone_session(spark, {"spark.sql.shuffle.partitions": 3})

    assert cloned.conf.get("example.late") == "yes"
    assert [s.conf.get("spark.sql.shuffle.partitions") for s in (spark, cloned)] == [
        "8",
        "3",
    ]


def test_steps_run_concurrently_and_propagate_errors(spark):
    barrier = Barrier(2, timeout=30)
    assert sorted(run_concurrently(spark, barrier.wait, barrier.wait)) == [0, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
