"""Intermediate tables in the cluster's shared checkpoint directory.

Writing a result and reading it back truncates its lineage, protects it from executor loss, and
gives Spark accurate size statistics, so a join broadcasts it only if it really is small.
"""

import tempfile
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tripflow.session import is_local_mode
from tripflow.storage.files import Folder


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    path = f"{_get_scratch_root(spark)}/tripflow-{label}-{uuid4().hex}"
    Folder(spark, path).create(remove_on_exit=True)
    return path


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a path inside a new scratch directory, for writers that create their own directory."""
    return f"{create_scratch_folder(spark, label)}/rows"


def write_with_metrics(
    rows: DataFrame, path: str, /, **metrics: Column
) -> dict[str, Any]:
    """Write Parquet to a new directory and compute aggregate `metrics` in the same pass."""
    if not metrics:
        rows.write.parquet(path)
        return {}
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    rows.observe(observation, *metric_cols).write.parquet(path)
    return observation.get


def write_table_with_metrics(
    rows: DataFrame, path: str, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `write_with_metrics`, but also return a DataFrame that reads the written files."""
    metric_values = write_with_metrics(rows, path, **metrics)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), metric_values


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write Parquet to a new directory and return a DataFrame that reads the written files."""
    stored_df, _ = write_table_with_metrics(rows, path)
    return stored_df


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to scratch storage and read them back to avoid recomputation downstream."""
    return write_table(rows, new_scratch_path(rows.sparkSession, label))


def materialize_with_metrics(
    rows: DataFrame, label: str, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also compute aggregate `metrics` in the same pass."""
    return write_table_with_metrics(
        rows, new_scratch_path(rows.sparkSession, label), **metrics
    )
