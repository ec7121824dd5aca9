"""Intermediate tables of one operator, deleted as soon as its result is materialized.

They are written to the cluster's shared checkpoint directory, so they survive executor loss.
"""

from itertools import count
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.session import default_settings
from tripflow.storage.files import Folder
from tripflow.storage.scratch import (
    create_scratch_folder,
    new_scratch_path,
    write_table_with_metrics,
)

WRITE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Shuffle files can be as large as the corpus and are not needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
}


def _write(
    rows: DataFrame, path: str, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    with default_settings(rows.sparkSession, WRITE_SETTINGS):
        return write_table_with_metrics(rows, path, **metrics)


def keep(rows: DataFrame, label: str) -> DataFrame:
    """Materialize rows that must outlive a workspace. They are kept until the application exits."""
    materialized, _ = _write(rows, new_scratch_path(rows.sparkSession, label))
    return materialized


class Workspace:
    """Context manager for temporary tables, which are deleted on exit."""

    def __init__(self, spark: SparkSession, label: str):
        self._path = create_scratch_folder(spark, label)
        self._folder = Folder(spark, self._path)
        self._tables: list[str] = []
        self._numbers = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for name in self._tables:
            self._folder.remove(name)

    def measure(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize `rows` and compute the aggregate `metrics` in the same pass."""
        self._tables.append(self._folder.claim(f"table-{next(self._numbers)}"))
        return _write(rows, f"{self._path}/{self._tables[-1]}", **metrics)

    def store(self, rows: DataFrame) -> DataFrame:
        materialized, _ = self.measure(rows)
        return materialized

    def supersede(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`, then delete all earlier tables in this workspace."""
        materialized = self.store(rows)
        while len(self._tables) > 1:
            self._folder.remove(self._tables.pop(0))
        return materialized

    def store_and_count(self, rows: DataFrame) -> tuple[DataFrame, int]:
        materialized, metrics = self.measure(rows, size=F.count("*"))
        return materialized, metrics["size"]
