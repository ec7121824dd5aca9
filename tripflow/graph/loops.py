"""Checkpointing for iterative queries, where each iteration reads the previous result."""

import math
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tripflow.session import clone_session
from tripflow.storage.files import Folder
from tripflow.storage.scratch import create_scratch_folder, write_with_metrics
from tripflow.storage.snapshots import create_empty_df

# Minimum rows to justify a task's startup overhead, and maximum rows a task should process.
FEWEST_ROWS_PER_TASK = 40_000
MOST_ROWS_PER_TASK = 4_000_000


class IterationContext:
    """Manages checkpoints for an iterative algorithm that repeatedly reads one `table`.

    Fixed overhead is paid on every iteration, so the loop uses a dedicated session: shuffle
    partitions are scaled to the table's `size`, auto-broadcast is disabled, and adaptive execution
    is enabled only when there are enough rows for skew to matter. Queries built on `table` or on
    the result of `save` run in that session. The caller's session is not modified.
    """

    def __init__(self, table: DataFrame):
        self._caller = table.sparkSession
        self._path = create_scratch_folder(self._caller, "loop")
        self._folder = Folder(self._caller, self._path)
        self._versions: dict[str, int] = {}
        self._schemas: dict[str, StructType] = {}

        self.size: int = self._write("table", table, size=count("*"))["size"]
        cores = self._caller.sparkContext.defaultParallelism
        usable_cores = min(cores, self.size // FEWEST_ROWS_PER_TASK)
        self.tasks = max(1, usable_cores, math.ceil(self.size / MOST_ROWS_PER_TASK))
        spark_conf = {
            "spark.sql.shuffle.partitions": self.tasks,
            "spark.sql.adaptive.enabled": self.size > MOST_ROWS_PER_TASK,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            # Spark overestimates the size of chained joins and would shuffle even one partition.
            "spark.sql.maxSinglePartitionBytes": 2**63 - 1,
            # Let identical steps share generated code so that it is compiled only once.
            "spark.sql.codegen.useIdInClassName": False,
        }
        self._session = clone_session(self._caller, spark_conf)
        self.table = self._read("table", self._session)

    def adopt(self, rows: DataFrame) -> DataFrame:
        """Return `rows` bound to the loop's session."""
        return create_empty_df(self._session, rows.schema).union(rows)

    def save(
        self, name: str, rows: DataFrame, /, **metric_exprs: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Write the next version of table `name` to shared storage; return it with its metrics.

        The previous version is then deleted, so at most two versions exist at any time.
        """
        metrics = self._write(name, rows, **metric_exprs)
        return self._read(name, self._session), metrics

    def result(self, name: str) -> DataFrame:
        """Read the latest version of table `name` in the caller's session."""
        return self._read(name, self._caller)

    def _write(
        self, name: str, rows: DataFrame, /, **metric_exprs: Column
    ) -> dict[str, Any]:
        version = self._versions.get(name, 0) + 1
        entry = self._folder.claim(f"{name}-{version}")
        metrics = write_with_metrics(rows, f"{self._path}/{entry}", **metric_exprs)
        self._versions[name], self._schemas[name] = version, rows.schema
        if version > 1:
            self._folder.remove(f"{name}-{version - 1}")
        return metrics

    def _read(self, name: str, spark: SparkSession) -> DataFrame:
        path = f"{self._path}/{name}-{self._versions[name]}"
        return spark.read.schema(self._schemas[name]).parquet(path)
