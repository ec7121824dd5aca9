"""Manage the outputs of a single report job run."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, struct, to_json

from tripflow.storage.exports import read_export, format_run_timestamp, write_csv
from tripflow.storage.files import Folder
from tripflow.storage.scratch import write_table_with_metrics

PREVIEW_ROWS = 5

logger = logging.getLogger(__name__)


class ReportRun:
    """Writes each table to `<output>/<table>/<run timestamp>`, so no run overwrites another.

    Schemas, previews and metrics are logged. `finish` also writes them to
    `<output>/summary/<run timestamp>.txt`, which serves as the run's completion marker.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._spark, self._output = spark, output
        self._summary: list[str] = []
        self.stamp = format_run_timestamp()
        self.tables: dict[str, DataFrame] = {}
        self.figures: dict[str, int] = {}

    def path(self, table_name: str) -> str:
        return f"{self._output}/{table_name}/{self.stamp}"

    def _say(self, message: str) -> None:
        logger.info("%s", message)
        self._summary.append(message)

    def record(self, name: str, value: int) -> None:
        self.figures[name] = value
        self._say(f"{name}: {value}")

    def show_schema(self, title: str, df: DataFrame) -> None:
        self._say(f"Schema of {title}:\n{df.schema.treeString()}")

    def preview(self, title: str, df: DataFrame) -> None:
        preview_rows = df.limit(PREVIEW_ROWS).select(to_json(struct("*"))).collect()
        self._say(
            "\n".join(
                [f"First rows of {title}:", *(line for (line,) in preview_rows), ""]
            )
        )

    def write(self, table_name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table, record its row count as `<table_name>_rows`, and read it back."""
        self.tables[table_name], metrics = write_table_with_metrics(
            df, self.path(table_name), rows=count("*")
        )
        self.record(f"{table_name}_rows", metrics["rows"])
        return self.tables[table_name]

    def write_sheet(self, table_name: str, df: DataFrame, order: str) -> DataFrame:
        """Write a small table, such as a top ten or daily totals, as a single sorted CSV file."""
        write_csv(df.repartition(1).sortWithinPartitions(order), self.path(table_name))
        self.tables[table_name] = read_export(
            self._spark, self.path(table_name), df.schema
        )
        return self.tables[table_name]

    def finish(self) -> "ReportRun":
        summary_folder = Folder(self._spark, f"{self._output}/summary")
        summary_folder.publish_text(
            f"{self.stamp}.txt", "\n".join(self._summary) + "\n"
        )
        return self
