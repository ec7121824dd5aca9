"""Incrementally maintain tip totals by month and route, merging each trip file exactly once."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, when
from pyspark.sql.types import StructType

from tripflow.sources.csv_files import (
    MALFORMED,
    read_trip_files,
    read_zone_files,
    log_malformed_lines,
)
from tripflow.sources.schemas import cast_trips
from tripflow.storage.scratch import materialize_with_metrics
from tripflow.storage.snapshots import SnapshotTable
from tripflow.trips.routes import with_route
from tripflow.trips.tips import merge_tip_totals, tip_totals

_SCHEMA = """
    month int, route string, trip_count bigint, total_tip decimal(22,2), avg_tip double,
    file_count bigint
"""

logger = logging.getLogger(__name__)


def get_tip_table(spark: SparkSession, table_path: str) -> SnapshotTable:
    """Return the tip totals table. Its `merged_files` metadata lists the files already merged."""
    return SnapshotTable(spark, table_path, StructType.fromDDL(_SCHEMA))


def merge_new_trips(trips: DataFrame, zones: DataFrame, table_path: str) -> list[str]:
    """Merge the trips from each new `source_file` and return the names of those files.

    Previously merged files are filtered by name, so Spark prunes them without opening them.
    Late-arriving trips count towards their own month. The totals and the list of merged files
    are committed atomically, so an interrupted or repeated run never double-counts.
    """
    table = get_tip_table(trips.sparkSession, table_path)
    merged_files = table.notes.get("merged_files", [])
    new_trips = trips.where(~col("source_file").isin(merged_files))
    # Keep unknown zones for now, so that files with no valid trips are still recorded as merged.
    new_trips = with_route(new_trips, zones, keep_unknown=True)
    is_malformed = col(MALFORMED) if MALFORMED in trips.columns else lit(False)
    file_totals, metrics = materialize_with_metrics(
        tip_totals(
            new_trips, "source_file", "month", "route", is_malformed.alias(MALFORMED)
        ),
        "file-totals",
        files=collect_set("source_file"),
        misshapen=F.sum(when(col(MALFORMED), col("trip_count"))),
    )
    log_malformed_lines(metrics["misshapen"])
    new_files = sorted(metrics["files"])
    if new_files:
        new_totals = file_totals.dropna(subset="route").withColumn("file_count", lit(1))
        combined_df = table.read().unionByName(
            new_totals.drop("source_file", MALFORMED)
        )
        merged_totals = merge_tip_totals(
            combined_df, "month", "route", file_count=F.sum("file_count")
        )
        table.replace_all(merged_totals, merged_files=merged_files + new_files)
    logger.info("Merged %d new files into %s", len(new_files), table_path)
    return new_files


def merge_new_trip_files(
    spark: SparkSession,
    trip_files: str,
    zone_file: str,
    table_path: str,
    fleet: str = "yellow",
    multi_line: bool = False,
) -> list[str]:
    """Merge the CSV files that are not yet included in the tip table.

    Files are identified by full path, so merged files must not be moved and resubmitted.
    """
    trips = cast_trips(read_trip_files(spark, trip_files, fleet, multi_line))
    return merge_new_trips(trips, read_zone_files(spark, zone_file), table_path)
