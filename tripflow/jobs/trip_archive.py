"""Maintain an append-only archive of typed trips, with periodic compaction."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, left, lit
from pyspark.sql.types import StructType

from tripflow.operators.joins import join_lookup
from tripflow.sources.csv_files import read_trip_files, without_misshapen
from tripflow.sources.schemas import cast_trips
from tripflow.storage.compaction import TARGET_BYTES, GroupFileStats, compact
from tripflow.storage.snapshots import SnapshotTable, next_part_name

_SCHEMA = """
    row_id bigint, source_file string, pickup_month string, pickup_at timestamp_ntz,
    dropoff_at timestamp_ntz, passenger_count int, trip_distance decimal(12,2),
    pulocationid bigint, dolocationid bigint, payment_type int, fare_amount decimal(12,2),
    tip_amount decimal(12,2)
"""

logger = logging.getLogger(__name__)


def get_archive_table(spark: SparkSession, table_path: str) -> SnapshotTable:
    """Return the trip archive table, with one partition group per pickup month."""
    return SnapshotTable(spark, table_path, StructType.fromDDL(_SCHEMA))


def append_trips(trips: DataFrame, table: SnapshotTable) -> None:
    """Atomically append the typed trips from each `source_file` not already in the table."""
    new_trips = join_lookup(
        trips, table.read().select("source_file").distinct(), ["source_file"], "anti"
    )
    month = left(col("pickup_at").cast("string"), lit(len("yyyy-MM")))
    if staged := table.stage(
        new_trips.withColumn("pickup_month", month), next_part_name(month, table)
    ):
        table.commit(staged)


def append_trip_files(
    spark: SparkSession,
    trip_files: str,
    table_path: str,
    fleet: str = "yellow",
    multi_line: bool = False,
) -> None:
    """Append trips from the CSV files that are not already in the archive."""
    with without_misshapen(
        read_trip_files(spark, trip_files, fleet, multi_line)
    ) as trips:
        append_trips(cast_trips(trips), get_archive_table(spark, table_path))


def compact_months(
    table: SnapshotTable,
    target_bytes: int = TARGET_BYTES,
    remove_replaced: bool = False,
) -> DataFrame:
    """Compact the table and return each month's trip, fare and tip totals and `GroupFileStats`.

    `remove_replaced` deletes the replaced files that were written through this `table` instance.
    """
    stats_by_month = compact(table, col("pickup_month"), target_bytes)
    if remove_replaced:
        table.remove_own_unused()
    for month, stats in stats_by_month.items():
        logger.info("Month %s: %s", month or "unknown", stats)

    totals = table.read().groupBy("pickup_month")
    totals = totals.agg(
        count("*").alias("trip_count"),
        F.sum("fare_amount").alias("total_fare"),
        F.sum("tip_amount").alias("total_tip"),
    )
    stats_schema = "month string, " + ", ".join(
        f"{name} bigint" for name in GroupFileStats._fields
    )
    stats_df = totals.sparkSession.createDataFrame(
        [(m, *s) for m, s in stats_by_month.items()], stats_schema
    )
    join_condition = coalesce("pickup_month", lit("")) == col("month")
    return totals.join(stats_df, join_condition).drop("month")


def compact_trip_table(
    spark: SparkSession, table_path: str, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Compact each month's small files in a trip table into files near the target size.

    Replaced files are retained for active readers. `unused-folders` lists what can be deleted later.
    """
    return compact_months(SnapshotTable(spark, table_path), target_bytes)
