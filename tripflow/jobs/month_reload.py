"""Maintain a trip table that holds the latest delivered revision of each month."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, inline, lit
from pyspark.sql.types import StructType

from tripflow.sources.csv_files import read_lines
from tripflow.storage.snapshots import SnapshotTable
from tripflow.trips.lines import OK, parse_trip_lines

_SCHEMA = """
    file_month string, revision int, pickup_at timestamp_ntz, dropoff_at timestamp_ntz,
    passenger_count int, trip_distance decimal(12,2), pulocationid bigint, dolocationid bigint,
    payment_type int, fare_amount decimal(12,2), tip_amount decimal(12,2)
"""

logger = logging.getLogger(__name__)


def get_trip_table(spark: SparkSession, table_path: str) -> SnapshotTable:
    """Return the trip table, partitioned by file month."""
    return SnapshotTable(spark, table_path, StructType.fromDDL(_SCHEMA))


def _build_revisions_df(spark: SparkSession, revisions: dict[str, int]) -> DataFrame:
    months = lit(list(revisions)).cast("array<string>")
    revision_numbers = lit(list(revisions.values())).cast("array<int>")
    pairs = inline(arrays_zip(months, revision_numbers))
    return spark.range(1, numPartitions=1).select(pairs.alias("file_month", "revision"))


def load_month_revisions(
    lines: DataFrame, table_path: str, fleet: str = "yellow"
) -> dict[str, int]:
    """Load lines with a `file_month` and `revision`; return the revision of each replaced month.

    A month is overwritten with its valid lines only if the incoming revision is higher than the
    stored one. Its rows and revision number are committed atomically, so loads can safely be
    retried, reordered or interrupted. Lines for other months are not parsed.
    """
    spark = lines.sparkSession
    table = get_trip_table(spark, table_path)
    stored_revisions = table.notes.get("revisions", {})
    incoming_revisions = lines.groupBy("file_month").agg(F.max("revision")).collect()
    new_revisions = {
        month: rev
        for month, rev in incoming_revisions
        if month not in stored_revisions or rev > stored_revisions[month]
    }
    if new_revisions:
        lines_to_load = lines.where(col("file_month").isin(*new_revisions)).join(
            _build_revisions_df(spark, new_revisions),
            ["file_month", "revision"],
            "left_semi",
        )
        trips = parse_trip_lines(lines_to_load, fleet).where(col("status") == OK)
        staged = table.stage(trips, col("file_month"))
        table.commit(
            staged, emptied=new_revisions, revisions=stored_revisions | new_revisions
        )
    logger.info(
        "Replaced %d of %d offered months in %s",
        len(new_revisions),
        len(incoming_revisions),
        table_path,
    )
    return new_revisions


def load_delivery_files(
    spark: SparkSession,
    trip_files: str,
    file_month: str,
    revision: int,
    table_path: str,
    fleet: str = "yellow",
) -> dict[str, int]:
    """Load the files that make up one revision of one month."""
    metadata_columns = {"file_month": lit(file_month), "revision": lit(revision)}
    return load_month_revisions(
        read_lines(spark, trip_files).withColumns(metadata_columns), table_path, fleet
    )


def compute_monthly_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """Return each stored month's revision and trip, fare and tip totals, including empty months."""
    table = get_trip_table(spark, table_path)
    totals = (
        table.read()
        .groupBy("file_month")
        .agg(
            count("*").alias("trip_count"),
            F.sum("fare_amount").alias("total_fare"),
            F.sum("tip_amount").alias("total_tip"),
        )
    )
    revisions_df = _build_revisions_df(spark, table.notes.get("revisions", {}))
    return revisions_df.join(totals, "file_month", "left").fillna(0, "trip_count")
