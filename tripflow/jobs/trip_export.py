"""Export trips enriched with zone names as CSV."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tripflow.sources.csv_files import (
    read_trip_files,
    read_zone_files,
    without_misshapen,
)
from tripflow.sources.schemas import cast_trips
from tripflow.storage.exports import export_csv, read_export
from tripflow.trips.routes import with_route

EXPORTED_COLUMNS = (
    "row_id",
    "pickup_at",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "pickup_zone",
    "dropoff_zone",
    "route",
)

logger = logging.getLogger(__name__)


def _export(enriched_trips: DataFrame, output: str, single_file: bool) -> DataFrame:
    export_df = enriched_trips.select(*EXPORTED_COLUMNS)
    path = export_csv(export_df, output, "enriched_trips", single_file)
    logger.info("Exported trips to %s", path)
    return read_export(export_df.sparkSession, path, export_df.schema)


def export_trips(
    trips: DataFrame, zones: DataFrame, output: str, single_file: bool = False
) -> DataFrame:
    """Write typed trips to a new timestamped directory under `output` and read them back."""
    return _export(with_route(trips, zones), output, single_file)


def export_trip_files(
    spark: SparkSession,
    trip_files: str,
    zone_file: str,
    output: str,
    fleet: str = "yellow",
    single_file: bool = False,
) -> DataFrame:
    """Read trips from CSV files and export them with their zone names and route."""
    trips = cast_trips(read_trip_files(spark, trip_files, fleet))
    enriched_trips = with_route(
        trips, read_zone_files(spark, zone_file), keep_unknown=True
    )
    with without_misshapen(enriched_trips) as well_formed_trips:
        return _export(well_formed_trips.dropna(subset="route"), output, single_file)
