"""Stream trip files from a directory to maintain a table of daily tips per route."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripflow.sources.csv_files import MALFORMED, read_zone_files, stream_trip_files
from tripflow.sources.schemas import cast_trips
from tripflow.streaming.runner import observe_problem, run_flows
from tripflow.streaming.trip_tips import route_daily_tips


def follow_trip_files(
    spark: SparkSession,
    trip_files: str,
    zone_file: str,
    output: str,
    fleet: str = "yellow",
    header: str | None = None,
    live: bool = False,
    seconds: float | None = None,
) -> DataFrame:
    """Update the daily tips per route with the trip files that have arrived since the last run.

    Files with more than the nine trip fields require an explicit `header`. With `live`, the job
    keeps polling for new files, for `seconds` if given. Returns the stored table.
    """
    raw_trips = stream_trip_files(spark, trip_files, fleet, header)
    trips = cast_trips(observe_problem(raw_trips, "misshapen_lines", col(MALFORMED)))
    flow = route_daily_tips(trips, read_zone_files(spark, zone_file), output)
    run_flows([flow], live, seconds)
    return flow.read()
