"""Taxi trip report: aggregate tips by month and route from trip files and the zone lookup."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tripflow.functions.times import Period
from tripflow.jobs.runs import ReportRun
from tripflow.operators.ranking import mark_top_k
from tripflow.session import run_concurrently
from tripflow.sources.csv_files import MALFORMED, read_trip_files, read_zone_files
from tripflow.sources.schemas import cast_trips
from tripflow.storage.scratch import materialize_with_metrics
from tripflow.trips import tips
from tripflow.trips.fares import EARLY_FEBRUARY, is_short_and_expensive
from tripflow.trips.routes import enriched_trips, with_route


def run_trip_report(
    spark: SparkSession,
    trip_files: str,
    zone_file: str,
    output: str,
    fleet: str = "yellow",
    short_trip_period: Period = EARLY_FEBRUARY,
    multi_line: bool = False,
) -> ReportRun:
    """Write `route_month_tips`, `zero_tip_routes`, `top_routes` and `short_expensive_by_day`.

    The trip files are parsed once, into a small aggregate from which all four tables are derived.
    """
    run = ReportRun(spark, output)
    zones = read_zone_files(spark, zone_file)
    trips = cast_trips(read_trip_files(spark, trip_files, fleet, multi_line))

    def preview_inputs() -> None:
        inputs = {
            "zones": zones,
            "trips": trips,
            "enriched trips": enriched_trips(trips, zones),
        }
        for title, df in inputs.items():
            run.show_schema(title, df)
            run.preview(title, df)

    is_flagged = short_trip_period.holds(col("pickup_at")) & is_short_and_expensive()
    flagged_date = when(is_flagged, col("pickup_at").cast("date")).alias("pickup_date")
    trips_with_route = with_route(trips, zones, keep_unknown=True)
    _, (trip_totals, metrics) = run_concurrently(
        spark,
        preview_inputs,
        lambda: materialize_with_metrics(
            tips.tip_totals(
                trips_with_route, "month", "route", flagged_date, MALFORMED
            ),
            "trip-tally",
            trips=F.sum("trip_count"),
            misshapen=F.sum(when(col(MALFORMED), col("trip_count"))),
        ),
    )
    run.record("trip_rows_read", metrics["trips"] or 0)
    run.record("misshapen_lines", metrics["misshapen"] or 0)

    by_day = trip_totals.dropna(subset="pickup_date").groupBy("pickup_date")
    short_trips = by_day.agg(F.sum("trip_count").alias("trip_count"))
    totals = tips.merge_tip_totals(trip_totals.dropna(subset="route"), "month", "route")
    totals = totals.withColumn("is_zero_tip", tips.is_zero_tip())
    ranked = mark_top_k(
        totals, ["month", "route"], tips.order_by_average_tip_desc(), tips.TOP_ROUTES
    )
    route_month_tips = run.write("route_month_tips", ranked).drop("top_rank")
    run_concurrently(
        spark,
        lambda: run.write("zero_tip_routes", tips.zero_tip_routes(route_month_tips)),
        lambda: run.write("top_routes", tips.top_routes(route_month_tips)),
        lambda: run.write("short_expensive_by_day", short_trips),
    )
    return run.finish()
