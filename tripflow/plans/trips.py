"""Taxi trip queries. Each uses the yellow fleet unless stated otherwise."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.functions.times import Period
from tripflow.jobs.trip_cleaning import clean_trips
from tripflow.jobs.trip_export import export_trips
from tripflow.sources.schemas import FLEETS, TRIP_YEAR
from tripflow.sources.tables import TableReader
from tripflow.storage.scratch import new_scratch_path
from tripflow.trips import fares, quality, revisions, routes, tips, traffic


def trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each fleet's trip files."""
    tables = TableReader(spark, data_dir)
    return quality.count_rows_by_fleet(
        {fleet: tables.raw_trips(fleet) for fleet in FLEETS}
    )


def trip_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and unparseable values per field and monthly file, for both fleets."""
    return quality.profile_field_quality(
        TableReader(spark, data_dir).raw_trips(*FLEETS)
    )


def unmatched_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find both fleets' zone ids missing from the lookup, with trip counts and fare totals."""
    tables = TableReader(spark, data_dir)
    return quality.find_unmatched_zone_ids(tables.raw_trips(*FLEETS), tables.zones())


def late_trip_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate both fleets' trips and fares by monthly file and delivery delay in months."""
    return quality.summarize_delivery_delays(
        TableReader(spark, data_dir).trips(*FLEETS)
    )


def repeated_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write deduplicated trips and return a summary of the trips that had duplicates."""
    trips = TableReader(spark, data_dir).raw_trips("yellow")
    return quality.deduplicate_trips(
        trips, output or new_scratch_path(spark, "distinct-trips")
    )


def trip_cleaning_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write clean and quarantined trips for both fleets and return each row's outcome."""
    cleaned = clean_trips(
        spark, data_dir, output or new_scratch_path(spark, "cleaning")
    )
    return cleaned.all_rows().select(
        "fleet", "row_id", "pickup_at", "fare_amount", "outcome"
    )


def trip_revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips added or removed between consecutive revisions of each month."""
    return revisions.diff_revisions(TableReader(spark, data_dir).trip_lines())


def short_expensive_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips under one mile with a fare above 50, per day in early February."""
    trips = TableReader(spark, data_dir).trips("yellow", picked_up=fares.EARLY_FEBRUARY)
    return fares.short_expensive_by_day(trips)


def dual_zone_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich trips with pickup and drop-off borough, zone and service zone, plus route and month."""
    tables = TableReader(spark, data_dir)
    return routes.enriched_trips(tables.trips("yellow"), tables.zones())


def enriched_trips_csv_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export trips with their zone names as CSV to a timestamped directory and read them back."""
    tables = TableReader(spark, data_dir)
    output = output or new_scratch_path(spark, "trip-export")
    return export_trips(tables.trips("yellow"), tables.zones(), output, single_file)


def route_month_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count, total tip and average tip per month and borough-to-borough route."""
    tables = TableReader(spark, data_dir)
    return tips.route_month_tips(tables.trips("yellow"), tables.zones())


def zero_tip_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (month, route) groups whose average tip is exactly zero."""
    return tips.zero_tip_routes(route_month_tips(spark, data_dir))


def top_routes_by_avg_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten (month, route) groups with the highest average tip."""
    return tips.top_routes(route_month_tips(spark, data_dir))


def route_tip_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's month-over-month trend in average tip and year-to-date tip total."""
    tables = TableReader(spark, data_dir)
    trips = tables.trips("yellow", picked_up=Period.year(TRIP_YEAR))
    return tips.compute_monthly_tip_trends(tips.route_month_tips(trips, tables.zones()))


def route_tipping_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tip rate, tip per passenger and zero-tip share per route and payment type."""
    tables = TableReader(spark, data_dir)
    return tips.summarize_tips_by_payment_type(tables.trips("yellow"), tables.zones())


def fleet_route_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two fleets' trip counts and average tips per month and route."""
    tables = TableReader(spark, data_dir)
    return tips.compare_fleets(tables.trips(*FLEETS), tables.zones())


def borough_revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trips, fares and tips by pickup zone, with borough subtotals and a grand total."""
    tables = TableReader(spark, data_dir)
    return fares.revenue_subtotals(tables.trips("yellow"), tables.zones())


def fare_outlier_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose fare is a high outlier for their pickup and drop-off zone pair."""
    return fares.find_fare_outliers(TableReader(spark, data_dir).trips("yellow"))


def trip_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to its original charge, keeping unmatched refunds."""
    return fares.match_refunds_to_charges(TableReader(spark, data_dir).trips("yellow"))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentile fare per route."""
    tables = TableReader(spark, data_dir)
    return fares.approx_fare_quantiles(tables.trips("yellow"), tables.zones())


def zone_pair_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both fleets' origin-destination matrix, with fares and exact duration percentiles."""
    tables = TableReader(spark, data_dir)
    return traffic.zone_pair_matrix(tables.trips(*FLEETS), tables.zones())


def zone_hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups and drop-offs per zone and hourly bucket, across both fleets."""
    tables = TableReader(spark, data_dir)
    return traffic.count_hourly_zone_traffic(tables.trips(*FLEETS), tables.zones())


def daily_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak number of concurrent trips across both fleets and when it occurred."""
    return traffic.daily_peak_occupancy(TableReader(spark, data_dir).trips(*FLEETS))


def top_destinations_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent destinations per pickup zone and month."""
    tables = TableReader(spark, data_dir)
    return traffic.top_destinations(tables.trips("yellow"), tables.zones())
