"""Trip traffic metrics: origin-destination flows, zone inflow and outflow, and peak occupancy."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    inline,
    lead,
    lit,
    min_by,
    month,
    posexplode,
    sequence,
    struct,
    when,
)

from tripflow.functions.ratios import safe_divide
from tripflow.functions.times import SECONDS_PER_HOUR, floor_timestamp, seconds_between
from tripflow.operators.columns import prevent_filter_pushdown
from tripflow.operators.quantiles import exact_quantiles
from tripflow.operators.ranking import top_k_per_group
from tripflow.storage.scratch import materialize
from tripflow.trips.routes import ZONE_ID_COLUMNS, filter_known_zones

_ZONE_PAIR_ALIASES = {"pulocationid": "src", "dolocationid": "dst"}


def duration_seconds() -> Column:
    return seconds_between(col("pickup_at"), col("dropoff_at"))


def trips_between_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Rename the zone ID columns to `src` and `dst` and keep trips with both in the lookup."""
    return filter_known_zones(
        trips.withColumnsRenamed(_ZONE_PAIR_ALIASES), zones, "src", "dst"
    )


def zone_pair_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip count, total fare, and exact median and p90 duration per zone pair.

    Trips without a positive duration are included in the totals but not the quantiles. The input
    is scanned once and pre-aggregated by zone pair and duration; all metrics use that aggregate.
    """
    pair_keys = ["src", "dst"]
    counts = materialize(
        trips_between_zones(trips, zones)
        .groupBy(*pair_keys, duration_seconds().alias("seconds"))
        .agg(count("*").alias("count"), F.sum("fare_amount").alias("fares")),
        "duration-counts",
    )
    quantiles = {"median_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)}
    durations = exact_quantiles(
        counts.where(col("seconds") > 0), pair_keys, "seconds", quantiles
    )
    totals = counts.groupBy(*pair_keys).agg(
        F.sum("count").alias("trip_count"),
        F.sum("fares").cast("decimal(22,2)").alias("total_fare"),
    )
    return totals.join(durations, pair_keys, "left")


def count_hourly_zone_traffic(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count pickups and drop-offs per zone and hour, treating them as independent events."""
    event_structs = (
        struct(
            col(zone_column).alias("location_id"),
            floor_timestamp(col(f"{event_type}_at"), SECONDS_PER_HOUR).alias(
                "hour_start"
            ),
            lit(event_type == "pickup").alias("is_pickup"),
        )
        for event_type, zone_column in ZONE_ID_COLUMNS.items()
    )
    events = trips.select(inline(array(*event_structs))).where(
        col("hour_start").isNotNull()
    )
    return (
        filter_known_zones(events, zones, "location_id")
        .groupBy("location_id", "hour_start")
        .agg(
            count_if("is_pickup").alias("pickups"),
            count_if(~col("is_pickup")).alias("dropoffs"),
        )
        .withColumn("net_inflow", col("dropoffs") - col("pickups"))
    )


def _daily_peak_occupancy_deltas(trips: DataFrame) -> DataFrame:
    """Compute peak concurrent trips relative to midnight, per date with a pickup or drop-off."""
    pickup = col("pickup_at")
    dropoff = col("dropoff_at")
    is_refund = (col("fare_amount") < 0).eqNullSafe(True)
    running_delta = F.sum("cabs").over(Window.partitionBy("date").orderBy("at"))
    return (
        prevent_filter_pushdown(trips, "pickup_at", "dropoff_at")
        .where((dropoff > pickup) & ~is_refund)
        .select(posexplode(array(dropoff, pickup)).alias("pickups", "at"))
        .groupBy(col("at").cast("date").alias("date"), "at")
        .agg(
            F.sum(2 * col("pickups") - 1).alias("cabs"),
            F.sum("pickups").alias("pickups"),
        )
        .withColumn("rise", running_delta)
        .groupBy("date")
        .agg(
            F.sum("pickups").alias("pickups"),
            F.sum("cabs").alias("net"),
            F.min("at").alias("first_at"),
            F.max("rise").alias("rise"),
            min_by("at", struct(-col("rise"), "at")).alias("risen_at"),
        )
    )


def daily_peak_occupancy(trips: DataFrame) -> DataFrame:
    """Return pickups, peak concurrent trips and earliest peak time per date with an active trip.

    A trip is active over [pickup, drop-off), which may span several days. Refunds are excluded.
    Trips are converted to per-second deltas and summed within each day, so the global running
    total that carries trips across midnight processes only one row per day.
    """
    date = col("date")
    carryover = col("carried")
    date_window = Window.orderBy("date")
    fill_end_date = when(
        carryover + col("net") > 0, lead(date).over(date_window) - 1
    ).otherwise(date)
    midnight = col("trip_date").cast("timestamp_ntz")
    has_events = col("trip_date") == date
    peaks_at_event = has_events & ((col("rise") > 0) | (col("first_at") == midnight))
    peak_delta = (
        when(peaks_at_event, col("rise")).when(has_events, 0).otherwise(col("net"))
    )
    return (
        _daily_peak_occupancy_deltas(trips)
        .withColumn("carried", F.sum("net").over(date_window) - col("net"))
        .withColumn("quiet_days", datediff(fill_end_date, date))
        .withColumn("later", explode(sequence(lit(0), "quiet_days")))
        .withColumn("trip_date", date_add(date, "later"))
        .select(
            "trip_date",
            when(has_events, col("pickups")).otherwise(0).alias("trip_count"),
            (carryover + peak_delta).alias("peak_trips"),
            when(peaks_at_event, col("risen_at")).otherwise(midnight).alias("peak_at"),
        )
        .where(col("peak_trips") > 0)
    )


def top_destinations(trips: DataFrame, zones: DataFrame, k: int = 3) -> DataFrame:
    """Return the `k` most frequent destinations per month and pickup zone, with trip shares."""
    counts = (
        trips_between_zones(trips, zones)
        .groupBy(month("pickup_at").alias("month"), "src", "dst")
        .agg(count("*").alias("trip_count"))
    )
    # Busy origins cause no skew: each window partition has at most one row per lookup zone.
    origin_total = F.sum("trip_count").over(Window.partitionBy("month", "src"))
    shares = counts.withColumn(
        "trip_share", safe_divide(col("trip_count"), origin_total)
    )
    zone_names = zones.select(
        col("locationid").alias("dst"), col("zone_name").alias("dst_zone")
    )
    return (
        top_k_per_group(shares, ["month", "src"], [desc("trip_count"), asc("dst")], k)
        .join(zone_names, "dst")
        .select(
            "month", "src", "top_rank", "dst", "dst_zone", "trip_count", "trip_share"
        )
    )
