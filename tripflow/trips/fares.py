"""Fare reports: revenue by area, quantiles per route, outliers and refunds."""

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    grouping,
    lit,
    percentile_approx,
    struct,
    when,
)

from tripflow.functions.times import Period
from tripflow.operators.columns import prevent_filter_pushdown
from tripflow.operators.joins import join_lookup
from tripflow.operators.quantiles import exact_quantiles
from tripflow.operators.running import with_preceding_aggregate
from tripflow.storage.scratch import materialize
from tripflow.trips.routes import with_route

# Thresholds and reporting week for short, expensive trips.
EXPENSIVE_FARE_THRESHOLD = 50
SHORT_TRIP_MILES = 1
EARLY_FEBRUARY = Period(date(2023, 2, 1), date(2023, 2, 7))

QUANTILE_RANK_ERROR = 0.0005


def is_short_and_expensive() -> Column:
    return (col("fare_amount") > EXPENSIVE_FARE_THRESHOLD) & (
        col("trip_distance") < SHORT_TRIP_MILES
    )


def short_expensive_by_day(trips: DataFrame) -> DataFrame:
    """Count short, expensive trips per pickup date."""
    return (
        trips.where(is_short_and_expensive())
        .groupBy(col("pickup_at").cast("date").alias("pickup_date"))
        .agg(count("*").alias("trip_count"))
    )


def revenue_subtotals(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up trip counts, fares and tips by pickup `level`: 'zone', 'borough' and 'all'."""
    zone_totals = (
        trips.groupBy(col("pulocationid").alias("location_id"))
        .agg(
            count("*").alias("trip_count"),
            F.sum("fare_amount").alias("total_fare"),
            F.sum("tip_amount").alias("total_tip"),
        )
        .join(
            zones.select(col("locationid").alias("location_id"), "borough"),
            "location_id",
        )
    )
    # A rollup of empty input has no grand total, so always include a zero-count placeholder row.
    placeholder_df = trips.sparkSession.range(1).select(
        lit(0).cast("bigint").alias("trip_count")
    )
    level = (
        when(grouping("borough") == 1, "all")
        .when(grouping("location_id") == 1, "borough")
        .otherwise("zone")
    )
    return (
        zone_totals.unionByName(placeholder_df, allowMissingColumns=True)
        .rollup("borough", "location_id")
        .agg(
            level.alias("level"),
            F.sum("trip_count").alias("trip_count"),
            F.sum("total_fare").cast("decimal(22,2)").alias("total_fare"),
            F.sum("total_tip").cast("decimal(22,2)").alias("total_tip"),
        )
        .where((col("trip_count") > 0) | (col("level") == "all"))
        .select(
            "level", "borough", "location_id", "trip_count", "total_fare", "total_tip"
        )
    )


def find_fare_outliers(trips: DataFrame) -> DataFrame:
    """Return trips whose fare exceeds Q3 + 3 * IQR (interquartile range) for their zone pair.

    Only positive fares are considered. Zone IDs need not be in the lookup, so the number of pairs
    is unbounded. The limits are materialized so Spark can choose a join strategy from their size.
    """
    zone_keys = ["pulocationid", "dolocationid"]
    fare = col("fare_amount")
    counts = trips.dropna(subset=zone_keys).groupBy(*zone_keys, "fare_amount").count()
    quartiles = exact_quantiles(
        materialize(counts, "fare-counts").where(fare > 0),
        zone_keys,
        "fare_amount",
        {"q1": Fraction(1, 4), "q3": Fraction(3, 4)},
    )
    limit = (col("q3") + 3 * (col("q3") - col("q1"))).cast("decimal(14,2)")
    limits = materialize(
        quartiles.select(*zone_keys, limit.alias("fare_limit")), "fare-limits"
    )
    return (
        trips.join(limits, zone_keys)
        .where(fare > col("fare_limit"))
        .select("row_id", *zone_keys, "fare_amount", "fare_limit")
    )


def match_refunds_to_charges(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each negative-fare trip with the `original_row_id` of the charge it reverses.

    Refunds match charges on the `by` columns, timestamps, zones and absolute fare, using null-safe
    equality. In load order, the n-th refund reverses the n-th charge. An unmatched refund, such as
    a duplicate refund, is a payout with no corresponding payment.
    Refunds are rare, so they are materialized first and only matching charges are numbered.
    """
    fare = col("fare_amount")
    join_key = struct(
        *by,
        "pickup_at",
        "dropoff_at",
        "pulocationid",
        "dolocationid",
        F.abs(fare).alias("refund"),
    ).alias("ride")
    refunds = materialize(trips.where(fare < 0).select("row_id", join_key), "refunds")
    charges = prevent_filter_pushdown(
        trips.where(fare > 0).select("row_id", join_key), "ride"
    )
    charges = join_lookup(charges, refunds.select("ride").distinct(), ["ride"])
    transactions = refunds.withColumn("is_refund", lit(True)).unionByName(
        materialize(charges, "charges").withColumn("is_refund", lit(False))
    )
    numbered_df = with_preceding_aggregate(
        transactions.withColumn("one", lit(1)),
        ["ride", "is_refund"],
        ["row_id"],
        F.sum,
        "one",
        "turn",
    )
    is_refund = col("is_refund")
    row_id = col("row_id")
    return (
        numbered_df.groupBy("ride", "turn")
        .agg(
            F.max(when(is_refund, row_id)).alias("row_id"),
            F.max(when(~is_refund, row_id)).alias("original_row_id"),
        )
        .dropna(subset="row_id")
        .select("ride.*", "row_id", "original_row_id")
        .select(*by, "row_id", "pickup_at", "refund", "original_row_id")
    )


def approx_fare_quantiles(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 fare per route, using one mergeable sketch per task.

    Each value is an actual fare on the route, within `QUANTILE_RANK_ERROR` of the exact rank.
    """
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "fare_amount", [*percentiles.values()], int(1 / QUANTILE_RANK_ERROR)
    )
    return (
        with_route(trips, zones)
        .groupBy("route")
        .agg(count("fare_amount").alias("fare_count"), quantiles.alias("quantiles"))
        .where(col("fare_count") > 0)
        .select(
            "route",
            "fare_count",
            *(
                get("quantiles", index).alias(name)
                for index, name in enumerate(percentiles)
            ),
        )
    )
