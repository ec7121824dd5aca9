"""Forecasting each zone's daily pickups."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    lit,
    sequence,
    when,
)

from tripflow.functions.times import Period
from tripflow.models.backtest import BacktestResult, backtest
from tripflow.storage.scratch import materialize
from tripflow.trips.routes import filter_known_zones

RECENT_WEEKS = 4

# Pickup counts at which a zone's own recent level and weekly seasonality get as much weight as
# the citywide prior. Counts this large are needed to distinguish a 5% difference from noise.
_LEVEL_PRIOR_WEIGHT = 400
_SEASONALITY_PRIOR_WEIGHT = 7 * 400

_KEYS = ["location_id", "pickup_date"]


def daily_pickups(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count `pickups` per known zone and date. Combinations without pickups are omitted."""
    return (
        filter_known_zones(trips, zones, "pulocationid")
        .groupBy("pulocationid", col("pickup_at").cast("date"))
        .count()
        .toDF(*_KEYS, "pickups")
    )


def _sum_pickups_if(condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col("pickups"))), lit(0))


def forecast_pickups(
    daily_counts: DataFrame, zones: DataFrame, history: Period, horizon: Period
) -> DataFrame:
    """Forecast `predicted_pickups` per zone and day in `horizon`, using only counts in `history`.

    `daily_counts` is the output of `daily_pickups`. The forecast is a weekly level times a weekday
    share. Most zones have too few pickups to estimate either, so both are shrunk towards the
    citywide values until the zone has enough data of its own.
    """
    history_weeks = (history.end - history.start).days // 7
    if history_weeks < RECENT_WEEKS:
        raise ValueError(f"A forecast needs at least {RECENT_WEEKS} weeks of history")
    day = col("pickup_date")

    def in_last_weeks(num_weeks: int) -> Column:
        return Period(history.end - timedelta(weeks=num_weeks), history.end).holds(day)

    aggregates = (
        _sum_pickups_if(lit(True)).alias("total"),
        _sum_pickups_if(in_last_weeks(RECENT_WEEKS)).alias("recent"),
        array(*(_sum_pickups_if(F.weekday(day) == n) for n in range(7))).alias(
            "by_weekday"
        ),
    )
    training = daily_counts.where(in_last_weeks(history_weeks))
    city_stats = training.agg(*aggregates).first()
    city_total = max(city_stats["total"], 1)

    expected = col("total") * (city_stats["recent"] / city_total)
    smoothed_recent = expected + (col("recent") - expected) * expected / (
        expected + _LEVEL_PRIOR_WEIGHT
    )
    city_share = get(
        lit([n / city_total for n in city_stats["by_weekday"]]), F.weekday(day)
    )
    smoothed_weekday = (
        get("by_weekday", F.weekday(day)) + _SEASONALITY_PRIOR_WEIGHT * city_share
    )
    weekday_share = smoothed_weekday / (col("total") + _SEASONALITY_PRIOR_WEIGHT)

    forecast_dates = sequence(lit(horizon.start), lit(horizon.end - timedelta(days=1)))
    predicted = coalesce(smoothed_recent / RECENT_WEEKS * weekday_share, lit(0.0))
    return (
        zones.select(col("locationid").alias("location_id"))
        .join(training.groupBy("location_id").agg(*aggregates), "location_id", "left")
        .withColumn("pickup_date", explode(forecast_dates))
        .select(*_KEYS, predicted.alias("predicted_pickups"))
    )


def backtest_forecast(
    trips: DataFrame, zones: DataFrame, history: Period, horizon: Period
) -> BacktestResult:
    """Compare the forecast with a seasonal naive baseline repeating the last week of `history`."""
    daily_counts = materialize(daily_pickups(trips, zones), "daily-pickups")
    weekday = F.weekday("pickup_date").alias("weekday")
    last_week = Period(history.end - timedelta(weeks=1), history.end)
    baseline = daily_counts.where(last_week.holds(col("pickup_date"))).select(
        "location_id", weekday, col("pickups").alias("baseline")
    )
    evaluation_df = (
        forecast_pickups(daily_counts, zones, history, horizon)
        .select("*", weekday)
        .join(
            daily_counts.withColumnRenamed("pickups", "actual_pickups"), _KEYS, "left"
        )
        .join(baseline, ["location_id", "weekday"], "left")
        .select(*_KEYS, "actual_pickups", "predicted_pickups", "baseline")
        .fillna(0, ["actual_pickups", "baseline"])
    )
    return backtest(evaluation_df, "actual_pickups", "predicted_pickups", "rmse")
