"""Predicting trip duration from features known at pickup."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, get, lit, log, rint

from tripflow.models.backtest import BacktestResult, backtest
from tripflow.models.medians import GroupMedians, compute_counts_and_median
from tripflow.operators.columns import prevent_filter_pushdown
from tripflow.trips.routes import with_route
from tripflow.trips.traffic import duration_seconds

# Durations over three hours are assumed to come from a meter that was left running.
MAX_TRIP_SECONDS = 10_800

_ZONE_PAIR_KEYS = ["pulocationid", "dolocationid"]
_BOROUGH_KEYS = ["pickup_borough", "dropoff_borough"]
_FALLBACK_LEVELS = (_ZONE_PAIR_KEYS, ("pulocationid", "dropoff_borough"), _BOROUGH_KEYS)
_MIN_TRIPS = 2

# Durations are binned on a log scale. Each bin is about 3% wide, giving roughly 300 bins.
_BINS_PER_LOG = 32


def filter_valid_durations(trips: DataFrame) -> DataFrame:
    """Add `duration_seconds` and keep trips lasting between one second and three hours."""
    df = prevent_filter_pushdown(trips, "pickup_at", "dropoff_at")
    is_valid = col("duration_seconds").between(1, MAX_TRIP_SECONDS)
    return df.withColumn("duration_seconds", duration_seconds()).where(is_valid)


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * col("count")) / F.sum("count")


def _estimate_hour_effects(counts: DataFrame) -> list[float]:
    """Estimate, for each hour of the day, the mean offset in bins from the zone pair's average."""
    pair_means = counts.groupBy(*_ZONE_PAIR_KEYS).agg(
        _weighted_mean(col("bin")).alias("usual")
    )
    by_hour = (
        counts.join(pair_means, _ZONE_PAIR_KEYS)
        .groupBy("hour")
        .agg(_weighted_mean(col("bin") - col("usual")))
    )
    effects = dict(by_hour.collect())
    return [effects.get(hour, 0.0) for hour in range(24)]


@dataclass(frozen=True)
class DurationModel:
    """Median travel time per zone pair, scaled by an hour-of-day traffic effect.

    Pairs with too few trips fall back to the destination's borough, then to both boroughs.
    """

    zones: DataFrame
    usual_times: GroupMedians
    hour_effects: list[float]
    median_seconds: float

    @classmethod
    def fit(cls, trips: DataFrame, zones: DataFrame) -> "DurationModel":
        """Fit on trips between known zones that lasted from one second to three hours."""
        log_bin = rint(log("duration_seconds") * _BINS_PER_LOG).cast("int")
        training = with_route(filter_valid_durations(trips), zones).withColumns(
            {"hour": F.hour("pickup_at"), "bin": log_bin}
        )
        features = [*_ZONE_PAIR_KEYS, *_BOROUGH_KEYS, "hour", "bin"]
        counts, median = compute_counts_and_median(
            training, features, "duration_seconds"
        )
        effects = _estimate_hour_effects(counts)
        hour_adjusted = counts.withColumn(
            "bin", col("bin") - get(lit(effects), col("hour"))
        )
        return cls(
            zones,
            GroupMedians.fit(hour_adjusted, "bin", _FALLBACK_LEVELS, _MIN_TRIPS),
            effects,
            median,
        )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Return trips between known zones with `predicted_seconds`, from zones and pickup time."""
        with_medians = self.usual_times.with_median(
            with_route(trips, self.zones), "bin"
        )
        log_bin = col("bin") + get(lit(self.hour_effects), F.hour("pickup_at"))
        seconds = exp(log_bin / _BINS_PER_LOG)
        return with_medians.select(*trips.columns, seconds.alias("predicted_seconds"))

    def backtest(self, holdout_trips: DataFrame) -> BacktestResult:
        """Evaluate against a baseline that always predicts the median training duration."""
        baseline = lit(self.median_seconds).alias("baseline")
        predictions = self.predict(filter_valid_durations(holdout_trips))
        evaluation_df = predictions.select(
            "row_id", "duration_seconds", "predicted_seconds", baseline
        )
        return backtest(evaluation_df, "duration_seconds", "predicted_seconds", "mae")
