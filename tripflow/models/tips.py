"""Predicting tips as a share of the fare. The payment type determines which tips are recorded."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit, rint

from tripflow.functions.ratios import safe_divide
from tripflow.models.backtest import BacktestResult, backtest
from tripflow.models.medians import GroupMedians, compute_counts_and_median
from tripflow.trips.routes import with_route
from tripflow.trips.tips import filter_paid_trips

_FALLBACK_LEVELS = (("payment_type", "pickup_borough"), ("payment_type",))
_MIN_TRIPS = 20

# Tip rates are binned to half a percent. All tips above five times the fare share the last bin.
_BINS_PER_UNIT = 200
_MAX_BIN = 5 * _BINS_PER_UNIT


@dataclass(frozen=True)
class TipModel:
    """The median tip rate by payment type and pickup borough."""

    zones: DataFrame
    rates: GroupMedians
    median_tip: float

    @classmethod
    def fit(cls, trips: DataFrame, zones: DataFrame) -> "TipModel":
        """Fit on trips with a positive fare and a non-negative tip."""
        rate = safe_divide(col("tip_amount"), col("fare_amount"))
        rate_bin = least(rint(rate * _BINS_PER_UNIT), lit(_MAX_BIN)).cast("int")
        enriched_trips = with_route(filter_paid_trips(trips), zones, keep_unknown=True)
        training = enriched_trips.withColumn("rate_bin", rate_bin)
        counts, median_tip = compute_counts_and_median(
            training, [*_FALLBACK_LEVELS[0], "rate_bin"], "tip_amount"
        )
        return cls(
            zones,
            GroupMedians.fit(counts, "rate_bin", _FALLBACK_LEVELS, _MIN_TRIPS),
            median_tip,
        )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add `predicted_tip` from the fare, the payment type and the pickup zone, if known."""
        with_rates = self.rates.with_median(
            with_route(trips, self.zones, keep_unknown=True), "rate_bin"
        )
        tip = col("fare_amount").cast("double") * col("rate_bin") / _BINS_PER_UNIT
        return with_rates.select(*trips.columns, tip.alias("predicted_tip"))

    def backtest(self, holdout_trips: DataFrame) -> BacktestResult:
        """Evaluate against a baseline that always predicts the median training tip."""
        evaluation_df = self.predict(filter_paid_trips(holdout_trips)).select(
            "row_id",
            "tip_amount",
            "predicted_tip",
            lit(self.median_tip).alias("baseline"),
        )
        return backtest(evaluation_df, "tip_amount", "predicted_tip", "mae")
