"""Models trained on a year of yellow taxi trips and on the web log. Error metrics are logged."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripflow.functions.times import Period
from tripflow.models.demand import backtest_forecast
from tripflow.models.durations import DurationModel
from tripflow.models.host_anomalies import HostNorms, host_behaviour
from tripflow.models.tips import TipModel
from tripflow.models.zone_clusters import cluster_zones
from tripflow.sources.schemas import TRIP_YEAR
from tripflow.sources.tables import TableReader
from tripflow.storage.scratch import materialize, new_scratch_path, write_table
from tripflow.weblog.records import parse_records

logger = logging.getLogger(__name__)


def _train_test_periods(first_test_month: int) -> tuple[Period, Period]:
    year = Period.year(TRIP_YEAR)
    split_date = date(TRIP_YEAR, first_test_month, 1)
    return Period(year.start, split_date), Period(split_date, year.end)


def tip_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on January to October and predict tips for November and December."""
    reader = TableReader(spark, data_dir)
    train_df, test_df = (
        reader.trips("yellow", picked_up=period) for period in _train_test_periods(11)
    )
    result = TipModel.fit(train_df, reader.zones()).backtest(test_df)
    logger.info("Tip model: %s", result)
    return result.predictions


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on January to October and predict trip durations for November and December."""
    reader = TableReader(spark, data_dir)
    train_df, test_df = (
        reader.trips("yellow", picked_up=period) for period in _train_test_periods(11)
    )
    result = DurationModel.fit(train_df, reader.zones()).backtest(test_df)
    logger.info("Duration model: %s", result)
    return result.predictions


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on January to November and forecast each zone's daily pickups for December."""
    reader = TableReader(spark, data_dir)
    result = backtest_forecast(
        reader.trips("yellow"), reader.zones(), *_train_test_periods(12)
    )
    logger.info("Demand forecast: %s", result)
    return result.predictions


def zone_demand_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group zones into four clusters by hourly pickup profile and write the centres to `output`."""
    reader = TableReader(spark, data_dir)
    clusters = cluster_zones(reader.trips("yellow"), reader.zones())
    output = output or new_scratch_path(spark, "zone-kinds")
    write_table(clusters.centres, output)
    logger.info("Wrote the hourly profiles of the cluster centres to %s", output)
    return clusters.zones


def host_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's behavioural features, anomaly score and crawler/scanner classification."""
    records_df = parse_records(TableReader(spark, data_dir).access_lines())
    host_features_df = materialize(host_behaviour(records_df), "host-behaviour")
    return HostNorms.fit(host_features_df).score(host_features_df)
