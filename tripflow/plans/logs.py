"""Batch queries on the stored web log."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.sources.tables import TableReader
from tripflow.streaming.log_windows import WATERMARK_SECONDS
from tripflow.weblog import navigation, reports
from tripflow.weblog.records import parse_records


def late_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per minute that a watermark on request time would treat as late."""
    records_df = parse_records(TableReader(spark, data_dir).access_lines())
    return reports.lateness_by_minute(records_df, WATERMARK_SECONDS)


def heavy_hitter_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resources that receive at least 0.5% of all requests, with estimated counts."""
    return reports.heavy_hitter_resources(
        parse_records(TableReader(spark, data_dir).access_lines())
    )


def server_error_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect server outages: runs of minutes with a 5xx error rate of at least 25%."""
    return reports.detect_server_outages(
        parse_records(TableReader(spark, data_dir).access_lines())
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions, including session entries and exits."""
    return navigation.count_page_transitions(
        parse_records(TableReader(spark, data_dir).access_lines())
    )
