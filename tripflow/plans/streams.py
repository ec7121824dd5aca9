"""Backfill-style streaming jobs that process all available data in the stored tables.

Jobs without a watermark stream the table's files in place. Jobs with a watermark replay the log in
arrival order so that no rows are dropped as late. Each job returns the contents of its sink, and
rerunning it with the same `output` processes only new files.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64

from tripflow.jobs.log_monitor import run_log_monitor
from tripflow.sources.tables import TableReader
from tripflow.storage.scratch import create_scratch_folder
from tripflow.streaming import (
    ledger_fees,
    log_hosts,
    log_records,
    log_windows,
    trip_tips,
)
from tripflow.streaming.backlog import Backlog, arrival_unit
from tripflow.streaming.runner import StreamingJob, run_available_now
from tripflow.weblog.records import parse_records

logger = logging.getLogger(__name__)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableReader(spark, data_dir, streaming=True).access_lines()


def _read_records_in_storage_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_records(_lines(spark, data_dir))


def _resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    return output or create_scratch_folder(spark, "stream")


def _run_in_order(
    build: Callable[[DataFrame, str], StreamingJob],
    spark: SparkSession,
    data_dir: str,
    output: str | None,
) -> DataFrame:
    output_dir = _resolve_output_folder(spark, output)
    backlog = Backlog(_lines(spark, data_dir), arrival_unit(), f"{output_dir}/backlog")
    job = build(parse_records(backlog.rows), output_dir)
    backlog.run([job])
    return job.read()


def log_monitor_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the log monitor, counting records, GIF requests per window and successful GETs per host."""
    source_path = TableReader(spark, data_dir).path("access_lines")
    return run_log_monitor(
        spark, source_path, _resolve_output_folder(spark, output)
    ).state()


def log_stream_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute per-host totals, stopping the stream after its first slice and then resuming it."""
    output_dir = _resolve_output_folder(spark, output)
    # Order does not matter without a watermark, so split the lines into hash buckets.
    hash_bucket = pmod(xxhash64("line_id"), 16)
    for max_slices in (1, None):
        backlog = Backlog(_lines(spark, data_dir), hash_bucket, f"{output_dir}/backlog")
        records = parse_records(backlog.rows)
        totals_job = log_hosts.host_totals(records, f"{output_dir}/host_totals")
        backlog.run(
            [
                log_records.build_record_log_flow(records, f"{output_dir}/records"),
                totals_job,
            ],
            slices=max_slices,
        )
    return totals_job.read()


def log_records_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return every log record, parsed into its seven fields."""
    records = _read_records_in_storage_order(spark, data_dir)
    return run_available_now(
        log_records.build_record_log_flow(
            records, _resolve_output_folder(spark, output)
        )
    )


def log_quarantine_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid records with typed columns and return quarantined ones with their reason."""
    records = _read_records_in_storage_order(spark, data_dir)
    sink_df = run_available_now(
        log_records.build_validation_flow(
            records, _resolve_output_folder(spark, output)
        )
    )
    return log_records.get_quarantined_records(sink_df)


def log_dedup_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate log records, keeping one copy of each."""
    records = _read_records_in_storage_order(spark, data_dir)
    return run_available_now(
        log_records.build_deduplication_flow(
            records, _resolve_output_folder(spark, output)
        )
    )


def ok_get_by_host(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a running count of successful GET requests per host."""
    records = _read_records_in_storage_order(spark, data_dir)
    return run_available_now(
        log_hosts.ok_gets(records, _resolve_output_folder(spark, output))
    )


def host_sessions_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize requests per host with a 30-minute inactivity gap, including open sessions."""
    return _run_in_order(log_hosts.host_visits, spark, data_dir, output)


def host_window_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count requests per host and sliding window."""
    return _run_in_order(log_windows.host_counts, spark, data_dir, output)


def host_window_bytes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sum response bytes per host and sliding window."""
    return _run_in_order(log_windows.host_bytes, spark, data_dir, output)


def gif_window_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count requests for GIF resources per sliding window."""
    return _run_in_order(log_windows.gif_counts, spark, data_dir, output)


def approx_window_hosts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the request count and approximate distinct host count per sliding window."""
    return _run_in_order(log_windows.approx_hosts, spark, data_dir, output)


def top_resources_per_window(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the three most requested resources per sliding window."""
    return _run_in_order(log_windows.top_resources, spark, data_dir, output)


def closed_window_error_rates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the HTTP error rate for each sliding window finalized by the watermark."""
    return _run_in_order(log_windows.closed_error_rates, spark, data_dir, output)


def request_time_window_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count requests per sliding event-time window and log metrics on dropped late data."""
    output_dir = _resolve_output_folder(spark, output)
    backlog = Backlog(
        _lines(spark, data_dir),
        arrival_unit(),
        f"{output_dir}/backlog",
        fewest_slices=4,
    )
    records = parse_records(backlog.rows)
    counts, lateness = log_windows.count_by_event_time(records, output_dir, backlog.run)
    logger.info("Windows by request time: %s", lateness)
    return counts


def route_daily_tips_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update daily tip totals per route as yellow trip files arrive."""
    trips = TableReader(spark, data_dir, streaming=True).trips("yellow")
    zones = TableReader(spark, data_dir).zones()
    return run_available_now(
        trip_tips.route_daily_tips(trips, zones, _resolve_output_folder(spark, output))
    )


def ledger_fees_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute hourly transaction counts and fees from the transaction and block streams."""
    tables = TableReader(spark, data_dir, streaming=True)
    output_dir = _resolve_output_folder(spark, output)
    return run_available_now(
        ledger_fees.hourly_fees(tables.transactions(), tables.blocks(), output_dir)
    )
