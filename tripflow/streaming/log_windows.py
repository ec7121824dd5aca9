"""Sliding-window aggregations over a log stream.

Windows are 60 seconds long and slide every 30 seconds, so each record falls into two windows. A
window's state is evicted once the watermark (max event time minus three seconds) passes its end.
Spark partially aggregates before the shuffle, so a busy host or window does not cause skew.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    timestamp_seconds,
    try_sum,
)
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tripflow.functions.ratios import safe_divide
from tripflow.functions.times import utc_ntz_to_timestamp, timestamp_to_utc_ntz
from tripflow.operators.columns import prevent_filter_pushdown
from tripflow.operators.ranking import top_k_per_group
from tripflow.storage.snapshots import SnapshotTable
from tripflow.streaming import sinks
from tripflow.streaming.runner import (
    OVERFLOWED_TOTALS,
    StreamingJob,
    RunReport,
    observe_problem,
    run_flows,
)
from tripflow.weblog.records import is_gif, reply_bytes, request_seconds, status_code

# Sliding window and watermark settings shared by all log streams.
WINDOW_SECONDS = 60
SLIDE_SECONDS = 30
WATERMARK_SECONDS = 3

# 2**12 HyperLogLog registers: at most 4 KiB per window, with a standard error of 1.6%.
HOST_SKETCH_BITS = 12

_WINDOW_COLUMNS = ["window_start", "window_end"]


def with_watermark(records: DataFrame, event_time: Column | None = None) -> DataFrame:
    """Add a watermarked `event_time` column, defaulting to the arrival time."""
    event_time = (
        utc_ntz_to_timestamp(col("received_at")) if event_time is None else event_time
    )
    events_df = records.withColumn("event_time", event_time)
    return events_df.withWatermark("event_time", f"{WATERMARK_SECONDS} seconds")


def _aggregate_by_window(
    events_df: DataFrame, *keys: str, **aggregates: Column
) -> DataFrame:
    window = F.window(
        "event_time", f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds"
    )
    bounds = (
        timestamp_to_utc_ntz(col(name.replace("_", "."))).alias(name)
        for name in _WINDOW_COLUMNS
    )
    return (
        events_df.groupBy(window, *keys)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .select(*bounds, *keys, *aggregates)
    )


def _window_start_date() -> Column:
    return col("window_start").cast("date")


def host_counts(records: DataFrame, folder: str) -> StreamingJob:
    """Count records per window and host. Records without a hostname are grouped under null."""
    counts = _aggregate_by_window(
        with_watermark(records), "hostname", request_count=count("*")
    )
    return sinks.change_log_sink(
        counts, [*_WINDOW_COLUMNS, "hostname"], _window_start_date(), folder
    )


def host_bytes(records: DataFrame, folder: str) -> StreamingJob:
    """Sum bytes sent per window and host, skipping records with a null hostname or size.

    A total that overflows 64 bits is stored as null and reported, because raising an error would
    fail the stream on every restart.
    """
    bytes_df = prevent_filter_pushdown(
        records.withColumn("bytes", reply_bytes()), "bytes"
    )
    bytes_df = bytes_df.dropna(subset=["hostname", "bytes"])
    totals = _aggregate_by_window(
        with_watermark(bytes_df), "hostname", total_bytes=try_sum("bytes")
    )
    totals = observe_problem(totals, OVERFLOWED_TOTALS, col("total_bytes").isNull())
    return sinks.change_log_sink(
        totals, [*_WINDOW_COLUMNS, "hostname"], _window_start_date(), folder
    )


def gif_window_counts(records: DataFrame) -> DataFrame:
    return _aggregate_by_window(
        with_watermark(records.where(is_gif())), gif_count=count("*")
    )


def gif_counts(records: DataFrame, folder: str) -> StreamingJob:
    """Count GIF requests per window, upserting the changed windows on each trigger."""
    return sinks.upsert_sink(
        gif_window_counts(records), _WINDOW_COLUMNS, _window_start_date(), folder
    )


def approx_hosts(records: DataFrame, folder: str) -> StreamingJob:
    """Count requests and estimate distinct hosts, using one HyperLogLog sketch per window."""
    metrics = _aggregate_by_window(
        with_watermark(records.where(col("hostname") != "")),
        request_count=count("*"),
        approx_hosts=hll_sketch_estimate(hll_sketch_agg("hostname", HOST_SKETCH_BITS)),
    )
    return sinks.change_log_sink(metrics, _WINDOW_COLUMNS, _window_start_date(), folder)


def closed_error_rates(records: DataFrame, folder: str) -> StreamingJob:
    """Append each window's 4xx/5xx error rate once, when the watermark closes the window."""
    counts = _aggregate_by_window(
        with_watermark(records.withColumn("status", status_code())),
        response_count=count("status"),
        error_count=count_if(col("status").between(400, 599)),
    )
    rate = safe_divide(col("error_count"), col("response_count"))
    return sinks.append_sink(counts.withColumn("error_rate", rate), folder)


def top_resources(records: DataFrame, folder: str, k: int = 3) -> StreamingJob:
    """Maintain the `k` most requested resources per window.

    Counts only increase, so a window's new top k is drawn from its stored top k and the resources
    whose count just changed. The table therefore never needs more than `k` rows per window.
    """
    requests_df = with_watermark(records.where(col("resource") != ""))
    counts = _aggregate_by_window(requests_df, "resource", request_count=count("*"))
    schema_df = counts.select(
        *_WINDOW_COLUMNS, lit(0).alias("top_rank"), "resource", "request_count"
    )
    table = SnapshotTable(
        records.sparkSession, sinks.table_path(folder), schema_df.schema
    )

    def select_top_k(df: DataFrame) -> DataFrame:
        return top_k_per_group(
            df, _WINDOW_COLUMNS, [desc("request_count"), asc("resource")], k
        )

    def merge_top_k(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        grouped = existing_df.unionByName(updates_df).groupBy(
            *_WINDOW_COLUMNS, "resource"
        )
        return select_top_k(grouped.agg(F.max("request_count").alias("request_count")))

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.merge(
            select_top_k(updates_df),
            _window_start_date(),
            merge_top_k,
            batch_id=batch_id,
        )

    return sinks.foreach_batch_sink(counts, folder, "update", write_batch, table.read)


@dataclass
class LatenessReport:
    """Watermark metrics for one run. A late record may be dropped from one or both of its windows."""

    records: int = 0
    dropped_window_entries: int = 0
    released_windows: int = 0


def count_by_event_time(
    records: DataFrame,
    folder: str,
    run_jobs: Callable[[Sequence[StreamingJob]], RunReport] = run_flows,
) -> tuple[DataFrame, LatenessReport]:
    """Count records per request-time window, running the query to completion with `run_jobs`.

    Request times lag behind arrival times, so the watermark does drop late records here.
    """
    times_df = prevent_filter_pushdown(
        records.select(request_seconds().alias("seconds")), "seconds"
    ).dropna()
    observed_df = times_df.observe("timed", count("*").alias("records"))
    events_df = with_watermark(observed_df, timestamp_seconds("seconds"))
    counts = _aggregate_by_window(events_df, request_count=count("*"))
    job = sinks.change_log_sink(counts, _WINDOW_COLUMNS, _window_start_date(), folder)
    report = LatenessReport()

    def record_progress(progress: StreamingQueryProgress) -> None:
        report.records += sum(
            row["records"] for row in progress.observedMetrics.values()
        )
        report.released_windows += sum(
            state.numRowsRemoved for state in progress.stateOperators
        )

    def count_stored_entries() -> int:
        return job.read().agg(F.sum("request_count")).first()[0] or 0

    initial_entries = count_stored_entries()
    run_jobs([replace(job, on_progress=record_progress)])
    expected_entries = report.records * WINDOW_SECONDS // SLIDE_SECONDS
    report.dropped_window_entries = expected_entries - (
        count_stored_entries() - initial_entries
    )
    return job.read(), report
