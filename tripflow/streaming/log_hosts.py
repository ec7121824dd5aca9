"""Per-host running totals and sessions for a log stream.

A byte total that overflows 64 bits is stored as null and counted in the run report, since raising
an error would fail the stream again on every restart.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_if,
    lit,
    session_window,
    try_sum,
    when,
)

from tripflow.storage.files import Folder
from tripflow.streaming import sinks
from tripflow.streaming.log_windows import with_watermark
from tripflow.streaming.runner import OVERFLOWED_TOTALS, StreamingJob, observe_problem
from tripflow.weblog.records import SESSION_GAP_SECONDS, is_ok_get, reply_bytes

# Trigger interval for publishing the complete host table during a live run.
COMPLETE_TABLE_INTERVAL = "10 seconds"


def count_ok_gets_by_host(records: DataFrame) -> DataFrame:
    return (
        records.where(is_ok_get())
        .groupBy("hostname")
        .agg(count("*").alias("ok_get_count"))
    )


def ok_gets(records: DataFrame, folder: str) -> StreamingJob:
    """Count successful GETs per host since the stream began, in complete output mode.

    Late data is never dropped, so the state keeps one row for every host seen.
    """
    job = sinks.complete_sink(count_ok_gets_by_host(records), folder)
    return replace(job, interval=COMPLETE_TABLE_INTERVAL)


def _byte_aggregates() -> list[Column]:
    # Avoid a second count: state that uses the same aggregate function twice is read incorrectly.
    has_bytes = bit_or(reply_bytes().isNotNull().cast("int"))
    return [has_bytes.alias("sized"), try_sum(reply_bytes()).alias("total_bytes")]


def _with_overflow_metric(agg_df: DataFrame) -> DataFrame:
    is_overflow = (col("sized") > 0) & col("total_bytes").isNull()
    return observe_problem(agg_df, OVERFLOWED_TOTALS, is_overflow).drop("sized")


def host_totals(records: DataFrame, folder: str) -> StreamingJob:
    """Aggregate requests, successful GETs, bytes and the latest arrival time per host.

    Each trigger writes only the updated hosts, regardless of table size.
    """
    totals_df = (
        records.where(col("hostname").isNotNull())
        .groupBy("hostname")
        .agg(
            count("*").alias("request_count"),
            count_if(is_ok_get()).alias("ok_get_count"),
            *_byte_aggregates(),
            F.max("received_at").alias("last_received_at"),
        )
    )
    return sinks.change_log_sink(
        _with_overflow_metric(totals_df), ["hostname"], lit("all"), folder
    )


def host_visits(
    records: DataFrame, folder: str, gap: str = f"{SESSION_GAP_SECONDS} seconds"
) -> StreamingJob:
    """Sessionize each host's requests, closing a session after `gap` of inactivity.

    Closed sessions are appended to the table and evicted from state. Reading the job's output
    also returns open sessions, loaded directly from the checkpoint's state store.
    """
    spark = records.sparkSession
    sessions_df = (
        with_watermark(records.where(col("hostname") != ""))
        .groupBy("hostname", session_window("event_time", gap))
        .agg(
            F.min("received_at").alias("session_start"),
            F.max("received_at").alias("last_seen"),
            count("*").alias("request_count"),
            *_byte_aggregates(),
        )
        .drop("session_window")
    )
    job = sinks.append_sink(_with_overflow_metric(sessions_df), folder)

    def read_sessions() -> DataFrame:
        closed_df = job.read()
        checkpoint = sinks.checkpoint_path(folder)
        if not Folder(spark, checkpoint).names("commits"):
            return closed_df
        state_df = spark.read.format("statestore").load(checkpoint).select("value.*")
        # State rows hold the grouping keys, then the aggregation buffers in the order above.
        state_df = state_df.drop("session_window")
        state_df = state_df.toDF(
            *sessions_df.columns, *state_df.columns[len(sessions_df.columns) :]
        )
        total_bytes = when(col("sized") > 0, col("total_bytes"))
        open_df = state_df.withColumn("total_bytes", total_bytes).select(
            *closed_df.columns
        )
        # If a batch was written but not committed, a session can be in both the table and state.
        return closed_df.unionByName(
            open_df.join(closed_df, ["hostname", "session_start"], "left_anti")
        )

    # Merge sessions locally before the shuffle to reduce skew from high-traffic hosts.
    local_merge_conf = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    return replace(job, read=read_sessions, settings=local_merge_conf)
