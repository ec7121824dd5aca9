"""The web-log monitor: a record log, sliding-window GIF counts and successful GETs per host."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, lit

from tripflow.sources.schemas import ACCESS_LINES_SCHEMA
from tripflow.sources.streams import is_socket, open_lines, stream_parquet
from tripflow.storage.files import Folder
from tripflow.storage.scratch import create_scratch_folder
from tripflow.streaming import log_hosts, log_records, log_windows, sinks
from tripflow.streaming.backlog import Backlog, arrival_unit
from tripflow.streaming.runner import StreamingJob, RunReport, run_flows
from tripflow.weblog.records import parse_records


class LogMonitor(NamedTuple):
    """The monitor's three streaming jobs, each with its own table and checkpoint."""

    records: StreamingJob
    gifs: StreamingJob
    ok_gets: StreamingJob

    @classmethod
    def of(cls, lines: DataFrame, output: str) -> "LogMonitor":
        records = parse_records(lines)
        return cls(
            log_records.build_record_log_flow(records, f"{output}/records"),
            log_windows.gif_counts(records, f"{output}/gif_windows"),
            log_hosts.ok_gets(records, f"{output}/ok_gets"),
        )

    def state(self) -> DataFrame:
        """Return the union of the counts `n` from all three tables, labelled by `report`."""
        counts = {
            "records": self.records.read().agg(count("*").alias("n")),
            "gif": self.gifs.read().withColumnRenamed("gif_count", "n"),
            "ok_get": self.ok_gets.read().withColumnRenamed("ok_get_count", "n"),
        }
        reports = (df.withColumn("report", lit(name)) for name, df in counts.items())
        combined_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), reports
        )
        return combined_df.select("report", "window_start", "hostname", "n")


class MonitorRun(NamedTuple):
    """A stopped monitor and its `report` of unprocessed input and dropped late rows."""

    flows: LogMonitor
    report: RunReport

    def state(self) -> DataFrame:
        return self.flows.state()


def spool(lines: DataFrame, path: str) -> tuple[StreamingJob, DataFrame]:
    """Return a job that spools a non-replayable source to Parquet, and a stream of its output.

    One connection can then feed any number of restartable streaming jobs. The source's offsets
    are not valid across runs, so the spool job uses a new checkpoint each time.
    """
    spark = lines.sparkSession
    folder = Folder(spark, path)
    if not folder.exists():
        folder.create()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.parquet(path, "append")

    spool_flow = sinks.foreach_batch_sink(
        lines, create_scratch_folder(spark, "spool"), "append", write_batch
    )
    return spool_flow, stream_parquet(spark, path, ACCESS_LINES_SCHEMA)


def _run_monitor_streams(
    spark: SparkSession,
    source: str,
    file_format: str,
    output: str,
    build: Callable[[DataFrame, str], LogMonitor],
    live: bool,
    seconds: float | None,
) -> MonitorRun:
    lines = open_lines(spark, source, file_format)
    if is_socket(source):
        spool_flow, spooled_lines = spool(lines, f"{output}/spool")
        flows = build(spooled_lines, output)
        report = run_flows([spool_flow, *flows], live=True, seconds=seconds)
        # Lines spooled during the last trigger still need to be processed.
        return MonitorRun(flows, report.followed_by(run_flows(flows)))
    if file_format == "text":
        flows = build(lines, output)
        return MonitorRun(flows, run_flows(flows, live, seconds))
    backlog = Backlog(lines, arrival_unit(), f"{output}/backlog")
    flows = build(backlog.rows, output)
    return MonitorRun(flows, backlog.run(flows, live, seconds))


def run_log_monitor(
    spark: SparkSession,
    source: str,
    output: str,
    file_format: str = "parquet",
    live: bool = False,
    seconds: float | None = None,
) -> MonitorRun:
    """Update the monitor's tables under `output`, resuming from the last checkpoints.

    `source` is a directory or `socket://host:port`. A directory is processed until drained unless
    `live` is set; a socket is always live. Either way the run stops after `seconds`, if given.

    Parquet files include arrival timestamps, and the backlog is ordered by them first. Lines that
    arrive behind the watermark are dropped from the GIF windows and reported. Lines from other
    sources are timestamped on ingestion, so they are never late.
    """
    return _run_monitor_streams(
        spark, source, file_format, output, LogMonitor.of, live, seconds
    )


def _build_console_monitor(
    lines: DataFrame, output: str, shown_rows: int
) -> LogMonitor:
    records = parse_records(lines)
    gif_counts = log_windows.gif_window_counts(records)
    ok_gets = log_hosts.ok_gets(records, f"{output}/ok_gets")

    def show_top_hosts(progress) -> None:
        print(f"Batch {progress.batchId}: successful GETs so far")
        ok_gets.read().orderBy(desc("ok_get_count"), "hostname").show(
            shown_rows, truncate=False
        )

    return LogMonitor(
        sinks.console_sink(records, f"{output}/records", "append", shown_rows),
        sinks.console_sink(gif_counts, f"{output}/gif_windows", "update", shown_rows),
        replace(ok_gets, on_progress=show_top_hosts),
    )


def watch_log(
    spark: SparkSession,
    source: str,
    seconds: float | None,
    file_format: str = "text",
    live: bool = True,
    shown_rows: int = 20,
) -> DataFrame:
    """Stream a socket or directory for `seconds`, printing records and counts on each trigger.

    No output persists after the application exits. Returns the successful GET counts per host.
    If `live` is false, warns when the run times out before the directory is fully processed.
    """
    build = partial(_build_console_monitor, shown_rows=shown_rows)
    output = create_scratch_folder(spark, "log-watch")
    return _run_monitor_streams(
        spark, source, file_format, output, build, live, seconds
    ).flows.ok_gets.read()
