"""Start, monitor and gracefully stop concurrent streaming queries."""

import logging
import math
import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_if
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tripflow.session import default_settings, is_local_mode

# Problems reported by a run: updates to windows or visits already closed by the watermark (each
# covering one or more records), and totals stored as null because they overflowed their type.
LATE_UPDATES = "late_updates"
OVERFLOWED_TOTALS = "overflowed_totals"

_PROBLEM_METRIC_PREFIX = "problem: "
_POLL_SECONDS = 0.05

# Keep state off-heap in RocksDB. With changelog checkpointing, each batch uploads only its changes.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count only feeds a metric and costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Outcome of a run: whether all jobs consumed all their input, and a count of each problem."""

    finished: bool
    problems: Counter[str]

    def followed_by(self, next_report: "RunReport") -> "RunReport":
        return RunReport(next_report.finished, self.problems + next_report.problems)

    def cut_short(self) -> "RunReport":
        logger.warning("Stopped with input left; the results so far are partial")
        return RunReport(False, self.problems)


def observe_problem(df: DataFrame, problem: str, condition: Column) -> DataFrame:
    """Attach an observed metric that counts rows matching `condition` under `problem`."""
    return df.observe(
        _PROBLEM_METRIC_PREFIX + problem, count_if(condition).alias("rows")
    )


@dataclass(frozen=True)
class StreamingJob:
    """A streaming query that is ready to start, with a `read` callable that loads its output.

    `interval` is the trigger interval in live mode. `settings` are defaults that the session
    config overrides. `on_progress` is called once per completed micro-batch.
    """

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame] | None = None
    interval: str = "0 seconds"
    settings: Mapping[str, str] = field(default_factory=dict)
    on_progress: Callable[[StreamingQueryProgress], None] | None = None


class _RunningJob:
    """A started job that tracks how many micro-batches it has completed in this run."""

    def __init__(self, job: StreamingJob, live: bool):
        settings = {**_STATE_STORE_CONFIG, **job.settings}
        if is_local_mode(job.spark):
            # Adaptive query execution cannot coalesce state partitions, and the default is 200.
            cores = job.spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(cores)
        trigger = {"processingTime": job.interval} if live else {"availableNow": True}
        with default_settings(job.spark, settings):
            self.query: StreamingQuery = job.writer.trigger(**trigger).start()
        self.batches = 0
        self.problems: Counter[str] = Counter()
        self._flow, self._last_batch = job, -1

    def has_ended(self) -> bool:
        """Poll the query for termination and record its progress. Raise its error if it failed."""
        terminated = self.query.awaitTermination(_POLL_SECONDS)
        last_progress = self.query.lastProgress
        if last_progress and last_progress.batchId > self._last_batch:
            for progress in self.query.recentProgress:
                # An idle query also reports progress, using the ID of the batch it has yet to run.
                if (
                    progress.batchId > self._last_batch
                    and "addBatch" in progress.durationMs
                ):
                    self._note(progress)
        return terminated

    def _note(self, progress: StreamingQueryProgress) -> None:
        self.batches, self._last_batch = self.batches + 1, progress.batchId
        late_updates = sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        )
        batch_problems = Counter({LATE_UPDATES: late_updates})
        for name, metrics in progress.observedMetrics.items():
            if name.startswith(_PROBLEM_METRIC_PREFIX):
                batch_problems[name.removeprefix(_PROBLEM_METRIC_PREFIX)] = metrics[
                    "rows"
                ]
        if batch_problems := +batch_problems:
            logger.warning(
                "Batch %d of a stream met %s", progress.batchId, dict(batch_problems)
            )
            self.problems += batch_problems
        if self._flow.on_progress:
            self._flow.on_progress(progress)

    def is_waiting(self) -> bool:
        return self.query.status["message"].startswith("Waiting")

    def has_batch_in_hand(self) -> bool:
        status = self.query.status
        return status["isTriggerActive"] and status["isDataAvailable"]


def run_flows(
    flows: Sequence[StreamingJob],
    live: bool = False,
    seconds: float | None = None,
    until: Callable[[], bool] = lambda: False,
) -> RunReport:
    """Run jobs concurrently on the available input or, if `live`, keep running as more arrives.

    After `seconds`, or once `until` returns true, each job finishes its in-flight micro-batch,
    however long that takes, and is then stopped, so every run makes progress. If one job fails, all
    are stopped and its error is raised. Problems and unprocessed input are both reported and logged.
    """
    deadline = time.monotonic() + (math.inf if seconds is None else seconds)
    started, stopped = [], []
    with ExitStack() as cleanup:
        for job in flows:
            started.append(_RunningJob(job, live))
            cleanup.callback(started[-1].query.stop)

        active, batches_at_deadline = list(started), {}
        while active := [
            run for run in active if run not in stopped and not run.has_ended()
        ]:
            if not batches_at_deadline and (time.monotonic() >= deadline or until()):
                batches_at_deadline = {run: run.batches for run in active}
            for run in active if batches_at_deadline else ():
                on_next_batch = (
                    run.batches > batches_at_deadline[run] and run.has_batch_in_hand()
                )
                if on_next_batch or live and run.is_waiting():
                    run.query.stop()
                    run.has_ended()
                    stopped.append(run)
    report = RunReport(not stopped, sum((run.problems for run in started), Counter()))
    return report.cut_short() if stopped and not live else report


def run_available_now(job: StreamingJob) -> DataFrame:
    """Process all currently available input and return the job's stored output."""
    run_flows([job])
    return job.read()
