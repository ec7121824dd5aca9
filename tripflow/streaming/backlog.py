"""Replay of a file backlog in event-time order, so that watermarks do not drop its rows.

Spark processes files in the order they were written. Files from different servers overlap in event
time, so once a backlog spans several micro-batches, the watermark drops most of it as late data.
To avoid this, new files are first partitioned into *units*, such as hours, without a shuffle. Each
*slice* of a few units is then moved to the jobs' input directory and processed as one micro-batch.
This does not depend on file modification times, the file system or the number of cores.

    staged/<load>/unit=<n>/    rows pending release
    loads/<batch>              completion marker containing the load's path
    released/<load>-<n>/       rows available to the jobs
"""

import math
import time
from collections import defaultdict
from collections.abc import Iterator, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, floor, lit

from tripflow.functions.times import SECONDS_PER_HOUR, to_epoch_seconds
from tripflow.sources.streams import create_file_stream_reader
from tripflow.storage.files import Folder
from tripflow.streaming.runner import StreamingJob, RunReport, run_flows
from tripflow.streaming.sinks import foreach_batch_sink

BYTES_PER_SLICE = 32 * 1024**3


def arrival_unit(seconds: int = SECONDS_PER_HOUR) -> Column:
    """Bucket `received_at` into units of `seconds`. One unit is the minimum micro-batch size."""
    return coalesce(floor(to_epoch_seconds(col("received_at")) / seconds), lit(0))


class Backlog:
    """Stages the `source` stream and replays it as `rows`, in ascending order of integer `unit`.

    Progress is stored in `work_dir`, so a later run resumes where this one stops. Pending units
    are split into `fewest_slices` slices, or more if a slice would exceed `BYTES_PER_SLICE`.
    """

    def __init__(
        self, source: DataFrame, unit: Column, work_dir: str, fewest_slices: int = 2
    ):
        spark = source.sparkSession
        self._source = source
        self._unit = unit
        self._fewest_slices = fewest_slices
        self._path = work_dir
        self._folder = Folder(spark, work_dir)
        self._own_loads: dict[str, str] = {}
        self._own_released: list[str] = []
        if not self._folder.exists("released"):
            Folder(spark, f"{work_dir}/released").create()
        reader = create_file_stream_reader(spark, in_batches=False).option(
            "recursiveFileLookup", True
        )
        self.rows = reader.schema(source.schema).parquet(f"{work_dir}/released")

    def _stage(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._folder.exists(marker := f"loads/{batch_id}"):
            return
        # Spark has committed all earlier batches, so their empty load directories can be deleted.
        for load_dir, earlier_marker in list(self._own_loads.items()):
            if not self._folder.names(load_dir):
                self._folder.remove(earlier_marker)
                self._folder.remove(load_dir)
                del self._own_loads[load_dir]
        load_dir = self._folder.claim(f"staged/{uuid4().hex}")
        output_df = batch_df.withColumn("unit", self._unit.cast("bigint"))
        output_df.write.partitionBy("unit").parquet(f"{self._path}/{load_dir}")
        self._folder.publish_text(marker, load_dir)
        self._own_loads[load_dir] = marker

    def _waiting(self, batch_ids: Sequence[str | int]) -> list[list[str]]:
        """Return the given batches' pending directories, grouped by unit in ascending order."""
        dirs_by_unit = defaultdict(list)
        for load_dir in (
            self._folder.read_text(f"loads/{batch_id}") for batch_id in batch_ids
        ):
            for name in self._folder.names(load_dir):
                dirs_by_unit[int(name.removeprefix("unit="))].append(
                    f"{load_dir}/{name}"
                )
        return [dirs_by_unit[unit] for unit in sorted(dirs_by_unit)]

    def _slices(self) -> Iterator[list[str]]:
        """Yield the directories of each slice.

        Always yields at least one slice, so the jobs also process input left by an earlier run.
        """
        units = self._waiting(self._folder.names("loads"))
        max_units = math.ceil(len(units) / self._fewest_slices)
        slice_dirs, num_units, slice_bytes = [], 0, 0
        for unit_dirs in units:
            unit_bytes = sum(sum(self._folder.file_sizes(name)) for name in unit_dirs)
            if slice_dirs and (
                num_units == max_units or slice_bytes + unit_bytes > BYTES_PER_SLICE
            ):
                yield slice_dirs
                slice_dirs, num_units, slice_bytes = [], 0, 0
            slice_dirs = slice_dirs + unit_dirs
            num_units = num_units + 1
            slice_bytes = slice_bytes + unit_bytes
        yield slice_dirs

    def _release(self, staged_dirs: Sequence[str]) -> None:
        for name in staged_dirs:
            load_dir, _, unit = name.rpartition("/unit=")
            target = f"released/{load_dir.removeprefix('staged/')}-{unit}"
            if load_dir in self._own_loads:
                self._own_released.append(self._folder.claim(target))
            self._folder.move(name, target)

    def _pass_on(self, batch_df: DataFrame, batch_id: int) -> None:
        self._stage(batch_df, batch_id)
        for unit_dirs in self._waiting([batch_id]):
            self._release(unit_dirs)

    def run(
        self,
        jobs: Sequence[StreamingJob],
        live: bool = False,
        seconds: float | None = None,
        slices: int | None = None,
    ) -> RunReport:
        """Run `jobs` over the available input. `jobs` must include every consumer of `rows`.

        The run stops early after `slices` slices, or after the current slice once `seconds` have
        elapsed. With `live`, it continues past the backlog and releases new files as they arrive.
        Rows that then fall behind a job's watermark are dropped as late and reported.
        """
        deadline = time.monotonic() + (math.inf if seconds is None else seconds)
        report = run_flows(
            [foreach_batch_sink(self._source, self._path, "append", self._stage)]
        )
        for num_completed, slice_dirs in enumerate(self._slices()):
            if num_completed and (
                num_completed == slices or time.monotonic() >= deadline
            ):
                return report.cut_short()
            processed_dirs, self._own_released = self._own_released, []
            self._release(slice_dirs)
            report = report.followed_by(run_flows(jobs))
            for name in processed_dirs:
                self._folder.remove(name)
        if not live:
            return report
        ingest_job = foreach_batch_sink(
            self._source, self._path, "append", self._pass_on
        )
        return report.followed_by(
            run_flows([ingest_job, *jobs], True, deadline - time.monotonic())
        )
