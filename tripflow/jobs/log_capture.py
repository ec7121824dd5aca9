"""Capture live log lines with their actual arrival timestamps for later replay."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripflow.sources.streams import stream_text_file_lines
from tripflow.storage.files import Folder
from tripflow.streaming.runner import run_flows
from tripflow.streaming.sinks import append_sink

TRIGGER_SECONDS = 10
END_MARKER = "_END"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Capture:
    """All stored `lines`, and whether unprocessed input remained when the run ended."""

    lines: DataFrame
    input_left: bool


def _has_pending_files(source: str, stored_lines: DataFrame) -> bool:
    """Check the listing for uncaptured files without reading them. Empty files are ignored."""
    reader = stored_lines.sparkSession.read.format("binaryFile").option(
        "recursiveFileLookup", True
    )
    non_empty_files = reader.load(source).where(col("length") > 0)
    file_paths = non_empty_files.select(col("_metadata.file_path").alias("source_file"))
    return not file_paths.join(
        stored_lines.select("source_file").distinct(), "source_file", "anti"
    ).isEmpty()


def capture_log(
    spark: SparkSession,
    source: str,
    output: str,
    seconds: float | None = None,
    trigger_seconds: float = TRIGGER_SECONDS,
) -> Capture:
    """Stream a directory of text files and append each line exactly once to `<output>/table`.

    `received_at` is the UTC time of the trigger that ingested the line, not the file's timestamp.
    A restart resumes from the checkpoint and leaves stored timestamps unchanged. The run stops
    after `seconds` with the lines ingested so far, or drains all input once an `_END` marker file
    appears in the directory. To replay the table, pass it to `log-monitor` as the source.
    """
    folder = Folder(spark, source)
    lines = stream_text_file_lines(spark, source)
    flow = replace(append_sink(lines, output), interval=f"{trigger_seconds} seconds")
    if not folder.exists(END_MARKER):
        run_flows(
            [flow], live=True, seconds=seconds, until=lambda: folder.exists(END_MARKER)
        )
    is_drained = (
        folder.exists(END_MARKER) and run_flows([flow], seconds=seconds).finished
    )
    stored_lines = flow.read()
    has_pending_input = not is_drained and _has_pending_files(source, stored_lines)
    logger.info(
        "Capture of %s ended with %s input left",
        source,
        "some" if has_pending_input else "no",
    )
    return Capture(stored_lines, has_pending_input)
