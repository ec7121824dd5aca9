"""Structured Streaming file and socket sources."""

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tripflow.functions.times import timestamp_to_utc_ntz
from tripflow.sources.schemas import ACCESS_LINES_SCHEMA
from tripflow.storage.files import Folder

BYTES_PER_CORE_AND_BATCH = 256 * 1024**2


def create_file_stream_reader(
    spark: SparkSession, in_batches: bool = True
) -> DataStreamReader:
    """Create a reader that ingests new files in size-limited micro-batches, or all at once.

    Files are read oldest first. This does not guarantee event-time order, so watermarked jobs read
    through a `Backlog`. `maxFileAge` is raised because by default Spark would skip a new file whose
    modification time is over a week old.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    max_batch_bytes = BYTES_PER_CORE_AND_BATCH * spark.sparkContext.defaultParallelism
    return (
        reader.option("maxBytesPerTrigger", max_batch_bytes) if in_batches else reader
    )


def stream_parquet(spark: SparkSession, path: str, layout: StructType) -> DataFrame:
    """Stream Parquet files directly from `path`."""
    if Folder(spark, path).is_file():
        # The file source requires a directory or glob, so use a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return create_file_stream_reader(spark).schema(layout).parquet(path)


def _with_arrival_time(
    lines: DataFrame, arrival_time: Column, *extra_columns: Column
) -> DataFrame:
    return lines.select(
        lit(None).cast("bigint").alias("line_id"),
        timestamp_to_utc_ntz(arrival_time).alias("received_at"),
        col("value").alias("line_text"),
        *extra_columns,
    )


def stream_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a text socket with arrival timestamps. This source is not replayable."""
    reader = spark.readStream.format("socket").options(
        host=host, port=port, includeTimestamp=True
    )
    return _with_arrival_time(reader.load(), col("timestamp"))


def stream_text_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines and their `source_file` from text files in a directory and its subdirectories.

    The arrival time is the micro-batch timestamp, which stays the same if the batch is replayed.
    A leading byte order mark is stripped from each file's first line.
    """
    lines = create_file_stream_reader(spark).text(path, recursiveFileLookup=True)
    return _with_arrival_time(
        lines, current_timestamp(), col("_metadata.file_path").alias("source_file")
    )


def is_socket(source: str) -> bool:
    return source.startswith("socket://")


def open_lines(
    spark: SparkSession, source: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream `line_id`, `received_at` and `line_text` from `socket://host:port` or a directory.

    Parquet files supply their own ids and arrival times; for other sources `line_id` is null.
    """
    if is_socket(source):
        address = urlsplit(source)
        if not address.hostname or not address.port:
            raise ValueError(f"Expected socket://host:port, got {source}")
        return stream_socket_lines(spark, address.hostname, address.port)
    if file_format == "parquet":
        return stream_parquet(spark, source, ACCESS_LINES_SCHEMA)
    if file_format == "text":
        return stream_text_file_lines(spark, source).drop("source_file")
    raise ValueError(f"Lines come as 'parquet' or 'text' files, not as {file_format!r}")
