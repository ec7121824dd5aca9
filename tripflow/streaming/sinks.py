"""Idempotent streaming sinks: replaying a micro-batch after a restart leaves stored data unchanged.

Each sink needs its own `folder`, with output under `table` and progress under `checkpoint`.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tripflow.storage.change_log import ChangeLog
from tripflow.storage.snapshots import SnapshotTable
from tripflow.streaming.runner import StreamingJob

# Only append mode has rows to emit when the watermark advances without new input.
_DISABLE_NO_DATA_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def checkpoint_path(folder: str) -> str:
    return f"{folder}/checkpoint"


def table_path(folder: str) -> str:
    return f"{folder}/table"


def _create_stream_writer(
    df: DataFrame, folder: str, output_mode: str
) -> DataStreamWriter:
    return df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_path(folder)
    )


def foreach_batch_sink(
    df: DataFrame,
    folder: str,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], None],
    read: Callable[[], DataFrame] | None = None,
) -> StreamingJob:
    """Pass each micro-batch and its ID to `write_batch`, which must be idempotent."""
    writer = _create_stream_writer(df, folder, output_mode).foreachBatch(write_batch)
    return StreamingJob(
        df.sparkSession, writer, read, settings=_DISABLE_NO_DATA_BATCHES
    )


def append_sink(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> StreamingJob:
    """Append each row to a Parquet table exactly once."""
    spark, path = df.sparkSession, table_path(folder)
    writer = (
        _create_stream_writer(df, folder, "append")
        .format("parquet")
        .option("path", path)
    )

    def read() -> DataFrame:
        return spark.read.schema(df.schema).parquet(path)

    return StreamingJob(spark, writer.partitionBy(*partition_by), read)


def upsert_sink(
    df: DataFrame, keys: Sequence[str], partition_expr: Column, folder: str
) -> StreamingJob:
    """Upsert changed aggregate rows into a `SnapshotTable`, rewriting only affected partitions."""
    table = SnapshotTable(df.sparkSession, table_path(folder), df.schema)

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.upsert(updates_df, keys, partition_expr, batch_id=batch_id)

    return foreach_batch_sink(df, folder, "update", write_batch, table.read)


def complete_sink(df: DataFrame, folder: str) -> StreamingJob:
    """Overwrite a `SnapshotTable` with the full aggregation result on each trigger."""
    table = SnapshotTable(df.sparkSession, table_path(folder), df.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace_all(batch_df, batch_id=batch_id)

    return foreach_batch_sink(df, folder, "complete", write_batch, table.read)


def change_log_sink(
    df: DataFrame, keys: Sequence[str], group_expr: Column, folder: str
) -> StreamingJob:
    """Append changed aggregate rows to a `ChangeLog`, for results too large to rewrite.

    Each `group_expr` group, such as a day, is compacted into one partition once a batch has no
    updates for it.
    """
    change_log = ChangeLog(df.sparkSession, table_path(folder), df.schema, keys)

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        if updated_groups := change_log.append(updates_df, group_expr, batch_id):
            change_log.settle(but=updated_groups)

    return foreach_batch_sink(df, folder, "update", write_batch, change_log.read)


def console_sink(
    df: DataFrame, folder: str, output_mode: str, shown_rows: int = 20
) -> StreamingJob:
    """Print the first rows of each micro-batch. Only those rows are collected to the driver."""

    def show_batch(batch_df: DataFrame, batch_id: int) -> None:
        # count() evaluates every partition, so that all of them commit their state.
        print(
            f"Batch {batch_id}: {batch_df.persist().count()} rows ({output_mode} mode)"
        )
        try:
            batch_df.show(shown_rows, truncate=False)
        finally:
            batch_df.unpersist()

    return foreach_batch_sink(df, folder, output_mode, show_batch, None)
