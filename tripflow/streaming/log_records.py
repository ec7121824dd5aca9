"""Streaming jobs that store parsed, validated or deduplicated log records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tripflow.streaming.repeats import deduplicate_stream
from tripflow.streaming.runner import StreamingJob
from tripflow.streaming.sinks import append_sink
from tripflow.weblog.records import validate_records

SOUND, QUARANTINED = "sound", "quarantined"


def build_record_log_flow(records: DataFrame, folder: str) -> StreamingJob:
    """Build a job that appends every parsed record exactly once."""
    return append_sink(records.drop("field_count"), folder)


def build_validation_flow(records: DataFrame, folder: str) -> StreamingJob:
    """Build a job that routes each non-empty record to `verdict=sound` or `verdict=quarantined`.

    Both partitions are written in one pass and one commit, so they always stay in sync.
    """
    verdict = when(col("reason").isNull(), SOUND).otherwise(QUARANTINED)
    return append_sink(
        validate_records(records).withColumn("verdict", verdict), folder, ["verdict"]
    )


def get_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the valid, typed records from the output of `build_validation_flow`."""
    return validated_df.where(col("verdict") == SOUND).drop(
        "record_text", "reason", "verdict"
    )


def get_quarantined_records(validated_df: DataFrame) -> DataFrame:
    """Return malformed records and rejection reasons from the output of `build_validation_flow`."""
    rejected_df = validated_df.where(col("verdict") == QUARANTINED)
    return rejected_df.select("line_id", "record_no", "record_text", "reason")


def build_deduplication_flow(records: DataFrame, folder: str) -> StreamingJob:
    """Build a job that deduplicates non-empty records by text, however late duplicates arrive."""
    non_empty_df = records.where(col("record_text") != "")
    deduped_df = deduplicate_stream(
        non_empty_df, ["record_text"], ["record_text", "hostname", "received_at"]
    )
    return append_sink(deduped_df, folder)
