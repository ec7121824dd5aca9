"""Hourly transaction counts and fees, from a stream of transactions and a stream of blocks."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, trunc, try_sum, when

from tripflow.functions.times import SECONDS_PER_HOUR, floor_timestamp, utc_clock
from tripflow.storage.change_log import ChangeLog
from tripflow.storage.snapshots import SnapshotTable
from tripflow.streaming import sinks
from tripflow.streaming.repeats import deduplicate_stream
from tripflow.streaming.runner import StreamingJob

logger = logging.getLogger(__name__)


def _aggregate_by_block(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Aggregate distinct transactions by block hash. The hour is null until the block arrives."""
    mined_df = transactions.where(col("block_hash").isNotNull())
    fees_df = deduplicate_stream(
        mined_df, ["block_hash", "tx_hash"], ["block_hash", "fee"]
    )
    hour = floor_timestamp(utc_clock(col("block_timestamp")), SECONDS_PER_HOUR)
    events_df = fees_df.withColumn("is_transaction", lit(True)).unionByName(
        blocks.select("block_hash", hour.alias("hour_start")), allowMissingColumns=True
    )
    return events_df.groupBy("block_hash").agg(
        F.max("hour_start").alias("hour_start"),
        count("is_transaction").alias("tx_count"),
        count("fee").alias("fee_count"),
        try_sum("fee").alias("total_fee"),
    )


def _is_fee_overflow() -> Column:
    return (col("fee_count") > 0) & col("total_fee").isNull()


def _aggregate_by_hour(block_totals: DataFrame) -> DataFrame:
    """Roll up block totals by hour.

    Fees are non-negative, so an overflow in a block's total implies one in its hourly total.
    """
    return block_totals.groupBy("hour_start").agg(
        F.sum("tx_count").alias("tx_count"),
        F.sum("fee_count").alias("fee_count"),
        when(~bool_or(_is_fee_overflow()), try_sum("total_fee")).alias("total_fee"),
    )


def hourly_fees(
    transactions: DataFrame, blocks: DataFrame, folder: str
) -> StreamingJob:
    """Aggregate transactions and fees by their block's UTC hour, regardless of arrival order.

    A stream-stream join would keep every transaction in state and skew a hot block onto one task.
    Instead, both streams feed one aggregation by block hash, which stores unmatched transactions
    as a count and a sum. Updated block totals are appended to a table partitioned by day, and only
    the affected hours are recomputed, so replaying a batch is idempotent.

    Fee totals that exceed 38 digits do not fail the query. Once the block has arrived, the total
    for its hour is set to null and a warning is logged.
    """
    spark = transactions.sparkSession
    totals_df = _aggregate_by_block(transactions, blocks)
    block_table = ChangeLog(
        spark, f"{folder}/blocks", totals_df.schema, ["hour_start", "block_hash"]
    )
    hourly_table = SnapshotTable(
        spark, sinks.table_path(folder), _aggregate_by_hour(totals_df).schema
    )
    day = col("hour_start").cast("date")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        matched_df = batch_df.where(
            col("hour_start").isNotNull() & (col("tx_count") > 0)
        )
        rebalanced_df = matched_df.withColumn("day", day).hint("rebalance", "day")
        if not (days := block_table.append(rebalanced_df, day, batch_id)):
            return
        updated_df = block_table.history(days).where(col("batch_id") == batch_id)
        blocks_df = block_table.read(days).join(
            updated_df.select("hour_start").distinct(), "hour_start"
        )
        months = hourly_table.upsert(
            _aggregate_by_hour(blocks_df), ["hour_start"], trunc(day, "month")
        )
        if (
            overflow_count := hourly_table.read(months)
            .where(_is_fee_overflow())
            .count()
        ):
            logger.warning(
                "The fees of %d hours exceed 38 digits and are null", overflow_count
            )

    return sinks.foreach_batch_sink(
        totals_df,
        folder,
        "update",
        write_batch,
        lambda: hourly_table.read().drop("fee_count"),
    )
