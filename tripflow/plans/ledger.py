"""Queries on the ledger's blocks and transactions."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.ledger import activity, blocks, holding, matching, sketches
from tripflow.sources.tables import TableReader
from tripflow.storage.scratch import new_scratch_path, write_table


def largest_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest blocks with their miners."""
    return blocks.largest_blocks(TableReader(spark, data_dir).blocks())


def block_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block with the calendar date of its timestamp."""
    return blocks.block_dates(TableReader(spark, data_dir).blocks())


def top_miners_by_total_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten miners by total block size in bytes."""
    return blocks.top_miners_by_size(TableReader(spark, data_dir).blocks())


def tx_block_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its block's miner, size and date."""
    reader = TableReader(spark, data_dir)
    return matching.join_transactions_to_blocks(reader.transactions(), reader.blocks())


def tx_block_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched transaction-block pairs and the unmatched rows on each side of the join."""
    reader = TableReader(spark, data_dir)
    return matching.compute_join_counts(reader.transactions(), reader.blocks())


def daily_blocks_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct non-empty blocks and distinct senders for each day of September 2015."""
    reader = TableReader(spark, data_dir)
    september_blocks_df = reader.blocks(mined=activity.ACTIVITY_PERIOD)
    return activity.daily_blocks_senders(reader.transactions(), september_blocks_df)


def daily_first_tx_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the fees of each block's first transaction for each day of October 2015."""
    reader = TableReader(spark, data_dir)
    october_blocks_df = reader.blocks(mined=activity.FEE_PERIOD)
    return activity.daily_first_transaction_fees(
        reader.transactions(), october_blocks_df
    )


def miner_daily_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate blocks, empty blocks, transactions, fees and block share per miner and day."""
    reader = TableReader(spark, data_dir)
    return blocks.miner_daily_fees(reader.blocks(), reader.transactions())


def daily_miner_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of miners that produced over half of each day's blocks."""
    return blocks.miner_concentration(TableReader(spark, data_dir).blocks())


def block_export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each block's duplicates, missing transactions or parent, and time since its parent."""
    reader = TableReader(spark, data_dir)
    return blocks.audit_block_export(reader.blocks(), reader.transactions())


def daily_sender_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new and rolling seven-day active senders for each day of the ledger."""
    reader = TableReader(spark, data_dir)
    return activity.sender_growth(reader.transactions(), reader.blocks())


def address_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each address's daily received, sent and fee totals and its running balance."""
    reader = TableReader(spark, data_dir)
    return activity.address_daily_balance(reader.transactions(), reader.blocks())


def payment_holding_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its sender's latest prior incoming payment and the elapsed time."""
    reader = TableReader(spark, data_dir)
    return holding.compute_holding_times(reader.transactions(), reader.blocks())


def approx_distinct_senders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate daily, monthly and total distinct senders."""
    reader = TableReader(spark, data_dir)
    daily_sketches_df = sketches.build_daily_sender_sketches(
        reader.transactions(), reader.blocks()
    )
    materialized_df = write_table(
        daily_sketches_df, output or new_scratch_path(spark, "sender-sketches")
    )
    return sketches.estimate_distinct_senders(materialized_df)
