"""Block and miner statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    floor,
    greatest,
    least,
    lit,
)

from tripflow.functions.ratios import safe_divide
from tripflow.ledger.matching import deduplicate_blocks, deduplicate_transactions
from tripflow.operators.joins import join_lookup
from tripflow.operators.ranking import top_k


def largest_blocks(blocks: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` largest block rows with their miners, without deduplicating."""
    order = [desc_nulls_last("block_size"), asc("block_hash")]
    return top_k(blocks.select("block_hash", "miner", "block_size"), order, k)


def block_dates(blocks: DataFrame) -> DataFrame:
    """Return each block row with its UTC date as a `yyyy-MM-dd` string."""
    formatted_date = col("block_date").cast("string").alias("formatted_date")
    return blocks.select("block_hash", "block_timestamp", formatted_date)


def _get_blocks_with_known_miner(blocks: DataFrame, *columns: str) -> DataFrame:
    return deduplicate_blocks(blocks.where(col("miner").isNotNull()), "miner", *columns)


def top_miners_by_size(blocks: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` non-null miners by the total size of their distinct blocks."""
    totals = (
        _get_blocks_with_known_miner(blocks, "block_size")
        .groupBy("miner")
        .agg(count("*").alias("block_count"), F.sum("block_size").alias("total_size"))
    )
    return top_k(totals, [desc_nulls_last("total_size"), asc("miner")], k)


def find_most_active_miner(blocks: DataFrame) -> str | None:
    """Return the non-null miner with the most distinct blocks, breaking ties by lowest address."""
    counts = _get_blocks_with_known_miner(blocks).groupBy("miner").count()
    top_row = counts.orderBy(desc("count"), "miner").first()
    return top_row and top_row["miner"]


def miner_concentration(blocks: DataFrame) -> DataFrame:
    """Compute the minimum number of miners that produced a majority of each day's blocks.

    Blocks with a null miner are excluded. `herfindahl` is the sum of the miners' squared shares.
    Miners are grouped by block count before sorting, leaving at most sqrt(2n) rows for n blocks.
    """
    blocks_each = col("blocks_each")
    miners = col("miners")
    tiers = (
        _get_blocks_with_known_miner(
            blocks.where(col("block_date").isNotNull()), "block_date"
        )
        .groupBy("block_date", "miner")
        .agg(count("*").alias("blocks_each"))
        .groupBy("block_date", blocks_each)
        .agg(count("*").alias("miners"))
    )
    window = Window.partitionBy("block_date")
    total_blocks = F.sum(blocks_each * miners).over(window)
    preceding_blocks = (
        F.sum(blocks_each * miners).over(window.orderBy(blocks_each.desc()))
        - blocks_each * miners
    )
    miners_needed = floor((total_blocks / 2 - preceding_blocks) / blocks_each) + 1
    majority_miners = least(miners, greatest(miners_needed, lit(0)))
    return (
        tiers.withColumns(
            {"share": blocks_each / total_blocks, "taken": majority_miners}
        )
        .groupBy("block_date")
        .agg(
            F.sum(blocks_each * miners).alias("block_count"),
            F.sum(miners).alias("miner_count"),
            F.sum("taken").alias("majority_miners"),
            F.max("share").alias("top_share"),
            F.sum(miners * F.pow("share", 2)).alias("herfindahl"),
        )
    )


def miner_daily_fees(blocks: DataFrame, transactions: DataFrame) -> DataFrame:
    """Aggregate blocks, empty blocks, transactions, fees and block share by date and miner.

    Both inputs are deduplicated. Transactions are pre-aggregated by block before the join.
    """
    dated_blocks = deduplicate_blocks(
        blocks.where(col("block_date").isNotNull()), "block_date", "miner"
    )
    tx_totals = (
        deduplicate_transactions(transactions, "fee")
        .groupBy("block_hash")
        .agg(count("*").alias("tx_count"), F.sum("fee").alias("fee"))
    )
    by_miner = (
        dated_blocks.join(tx_totals, "block_hash", "left")
        .groupBy("block_date", "miner")
        .agg(
            count("*").alias("block_count"),
            count_if(col("tx_count").isNull()).alias("empty_blocks"),
            coalesce(F.sum("tx_count"), lit(0)).alias("tx_count"),
            coalesce(F.sum("fee"), lit(0)).alias("total_fee"),
        )
    )
    by_day = dated_blocks.groupBy("block_date").agg(count("*").alias("day_blocks"))
    return (
        join_lookup(by_miner, by_day, ["block_date"])
        .withColumn("block_share", safe_divide(col("block_count"), col("day_blocks")))
        .drop("day_blocks")
    )


def audit_block_export(blocks: DataFrame, transactions: DataFrame) -> DataFrame:
    """Check each exported block for duplicate rows, transaction completeness and a missing parent."""
    unique_blocks = deduplicate_blocks(
        blocks, "parent_hash", "block_timestamp", "transaction_count"
    )
    parents = deduplicate_blocks(blocks, "block_timestamp").select(
        col("block_hash").alias("parent_hash"),
        col("block_timestamp").alias("parent_timestamp"),
        lit(True).alias("is_parent"),
    )
    tx_counts = deduplicate_transactions(transactions).groupBy("block_hash").count()
    found_count = coalesce("count", lit(0))
    return (
        join_lookup(unique_blocks, parents, ["parent_hash"], "left")
        .join(tx_counts, "block_hash", "left")
        .select(
            "block_hash",
            "copies",
            col("transaction_count").alias("declared_count"),
            found_count.alias("found_count"),
            (col("transaction_count") == found_count).alias("is_complete"),
            col("is_parent").isNotNull().alias("parent_found"),
            (col("block_timestamp") - col("parent_timestamp")).alias(
                "seconds_since_parent"
            ),
        )
    )
