"""Join transactions to blocks. Both tables are large, and the join key may be skewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tripflow.operators.joins import join_lookup


def deduplicate_blocks(blocks: DataFrame, *columns: str) -> DataFrame:
    """Return one row per block with the given columns and its input row count as `copies`."""
    return blocks.groupBy("block_hash", *columns).agg(count("*").alias("copies"))


def deduplicate_transactions(transactions: DataFrame, *columns: str) -> DataFrame:
    """Return one row per transaction and block with `columns`, excluding pending transactions."""
    mined = transactions.where(col("block_hash").isNotNull())
    return mined.select("block_hash", "tx_hash", *columns).distinct()


def with_block_date(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add the block's `block_date` and `copies`, dropping transactions without a dated block."""
    dates = deduplicate_blocks(
        blocks.where(col("block_date").isNotNull()), "block_date"
    )
    return join_lookup(transactions, dates, ["block_hash"])


def join_transactions_to_blocks(
    transactions: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Join transactions to their block's miner, size and date, keeping duplicates on both sides.

    Both inputs feed the shuffle directly, so adaptive query execution can split skewed
    partitions on either side.
    """
    block_attributes = blocks.select("block_hash", "miner", "block_size", "block_date")
    return transactions.join(block_attributes, "block_hash").select(
        "tx_hash",
        "block_hash",
        "block_number",
        "transaction_index",
        "from_address",
        "gas",
        "gas_price",
        "miner",
        "block_size",
        "block_date",
    )


def compute_join_counts(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Count the output rows of `join_transactions_to_blocks` and the unmatched rows on each side.

    Avoids the join by counting both sides per hash in one shuffle and multiplying the counts.
    """
    join_keys = transactions.select(
        "block_hash", lit(False).alias("is_block")
    ).unionByName(blocks.select("block_hash", lit(True).alias("is_block")))
    key_counts = join_keys.groupBy("block_hash").agg(
        count_if(~col("is_block")).alias("tx_rows"),
        count_if("is_block").alias("block_rows"),
    )
    tx_rows = col("tx_rows")
    block_rows = col("block_rows")
    is_matched = col("block_hash").isNotNull() & (tx_rows > 0) & (block_rows > 0)
    count_exprs = {
        "n_lines": when(is_matched, tx_rows * block_rows),
        "unmatched_transactions": when(~is_matched, tx_rows),
        "unmatched_blocks": when(~is_matched, block_rows),
    }
    return key_counts.agg(
        *(
            coalesce(F.sum(expr), lit(0)).alias(name)
            for name, expr in count_exprs.items()
        )
    )
