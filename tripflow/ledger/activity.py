"""Daily ledger activity metrics. A transaction's date is the UTC date of its block."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
)

from tripflow.functions.times import Period
from tripflow.ledger.matching import deduplicate_transactions, with_block_date

# Default reporting periods for the ledger report.
ACTIVITY_PERIOD = Period.month(2015, 9)
FEE_PERIOD = Period.month(2015, 10)

ACTIVE_WINDOW_DAYS = 7


def daily_blocks_senders(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return exact daily distinct counts of non-empty blocks and of senders, ordered by date."""
    return (
        with_block_date(transactions, blocks)
        .groupBy("block_date")
        .agg(
            count_distinct("block_number").alias("block_count"),
            count_distinct("from_address").alias("unique_senders"),
        )
        .orderBy("block_date")
    )


def daily_first_transaction_fees(
    transactions: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Return exact daily fee totals for the first transaction in each block, ordered by date.

    As in a plain join of the exports, each transaction row counts once per matching block row,
    including duplicates. Fees are weighted by the block's row count to avoid join fan-out.
    """
    return (
        with_block_date(transactions.where(col("transaction_index") == 0), blocks)
        .groupBy("block_date")
        .agg(F.sum(col("fee") * col("copies")).alias("total_transaction_fee"))
        .orderBy("block_date")
    )


def get_sender_dates(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return `block_date` and `from_address` for each transaction row where both are non-null."""
    with_sender = transactions.where(col("from_address").isNotNull())
    return with_block_date(with_sender, blocks).select("block_date", "from_address")


def sender_growth(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return exact daily counts of active, new and rolling seven-day active senders.

    Each active date is exploded into a range that ends after seven days or just before the
    sender's next active date. A sender's ranges never overlap, so the rolling metric needs no
    distinct count. Each window partition has one row per day, regardless of transaction volume.
    """
    day = col("block_date")
    window = Window.partitionBy("from_address").orderBy(day)
    days_covered = least(lit(ACTIVE_WINDOW_DAYS), datediff(lead(day).over(window), day))
    sender_days = (
        get_sender_dates(transactions, blocks)
        .distinct()
        .select(
            day,
            lag(day).over(window).isNull().alias("is_new"),
            days_covered.alias("days"),
        )
        .withColumn("days_later", explode(sequence(lit(0), col("days") - 1)))
    )
    is_active_day = col("days_later") == 0
    return (
        sender_days.groupBy(date_add(day, "days_later").alias("block_date"))
        .agg(
            count_if(is_active_day).alias("active_senders"),
            count_if(is_active_day & col("is_new")).alias("new_senders"),
            count("*").alias("active_senders_7d"),
        )
        .where(col("active_senders") > 0)
    )


def address_daily_balance(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return received, sent and fee totals and the running balance per address and date.

    Inputs are deduplicated and null amounts are treated as zero. The running sum is computed
    over daily totals, so even a hot address has only one row per day in its window partition.
    """
    amount_cols = ("received", "sent", "fees")
    zero = lit(0).cast("decimal(38,0)")

    def build_entry(address_col: str, **source_cols: str) -> Column:
        values = (
            coalesce(source_cols.get(name, zero), zero).alias(name)
            for name in amount_cols
        )
        return struct(col(address_col).alias("address"), *values)

    payments = deduplicate_transactions(
        transactions, "from_address", "to_address", "tx_value", "fee"
    )
    entries = array(
        build_entry("to_address", received="tx_value"),
        build_entry("from_address", sent="tx_value", fees="fee"),
    )
    net = col("received") - col("sent") - col("fees")
    return (
        with_block_date(payments, blocks)
        .select("block_date", inline(entries))
        .where(col("address").isNotNull())
        .groupBy("address", "block_date")
        .agg(*(F.sum(name).alias(name) for name in amount_cols))
        .withColumn(
            "balance",
            F.sum(net).over(Window.partitionBy("address").orderBy("block_date")),
        )
    )
