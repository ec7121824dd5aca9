"""Holding times between an address's incoming and outgoing payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, struct, when, xxhash64

from tripflow.ledger.matching import deduplicate_blocks, deduplicate_transactions
from tripflow.operators.joins import join_lookup
from tripflow.operators.running import with_preceding_aggregate
from tripflow.storage.scratch import materialize


def _get_payments(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return distinct positive-value transfers with a block timestamp, excluding self-transfers."""
    transfers = transactions.where(
        (col("from_address") != col("to_address")) & (col("tx_value") > 0)
    )
    block_times = deduplicate_blocks(
        blocks.dropna(subset="block_timestamp"), "block_timestamp"
    )
    payments = deduplicate_transactions(
        transfers, "from_address", "to_address", "tx_value"
    )
    return join_lookup(payments, block_times.drop("copies"), ["block_hash"])


def compute_holding_times(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Match each payment to the latest one its sender received strictly before it, if any.

    Ties within a second are broken by largest value, then by smallest hashes. This as-of join
    avoids generating candidate pairs: each payment is exploded into a sender event and a receiver
    event, and a running minimum forward-fills the latest receipt for each address.
    """
    timestamp = col("block_timestamp")
    value = col("tx_value")
    receipt_sort_key = struct(
        (-timestamp).alias("minus_time"),
        (-value).alias("minus_value"),
        "tx_hash",
        "block_hash",
        "from_address",
    )
    sent_payment = struct("tx_hash", "block_hash", "tx_value")
    is_receipt = col("side") == 1
    events = (
        materialize(_get_payments(transactions, blocks), "payments")
        .select(
            "*",
            posexplode(array("from_address", "to_address")).alias("side", "address"),
        )
        .select(
            "address",
            timestamp,
            "side",
            xxhash64("tx_hash").alias("spread"),
            when(~is_receipt, sent_payment).alias("sent"),
            when(is_receipt, receipt_sort_key).alias("received"),
        )
    )
    # Sort outgoing payments first so they cannot match receipts from the same second.
    order = ["block_timestamp", "side", "spread"]
    return (
        with_preceding_aggregate(
            events, ["address"], order, F.min, "received", "receipt"
        )
        .where(~is_receipt)
        .select(
            "sent.tx_hash",
            "sent.block_hash",
            col("address").alias("from_address"),
            "sent.tx_value",
            col("receipt.tx_hash").alias("receipt_tx_hash"),
            col("receipt.from_address").alias("receipt_from"),
            (-col("receipt.minus_value")).alias("receipt_value"),
            (timestamp + col("receipt.minus_time")).alias("held_seconds"),
        )
    )
