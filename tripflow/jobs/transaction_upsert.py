"""Upsert overlapping exports into a table with one current row per transaction.

The same transaction may be exported as pending, in an orphaned block and in its canonical block.
Deduplication prefers the row in a known block, then the highest block number, then the lowest
block hash. This is a total ordering, so the result does not depend on load order.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    concat,
    count,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tripflow.ledger.matching import deduplicate_blocks
from tripflow.operators.joins import join_lookup, prefilter_by_join_key
from tripflow.sources.csv_files import (
    read_block_files,
    read_transaction_files,
    without_misshapen,
)
from tripflow.sources.schemas import cast_blocks, cast_transactions
from tripflow.storage.change_log import ChangeLog
from tripflow.storage.scratch import materialize_with_metrics

CONFIRMED = "confirmed"
PENDING = "pending"
UNMATCHED = "unmatched"

_SCHEMA = """
    tx_hash string, block_hash string, block_number bigint, from_address string,
    to_address string, tx_value decimal(38,0), fee decimal(38,0), status string, block_date date
"""
_IDENTITY_COLUMNS = ("tx_hash", "block_hash", "block_number")
_PAYMENT_COLUMNS = ("from_address", "to_address", "tx_value", "fee")

logger = logging.getLogger(__name__)


def get_transaction_table(spark: SparkSession, table_path: str) -> ChangeLog:
    """Return the change log. A transaction stays in the group of its initial status and batch."""
    return ChangeLog(spark, table_path, StructType.fromDDL(_SCHEMA), ["tx_hash"])


def _with_status(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    block_dates = deduplicate_blocks(blocks, "block_date")
    status = (
        when(col("copies").isNotNull(), CONFIRMED)
        .when(col("block_hash").isNull(), PENDING)
        .otherwise(UNMATCHED)
    )
    return join_lookup(transactions, block_dates, ["block_hash"], "left").withColumn(
        "status", status
    )


def _select_rows_to_upsert(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return each transaction's top-ranked source row, unless a target row ranks at least as high.

    Only the ranking columns and change group are read from the target. Map-side aggregation keeps
    one row per transaction in each task, so heavily duplicated keys do not skew the shuffle.
    """
    target_ranking_df = target_df.select(*_IDENTITY_COLUMNS, "status", "change_group")
    sort_key = struct(
        col("status") != CONFIRMED,
        col("block_number").isNull(),
        bitwise_not("block_number"),
        col("block_hash").isNull(),
        "block_hash",
        col("change_group").isNull().alias("is_offered"),
        "block_number",
        *_PAYMENT_COLUMNS,
        "status",
        "block_date",
    )
    return (
        source_df.unionByName(target_ranking_df, allowMissingColumns=True)
        .groupBy("tx_hash")
        .agg(F.min(sort_key).alias("best"), F.max("change_group").alias("home"))
        .where("best.is_offered")
        .select("tx_hash", "best.*", "home")
    )


def upsert_transactions(
    transactions: DataFrame, blocks: DataFrame, table_path: str
) -> int:
    """Upsert a batch of typed transactions, given all known blocks; return the changed row count.

    Target rows and blocks are prefiltered by the batch's keys before any shuffle, and only changed
    rows are written, so a small batch costs little beyond one scan of the ranking columns.
    Unmatched rows are retried with every batch, in case their block has since arrived.
    """
    change_log = get_transaction_table(transactions.sparkSession, table_path)
    unconfirmed_groups = {
        group for group in change_log.table.groups() if not group.startswith(CONFIRMED)
    }
    unmatched_df = change_log.history(unconfirmed_groups).where(
        col("status") == UNMATCHED
    )
    source_df = transactions.select(*_IDENTITY_COLUMNS, *_PAYMENT_COLUMNS).union(
        unmatched_df.select(*_IDENTITY_COLUMNS, *_PAYMENT_COLUMNS)
    )
    source_df, metrics = materialize_with_metrics(source_df, "load", rows=count("*"))

    # Superseded rows rank below their replacements, so the history needs no deduplication first.
    target_df = prefilter_by_join_key(
        change_log.history(), source_df, "tx_hash", metrics["rows"]
    )
    blocks = prefilter_by_join_key(blocks, source_df, "block_hash", metrics["rows"])
    batch_id = change_log.table.version + 1
    change_group = coalesce("home", concat("status", lit(f"-{batch_id}")))
    affected_groups = change_log.append(
        _select_rows_to_upsert(_with_status(source_df, blocks), target_df),
        change_group,
        batch_id,
    )
    changed_count = (
        change_log.history(affected_groups).where(col("batch_id") == batch_id).count()
    )
    logger.info("Inserted or replaced %d transactions in %s", changed_count, table_path)
    return changed_count


def upsert_transaction_files(
    spark: SparkSession,
    transaction_files: str,
    block_files: str,
    table_path: str,
    multi_line: bool = False,
) -> int:
    """Upsert one CSV export of transactions into the transaction table."""
    blocks = read_block_files(spark, block_files, multi_line).dropna(
        subset="block_hash"
    )
    with without_misshapen(
        read_transaction_files(spark, transaction_files, multi_line)
    ) as transactions:
        return upsert_transactions(
            cast_transactions(transactions), cast_blocks(blocks), table_path
        )


def read_current_transactions(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the current row for each transaction."""
    return get_transaction_table(spark, table_path).read()
