"""Build the ledger report of daily activity and fees from block and transaction exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tripflow.functions.times import Period
from tripflow.jobs.runs import ReportRun
from tripflow.ledger import activity
from tripflow.ledger.blocks import block_dates, largest_blocks
from tripflow.ledger.matching import compute_join_counts
from tripflow.session import run_concurrently
from tripflow.sources.csv_files import (
    MALFORMED,
    read_block_files,
    read_transaction_files,
)
from tripflow.sources.schemas import cast_blocks, cast_transactions
from tripflow.storage.scratch import materialize_with_metrics

_BLOCK_COLUMNS = ("block_hash", "miner", "block_size", "block_timestamp", "block_date")
_TRANSACTION_COLUMNS = (
    "block_hash",
    "block_number",
    "transaction_index",
    "from_address",
    "fee",
)


def run_ledger_report(
    spark: SparkSession,
    block_files: str,
    transaction_files: str,
    output: str,
    activity_period: Period = activity.ACTIVITY_PERIOD,
    fee_period: Period = activity.FEE_PERIOD,
    multi_line: bool = False,
) -> ReportRun:
    """Write `largest_blocks` and `block_dates` as Parquet, `daily_activity` and `daily_fees` as CSV.

    Each export is parsed once; only the columns the report needs are materialized as Parquet.
    """
    run = ReportRun(spark, output)
    blocks = cast_blocks(read_block_files(spark, block_files, multi_line))
    transactions = cast_transactions(
        read_transaction_files(spark, transaction_files, multi_line)
    )
    run.show_schema("blocks", blocks)
    run.show_schema("transactions", transactions)

    def materialize_and_drop_malformed(
        name: str, df: DataFrame, columns: tuple[str, ...]
    ) -> DataFrame:
        materialized_df, metrics = materialize_with_metrics(
            df.select(*columns, MALFORMED), name, misshapen=count_if(MALFORMED)
        )
        run.record(f"misshapen_{name}_lines", metrics["misshapen"])
        return materialized_df.where(~col(MALFORMED))

    blocks, transactions = run_concurrently(
        spark,
        partial(materialize_and_drop_malformed, "block", blocks, _BLOCK_COLUMNS),
        partial(
            materialize_and_drop_malformed,
            "transaction",
            transactions,
            _TRANSACTION_COLUMNS,
        ),
    )

    def filter_blocks_by_period(period: Period) -> DataFrame:
        return blocks.where(period.holds(col("block_date")))

    daily_activity = activity.daily_blocks_senders(
        transactions, filter_blocks_by_period(activity_period)
    )
    daily_fees = activity.daily_first_transaction_fees(
        transactions, filter_blocks_by_period(fee_period)
    )
    join_counts, *_ = run_concurrently(
        spark,
        lambda: compute_join_counts(transactions, blocks).first(),
        lambda: run.write("largest_blocks", largest_blocks(blocks)),
        lambda: run.write("block_dates", block_dates(blocks)),
        lambda: run.write_sheet("daily_activity", daily_activity, order="block_date"),
        lambda: run.write_sheet("daily_fees", daily_fees, order="block_date"),
    )
    for name, value in join_counts.asDict().items():
        run.record(name, value)
    return run.finish()
