"""Approximate distinct sender counts over any date range, using daily HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    substring_index,
    xxhash64,
)

from tripflow.ledger.activity import get_sender_dates

# 2**14 registers: at most 16 KiB per day, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def build_daily_sender_sketches(
    transactions: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Build one `sketch` per `block_date`. Duplicate rows do not affect a sketch."""
    # Hash first so the empty address is counted; the sketch skips empty strings.
    sketch = hll_sketch_agg(xxhash64("from_address"), HLL_LG_CONFIG_K)
    return (
        get_sender_dates(transactions, blocks)
        .groupBy("block_date")
        .agg(sketch.alias("sketch"))
    )


def estimate_distinct_senders(sketches: DataFrame) -> DataFrame:
    """Estimate distinct senders per `period`: each day, each month and 'all'.

    A day may have several sketches, for instance one from each load.
    """
    day = col("block_date").cast("string")
    periods = array(day, substring_index(day, "-", 2), lit("all"))
    return (
        sketches.select(explode(periods).alias("period"), "sketch")
        .groupBy("period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_senders"))
    )
