"""Top-k operators in which each task emits only its local top k rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

from tripflow.operators.joins import join_null_safe


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top `k` rows by `order_by`, with a 1-based `top_rank` as the first column."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("top_rank"), "*"
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based `top_rank` column.

    For `k` up to 1,000, Spark also applies the limit before the shuffle, so skewed groups stay
    small.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("top_rank", rank).where(col("top_rank") <= k)


def mark_top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Add a `top_rank` column that is set for the top `k` rows and null for the rest.

    `keys` must uniquely identify a row. `df` is scanned twice to avoid a single-partition sort.
    """
    return join_null_safe(
        df, top_k(df, order_by, k).select(*keys, "top_rank"), keys, "left"
    )
