"""Running aggregates for skewed keys or whole tables that may be too large for a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tripflow.operators.joins import join_lookup
from tripflow.storage.scratch import materialize


def with_preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[str], Column],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`: the sum, min or max of `value_col` over preceding rows with equal `keys`.

    The result is null if there is no preceding value. Null keys compare equal, and ties in
    `order_by` are ordered arbitrarily. End `order_by` with a unique tiebreaker column so that tied
    rows can also be split across partitions.

    Rows are range-partitioned evenly, so a hot key spans many partitions. Each partition starts
    with a carry-over row holding the aggregate of the key's preceding partitions, so no window is
    larger than a partition. `df` is scanned twice, so it should be materialized.
    """

    def aggregate_preceding(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return agg_func(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "range", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "ranges")
    carryover_df = (
        partitioned_df.groupBy(*keys, "range")
        .agg(agg_func(value_col).alias(value_col))
        .withColumn(value_col, aggregate_preceding(keys, ["range"]))
        .where(col(value_col).isNotNull())
    )
    return (
        partitioned_df.withColumn("is_given", lit(True))
        .unionByName(
            carryover_df.withColumn("is_given", lit(False)), allowMissingColumns=True
        )
        .withColumn(
            output_col, aggregate_preceding([*keys, "range"], ["is_given", *order_by])
        )
        .where("is_given")
        .select(*df.columns, output_col)
    )


def with_preceding_max(
    df: DataFrame, time_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`: the max of `value_col` over rows with a strictly earlier `time_col`.

    The result is null if there is no earlier value. `df` is scanned twice, so it should be
    materialized.
    """
    max_by_time_df = df.groupBy(time_col).agg(F.max(value_col).alias(value_col))
    preceding_max_df = with_preceding_aggregate(
        max_by_time_df, [], [time_col], F.max, value_col, output_col
    ).drop(value_col)
    return join_lookup(df, preceding_max_df, [time_col], "left").select(
        *df.columns, output_col
    )
