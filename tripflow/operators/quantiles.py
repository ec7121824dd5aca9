"""Exact per-group quantiles, computed without shuffling a whole group to a single task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

VALUES_PER_BAND = 4_096


def _reaches_quantile(position: Column, probability: Fraction) -> Column:
    """Check whether `position` >= ceil(probability * group size), using integer arithmetic."""
    return (
        position * probability.denominator >= col("group_size") * probability.numerator
    )


def exact_quantiles(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Compute nearest-rank quantiles per group, with one column per entry in `probabilities`.

    In a group of n values, the quantile for probability p is the value at ascending rank
    ceil(p * n).

    `counts_df` has one row per combination of non-null `keys` and integer or decimal `value_col`,
    with its frequency in `count`. It is scanned twice, so it should be materialized.

    The value range is split into bands of `VALUES_PER_BAND` possible values. Band totals identify
    the band containing each quantile, and only those bands are sorted, each independently.
    """
    scale = getattr(counts_df.schema[value_col].dataType, "scale", 0)
    banded_df = counts_df.where(col(value_col).isNotNull()).withColumn(
        "band", floor(col(value_col) * 10**scale / VALUES_PER_BAND)
    )

    group_window = Window.partitionBy(*keys)
    band_size = col("band_size")
    band_offset = col("before_band")
    contains_quantile = [
        _reaches_quantile(band_offset + band_size, p)
        & ~_reaches_quantile(band_offset, p)
        for p in probabilities.values()
    ]
    quantile_bands_df = (
        banded_df.groupBy(*keys, "band")
        .agg(F.sum("count").alias("band_size"))
        .withColumn(
            "before_band",
            F.sum(band_size).over(group_window.orderBy("band")) - band_size,
        )
        .withColumn("group_size", F.sum(band_size).over(group_window))
        .where(reduce(or_, contains_quantile))
    )

    band_window = Window.partitionBy(*keys, "band").orderBy(value_col)
    quantile_exprs = (
        F.min(
            when(_reaches_quantile(col("position"), probability), col(value_col))
        ).alias(name)
        for name, probability in probabilities.items()
    )
    return (
        banded_df.join(quantile_bands_df, [*keys, "band"])
        .withColumn("position", band_offset + F.sum("count").over(band_window))
        .groupBy(*keys)
        .agg(*quantile_exprs)
    )
