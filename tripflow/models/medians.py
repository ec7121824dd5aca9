"""Prediction by group median, which minimizes absolute error."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, grouping, lit, percentile, when

from tripflow.operators.joins import join_null_safe
from tripflow.operators.quantiles import exact_quantiles
from tripflow.storage.scratch import materialize, materialize_with_metrics


def compute_counts_and_median(
    training: DataFrame, columns: Sequence[str], target: str
) -> tuple[DataFrame, float]:
    """Compute the `count` per combination of `columns` and the median of `target` in one pass."""
    grouped = training.groupingSets([columns, [target]], *columns, target)
    counts = materialize(
        grouped.agg(count("*").alias("count"), grouping(target).alias("by_columns")),
        "training",
    )
    is_column_group = col("by_columns") == 1
    target_counts = counts.where(~is_column_group)
    (median,) = exact_quantiles(
        target_counts, [], target, {"median": Fraction(1, 2)}
    ).first()
    return counts.where(is_column_group).select(*columns, "count"), float(median or 0)


@dataclass(frozen=True)
class GroupMedians:
    """Medians at several `levels` of grouping, from the most specific to the most general."""

    levels: Sequence[Sequence[str]]
    medians: DataFrame
    overall: float

    @classmethod
    def fit(
        cls,
        counts: DataFrame,
        value_col: str,
        levels: Sequence[Sequence[str]],
        min_rows: int,
    ) -> "GroupMedians":
        """Fit on `counts` of a binned `value_col`, keeping groups with at least `min_rows` rows.

        Medians are computed from per-bin counts, so the cost does not depend on group size.
        """
        median = percentile(value_col, 0.5, col("count")).alias("median")
        per_level = (
            counts.groupBy(*keys)
            .agg(median, F.sum("count").alias("rows"), lit(level).alias("level"))
            .where(col("rows") >= (min_rows if keys else 1))
            for level, keys in enumerate([*levels, []])
        )
        medians, metrics = materialize_with_metrics(
            reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), per_level),
            "medians",
            overall=F.max(when(col("level") == len(levels), col("median"))),
        )
        return cls(levels, medians, metrics["overall"] or 0.0)

    def with_median(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the median of each row's most specific fitted group, or else the overall median."""
        median_cols = [f"median_{level}" for level in range(len(self.levels))]
        for level, keys in enumerate(self.levels):
            level_medians = self.medians.where(col("level") == level)
            level_medians = level_medians.select(
                *keys, col("median").alias(median_cols[level])
            )
            df = join_null_safe(df, level_medians, keys, "left")
        return df.withColumn(
            output_col, coalesce(*median_cols, lit(self.overall))
        ).drop(*median_cols)
