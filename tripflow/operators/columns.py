"""Helpers to avoid recomputing expensive column expressions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct


def prevent_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Return the same rows, but make later filters reuse `columns` instead of recomputing them.

    Spark pushes a filter below the projection that derives its column by inlining the expression
    into every comparison. For a column parsed from text, a range filter then parses each value
    three times. A single-row generator blocks the pushdown and stays within whole-stage codegen.
    Filters on other columns are still pushed down to the scan.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, inline(array(struct(*columns)))).select(
        *df.columns
    )
