"""Change detection between revisions of a month's trip files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, count_if, inline, lag, lead, lit, struct

from tripflow.storage.scratch import materialize
from tripflow.trips.lines import OK, TRIP_COLUMNS, parse_trip_lines

_REVISION_KEYS = ["file_month", "revision"]


def diff_revisions(lines: DataFrame) -> DataFrame:
    """Return trips whose `copies_before` and `copies_after` differ between consecutive revisions.

    Only valid lines are included, and they are compared by typed value, so `7.5` equals `"7.50"`.
    A corrected trip appears as one delete and one insert. Each line is counted in both comparisons
    it belongs to, so a single aggregation computes the diff without a self-join on trips.
    """
    window = Window.partitionBy("file_month").orderBy("revision")
    prev_rev = lag("revision").over(window)
    next_rev = lead("revision").over(window)
    revisions = (
        lines.select(*_REVISION_KEYS)
        .distinct()
        .withColumns(dict(earlier=prev_rev, later=next_rev))
    )
    comparable_revisions = materialize(
        revisions.dropna("all", subset=["earlier", "later"]), "deliveries"
    )

    def build_comparison(new_column: str, old_column: str) -> Column:
        return struct(
            col(new_column).alias("revision"),
            col(old_column).alias("previous_revision"),
            lit(new_column == "revision").alias("is_after"),
        )

    comparisons = array(
        build_comparison("revision", "earlier"), build_comparison("later", "revision")
    )
    return (
        parse_trip_lines(lines.join(comparable_revisions, _REVISION_KEYS))
        .where(col("status") == OK)
        .select("file_month", inline(comparisons), *TRIP_COLUMNS)
        .dropna(subset=["revision", "previous_revision"])
        .groupBy(*_REVISION_KEYS, "previous_revision", *TRIP_COLUMNS)
        .agg(
            count_if(~col("is_after")).alias("copies_before"),
            count_if("is_after").alias("copies_after"),
        )
        .where(col("copies_before") != col("copies_after"))
    )
