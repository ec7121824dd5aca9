"""Trip data quality checks: row counts, parse failures, unmatched zones, late data and duplicates."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    inline,
    lit,
    min_by,
    regexp_substr,
    size,
    struct,
    trunc,
)

from tripflow.functions.times import calendar_months_between
from tripflow.sources.schemas import TRIP_FIELDS, TRIP_TEXT_FIELDS
from tripflow.storage.scratch import write_table
from tripflow.trips.routes import ZONE_ID_COLUMNS

_FILE_MONTH_PATTERN = r"[12]\d\d\d-(?:0[1-9]|1[0-2])"


def count_rows_by_fleet(trips_by_fleet: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per fleet, valid or not, without reading any columns."""
    counts = (
        trips.select(lit(fleet).alias("fleet"), count("*").alias("n_entries"))
        for fleet, trips in trips_by_fleet.items()
    )
    return reduce(DataFrame.unionByName, counts)


def profile_field_quality(raw_trips: DataFrame) -> DataFrame:
    """Count null and unparseable values per fleet, file and string field."""

    def build_field_stats(field: str) -> Column:
        non_null_count = count(field)
        parsed_count = count(TRIP_TEXT_FIELDS[field](col(field)))
        return struct(
            lit(field).alias("field"),
            count("*").alias("row_count"),
            (count("*") - non_null_count).alias("null_count"),
            (non_null_count - parsed_count).alias("unreadable_count"),
        )

    field_stats = array(*map(build_field_stats, TRIP_TEXT_FIELDS)).alias("tallies")
    file_stats = raw_trips.groupBy("fleet", "source_file").agg(field_stats)
    return file_stats.select("fleet", "source_file", inline("tallies"))


def find_unmatched_zone_ids(raw_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return zone IDs missing from the lookup, with trip and fare totals per fleet and trip end.

    Fares are parsed only for the few unmatched trips.
    """
    fare = TRIP_FIELDS["fare_amount"](col("fare_amount"))
    trip_ends = (
        struct(lit(end).alias("trip_end"), col(id_column).alias("location_id"))
        for end, id_column in ZONE_ID_COLUMNS.items()
    )
    return (
        raw_trips.select("fleet", "fare_amount", inline(array(*trip_ends)))
        .join(
            zones.select(col("locationid").alias("location_id")),
            "location_id",
            "left_anti",
        )
        .groupBy("fleet", "trip_end", "location_id")
        .agg(count("*").alias("trip_count"), F.sum(fare).alias("total_fare"))
    )


def summarize_delivery_delays(trips: DataFrame) -> DataFrame:
    """Aggregate trips and fares by fleet, file and `months_late` (file month minus pickup month).

    This shows how long late data keeps changing a month's totals. The file month is the first
    `yyyy-MM` in the file name. The delay is negative for pickups after that month, and null if
    either month is unknown.
    """
    monthly_totals = trips.groupBy(
        "fleet",
        "source_file",
        trunc(col("pickup_at").cast("date"), "month").alias("picked_up"),
    ).agg(count("*").alias("trips"), F.sum("fare_amount").alias("fares"))
    file_month = regexp_substr("source_file", lit(_FILE_MONTH_PATTERN)).cast("date")
    months_late = calendar_months_between(col("picked_up"), file_month).alias(
        "months_late"
    )
    return monthly_totals.groupBy("fleet", "source_file", months_late).agg(
        F.sum("trips").alias("trip_count"),
        F.sum("fares").cast("decimal(22,2)").alias("total_fare"),
    )


def distinct_trips(raw_trips: DataFrame) -> DataFrame:
    """Deduplicate trips, keeping the first row loaded and adding `copies` and `file_count`.

    Rows are duplicates if all nine raw fields are equal. They are partially aggregated before the
    single shuffle, where each trip carries at most one name per monthly file. Spark uses sort-based
    aggregation here, and sorting by a timestamp is faster than by strings with a common prefix.
    """
    sort_key = col("pickup_datetime").try_cast("timestamp_ntz").alias("sort_key")
    return (
        raw_trips.groupBy(sort_key, *TRIP_FIELDS)
        .agg(
            F.min("row_id").alias("row_id"),
            min_by("source_file", "row_id").alias("source_file"),
            count("*").alias("copies"),
            size(collect_set("source_file")).cast("bigint").alias("file_count"),
        )
        .select("row_id", "source_file", *TRIP_FIELDS, "copies", "file_count")
    )


def deduplicate_trips(raw_trips: DataFrame, output_path: str) -> DataFrame:
    """Write `distinct_trips` to the new directory `output_path` and return the duplicated trips."""
    deduplicated_df = write_table(distinct_trips(raw_trips), output_path)
    duplicates_df = deduplicated_df.where(col("copies") > 1)
    return duplicates_df.select(
        col("row_id").alias("kept_row_id"), "copies", "file_count"
    )
