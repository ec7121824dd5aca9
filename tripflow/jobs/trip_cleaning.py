"""Split both fleets' raw trips into clean and quarantine tables, reconciled against the input."""

import logging
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, when, xxhash64

from tripflow.functions.times import Period
from tripflow.operators.joins import join_lookup
from tripflow.session import run_concurrently
from tripflow.sources.schemas import FLEETS, TRIP_FIELDS, TRIP_YEAR, cast_trips
from tripflow.sources.tables import TableReader
from tripflow.storage.scratch import materialize, write_table
from tripflow.trips.fares import match_refunds_to_charges
from tripflow.trips.routes import ZONE_ID_COLUMNS

CLEAN = "clean"

# Approximate maximum number of rows that one task aggregates during duplicate detection.
GROUPED_ROWS_PER_TASK = 500_000

_RAW_COLUMNS = ("fleet", "row_id", "source_file", *TRIP_FIELDS)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleanedTrips:
    """The output tables: typed `clean` trips, and raw `quarantine` rows with their `outcome`."""

    clean: DataFrame
    quarantine: DataFrame

    def all_rows(self) -> DataFrame:
        """Return the union of both tables as typed trips."""
        clean_df = self.clean.withColumn("outcome", lit(CLEAN))
        return clean_df.unionByName(cast_trips(self.quarantine))

    def check_against(self, raw_trips: DataFrame) -> None:
        """Raise unless each source file's row count and fare total reconcile with the output."""

        def select_signed_measures(trips: DataFrame, sign: int) -> DataFrame:
            signed_fare = (sign * col("fare_amount")).alias("fare")
            return trips.select(
                "fleet", "source_file", lit(sign).alias("rows"), signed_fare
            )

        mismatches = (
            select_signed_measures(cast_trips(raw_trips), 1)
            .union(select_signed_measures(self.all_rows(), -1))
            .groupBy("fleet", "source_file")
            .agg(
                F.sum("rows").alias("missing_rows"), F.sum("fare").alias("missing_fare")
            )
            .where((col("missing_rows") != 0) | (col("missing_fare") != 0))
        )
        if mismatch := mismatches.first():
            raise RuntimeError(
                f"The written trips do not add up to those read: {mismatch}"
            )


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicated `key` with its `first_row_id`.

    A plain groupBy holds every distinct key of an input split in one task, so the rows are first
    repartitioned according to the row count. The first pass is salted to spread the aggregation
    of a skewed key across tasks.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, ceil(df.count() / GROUPED_ROWS_PER_TASK))
    key_counts = df.select(
        key,
        pmod(xxhash64("row_id"), lit(num_partitions)).alias("salt"),
        col("row_id").alias("first_row_id"),
        lit(1).alias("copies"),
    )
    for group_columns in ([key, "salt"], [key]):
        key_counts = (
            key_counts.repartition(num_partitions, *group_columns)
            .groupBy(*group_columns)
            .agg(
                F.min("first_row_id").alias("first_row_id"),
                F.sum("copies").alias("copies"),
            )
        )
    return key_counts.where(col("copies") > 1).select(key, "first_row_id")


def _flag_duplicates(raw_trips: DataFrame) -> DataFrame:
    """Return every row with an `is_repeat` duplicate flag, backed by materialized tables.

    Most trips are unique, which an eight-byte hash is enough to establish. Rows that share a hash
    are then compared on all fields, so hash collisions are not mistaken for duplicates.
    """
    trip_key = struct("fleet", *TRIP_FIELDS).alias("trip")
    hashed_df = raw_trips.select(
        *_RAW_COLUMNS, xxhash64("fleet", *TRIP_FIELDS).alias("trip_hash")
    )
    duplicate_hashes = _find_duplicate_keys(hashed_df, "trip_hash").select(
        "trip_hash", lit(True).alias("shares_hash")
    )
    hash_flagged_df = hashed_df.join(
        materialize(duplicate_hashes, "shared-hashes"), "trip_hash", "left"
    )
    hash_flagged_df = materialize(hash_flagged_df.drop("trip_hash"), "sifted-trips")
    unique_df = hash_flagged_df.where(col("shares_hash").isNull()).drop("shares_hash")

    candidates_df = materialize(
        hash_flagged_df.where("shares_hash").select(trip_key, "row_id", "source_file"),
        "alike",
    )
    joined_df = join_lookup(
        candidates_df,
        materialize(_find_duplicate_keys(candidates_df, "trip"), "repeats"),
        ["trip"],
        "left",
    )
    is_duplicate = (col("row_id") > col("first_row_id")).eqNullSafe(True)
    flagged_df = joined_df.select(
        "trip.*", "row_id", "source_file", is_duplicate.alias("is_repeat")
    )
    return unique_df.withColumn("is_repeat", lit(False)).unionByName(
        materialize(flagged_df, "marked")
    )


def _build_outcome_column(period: Period) -> Column:
    pickup = col("pickup_at")
    fare = col("fare_amount")
    has_valid_times = (period.holds(pickup) & (col("dropoff_at") > pickup)).eqNullSafe(
        True
    )
    return (
        when(col("is_repeat"), "repeat")
        .when(fare < 0, "refund")
        .when(col("is_refunded"), "refunded")
        .when(~has_valid_times, "bad_time")
        .when(
            col("pickup_known").isNull() | col("dropoff_known").isNull(), "unknown_zone"
        )
        .when(fare.isNull(), "no_fare")
        .otherwise(CLEAN)
    )


def classify_trips(raw_trips: DataFrame, zones: DataFrame, period: Period) -> DataFrame:
    """Label each raw row with the first `outcome` that applies.

    - `repeat`: duplicates an earlier row of the same fleet on all nine raw fields.
    - `refund`: the fare is negative. `refunded`: matched to a refund by `match_refunds_to_charges`.
    - `bad_time`: the pickup is not within `period`, or the dropoff is not after the pickup.
    - `unknown_zone`: either zone is not in the lookup. `no_fare`: the fare is null or unparseable.
    - `clean`: all other rows, including distance, duration and fare outliers.
    """
    flagged_df = _flag_duplicates(raw_trips)
    trips = cast_trips(flagged_df.withColumn("raw", struct(*_RAW_COLUMNS)))
    refunded_df = match_refunds_to_charges(
        trips.where(~col("is_repeat")), by=["fleet"]
    ).select(
        "fleet", col("original_row_id").alias("row_id"), lit(True).alias("is_refunded")
    )
    trips = trips.join(
        materialize(refunded_df.dropna(), "refunded"), ["fleet", "row_id"], "left"
    )
    for endpoint, zone_id_column in ZONE_ID_COLUMNS.items():
        zone_lookup = zones.select(
            col("locationid").alias(zone_id_column),
            lit(True).alias(f"{endpoint}_known"),
        )
        trips = trips.join(zone_lookup, zone_id_column, "left")
    return trips.select("raw.*", _build_outcome_column(period).alias("outcome"))


def clean_trips(
    spark: SparkSession,
    data_dir: str,
    output: str,
    period: Period = Period.year(TRIP_YEAR),
) -> CleanedTrips:
    """Write both fleets' valid trips to `<output>/clean` and the rest to `<output>/quarantine`.

    Duplicates, refunds, refunded charges, and trips with invalid times, unknown zones or no fare
    are quarantined. The job fails unless each file's row count and fare total reconcile.
    """
    reader = TableReader(spark, data_dir)
    raw_trips = reader.raw_trips(*FLEETS)
    classified_df = materialize(
        classify_trips(raw_trips, reader.zones(), period), "judged-trips"
    )
    is_clean = col("outcome") == CLEAN
    clean_df = cast_trips(classified_df.where(is_clean).drop("outcome"))
    result = CleanedTrips(
        *run_concurrently(
            spark,
            lambda: write_table(clean_df, f"{output}/clean"),
            lambda: write_table(classified_df.where(~is_clean), f"{output}/quarantine"),
        )
    )
    result.check_against(raw_trips)
    logger.info("Wrote clean and quarantined trips to %s; every file adds up", output)
    return result
