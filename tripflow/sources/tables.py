"""Readers for raw Parquet tables, each stored as a file or directory named `<name>.parquet`."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tripflow.functions.times import Period
from tripflow.operators.columns import prevent_filter_pushdown
from tripflow.sources import schemas
from tripflow.sources.streams import stream_parquet


def _text_range_pushdown_filter(col_name: str, lower: str, upper: str) -> Column:
    """Build a range filter on fixed-width strings that can be pushed down to the Parquet scan.

    Values with leading spaces sort differently, so they are kept for the exact post-cast filter.
    """
    column = col(col_name)
    return ((column >= lower) & (column < upper)) | column.startswith(" ")


@dataclass(frozen=True)
class TableReader:
    """Reads the tables under `folder`, as file streams if `streaming` is set."""

    spark: SparkSession
    folder: str
    streaming: bool = False

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def raw(self, name: str, schema: StructType) -> DataFrame:
        path = self.path(name)
        if self.streaming:
            return stream_parquet(self.spark, path, schema)
        return self.spark.read.schema(schema).parquet(path)

    def zones(self) -> DataFrame:
        return self.raw("taxi_zones", schemas.ZONES_SCHEMA)

    def raw_trips(self, *fleets: str) -> DataFrame:
        """Union the untyped trips of the given fleets, adding a `fleet` column."""
        fleet_dfs = (
            self.raw(f"{fleet}_trips", schemas.build_trip_schema(fleet))
            .withColumnsRenamed(schemas.get_fleet_column_mapping(fleet))
            .withColumn("fleet", lit(fleet))
            for fleet in fleets
        )
        return reduce(DataFrame.unionByName, fleet_dfs)

    def trips(self, *fleets: str, picked_up: Period | None = None) -> DataFrame:
        """Read typed trips for the given fleets, optionally filtered by pickup period."""
        raw_df = self.raw_trips(*fleets)
        if picked_up is None:
            return schemas.cast_trips(raw_df)
        bounds = picked_up.start.isoformat(), picked_up.end.isoformat()
        raw_df = raw_df.where(_text_range_pushdown_filter("pickup_datetime", *bounds))
        trips_df = prevent_filter_pushdown(schemas.cast_trips(raw_df), "pickup_at")
        return trips_df.where(picked_up.holds(col("pickup_at")))

    def trip_lines(self) -> DataFrame:
        return self.raw("trip_csv_lines", schemas.TRIP_LINES_SCHEMA)

    def blocks(self, mined: Period | None = None) -> DataFrame:
        """Read typed blocks, including duplicates, optionally filtered by mining period."""
        raw_df = self.raw("ledger_blocks", schemas.BLOCKS_SCHEMA)
        if mined is None:
            return schemas.cast_blocks(raw_df)
        lower, upper = mined.epoch_bounds()
        # String comparison is only safe for ten-digit timestamps, which cannot have a leading zero.
        if 10**9 <= lower and upper < 10**10:
            raw_df = raw_df.where(
                _text_range_pushdown_filter("block_timestamp", str(lower), str(upper))
            )
        blocks_df = prevent_filter_pushdown(schemas.cast_blocks(raw_df), "block_date")
        return blocks_df.where(mined.holds(col("block_date")))

    def transactions(self) -> DataFrame:
        """Read typed transactions, including duplicates."""
        return schemas.cast_transactions(
            self.raw("ledger_transactions", schemas.TRANSACTIONS_SCHEMA)
        )

    def access_lines(self) -> DataFrame:
        return self.raw("access_lines", schemas.ACCESS_LINES_SCHEMA)
