"""Ingest raw trip files into a typed table, quarantining invalid lines."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from tripflow.sources.csv_files import read_lines
from tripflow.trips.lines import OK, SKIPPED, TRIP_COLUMNS, parse_trip_lines

ACCEPTED, QUARANTINED = "accepted", "quarantined"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LineCounts:
    """Line counts by outcome for a single load."""

    read: int
    accepted: int
    quarantined: int
    skipped: int

    def check(self) -> None:
        if self.accepted + self.quarantined + self.skipped != self.read:
            raise RuntimeError(
                f"The stored lines do not add up to the lines read: {self}"
            )


@dataclass(frozen=True)
class IngestResult:
    """The stored rows and line counts of a single load."""

    stored: DataFrame
    counts: LineCounts

    def trips(self) -> DataFrame:
        return self.stored.where(col("verdict") == ACCEPTED).select(
            "file_name", *TRIP_COLUMNS
        )

    def quarantine(self) -> DataFrame:
        quarantined_df = self.stored.where(col("verdict") == QUARANTINED)
        return quarantined_df.select("file_name", "line_text", "status")

    def all_lines(self) -> DataFrame:
        """Return every stored line with its status and any fields that could be parsed."""
        return self.stored.select("file_name", "status", *TRIP_COLUMNS)


def ingest_trip_files(
    spark: SparkSession, trip_files: str, output: str, fleet: str = "yellow"
) -> IngestResult:
    """Load nine-field trip files into the new directory `output` in a single pass.

    Typed trips go to the `verdict=accepted` partition; invalid lines go to `verdict=quarantined`
    with their raw text. Both are read back, and the load fails unless the line counts reconcile.
    """
    status = col("status")
    observation = Observation()
    output_df = (
        parse_trip_lines(read_lines(spark, trip_files), fleet)
        .observe(
            observation,
            count("*").alias("read"),
            count_if(status == SKIPPED).alias("skipped"),
        )
        .where(status != SKIPPED)
        .select(
            "file_name",
            "status",
            *TRIP_COLUMNS,
            when(status != OK, col("line_text")).alias("line_text"),
            when(status == OK, ACCEPTED).otherwise(QUARANTINED).alias("verdict"),
        )
    )
    output_df.write.partitionBy("verdict").parquet(output)

    stored_df = spark.read.schema(output_df.schema).parquet(output)
    stored_counts = stored_df.agg(
        count_if(col("verdict") == ACCEPTED).alias("accepted"),
        count_if(col("verdict") == QUARANTINED).alias("quarantined"),
    )
    counts = LineCounts(**observation.get, **stored_counts.first().asDict())
    counts.check()
    logger.info("Loaded %s into %s: %s", trip_files, output, counts)
    return IngestResult(stored_df, counts)
