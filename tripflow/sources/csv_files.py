"""CSV readers that return rows in the same raw format as the Parquet tables.

A path may be a file, directory or glob on any filesystem that Spark supports. Columns are matched
by header name, ignoring case and order, so published files with extra columns work unchanged.
A delivery too large for one file can be split across files in a partition directory such as
`source_file=<name>/`.

A line whose field count differs from the header's is malformed, as its values may have shifted.
It produces a row of nulls with the `misshapen` column set to true, so that jobs can count it.
"""

import logging
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    left,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tripflow.functions import fields
from tripflow.session import default_settings
from tripflow.sources import schemas
from tripflow.sources.streams import create_file_stream_reader

MALFORMED = "misshapen"

# Map headers in the published zone lookup and common ledger exports to schema column names.
_ZONE_HEADERS = {"zone": "zone_name"}
_BLOCK_HEADERS = {
    "hash": "block_hash",
    "number": "block_number",
    "size": "block_size",
    "timestamp": "block_timestamp",
}
_TRANSACTION_HEADERS = {"hash": "tx_hash", "value": "tx_value"}

_CORRUPT_RECORD_COLUMN = "rejected_line"
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # Empty fields are read as null; this unused sentinel keeps a quoted "" as an empty string.
    "nullValue": "\0",
    # The parser detects a field count mismatch only if it parses the whole line.
    "columnPruning": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Without this, the partition value in `file_month=07` would be inferred as the integer 7.
_NO_PARTITION_TYPE_INFERENCE = {
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false"
}

logger = logging.getLogger(__name__)


def _source_file_name(
    df: DataFrame, partition_column: str, metadata_field: str
) -> Column:
    """Return `partition_column` if present, otherwise the file name or path from `_metadata`."""
    if partition_column in df.columns:
        return coalesce(col(partition_column), lit(""))
    return url_decode(replace(col(f"_metadata.{metadata_field}"), lit("+"), lit("%2B")))


def _build_string_schema(column_names: Iterable[str]) -> StructType:
    return StructType(
        [
            StructField(name, StringType())
            for name in [*column_names, _CORRUPT_RECORD_COLUMN]
        ]
    )


def _read_as_strings(
    spark: SparkSession, path: str, multi_line: bool, mode: str = "PERMISSIVE"
) -> DataFrame:
    """Read all columns as strings. The read fails if any file's header differs from the first."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=multi_line, enforceSchema=False, mode=mode
    )
    with default_settings(spark, _NO_PARTITION_TYPE_INFERENCE):
        return reader.csv(path, _build_string_schema(reader.csv(path).columns))


def _conform_to_schema(
    raw_df: DataFrame,
    schema: StructType,
    required_columns: Collection[str],
    header_aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select and cast the columns in `schema`, filling missing optional columns with null."""
    source_columns = {
        (header_aliases or {}).get(name.lower(), name.lower()): name
        for name in raw_df.columns
    }
    if missing := sorted(set(required_columns) - source_columns.keys()):
        raise ValueError(f"The CSV header {raw_df.columns} lacks the columns {missing}")
    # Spark disallows queries on only the corrupt record column, so reference a data column too.
    data_column = concat_ws("", raw_df[source_columns[min(required_columns)]])
    is_malformed = concat(_CORRUPT_RECORD_COLUMN, data_column).isNotNull()

    def conform_column(field: StructField) -> Column:
        if field.name not in source_columns:
            return lit(None).cast(field.dataType)
        value = raw_df[source_columns[field.name]]
        if raw_df.schema[source_columns[field.name]].dataType != field.dataType:
            value = fields.parse_identifier(value)
        return (
            value
            if field.name in ("row_id", "source_file")
            else when(~is_malformed, value)
        )

    return raw_df.select(
        *(conform_column(f).alias(f.name) for f in schema),
        is_malformed.alias(MALFORMED),
    )


def log_malformed_lines(malformed_count: int | None) -> None:
    if malformed_count:
        logger.warning(
            "Left out %d lines with more or fewer fields than their header",
            malformed_count,
        )


@contextmanager
def without_misshapen(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield the well-formed rows and log the malformed row count on exit.

    The caller must write the yielded DataFrame inside the block to populate the observed count.
    """
    observation = Observation()
    observed_df = rows.observe(observation, count_if(MALFORMED).alias("lines"))
    yield observed_df.where(~col(MALFORMED))
    log_malformed_lines(observation.get["lines"])


def read_zone_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup, failing on a malformed line to avoid losing all of a zone's trips."""
    raw_df = _read_as_strings(spark, path, multi_line=True, mode="FAILFAST")
    return _conform_to_schema(
        raw_df, schemas.ZONES_SCHEMA, schemas.ZONES_SCHEMA.names, _ZONE_HEADERS
    ).drop(MALFORMED)


def read_trip_files(
    spark: SparkSession, path: str, fleet: str, multi_line: bool = False
) -> DataFrame:
    """Read one fleet's raw trips, adding `row_id` and `source_file` (the file path) if missing.

    In this and the following readers, `multi_line` allows line breaks inside quoted fields.
    Multiline files are not splittable, so each is read by a single task.
    """
    raw_df = _read_as_strings(spark, path, multi_line)
    raw_df = raw_df.withColumn(
        "source_file", _source_file_name(raw_df, "source_file", "file_path")
    )
    if "row_id" not in raw_df.columns:
        raw_df = raw_df.withColumn("row_id", monotonically_increasing_id())
    column_mapping = schemas.get_fleet_column_mapping(fleet)
    return _conform_to_schema(
        raw_df, schemas.build_trip_schema(fleet), column_mapping
    ).withColumnsRenamed(column_mapping)


def stream_trip_files(
    spark: SparkSession, path: str, fleet: str, header: str | None = None
) -> DataFrame:
    """Stream raw trips from CSV files with the given `header` (default: the nine trip fields).

    The header is declared up front because the stream may start before its first file arrives.
    """
    column_mapping = schemas.get_fleet_column_mapping(fleet)
    column_names = header.split(",") if header else column_mapping
    reader = create_file_stream_reader(spark).schema(_build_string_schema(column_names))
    raw_df = reader.options(**_CSV_OPTIONS).csv(path, enforceSchema=False)
    return _conform_to_schema(
        raw_df, schemas.build_trip_schema(fleet), column_mapping
    ).withColumnsRenamed(column_mapping)


def read_block_files(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read raw blocks. The block number, parent hash and transaction count columns are optional."""
    required_columns = ["block_hash", "miner", "block_size", "block_timestamp"]
    raw_df = _read_as_strings(spark, path, multi_line)
    return _conform_to_schema(
        raw_df, schemas.BLOCKS_SCHEMA, required_columns, _BLOCK_HEADERS
    )


def read_transaction_files(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read raw transactions. The `to_address` and `tx_value` columns are optional."""
    required_columns = set(schemas.TRANSACTIONS_SCHEMA.names) - {
        "to_address",
        "tx_value",
    }
    raw_df = _read_as_strings(spark, path, multi_line)
    return _conform_to_schema(
        raw_df, schemas.TRANSACTIONS_SCHEMA, required_columns, _TRANSACTION_HEADERS
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read unparsed lines as `file_name` and `line_text`, plus any partition columns as strings."""
    with default_settings(spark, _NO_PARTITION_TYPE_INFERENCE):
        raw_df = spark.read.text(path, lineSep="\n")
    line = col("value")
    line_without_cr = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    file_name = _source_file_name(raw_df, "file_name", "file_name")
    return raw_df.withColumns(
        {"file_name": file_name, "line_text": line_without_cr}
    ).drop("value")
