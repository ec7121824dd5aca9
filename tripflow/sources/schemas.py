"""Input schemas and the type conversions for their string columns.

In *raw* inputs, numbers and timestamps are strings that may be unparseable. The `cast_*` functions
parse them, and everything except the source data quality checks operates on typed rows.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tripflow.functions import fields
from tripflow.functions.fields import FieldParser
from tripflow.functions.times import utc_date

_TEXT, _LONG = StringType(), LongType()


def _layout(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Each fleet uses its own prefix for the pickup and drop-off timestamp columns.
FLEET_PREFIXES = {"yellow": "tpep", "green": "lpep"}
FLEETS = tuple(FLEET_PREFIXES)

# The year that the trip files cover.
TRIP_YEAR = 2023

ZONES_SCHEMA = _layout(
    locationid=_LONG, borough=_TEXT, zone_name=_TEXT, service_zone=_TEXT
)

TRIP_LINES_SCHEMA = _layout(
    line_id=_LONG,
    file_name=_TEXT,
    file_month=_TEXT,
    revision=IntegerType(),
    line_text=_TEXT,
)

BLOCKS_SCHEMA = _layout(
    block_hash=_TEXT,
    block_number=_LONG,
    parent_hash=_TEXT,
    miner=_TEXT,
    block_size=_TEXT,
    block_timestamp=_TEXT,
    transaction_count=_TEXT,
)

TRANSACTIONS_SCHEMA = _layout(
    tx_hash=_TEXT,
    block_hash=_TEXT,
    block_number=_LONG,
    transaction_index=_TEXT,
    from_address=_TEXT,
    to_address=_TEXT,
    tx_value=_TEXT,
    gas=_TEXT,
    gas_price=_TEXT,
)

ACCESS_LINES_SCHEMA = _layout(
    line_id=_LONG, received_at=TimestampNTZType(), line_text=_TEXT
)

# Parsers for the nine trip fields, in file header order.
TRIP_FIELDS: Mapping[str, FieldParser] = {
    "pickup_datetime": fields.wall_clock,
    "dropoff_datetime": fields.wall_clock,
    "passenger_count": fields.small_number,
    "trip_distance": fields.amount,
    "pulocationid": fields.large_number,
    "dolocationid": fields.large_number,
    "payment_type": fields.small_number,
    "fare_amount": fields.amount,
    "tip_amount": fields.amount,
}

# The two zone ids are already numeric in the raw trip tables.
TRIP_TEXT_FIELDS = {
    name: parser
    for name, parser in TRIP_FIELDS.items()
    if name not in ("pulocationid", "dolocationid")
}

TYPED_TRIP_TIMES = {"pickup_datetime": "pickup_at", "dropoff_datetime": "dropoff_at"}

_BLOCK_FIELDS = {
    "block_size": fields.large_number,
    "block_timestamp": fields.epoch_seconds,
    "transaction_count": fields.small_number,
}

_TRANSACTION_FIELDS = {
    "transaction_index": fields.small_number,
    "tx_value": fields.ledger_value,
    "gas": fields.large_number,
    "gas_price": fields.gas_price,
}


def get_fleet_column_mapping(fleet: str) -> dict[str, str]:
    """Map a fleet's source column names to the canonical names of the nine trip fields."""
    prefix = FLEET_PREFIXES[fleet]
    return {
        f"{prefix}_{name}" if name in TYPED_TRIP_TIMES else name: name
        for name in TRIP_FIELDS
    }


def build_trip_schema(fleet: str) -> StructType:
    columns = {
        source_name: _TEXT if canonical_name in TRIP_TEXT_FIELDS else _LONG
        for source_name, canonical_name in get_fleet_column_mapping(fleet).items()
    }
    return _layout(row_id=_LONG, source_file=_TEXT, **columns)


def _cast_columns(raw_df: DataFrame, parsers: Mapping[str, FieldParser]) -> DataFrame:
    return raw_df.withColumns(
        {name: parser(col(name)) for name, parser in parsers.items()}
    )


def cast_trips(raw_df: DataFrame) -> DataFrame:
    """Cast raw trips and rename the timestamp columns to `pickup_at` and `dropoff_at`.

    The input must already use the canonical column names shared by all fleets.
    """
    return _cast_columns(raw_df, TRIP_TEXT_FIELDS).withColumnsRenamed(TYPED_TRIP_TIMES)


def cast_blocks(raw_df: DataFrame) -> DataFrame:
    """Cast raw blocks and add `block_date`, the UTC date of the block timestamp."""
    return _cast_columns(raw_df, _BLOCK_FIELDS).withColumn(
        "block_date", utc_date(col("block_timestamp"))
    )


def cast_transactions(raw_df: DataFrame) -> DataFrame:
    """Cast raw transactions and add `fee`, the exact product of gas and gas price."""
    fee = col("gas").cast("decimal(18,0)") * col("gas_price")
    return _cast_columns(raw_df, _TRANSACTION_FIELDS).withColumn("fee", fee)
