"""Log record parsing and validation for both batch and streaming DataFrames.

Each line contains records delimited by single spaces. Each record has seven unquoted,
comma-separated fields. Malformed records never raise an error.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, posexplode, size, split, when

from tripflow.functions import fields
from tripflow.functions.times import utc_clock
from tripflow.operators.columns import prevent_filter_pushdown

# The fields of a record, in order.
RECORD_FIELDS = (
    "idx",
    "hostname",
    "request_time",
    "method",
    "resource",
    "responsecode",
    "bytes",
)

# A session ends when its host has been idle for longer than this.
SESSION_GAP_SECONDS = 1_800

_NO_BYTES_MARKER = "-"


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse lines into one row per record, with its fields and its position in the line.

    Empty records are kept, and fields remain raw strings. Missing fields are null and extra
    fields are ignored; `field_count` holds the original number of fields.
    """
    exploded_records = posexplode(split("line_text", " ")).alias(
        "record_no", "record_text"
    )
    records = lines.select("line_id", "received_at", exploded_records)
    with_fields = prevent_filter_pushdown(
        records.withColumn("fields", split("record_text", ",")), "fields"
    )
    return with_fields.select(
        "line_id",
        "record_no",
        "received_at",
        "record_text",
        *(get("fields", index).alias(name) for index, name in enumerate(RECORD_FIELDS)),
        size("fields").alias("field_count"),
    )


def request_seconds() -> Column:
    """Return the request's event time in epoch seconds, or null if invalid."""
    return fields.epoch_seconds(col("request_time"))


def reply_bytes() -> Column:
    """Return the response size in bytes, or null if missing or invalid."""
    return fields.large_number(col("bytes"))


def status_code() -> Column:
    """Return the response code as an integer, or null unless it is exactly three digits."""
    code = col("responsecode")
    return when(code.rlike(r"\A\d{3}\z"), code.try_cast("int"))


def is_ok_get() -> Column:
    """Check whether the method is exactly 'GET' and the response code is exactly '200'."""
    return (col("method") == "GET") & (col("responsecode") == "200")


def is_gif() -> Column:
    """Check whether the resource contains the substring 'gif' (case-sensitive)."""
    return col("resource").contains("gif")


def validate_records(records: DataFrame) -> DataFrame:
    """Cast and validate non-empty records, setting `reason` to the first failed check, if any.

    Only rejected records keep their `record_text`.
    """
    typed_columns = {
        "requested_at": utc_clock(request_seconds()),
        "responsecode": status_code(),
        "size": reply_bytes(),
    }
    rejection_reason = (
        when(col("field_count") < len(RECORD_FIELDS), "too_few_fields")
        .when(col("field_count") > len(RECORD_FIELDS), "too_many_fields")
        .when(col("hostname") == "", "no_hostname")
        .when(col("requested_at").isNull(), "bad_time")
        .when(col("responsecode").isNull(), "bad_responsecode")
        .when(col("size").isNull() & (col("bytes") != _NO_BYTES_MARKER), "bad_bytes")
    )
    non_empty = records.where(col("record_text") != "")
    validated = non_empty.withColumns(typed_columns).withColumn(
        "reason", rejection_reason
    )
    return validated.select(
        "line_id",
        "record_no",
        "received_at",
        "idx",
        "hostname",
        "requested_at",
        "method",
        "resource",
        "responsecode",
        col("size").alias("bytes"),
        when(col("reason").isNotNull(), col("record_text")).alias("record_text"),
        "reason",
    )
