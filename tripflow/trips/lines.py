"""Parse raw trip file lines into typed trips, with a validation status for each line."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, size, when

from tripflow.functions.csv_text import split_fields
from tripflow.operators.columns import prevent_filter_pushdown
from tripflow.sources.schemas import (
    TRIP_FIELDS,
    TYPED_TRIP_TIMES,
    get_fleet_column_mapping,
)

OK = "ok"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"
SKIPPED = "skipped"

_FIELD_PARSERS = {
    TYPED_TRIP_TIMES.get(name, name): parse for name, parse in TRIP_FIELDS.items()
}
TRIP_COLUMNS = tuple(_FIELD_PARSERS)


def parse_trip_lines(lines: DataFrame, fleet: str = "yellow") -> DataFrame:
    """Parse `line_text`, adding the nine typed `TRIP_COLUMNS` and a `status` column.

    - `skipped`: an empty line or a header line, anywhere in the file.
    - `bad_shape`: the line does not have exactly nine fields. All nine columns are null.
    - `bad_value`: a non-empty field failed to parse. Only the failing fields are set to null.
    - `ok`: any other line, including those with empty fields, negative amounts or unknown zones.
    """
    line, fields = col("line_text"), col("fields")
    is_well_formed = size(fields) == len(_FIELD_PARSERS)
    raw_values = {
        name: when(is_well_formed, get(fields, i))
        for i, name in enumerate(_FIELD_PARSERS)
    }
    parse_failures = [
        (value != "") & col(name).isNull() for name, value in raw_values.items()
    ]
    status = (
        when(line.isin("", ",".join(get_fleet_column_mapping(fleet))), SKIPPED)
        .when(~is_well_formed, BAD_SHAPE)
        .when(reduce(or_, parse_failures), BAD_VALUE)
        .otherwise(OK)
    )
    split_df = prevent_filter_pushdown(
        lines.withColumn("fields", split_fields(line)), "fields"
    )
    typed_df = split_df.withColumns(
        {name: parse(raw_values[name]) for name, parse in _FIELD_PARSERS.items()}
    )
    return (
        prevent_filter_pushdown(typed_df, *TRIP_COLUMNS)
        .withColumn("status", status)
        .drop("fields")
    )
