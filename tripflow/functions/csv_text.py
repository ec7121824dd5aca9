"""Line-level CSV parsing for loads that must account for every input line."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, split, when

_CSV_FIELD_PATTERN = r"""(?x)
    (?: " (?= [^"]* ", ) )?     # an opening quote, if the next quote ends the field
    ( (?<=") [^"]* | [^,]* )    # the field: up to that quote, or else up to the next comma
    "? ,
"""


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields. Double-quoted fields are unquoted and may contain commas.

    Unlike `from_csv`, this neither pads short lines nor truncates long ones, so the array size
    can be used to validate the field count.
    """
    unquoted = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1)
    return when(line.contains('"'), unquoted).otherwise(split(line, ","))
