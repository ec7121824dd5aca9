"""Strict parsers that convert string columns to numbers or timestamps.

A plain cast is too permissive for money and timestamps: it accepts `1e3`, rounds `1.999` to two
decimal places and parses `2023` as a timestamp. Each parser validates the exact format first,
ignoring surrounding spaces. Invalid values become null, whether or not ANSI mode is enabled.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import octet_length, when

FieldParser = Callable[[Column], Column]


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *{pattern} *\z")


def _read(text: Column, pattern: str, data_type: str) -> Column:
    return when(_matches_pattern(text, pattern), text.try_cast(data_type))


def wall_clock(text: Column) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` as a timestamp without a time zone."""
    # The regex costs three times as much as the cast. These byte checks rule out every other
    # format the cast accepts, so nearly all rows skip the regex.
    raw_bytes = text.cast("binary")
    matches_fast_path = (
        (octet_length(text) == 19)
        & (text >= "0001")
        & (raw_bytes.substr(5, 1) == b"-")
        & (raw_bytes.substr(11, 1) == b" ")
        & raw_bytes.substr(17, 2).between(b":0", b":5")
        & raw_bytes.substr(19, 1).between(b"0", b"9")
    )
    matches_regex = _matches_pattern(text, r"(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d")
    return when(matches_fast_path | matches_regex, text.try_cast("timestamp_ntz"))


def amount(text: Column) -> Column:
    """Parse money or miles: an optional minus sign, up to ten digits and up to two decimals."""
    return _read(text, r"-?\d{1,10}(?:\.\d\d?)?", "decimal(12,2)")


def small_number(text: Column) -> Column:
    """Parse a count or code of up to nine digits as an int."""
    return _read(text, r"\d{1,9}", "int")


def large_number(text: Column) -> Column:
    """Parse a size or ID of up to 18 digits as a bigint."""
    return _read(text, r"\d{1,18}", "bigint")


def parse_identifier(text: Column) -> Column:
    """Parse a 64-bit integer from plain digits, allowing a minus sign but not a plus sign."""
    return _read(text, r"-?\d{1,19}", "bigint")


def epoch_seconds(text: Column) -> Column:
    """Parse Unix epoch seconds of up to ten digits as a bigint."""
    return _read(text, r"\d{1,10}", "bigint")


def gas_price(text: Column) -> Column:
    """Parse a gas price of up to 20 digits, so multiplying by a `large_number` cannot overflow."""
    return _read(text, r"\d{1,20}", "decimal(38,0)")


def ledger_value(text: Column) -> Column:
    """Parse a ledger transfer amount of up to 28 digits as a decimal."""
    return _read(text, r"\d{1,28}", "decimal(38,0)")
