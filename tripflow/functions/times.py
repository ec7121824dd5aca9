"""Date and time utilities that are independent of the session time zone.

Spark's casts between `timestamp_ntz` and `timestamp` use the session time zone, which shifts
times in daylight saving gaps and overlaps. These helpers use offsets from the epoch instead.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    floor,
    lit,
    timestamp_seconds,
    unix_micros,
)

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_MIN_TIMESTAMP = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"


@dataclass(frozen=True)
class Period:
    """A date range from `start` (inclusive) to `end` (exclusive)."""

    start: date
    end: date

    @classmethod
    def year(cls, year: int) -> "Period":
        return cls(date(year, 1, 1), date(year + 1, 1, 1))

    @classmethod
    def month(cls, year: int, month: int) -> "Period":
        return cls(date(year, month, 1), date(year + month // 12, month % 12 + 1, 1))

    @classmethod
    def parse(cls, text: str) -> "Period":
        """A year `2023`, a month `2023-02`, or a first and a last day `2023-02-01..2023-02-06`."""
        if ".." in text:
            first_day, last_day = map(date.fromisoformat, text.split(".."))
            return cls(first_day, last_day + timedelta(days=1))
        year, _, month = text.partition("-")
        return cls.month(int(year), int(month)) if month else cls.year(int(year))

    def holds(self, time_col: Column) -> Column:
        """Return whether a date or `timestamp_ntz` falls within the period."""
        return (time_col >= lit(self.start)) & (time_col < lit(self.end))

    def epoch_bounds(self) -> tuple[int, int]:
        """Return the start and end as epoch seconds at midnight UTC."""
        epoch_date = date(1970, 1, 1)
        return (
            (self.start - epoch_date).days * SECONDS_PER_DAY,
            (self.end - epoch_date).days * SECONDS_PER_DAY,
        )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds between two `timestamp_ntz` values."""
    return (end - start).cast("bigint")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the calendar months between two dates, ignoring the day of the month."""
    return 12 * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)


def to_epoch_seconds(timestamp_ntz: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to epoch seconds with microsecond precision."""
    return (timestamp_ntz - expr(_EPOCH)).cast("decimal(18,6)")


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))


def utc_clock(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC `timestamp_ntz`."""
    return expr(_EPOCH) + expr("INTERVAL '1' SECOND") * epoch_seconds


def floor_timestamp(timestamp_ntz: Column, seconds: int) -> Column:
    """Round a `timestamp_ntz` down to a multiple of `seconds`, such as the start of the hour."""
    num_intervals = call_function(
        "div", seconds_between(expr(_MIN_TIMESTAMP), timestamp_ntz), lit(seconds)
    )
    return expr(_MIN_TIMESTAMP) + expr(f"INTERVAL '{seconds}' SECOND") * num_intervals


def utc_ntz_to_timestamp(timestamp_ntz: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to `timestamp`, the type that watermarks require."""
    return timestamp_seconds(to_epoch_seconds(timestamp_ntz))


def timestamp_to_utc_ntz(timestamp: Column) -> Column:
    """Convert a `timestamp` to a UTC `timestamp_ntz`; the inverse of `utc_ntz_to_timestamp`."""
    return expr(_EPOCH) + expr("INTERVAL '0.000001' SECOND") * unix_micros(timestamp)
