"""Test column expressions against plain Python reference implementations."""

import csv
import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col, lit, unix_micros

from tests.odd_tables import EDGE_CASE_AMOUNTS, EDGE_CASE_NUMBERS, EDGE_CASE_TIMESTAMPS
from tests.support import collect_rows, settings, table
from tripflow.functions import fields, times
from tripflow.functions.csv_text import split_fields
from tripflow.functions.ratios import exact_average, safe_divide
from tripflow.functions.times import Period

EPOCH = datetime(1970, 1, 1)


def apply(spark, function, values, data_type="string"):
    df = table(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(function(col("value"))))]


def make_reference_parser(pattern, convert):
    def parse(text):
        if text is None or not re.fullmatch(pattern, text.strip(" "), re.ASCII):
            return None
        try:
            return convert(text.strip(" "))
        except ValueError:
            return None

    return parse


parse_reference_timestamp = make_reference_parser(
    r"\d{4}-\d\d-\d\d (?!24)\d\d:\d\d:\d\d", datetime.fromisoformat
)


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    "reader, expected",
    [
        (fields.wall_clock, parse_reference_timestamp),
        (fields.amount, make_reference_parser(r"-?\d{1,10}(\.\d{1,2})?", Decimal)),
        (fields.small_number, make_reference_parser(r"\d{1,9}", int)),
        (fields.epoch_seconds, make_reference_parser(r"\d{1,10}", int)),
        (fields.large_number, make_reference_parser(r"\d{1,18}", int)),
        (fields.gas_price, make_reference_parser(r"\d{1,20}", Decimal)),
        (fields.ledger_value, make_reference_parser(r"\d{1,28}", Decimal)),
    ],
)
def test_field_parsers_match_reference_parsers(spark, reader, expected, ansi):
    texts = [
        *EDGE_CASE_TIMESTAMPS,
        *EDGE_CASE_AMOUNTS,
        *EDGE_CASE_NUMBERS,
        *("9" * length for length in range(1, 41)),
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply(spark, reader, texts) == [expected(text) for text in texts]


def test_timestamp_parser_matches_reference_on_two_character_mutations(spark):
    # These malformed timestamps are synthetic test data.
    texts = ["0000-01-01 00:00:00", "02023-1-01 00:00:00", "2023-01-01 0:0:0:00"]
    for positions, characters in product(
        combinations(range(19), 2), product("09-+:. TZ\t", repeat=2)
    ):
        text = list("2023-11-12 13:14:15")
        text[positions[0]], text[positions[1]] = characters
        texts.append("".join(text))
    assert apply(spark, fields.wall_clock, texts) == [
        parse_reference_timestamp(text) for text in texts
    ]


def test_split_fields_matches_stdlib_csv_reader(spark):
    field_values = ["", "a", " b ", '""', '"c"', '"d,e"', '","']
    lines = [
        ",".join(row) for count in (2, 3) for row in product(field_values, repeat=count)
    ]
    assert apply(spark, split_fields, lines) == list(csv.reader(lines))


def test_split_fields_preserves_unbalanced_quotes(spark):
    assert apply(spark, split_fields, ['a"b,c",1,"d']) == [['a"b', 'c"', "1", '"d']]


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    dst_gap = datetime(2023, 3, 12, 2, 30, 0, 7)
    dst_overlap = datetime(2023, 11, 5, 1, 30)
    timestamps = [
        dst_gap,
        dst_overlap,
        datetime(1969, 12, 31, 23, 59, 59, 5),
        datetime(9999, 1, 1, 1, 1),
    ]

    def apply_to_timestamps(function):
        return apply(spark, function, timestamps, "timestamp_ntz")

    micros = [(ts - EPOCH) // timedelta(microseconds=1) for ts in timestamps]
    hours = [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    assert (
        apply_to_timestamps(lambda ts: unix_micros(times.utc_ntz_to_timestamp(ts)))
        == micros
    )
    assert (
        apply_to_timestamps(
            lambda ts: times.timestamp_to_utc_ntz(times.utc_ntz_to_timestamp(ts))
        )
        == timestamps
    )
    assert (
        apply_to_timestamps(
            lambda ts: times.floor_timestamp(ts, times.SECONDS_PER_HOUR)
        )
        == hours
    )


def test_epoch_conversion_handles_utc_day_boundaries(spark):
    seconds = [0, 86_399, 86_400, 9_999_999_999]
    timestamps = [EPOCH + timedelta(seconds=second) for second in seconds]
    assert apply(spark, times.utc_clock, seconds, "bigint") == timestamps
    assert apply(spark, times.utc_date, seconds, "bigint") == [
        ts.date() for ts in timestamps
    ]


@pytest.mark.parametrize(
    "text, start, end",
    [
        ("2023", date(2023, 1, 1), date(2024, 1, 1)),
        ("2023-12", date(2023, 12, 1), date(2024, 1, 1)),
        ("2023-02-01..2023-02-06", date(2023, 2, 1), date(2023, 2, 7)),
    ],
)
def test_period_parses_years_months_and_date_ranges(text, start, end):
    assert Period.parse(text) == Period(start, end)


def test_exact_averages_compare_like_fractions(spark):
    large_count = 10**15
    groups = [("0.3", 3), ("0.1", 1), ("-0.1", 3), ("-0.2", 6), ("-0.01", 7), ("0", 5)]
    groups += [
        (str(large_count + 1), large_count),
        (str(large_count + 2), large_count + 1),
    ]
    totals_df = table(
        spark, "total decimal(22,2), n bigint", [(Decimal(t), n) for t, n in groups]
    )
    keys = collect_rows(totals_df.select(exact_average(col("total"), col("n"))))
    fractions = [Fraction(total) / count for total, count in groups]

    for (key, fraction), (other_key, other_fraction) in combinations(
        zip(keys, fractions), 2
    ):
        assert (key < other_key, key == other_key) == (
            fraction < other_fraction,
            fraction == other_fraction,
        )


def test_safe_divide_returns_null_for_zero_or_null_denominator(spark):
    assert apply(spark, lambda n: safe_divide(lit(1), n), [4, 0, None], "int") == [
        0.25,
        None,
        None,
    ]
