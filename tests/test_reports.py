"""Test reports on small synthetic datasets against hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.odd_tables import TRIP_HEADER, write_tables
from tests.support import collect_sorted_rows
from tripflow.jobs.trip_cleaning import CleanedTrips, clean_trips
from tripflow.plans import graphs, ledger, logs, trips
from tripflow.sources.schemas import FLEETS
from tripflow.sources.tables import TableReader


def trip(pickup="02-01 10:00:00", dropoff="02-01 10:30:00", fare="10", zone=1, tip="0"):
    times = [time and f"2023-{time}" for time in (pickup, dropoff)]
    return ("file.csv", *times, "1", "2", zone, 1, "1", fare, tip)


def add_row_numbers(*rows):
    return [(number, *row) for number, row in enumerate(rows, 1)]


def at(minutes):
    return datetime(2023, 6, 15) + timedelta(minutes=minutes)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: collect_sorted_rows(
        query(spark, write_tables(tmp_path, **tables))
    )


def test_peak_occupancy_counts_trips_spanning_multiple_days(run):
    rows = [
        *[trip("02-01 23:50:00", "02-02 00:20:00")] * 5,
        trip("02-02 12:00:00", "02-02 15:00:01"),
        trip("02-05 22:00:00", "02-08 00:00:00"),
        trip("02-10 08:00:00", "02-10 09:00:00", fare=None),
        trip("02-10 09:00:00", "02-10 09:30:00", fare="7"),
        trip("02-10 09:00:00", "02-10 09:30:00", fare="-7"),
        trip("02-11 09:00:00", "02-11 09:00:00"),
    ]
    assert run(trips.daily_peak_occupancy, yellow_trips=add_row_numbers(*rows)) == [
        (date(2023, 2, 1), 5, 5, datetime(2023, 2, 1, 23, 50)),
        (date(2023, 2, 2), 1, 5, datetime(2023, 2, 2)),
        (date(2023, 2, 5), 1, 1, datetime(2023, 2, 5, 22)),
        (date(2023, 2, 6), 0, 1, datetime(2023, 2, 6)),
        (date(2023, 2, 7), 0, 1, datetime(2023, 2, 7)),
        (date(2023, 2, 10), 2, 1, datetime(2023, 2, 10, 8)),
    ]


def test_charge_is_reversed_at_most_once_and_null_zones_match(run):
    rows = [trip(), trip(fare="-10"), trip(fare="-10.0"), trip(fare="-10", zone=None)]
    rows += [trip(zone=None), trip(zone=None), trip(fare="-3")]
    result = run(trips.trip_reversals, yellow_trips=add_row_numbers(*rows))
    assert [(row[0], row[-1]) for row in result] == [
        (2, 1),
        (3, None),
        (4, 5),
        (7, None),
    ]


def test_cleaning_assigns_first_matching_outcome(spark, tmp_path):
    cases = [
        (trip(), "refunded"),
        (trip(), "repeat"),
        (trip(tip="1"), "clean"),
        (trip(fare="-10.00"), "refund"),
        (trip(fare="-10.00"), "repeat"),
        (trip(dropoff="02-01 10:00:00", zone=9), "bad_time"),
        (trip(pickup=None), "bad_time"),
        (trip(zone=None, fare="?"), "unknown_zone"),
        (trip(fare="12,50"), "no_fare"),
    ]
    rows = add_row_numbers(*(row for row, _ in cases))
    write_tables(tmp_path, taxi_zones=[(1,)], yellow_trips=rows, green_trips=rows[:1])
    cleaned = clean_trips(spark, str(tmp_path), str(tmp_path / "out"))

    expected = [
        ("yellow", row_id, outcome) for row_id, (_, outcome) in enumerate(cases, 1)
    ]
    result = collect_sorted_rows(cleaned.all_rows(), "fleet", "row_id", "outcome")
    assert result == [("green", 1, "clean"), *expected]
    assert ("12,50",) in collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine"), "fare_amount"
    )
    incomplete = CleanedTrips(
        cleaned.clean.where("fleet = 'green'"), cleaned.quarantine
    )
    with pytest.raises(RuntimeError, match="do not add up"):
        incomplete.check_against(TableReader(spark, str(tmp_path)).raw_trips(*FLEETS))


def test_revision_is_compared_by_value_with_previous_revision(run):
    fares_by_revision = {1: ["7.5", "7.5", "8"], 4: ['"7.50"', "8.0", "9"], 5: []}
    lines = [
        ("file.csv", "2023-01", revision, line)
        for revision, fares in fares_by_revision.items()
        for line in [TRIP_HEADER, *(f",,,,,,,{fare}," for fare in fares)]
    ]
    lines.append(("file.csv", "2023-02", 2, ",,,,,,,1,"))
    result = run(trips.trip_revision_changes, trip_csv_lines=add_row_numbers(*lines))
    assert [(*row[1:3], row[-4], *row[-2:]) for row in result] == [
        (4, 1, Decimal("7.5"), 2, 1),
        (4, 1, 9, 0, 1),
        *((5, 4, fare, 1, 0) for fare in (Decimal("7.5"), 8, 9)),
    ]


def test_chain_segments_split_on_gaps_but_not_forks(run):
    chain = [
        ("a", 1, None),
        ("b", 2, "a"),
        ("c", 3, "b"),
        ("fork", 3, "b"),
        ("c", 3, "b"),
    ]
    chain += [("e", 5, "d"), ("f", 6, "e")]
    segments = run(graphs.block_chain_segments, ledger_blocks=chain)
    assert segments == [(1, 3, 4, None), (5, 6, 2, "d")]


def test_miner_majority_requires_more_than_half_of_blocks(run):
    miners_by_day = {"0": "aabc", "86400": "aaabc"}
    blocks = [
        dict(block_hash=f"{time}-{number}", miner=miner, block_timestamp=time)
        for time, miners in miners_by_day.items()
        for number, miner in enumerate(miners)
    ]
    assert run(ledger.daily_miner_concentration, ledger_blocks=blocks) == [
        (date(1970, 1, 1), 4, 3, 2, 0.5, 0.375),
        (date(1970, 1, 2), 5, 3, 1, 0.6, pytest.approx(0.44)),
    ]


def test_payment_joins_to_latest_strictly_earlier_receipt(run):
    blocks = [
        dict(block_hash=str(time), block_timestamp=str(time)) for time in (10, 20, 50)
    ]
    columns = "tx_hash", "block_hash", "from_address", "to_address", "tx_value"
    payments = (
        "t1 10 a hub 5; t3 10 b hub 9; t2 10 c hub 9; t4 20 hub d 1; t5 20 a hub 2"
    )
    payments += "; t6 50 hub d 1; t6 50 hub d 1; own 20 hub hub 7; zero 20 b hub 0; lost 30 b hub 3"
    rows = [dict(zip(columns, payment.split())) for payment in payments.split(";")]
    result = run(
        ledger.payment_holding_times, ledger_blocks=blocks, ledger_transactions=rows
    )
    unmatched = (None,) * 4
    assert {row[0]: row[4:] for row in result} == dict(
        t1=unmatched,
        t2=unmatched,
        t3=unmatched,
        t4=("t2", "c", 9, 10),
        t5=unmatched,
        t6=("t5", "a", 2, 30),
    )
    assert len(result) == 6


def test_low_traffic_minute_does_not_end_outage(run):
    error_line = "0,h,0,GET,/,500,1 0,h,0,GET,/,503,1"
    success_line = "0,h,0,GET,/,200,1"
    lines = add_row_numbers(
        *((at(minute), error_line) for minute in (0, 2, 8, 15)), (at(1), success_line)
    )
    assert run(logs.server_error_spells, access_lines=lines) == [
        (at(0), at(9), 6, 6, 1.0),
        (at(15), at(16), 2, 2, 1.0),
    ]


def test_page_transitions_are_counted_within_sessions(run):
    def make_log_line(*resources):
        return " ".join(f"0,h,0,GET,{resource},200,1" for resource in resources)

    lines = [
        (at(0), make_log_line("/", "/logo.gif", "/a.html?x=/")),
        (at(30), make_log_line("/a.html")),
    ]
    assert run(
        logs.page_transitions,
        access_lines=add_row_numbers(*lines, (at(61), make_log_line("/"))),
    ) == [
        ("/", "/a.html", 1, 0.5),
        ("/", None, 1, 0.5),
        ("/a.html", "/a.html", 1, 0.5),
        ("/a.html", None, 1, 0.5),
        (None, "/", 2, 1.0),
    ]
