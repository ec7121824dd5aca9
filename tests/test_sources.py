"""Tests for the CSV and streaming sources. All file contents are synthetic."""

import os
from datetime import UTC, datetime

import pytest

from tests.odd_tables import TRIP_HEADER
from tests.support import collect_sorted_rows
from tripflow.sources import csv_files, schemas
from tripflow.sources.streams import open_lines
from tripflow.streaming.runner import run_available_now
from tripflow.streaming.sinks import append_sink


def test_columns_are_resolved_by_name_ignoring_case_and_order(spark, tmp_path):
    (tmp_path / "zones.csv").write_text(
        'Zone,Extra,LocationID,service_zone,Borough\n"Mill, ""Old""",x,7,,""\n'
    )
    zones = csv_files.read_zone_files(spark, str(tmp_path / "zones.csv"))
    assert zones.schema == schemas.ZONES_SCHEMA
    assert collect_sorted_rows(zones) == [(7, "", 'Mill, "Old"', None)]


def test_missing_column_error_includes_column_name(spark, tmp_path):
    (tmp_path / "blocks.csv").write_text("hash,size,timestamp\nb1,5,0\n")
    with pytest.raises(ValueError, match="miner"):
        csv_files.read_block_files(spark, str(tmp_path))


def test_trips_include_source_file_and_unique_row_id(spark, tmp_path):
    for name in ("a b+c.csv", "d.csv", "ignored.txt"):
        (tmp_path / name).write_text(f"{TRIP_HEADER}\n,,,,1,x,,N/A,\n,,,,2,3,,4.5,\n")
    trips = csv_files.read_trip_files(spark, f"{tmp_path}/*.csv", "yellow")

    assert len(set(collect_sorted_rows(trips, "row_id"))) == 4
    assert collect_sorted_rows(trips, "source_file", "dolocationid", "fare_amount") == [
        (f"file:{tmp_path}/{name}", *fields)
        for name in ("a b+c.csv", "d.csv")
        for fields in [(3, "4.5"), (None, "N/A")]
    ]


@pytest.mark.parametrize("multi_line", [False, True])
def test_malformed_rows_and_invalid_ids_parse_as_null(spark, tmp_path, multi_line):
    lines = [
        ",,,,1,2,1,12,50,3",
        ",,,,1,2",
        ',,,,+1,-5,1,"12,50",3',
        ",,,,1.0, 7 ,1,9,4",
    ]
    (tmp_path / "a.csv").write_text("\n".join([TRIP_HEADER, *lines]))
    trips = csv_files.read_trip_files(spark, str(tmp_path), "yellow", multi_line)

    assert trips.where("misshapen").count() == 2
    expected = [(None, -5, "3"), (None, 7, "4"), *[(None, None, None)] * 2]
    assert (
        collect_sorted_rows(trips, "pulocationid", "dolocationid", "tip_amount")
        == expected
    )


def test_malformed_zone_lookup_row_raises(spark, tmp_path):
    (tmp_path / "zones.csv").write_text(
        "LocationID,Borough,Zone,service_zone\n1,X,Mill, Old,Y\n"
    )
    with pytest.raises(Exception, match="Malformed"):
        csv_files.read_zone_files(spark, str(tmp_path)).select("borough").collect()


def test_header_mismatch_between_files_raises(spark, tmp_path):
    swapped_header = TRIP_HEADER.replace(
        "fare_amount,tip_amount", "tip_amount,fare_amount"
    )
    for name, header in (("a.csv", TRIP_HEADER), ("b.csv", swapped_header)):
        (tmp_path / name).write_text(f"{header}\n,,,,1,1,,10,2\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        csv_files.read_trip_files(spark, str(tmp_path), "yellow").collect()


def test_read_lines_splits_only_on_line_feeds(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"one\r\n\ntwo\rstill two\nlast")
    lines = csv_files.read_lines(spark, str(tmp_path))
    assert collect_sorted_rows(lines, "line_text") == [
        ("",),
        ("last",),
        ("one",),
        ("two\rstill two",),
    ]


def test_text_lines_use_utc_ingestion_time_instead_of_file_mtime(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "log").write_text("1,host\n")
    os.utime(tmp_path / "in" / "log", (90, 90))
    lines = open_lines(spark, str(tmp_path / "in"), "text")
    started_at = datetime.now(UTC)
    [(line_id, received_at, text)] = collect_sorted_rows(
        run_available_now(append_sink(lines, str(tmp_path / "out")))
    )
    assert (line_id, text) == (None, "1,host")
    assert started_at < received_at.replace(tzinfo=UTC) < datetime.now(UTC)


def test_socket_source_matches_file_source_schema(spark):
    lines = open_lines(spark, "socket://logs.example:5000")
    assert lines.isStreaming
    assert lines.schema.simpleString() == schemas.ACCESS_LINES_SCHEMA.simpleString()


@pytest.mark.parametrize(
    "source, file_format", [("socket://no-port", "text"), ("logs", "xml")]
)
def test_invalid_sources_are_rejected(spark, source, file_format):
    with pytest.raises(ValueError):
        open_lines(spark, source, file_format)
