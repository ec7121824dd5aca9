"""Test approximate and non-deterministic queries against exact results and error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import collect_sorted_rows, sql
from tripflow.plans import ledger, logs, streams, trips
from tripflow.plans.common_sql import LEDGER, RECORDS, ROUTED_TRIPS, WINDOWED_RECORDS


def test_distinct_sender_estimates_are_within_tolerance_for_every_period(
    spark, data_dir
):
    statement = f"""
        WITH {LEDGER}
        SELECT period, count(DISTINCT from_address)
        FROM (SELECT *, block_date::VARCHAR AS day, unnest([day, day[:7], 'all']) AS period
              FROM confirmed WHERE block_date IS NOT NULL AND from_address IS NOT NULL)
        GROUP BY period"""
    exact = dict(sql(data_dir, statement).fetchall())
    estimates = dict(
        collect_sorted_rows(ledger.approx_distinct_senders(spark, data_dir))
    )
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_fare_quantiles_are_observed_fares_within_rank_tolerance(spark, data_dir):
    statement = f"""
        WITH {ROUTED_TRIPS}
        SELECT route, list(fare_amount ORDER BY fare_amount)
        FROM routed WHERE fleet = 'yellow' AND fare_amount IS NOT NULL GROUP BY route"""
    fares_by_route = dict(sql(data_dir, statement).fetchall())
    actual = collect_sorted_rows(trips.approx_fare_quantiles(spark, data_dir))

    assert [route for route, *_ in actual] == sorted(fares_by_route)
    for route, count, *quantiles in actual:
        fares = fares_by_route[route]
        assert count == len(fares)
        for probability, fare in zip((0.5, 0.9, 0.99), quantiles):
            assert fare in fares
            assert bisect_right(fares, fare) >= (probability - 0.005) * count
            assert bisect_left(fares, fare) <= (probability + 0.005) * count


def test_window_host_counts_are_within_tolerance_and_request_counts_are_exact(
    spark, data_dir
):
    statement = f"""
        WITH {WINDOWED_RECORDS}
        SELECT window_start, window_end, count(*), count(DISTINCT hostname)
        FROM windowed WHERE hostname <> '' GROUP BY ALL ORDER BY window_start"""
    exact = sql(data_dir, statement).fetchall()
    actual = collect_sorted_rows(streams.approx_window_hosts(spark, data_dir))

    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in exact], rel=0.1, abs=3
    )


def test_heavy_hitters_include_frequent_and_exclude_rare_resources(spark, data_dir):
    statement = f"""
        WITH {RECORDS} SELECT resource, count(*) FROM records WHERE resource <> '' GROUP BY ALL"""
    exact = dict(sql(data_dir, statement).fetchall())
    total = sum(exact.values())
    actual = collect_sorted_rows(logs.heavy_hitter_resources(spark, data_dir))

    assert {name for name, *_ in actual} >= {
        name for name in exact if exact[name] >= 0.005 * total
    }
    for resource, count, reported_total in actual:
        assert exact[resource] >= 0.003 * total
        assert abs(count - exact[resource]) <= 0.001 * total
        assert reported_total == total


def test_stream_deduplication_keeps_one_source_row_per_record(spark, data_dir):
    statement = f"""
        WITH {RECORDS}
        SELECT record_text, hostname, received_at FROM records WHERE record_text <> ''"""
    source_rows = set(sql(data_dir, statement).fetchall())
    actual = collect_sorted_rows(streams.log_dedup_stream(spark, data_dir))

    assert [text for text, *_ in actual] == sorted({text for text, *_ in source_rows})
    assert set(actual) <= source_rows


def test_request_time_windows_drop_only_late_records(spark, data_dir):
    statement = f"""
        WITH {RECORDS},
        timed AS (
            SELECT request_seconds // 30 * 30 AS half,
                   max(request_seconds) OVER (ORDER BY received_at) - request_seconds > 3 AS late
            FROM records WHERE request_seconds IS NOT NULL
        )
        SELECT make_timestamp(start * 1000000), [count(*) FILTER (NOT late), count(*)]
        FROM (SELECT late, unnest([half, half - 30]) AS start FROM timed) GROUP BY start"""
    bounds = dict(sql(data_dir, statement).fetchall())
    counts_df = streams.request_time_window_counts(spark, data_dir)
    actual = dict(collect_sorted_rows(counts_df, "window_start", "request_count"))

    assert actual.keys() <= bounds.keys()
    for window_start, (on_time_count, total_count) in bounds.items():
        assert on_time_count <= actual.get(window_start, 0) <= total_count
