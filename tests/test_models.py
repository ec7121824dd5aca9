"""Evaluate models on held-out rows, computing error metrics independently of the library."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit

from tests.odd_tables import write_tables
from tests.support import collect_sorted_rows, sql
from tripflow.functions.times import Period
from tripflow.models.demand import daily_pickups, forecast_pickups
from tripflow.models.durations import DurationModel
from tripflow.models.tips import TipModel
from tripflow.plans import graphs, models
from tripflow.plans.common_sql import RECORDS, ROUTED_TRIPS, TRIPS
from tripflow.plans.graphs_sql import GRAPH_EDGES
from tripflow.sources.tables import TableReader

TIPS_SQL = f"""
    WITH {TRIPS}
    SELECT row_id, tip_amount, month(pickup_at) > 10 FROM trips
    WHERE fleet = 'yellow' AND year(pickup_at) = 2023 AND fare_amount > 0 AND tip_amount >= 0"""

DURATIONS_SQL = f"""
    WITH {ROUTED_TRIPS}
    SELECT row_id, date_diff('second', pickup_at, dropoff_at) AS seconds, month > 10 FROM routed
    WHERE fleet = 'yellow' AND year(pickup_at) = 2023 AND seconds BETWEEN 1 AND 10800"""

TRIP_MODELS = [
    pytest.param(models.tip_amount_model, TIPS_SQL, 0.7, id="tips"),
    pytest.param(models.trip_duration_model, DURATIONS_SQL, 0.9, id="durations"),
]


@pytest.mark.parametrize("query, targets, share_of_baseline", TRIP_MODELS)
def test_model_scores_all_holdout_trips_and_beats_median_baseline(
    spark, data_dir, sample_dir, query, targets, share_of_baseline
):
    trips = sql(data_dir, targets).fetchall()
    result = collect_sorted_rows(query(spark, data_dir))

    assert [row[:2] for row in result] == sorted(row[:2] for row in trips if row[2])
    assert all(math.isfinite(predicted) and predicted >= 0 for *_, predicted in result)
    # Only the sample data has a learnable signal; the edge-case rows are random.
    if data_dir == sample_dir:
        train_median = median(
            float(value) for _, value, is_holdout in trips if not is_holdout
        )
        model_mae = fmean(
            abs(float(actual) - predicted) for _, actual, predicted in result
        )
        baseline_mae = fmean(
            abs(float(actual) - train_median) for _, actual, _ in result
        )
        assert model_mae <= share_of_baseline * baseline_mae


def test_tip_model_predicts_without_label_column(spark, sample_dir):
    tables = TableReader(spark, sample_dir)
    model = TipModel.fit(tables.trips("yellow"), tables.zones())
    feature_cols = ["pickup_at", "pulocationid", "dolocationid", "payment_type"]
    trips = tables.trips("yellow").select(
        *feature_cols, lit(Decimal(20)).alias("fare_amount")
    )
    means = dict(
        collect_sorted_rows(
            model.predict(trips).groupBy("payment_type").avg("predicted_tip")
        )
    )

    card, cash = means[1], means[2]
    assert 2 < card < 6
    assert cash == 0


def test_duration_model_requires_only_pickup_time_and_zones(spark, odd_dir):
    tables = TableReader(spark, odd_dir)
    model = DurationModel.fit(tables.trips("yellow"), tables.zones())
    unseen_pair = spark.sql(
        "SELECT TIMESTAMP_NTZ'2023-12-24 18:00:00' pickup_at, 77L pulocationid, 1L dolocationid"
    )
    [(seconds,)] = collect_sorted_rows(model.predict(unseen_pair), "predicted_seconds")
    assert 0 < seconds < math.inf


def test_forecast_covers_december_and_beats_seasonal_naive_baseline(
    spark, data_dir, sample_dir
):
    statement = f"""
        WITH {TRIPS} SELECT pulocationid, pickup_at::DATE FROM trips WHERE fleet = 'yellow'"""
    pickups = Counter(sql(data_dir, statement).fetchall())
    zones = sql(data_dir, "SELECT locationid FROM taxi_zones ORDER BY 1").fetchall()
    days = [date(2023, 12, day) for day in range(1, 32)]
    result = collect_sorted_rows(models.zone_demand_forecast(spark, data_dir))

    expected = [(zone, day, pickups[zone, day]) for (zone,) in zones for day in days]
    assert [row[:3] for row in result] == expected
    assert all(math.isfinite(predicted) and predicted >= 0 for *_, predicted in result)
    if data_dir == sample_dir:
        last_week = {day: date(2023, 11, 24 + (day.day - 1) % 7) for day in days}
        model_sse = sum((actual - predicted) ** 2 for *_, actual, predicted in result)
        baseline_sse = sum(
            (n - pickups[zone, last_week[day]]) ** 2 for zone, day, n in expected
        )
        assert model_sse < baseline_sse


def test_forecast_ignores_data_outside_training_period(spark, odd_dir):
    tables = TableReader(spark, odd_dir)
    history = Period.parse("2023-01-01..2023-11-30")
    horizon = Period.month(2023, 12)
    daily = daily_pickups(tables.trips("yellow"), tables.zones())
    history_only = daily.where(history.holds(col("pickup_date")))

    with_future = forecast_pickups(daily, tables.zones(), history, horizon)
    without_future = forecast_pickups(history_only, tables.zones(), history, horizon)
    assert collect_sorted_rows(with_future) == collect_sorted_rows(without_future)
    with pytest.raises(ValueError, match="weeks of history"):
        forecast_pickups(
            daily, tables.zones(), Period.parse("2023-11-20..2023-11-30"), horizon
        )


def test_each_zone_is_assigned_to_nearest_centroid(spark, data_dir, tmp_path):
    statement = f"""
        WITH {TRIPS}
        SELECT locationid, list(hour(pickup_at))
        FROM trips JOIN taxi_zones ON locationid = pulocationid
        WHERE fleet = 'yellow' AND pickup_at IS NOT NULL GROUP BY locationid"""
    hours_by_zone = dict(sql(data_dir, statement).fetchall())
    profiles = {
        zone: np.bincount(hours, minlength=24) / len(hours)
        for zone, hours in hours_by_zone.items()
    }
    result = collect_sorted_rows(
        models.zone_demand_clusters(spark, data_dir, str(tmp_path / "centres"))
    )

    assert [row[:2] for row in result] == sorted(
        (zone, len(hours)) for zone, hours in hours_by_zone.items()
    )
    members = defaultdict(list)
    for zone, _, cluster, _ in result:
        members[cluster].append(zone)
    assert len(members) == min(
        4, len({tuple(profile) for profile in profiles.values()})
    )
    centroids = dict(
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "centres")), "cluster", "centre"
        )
    )
    for cluster, zones in members.items():
        assert cluster == min(zones)
        assert centroids[cluster] == pytest.approx(
            np.mean([profiles[z] for z in zones], axis=0)
        )
    for zone, _, cluster, distance in result:
        distances = {
            label: math.dist(profiles[zone], centroid)
            for label, centroid in centroids.items()
        }
        assert distance == pytest.approx(distances[cluster])
        assert distance <= min(distances.values()) + 0.001


def modularity(edges, labels):
    internal_edge_count = sum(labels[src] == labels[dst] for src, dst in edges)
    degrees = Counter(labels[vertex] for edge in edges for vertex in edge)
    return internal_edge_count / len(edges) - sum(
        (degree / 2 / len(edges)) ** 2 for degree in degrees.values()
    )


def test_community_modularity_meets_borough_baseline(spark, data_dir):
    edges = [(src, dst) for _, src, dst in sql(data_dir, GRAPH_EDGES).fetchall()]
    boroughs = dict(
        sql(data_dir, "SELECT locationid, borough FROM taxi_zones").fetchall()
    )
    degrees = Counter(vertex for edge in edges for vertex in edge)
    result = collect_sorted_rows(graphs.zone_communities(spark, data_dir))
    communities = {zone: community for zone, community, _ in result}

    assert [(zone, n) for zone, _, n in result] == [
        (z, degrees[z]) for z in sorted(boroughs)
    ]
    for zone, community, degree in result:
        members = [other for other in communities if communities[other] == community]
        assert community == min(members)
        assert degree or members == [zone]
    if edges:
        assert modularity(edges, communities) >= modularity(edges, boroughs)


def test_every_host_gets_a_finite_score(spark, data_dir):
    statement = f"""
        WITH {RECORDS}
        SELECT hostname, count(*) FROM records
        WHERE hostname <> '' AND resource IS NOT NULL GROUP BY hostname ORDER BY hostname"""
    scores = models.host_anomaly_scores(spark, data_dir)
    result = collect_sorted_rows(scores, "hostname", "request_count", "anomaly_score")

    assert [row[:2] for row in result] == sql(data_dir, statement).fetchall()
    assert all(0 <= score < math.inf for *_, score in result)


def test_crawler_and_scanner_are_flagged_as_anomalies(spark, tmp_path):
    # All of this traffic is synthetic.
    visit = [("/index.html", 200), ("/logo.gif", 200), ("/photo.jpg", 200)]
    requests = {f"browser{number}": visit * (1 + number % 5) for number in range(200)}
    requests["unlucky"] = [("/moved.html", 404), *visit]
    requests |= {f"mistyped{number}": [("/idnex.html", 404)] for number in range(3)}
    requests |= {f"passer-by{number}": [visit[number % 3]] for number in range(150)}
    requests["spider"] = [(f"/page{number}.html", 200) for number in range(80)]
    requests["prober"] = [(f"/admin{number}.php", 404) for number in range(40)]
    records = [
        f"0,{host},0,GET,{resource},{status},900"
        for host, host_requests in requests.items()
        for resource, status in host_requests
    ]
    start = datetime(2023, 6, 1)
    lines = [(n, start + timedelta(seconds=n), text) for n, text in enumerate(records)]
    scores = models.host_anomaly_scores(
        spark, write_tables(tmp_path, access_lines=lines)
    )

    flagged = scores.where(col("verdict") != "normal")
    assert collect_sorted_rows(flagged, "hostname", "verdict") == [
        ("prober", "scanner"),
        ("spider", "crawler"),
    ]
    top_hosts = scores.orderBy(desc("anomaly_score")).limit(2)
    assert collect_sorted_rows(top_hosts, "hostname") == [("prober",), ("spider",)]
