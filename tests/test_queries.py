"""Test every named query that has a single exact result against its reference SQL."""

from importlib import import_module

import pytest

from tests.support import assert_matches_sql
from tripflow.plans.catalog import get_named_queries

QUERIES = get_named_queries()


def statement_of(name):
    try:
        return getattr(
            import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None
        )
    except ModuleNotFoundError:
        return None


@pytest.mark.parametrize("name", list(filter(statement_of, QUERIES)))
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, statement_of(name))


def test_only_inexact_queries_lack_reference_sql():
    """These queries are tested against bounds in `test_estimates` and `test_models` instead."""
    assert {name for name in QUERIES if not statement_of(name)} == {
        "approx_distinct_senders",
        "approx_fare_quantiles",
        "approx_window_hosts",
        "heavy_hitter_resources",
        "host_anomaly_scores",
        "log_dedup_stream",
        "request_time_window_counts",
        "tip_amount_model",
        "trip_duration_model",
        "zone_communities",
        "zone_demand_clusters",
        "zone_demand_forecast",
    }
