"""Test the skew-safe operators against brute-force results."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc

from tests.support import collect_sorted_rows, settings, table
from tripflow.operators import joins
from tripflow.operators.columns import prevent_filter_pushdown
from tripflow.operators.joins import join_lookup, join_null_safe, prefilter_by_join_key
from tripflow.operators.quantiles import VALUES_PER_BAND, exact_quantiles
from tripflow.operators.ranking import mark_top_k, top_k_per_group
from tripflow.operators.running import with_preceding_aggregate, with_preceding_max


@pytest.mark.parametrize(
    "data_type, unit", [("bigint", 1), ("decimal(12,2)", Decimal("0.01"))]
)
def test_quantiles_are_exact_across_bands(spark, data_type, unit):
    rng = random.Random(1)
    choices = [
        band * VALUES_PER_BAND + offset
        for band in range(-3, 4)
        for offset in (-1, 0, 1, 99)
    ]
    groups = {
        n: sorted(rng.choice(choices) * unit for _ in range(n)) for n in range(1, 60)
    }
    counts = Counter(
        (size, value) for size, values in groups.items() for value in [*values, None]
    )
    schema = f"key int, value {data_type}, count bigint"
    probabilities = {
        "low": Fraction(1, 4),
        "middle": Fraction(1, 2),
        "all": Fraction(1),
    }

    histogram = table(spark, schema, [(*key, count) for key, count in counts.items()])
    assert collect_sorted_rows(
        exact_quantiles(histogram, ["key"], "value", probabilities)
    ) == [
        (size, *(values[math.ceil(p * size) - 1] for p in probabilities.values()))
        for size, values in groups.items()
    ]


def test_preceding_max_spans_seconds_and_days_and_excludes_ties(spark):
    rng = random.Random(2)

    def generate_timestamp():
        days = rng.randrange(-2, 3)
        seconds = rng.randrange(-2, 3)
        micros = rng.randrange(-1, 2)
        return datetime(1970, 1, 1) + timedelta(days, seconds, micros)

    timestamps = sorted(generate_timestamp() for _ in range(200))
    rows = [(ts, i + rng.randrange(30)) for i, ts in enumerate(timestamps)]
    result = with_preceding_max(
        table(spark, "at timestamp_ntz, n bigint", rows), "at", "n", "before"
    )
    assert collect_sorted_rows(result) == [
        (ts, value, max((n for other_ts, n in rows if other_ts < ts), default=None))
        for ts, value in sorted(rows)
    ]


def test_mark_top_k_handles_null_keys(spark):
    scores = table(
        spark, "key string, score int", [(None, 9), ("a", 5), ("b", 5), ("c", None)]
    )
    marked = mark_top_k(scores, ["key"], [desc("score"), asc("key")], 2)
    assert collect_sorted_rows(marked, "key", "top_rank") == [
        ("a", 2),
        ("b", None),
        ("c", None),
        (None, 1),
    ]


def test_top_k_keeps_all_rows_of_small_groups(spark):
    scores = table(
        spark, "key string, score int", [("a", 1), ("a", 3), ("a", 2), (None, 7)]
    )
    result = top_k_per_group(scores, ["key"], [desc("score")], 2)
    assert collect_sorted_rows(result) == [("a", 2, 2), ("a", 3, 1), (None, 7, 1)]


def test_only_null_safe_join_matches_null_keys(spark):
    df = table(spark, "key int", [(1,), (2,), (None,)])
    lookup = table(spark, "key int, name string", [(1, "one"), (None, "none")])
    non_null_key_rows = [(1, "one"), (2, None)]
    assert collect_sorted_rows(join_lookup(df, lookup, ["key"], "left")) == [
        *non_null_key_rows,
        (None, None),
    ]
    assert collect_sorted_rows(join_null_safe(df, lookup, ["key"], "left")) == [
        *non_null_key_rows,
        (None, "none"),
    ]


def test_prevent_filter_pushdown_preserves_rows(spark):
    df = table(spark, "a int, b string, c int", [(1, "x", 2), (None, None, None)])
    assert collect_sorted_rows(
        prevent_filter_pushdown(df, "a", "b")
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize("aggregate, plain", [(F.sum, sum), (F.min, min)])
def test_running_aggregates_handle_hot_key_across_range_partitions(
    spark, aggregate, plain
):
    rng = random.Random(4)
    keys = [None, "hot", "hot", "hot", *"abc"]
    values = [None, None, *range(-50, 50)]
    rows = [(index, rng.choice(keys), rng.choice(values)) for index in range(400)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        df = table(spark, "turn int, key string, value bigint", rows)
        result = collect_sorted_rows(
            with_preceding_aggregate(
                df, ["key"], ["turn"], aggregate, "value", "earlier"
            )
        )

    for (index, key, value), actual in zip(rows, result, strict=True):
        preceding = [v for _, k, v in rows[:index] if k == key and v is not None]
        assert actual == (index, key, value, plain(preceding) if preceding else None)


def test_prefilter_applies_only_within_broadcast_limit(spark):
    df, join_keys = spark.range(100), spark.range(2)
    assert collect_sorted_rows(prefilter_by_join_key(df, join_keys, "id", 2)) == [
        (0,),
        (1,),
    ]
    assert (
        prefilter_by_join_key(df, join_keys, "id", joins.MAX_BROADCAST_KEYS + 1) is df
    )
