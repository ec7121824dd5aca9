"""Test the physical plan properties that queries need to scale to large inputs."""

import re
from hashlib import sha256

import pytest

from tests.odd_tables import write_tables
from tests.support import get_query_plan, settings
from tripflow.plans import graphs, ledger, trips
from tripflow.sources.tables import TableReader
from tripflow.trips.lines import parse_trip_lines

# The JVM does not JIT-compile methods above this bytecode size, so they run several times slower.
MAX_COMPILED_METHOD_BYTES = 8_000

# Thresholds that make a few thousand rows behave like a table too large to broadcast.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.files.maxPartitionBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.shuffle.partitions": 32,
}


@pytest.fixture(scope="module")
def hot_block_dir(tmp_path_factory):
    """Write a skewed synthetic ledger in which one block holds a third of the transactions."""

    def make_hash(number):
        return sha256(str(number).encode()).hexdigest()

    blocks = [
        dict(block_hash=make_hash(n), block_timestamp="1442000000") for n in range(500)
    ]
    transactions = [
        dict(
            tx_hash=make_hash(n),
            block_hash=make_hash(n % 3 and n % 500),
            from_address=make_hash(-n),
        )
        for n in range(9_000)
    ]
    output_dir = tmp_path_factory.mktemp("hot")
    return write_tables(
        output_dir, ledger_blocks=blocks, ledger_transactions=transactions
    )


@pytest.mark.parametrize(
    "query",
    [
        ledger.tx_block_join,
        ledger.daily_blocks_senders,
        ledger.daily_sender_growth,
        ledger.address_daily_balance,
    ],
)
def test_hot_block_triggers_skew_join(spark, hot_block_dir, query):
    with settings(spark, LARGE_INPUT_CONF):
        result_df = query(spark, hot_block_dir)
        result_df.collect()
        assert "Join(skew=true)" in get_query_plan(result_df)


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (trips.dual_zone_enrich, 0),
        (graphs.graph_triplets, 0),
        (ledger.largest_blocks, 0),
        (trips.route_month_tips, 1),
        (trips.top_routes_by_avg_tip, 1),
        (trips.trip_field_quality, 1),
        (trips.zone_hourly_flow, 1),
    ],
)
def test_reports_shuffle_only_for_aggregation(spark, sample_dir, query, shuffles):
    plan = get_query_plan(query(spark, sample_dir))
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_lookup_table_is_broadcast_only_below_threshold(spark, sample_dir):
    assert "BroadcastHashJoin" in get_query_plan(
        trips.dual_zone_enrich(spark, sample_dir)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 100}):
        assert "Broadcast" not in get_query_plan(
            trips.dual_zone_enrich(spark, sample_dir)
        )


@pytest.mark.parametrize(
    "query, pushed",
    [
        (trips.short_expensive_by_day, "LessThan(tpep_pickup_datetime,2023-02-07)"),
        (ledger.daily_blocks_senders, "GreaterThanOrEqual(block_timestamp,1441065600)"),
    ],
)
def test_period_filters_are_pushed_down_on_string_timestamps(
    spark, sample_dir, query, pushed
):
    plan = get_query_plan(query(spark, sample_dir), "formatted")
    assert pushed in " ".join(re.findall("PushedFilters: .*", plan))


@pytest.mark.parametrize(
    "query, columns",
    [
        (ledger.tx_block_count, "block_hash"),
        (
            trips.route_month_tips,
            "tpep_pickup_datetime pulocationid dolocationid tip_amount locationid borough",
        ),
    ],
)
def test_scans_prune_unused_columns(spark, sample_dir, query, columns):
    read_schemas = re.findall(
        "ReadSchema: (.*)", get_query_plan(query(spark, sample_dir), "formatted")
    )
    assert set(re.findall(r"(\w+):", " ".join(read_schemas))) == set(columns.split())


def test_field_parsing_codegen_stays_below_jit_limit(spark, sample_dir):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        parsed_df = parse_trip_lines(TableReader(spark, sample_dir).trip_lines())
        for df in (parsed_df, trips.dual_zone_enrich(spark, sample_dir)):
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")
            )
            assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES
