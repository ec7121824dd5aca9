"""End-to-end tests of the file-based jobs, using synthetic files and hand-computed results."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.odd_tables import TRIP_HEADER
from tests.support import measured_work, collect_sorted_rows
from tripflow import cli
from tripflow.jobs import month_reload, tip_merge, transaction_upsert, trip_archive
from tripflow.jobs.daily_tips import follow_trip_files
from tripflow.jobs.ledger_report import run_ledger_report
from tripflow.jobs.trip_ingest import LineCounts, ingest_trip_files
from tripflow.jobs.trip_report import run_trip_report
from tripflow.jobs.zone_report import run_zone_report
from tripflow.plans.catalog import get_named_queries
from tripflow.sources.tables import TableReader
from tripflow.storage.scratch import materialize
from tripflow.storage.snapshots import SnapshotTable

BLOCK_HEADER = "number,hash,miner,size,timestamp"
TRANSACTION_HEADER = (
    "hash,block_hash,block_number,transaction_index,from_address,gas,gas_price"
)


def trip(pickup="2023-02-03 10:00:00", miles=2, ends="1,2", fare=10, tip=1):
    return f"{pickup},,1,{miles},{ends},1,{fare},{tip}"


@pytest.fixture
def write(tmp_path):
    def write_lines(name, *lines):
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in lines))
        return str(path)

    return write_lines


@pytest.fixture
def zones(write):
    header = "LocationID,Borough,Zone,service_zone"
    return write(
        "zones.csv", header, "1,X,Field,Air", "2,Y,Mill,Core", "3,Y,Park,Core", "4,,,"
    )


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def run_with_commit_failure(job, *job_args):
    def fail_commit(*args, **kwargs):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SnapshotTable, "commit", fail_commit)
        job(*job_args)


def test_trip_report(spark, write, zones, out, tmp_path):
    february = [
        trip("2023-02-06 23:59:59", miles=0.9, fare=50.5, tip=3),
        trip("2023-02-07 00:00:00", miles=0.5, fare=60, tip=""),
        trip("2023-02-01 00:00:00", miles=0, ends="1,99", fare=51),
        trip(miles=0.5, ends="2,4", fare="50.0", tip=1),
        trip(miles="1.0", ends="3,4", fare=60, tip=-1),
    ]
    write("trips/02.csv", TRIP_HEADER, *february)
    write("trips/03.csv", TRIP_HEADER, trip("N/A", tip="N/A"), trip(fare="12,50"))
    run = run_trip_report(spark, f"{tmp_path}/trips/*.csv", zones, out)

    assert (run.figures["trip_rows_read"], run.figures["misshapen_lines"]) == (7, 1)
    assert collect_sorted_rows(run.tables["route_month_tips"]) == [
        (2, "X to Y", 2, Decimal(3), 1.5, False, 1),
        (2, "Y", 2, Decimal(0), 0.0, True, 2),
        (None, "X to Y", 1, None, None, False, 3),
    ]
    assert collect_sorted_rows(run.tables["zero_tip_routes"]) == [(2, "Y", 2)]
    assert collect_sorted_rows(run.tables["top_routes"], "top_rank", "month") == [
        (1, 2),
        (2, 2),
        (3, None),
    ]
    short_trips = spark.read.parquet(run.path("short_expensive_by_day"))
    assert collect_sorted_rows(short_trips) == [
        (date(2023, 2, 1), 1),
        (date(2023, 2, 6), 1),
    ]
    summary = Path(out, "summary", f"{run.stamp}.txt").read_text()
    assert "pickup_service_zone: string" in summary
    assert '"zone_name":"Mill"' in summary


def test_ledger_report(spark, write, out):
    blocks = write(
        "blocks.csv",
        BLOCK_HEADER,
        "1,august,m1,999,1441065599",
        "2,first,m2,10000,1441065600",
        "3,last,m2,,1443657599",
        *["4,twice,m1,5,1443657600"] * 2,
        "5,same-time,m3,7,1443657600",
        "6,shifted,m3,99,999,1443657600",
    )
    transactions = write(
        "transactions.csv",
        TRANSACTION_HEADER,
        "t0,last,3,0,,1,1",
        "t1,august,1,0,a,1,1",
        "t2,first,2,0,a,1,1",
        "t3,first,2,1,A,1,1",
        "t4,twice,4,0,a,21000,50000000000001",
        "t5,same-time,5,0,a,2,3",
        "t6,same-time,5,1,a,9,9",
        "t7,,,,a,9,9",
    )
    run = run_ledger_report(spark, blocks, transactions, out)

    def read_csv_lines(table_name):
        [file] = Path(run.path(table_name)).glob("*.csv")
        return file.read_text().splitlines()

    activity = [
        "block_date,block_count,unique_senders",
        "2015-09-01,1,2",
        "2015-09-30,1,0",
    ]
    fees = ["block_date,total_transaction_fee", "2015-10-01,2100000000000042006"]
    assert (read_csv_lines("daily_activity"), read_csv_lines("daily_fees")) == (
        activity,
        fees,
    )
    assert (run.figures["n_lines"], run.figures["unmatched_transactions"]) == (8, 1)
    assert [
        run.figures[f"misshapen_{kind}_lines"] for kind in ("block", "transaction")
    ] == [1, 0]
    sizes = [
        size
        for _, size in collect_sorted_rows(
            run.tables["largest_blocks"], "top_rank", "block_size"
        )
    ]
    assert sizes == [10_000, 999, 7, 5, 5, None]


def test_zone_report(spark, write, zones, out):
    lines = (
        trip(ends=zone_pair)
        for zone_pair in ("3,2", "3,2", "2,1", "4,4", "2,99", ",1", "4,1,1")
    )
    trips = write("green.csv", TRIP_HEADER.replace("tpep", "lpep"), *lines)
    run = run_zone_report(spark, trips, zones, out)

    metrics = [
        run.figures[n]
        for n in ("trip_rows_read", "triplets_rows", "same_area_edges_rows")
    ]
    assert (metrics, run.figures["misshapen_lines"]) == ([7, 4, 2], 1)
    distances = [(1, "1->1", 0), (2, "2->1", 1), (3, "3->1", 2), (4, "4->1", None)]
    assert collect_sorted_rows(run.tables["distances"]) == distances
    assert collect_sorted_rows(run.tables["top_zones"], "top_rank", "id") == [
        (1, 4),
        (2, 1),
        (3, 2),
        (4, 3),
    ]
    local_trips = dict(
        collect_sorted_rows(run.tables["zone_summary"], "id", "same_area_trips")
    )
    assert local_trips == {1: 0, 2: 0, 3: 2, 4: 0}


def test_ingest_reconciles_line_counts(spark, write, out):
    bad_value = trip(fare='"12,50"')
    lines = [
        TRIP_HEADER,
        trip(fare='"7.5"'),
        "",
        "," * 8,
        TRIP_HEADER,
        bad_value,
        "1,2",
    ]
    ingest = ingest_trip_files(spark, write("a.csv", *lines), out)

    assert ingest.counts == LineCounts(read=7, accepted=2, quarantined=2, skipped=3)
    assert collect_sorted_rows(ingest.trips(), "fare_amount") == [
        (Decimal("7.5"),),
        (None,),
    ]
    rejected = [("a.csv", "1,2", "bad_shape"), ("a.csv", bad_value, "bad_value")]
    assert collect_sorted_rows(ingest.quarantine()) == rejected
    with pytest.raises(RuntimeError, match="do not add up"):
        LineCounts(read=8, accepted=2, quarantined=2, skipped=3).check()


def test_only_newer_revision_overwrites_month(spark, write, out):
    def load(month, revision, *lines):
        path = write(f"{month}-{revision}.csv", TRIP_HEADER, *lines)
        return month_reload.load_delivery_files(spark, path, month, revision, out)

    def read_totals():
        return collect_sorted_rows(month_reload.compute_monthly_totals(spark, out))

    january = ("2023-01", 1, 1, Decimal(10), Decimal(1))
    load("2023-01", 1, trip())
    load("2023-02", 2, trip(), trip(), trip(fare="?"))
    assert load("2023-02", 1, trip(fare=99)) == load("2023-02", 2, trip(fare=99)) == {}
    run_with_commit_failure(load, "2023-02", 3, trip(fare=99))
    assert read_totals() == [january, ("2023-02", 2, 2, Decimal(20), Decimal(2))]

    assert load("2023-02", 3, "nothing usable") == {"2023-02": 3}
    assert read_totals() == [january, ("2023-02", 3, 0, None, None)]


def test_each_trip_file_is_merged_once_and_never_reread(
    spark, write, zones, out, tmp_path
):
    def merge():
        merged = tip_merge.merge_new_trip_files(
            spark, str(tmp_path / "trips"), zones, out
        )
        return [Path(path).name for path in merged]

    write("trips/02.csv", TRIP_HEADER, trip(tip=1))
    assert merge() == ["02.csv"]
    # Corrupt the header so that rereading this file would fail.
    write("trips/02.csv", "spoiled", "spoiled")
    write("trips/03.csv", TRIP_HEADER, trip(tip=2), trip("2023-03-01 00:00:00", tip=""))
    write("trips/04.csv", TRIP_HEADER, trip(ends="99,99"))
    run_with_commit_failure(merge)

    assert (merge(), merge()) == (["03.csv", "04.csv"], [])
    assert collect_sorted_rows(tip_merge.get_tip_table(spark, out).read()) == [
        (2, "X to Y", 2, Decimal(3), 1.5, 2),
        (3, "X to Y", 1, None, None, 1),
    ]


def test_merges_files_with_same_name_in_different_directories(
    spark, write, zones, out, tmp_path
):
    for month in ("2023-01", "2023-02", "2023-02"):
        write(f"{month}/trips.csv", TRIP_HEADER, trip(f"{month}-03 10:00:00"))
        tip_merge.merge_new_trip_files(
            spark, f"{tmp_path}/2023-*/trips.csv", zones, out
        )
    totals = tip_merge.get_tip_table(spark, out).read()
    assert collect_sorted_rows(totals, "month", "trip_count") == [(1, 1), (2, 1)]


def test_upsert_cost_scales_with_batch_size(spark, sample_dir, out, capsys):
    tables = TableReader(spark, sample_dir)
    row_count = transaction_upsert.upsert_transactions(
        tables.transactions(), tables.blocks(), out
    )
    confirmed = transaction_upsert.read_current_transactions(spark, out).where(
        "status = 'confirmed'"
    )
    updates = materialize(
        confirmed.limit(1).withColumn("block_number", lit(2**62)), "load"
    )

    with measured_work(spark) as metrics:
        assert (
            transaction_upsert.upsert_transactions(updates, tables.blocks(), out) == 1
        )
    assert (
        0 < metrics["shuffled"] < row_count / 10
        and 0 < metrics["wrote"] < row_count / 10
    )

    before = collect_sorted_rows(
        transaction_upsert.read_current_transactions(spark, out)
    )
    cli.main(["settle-table", out])
    cli.main(["unused-folders", out])
    after = transaction_upsert.read_current_transactions(spark, out)
    unused_dirs = capsys.readouterr().out.split()
    assert (
        collect_sorted_rows(after) == before
        and len(before) == row_count
        and collect_sorted_rows(updates)[0] in before
    )
    assert len(unused_dirs) == 2
    assert not any(
        directory in file for directory in unused_dirs for file in after.inputFiles()
    )


def test_compaction_is_idempotent_and_recovers_from_failed_commit(spark, write, out):
    for name, months in (("a", "0102"), ("b", "02"), ("b", "02"), ("c", "02")):
        lines = [
            trip(f"2023-{months[i : i + 2]}-03 10:00:00")
            for i in range(0, len(months), 2)
        ]
        cli.main(
            [
                "append-trips",
                write(f"{name}.csv", TRIP_HEADER, *lines, "misshapen"),
                out,
            ]
        )
    before = SnapshotTable(spark, out)
    run_with_commit_failure(trip_archive.compact_trip_table, spark, out)

    months = trip_archive.compact_trip_table(spark, out)
    counts = collect_sorted_rows(
        months, "pickup_month", "trip_count", "files_before", "files_after"
    )
    assert counts == [("2023-01", 1, 1, 1), ("2023-02", 3, 3, 1)]
    cli.main(["compact-trips", out])
    after = SnapshotTable(spark, out)
    assert after.version == before.version + 1 and collect_sorted_rows(
        after.read()
    ) == collect_sorted_rows(before.read())
    assert after.groups()["2023-01"] == before.groups()["2023-01"]


def test_upsert_confirms_pending_transactions_and_never_reverts_them(
    spark, write, out, tmp_path
):
    def upsert(*rows):
        export = write(
            "export.csv", TRANSACTION_HEADER, *(f"{row},0,a,2,3" for row in rows)
        )
        return transaction_upsert.upsert_transaction_files(
            spark, export, f"{tmp_path}/blocks", out
        )

    def read_current():
        stored = transaction_upsert.read_current_transactions(spark, out)
        return collect_sorted_rows(stored, "tx_hash", "block_hash", "status")

    write("blocks/1.csv", BLOCK_HEADER, "1,b1,m,1,0", "2,b2,m,1,0")
    first_batch = ["t1,,", "t2,b3,3", "t3,b1,1", "t3,abandoned,9", "t4,b1,1"]
    assert (upsert(*first_batch), upsert(*first_batch)) == (4, 0)
    before = read_current()
    assert before[:2] == [("t1", None, "pending"), ("t2", "b3", "unmatched")]

    write("blocks/2.csv", BLOCK_HEADER, "3,b3,m,1,0")
    second_batch = ["t1,b1,1", "t3,b2,2", "t4,,"]
    run_with_commit_failure(upsert, *second_batch)
    assert read_current() == before
    assert upsert(*second_batch) == 3
    blocks = {"t1": "b1", "t2": "b3", "t3": "b2", "t4": "b1"}
    assert read_current() == [
        (tx_hash, block, "confirmed") for tx_hash, block in blocks.items()
    ]


def test_trip_arriving_years_late_updates_its_event_date(
    spark, write, zones, out, tmp_path
):
    header = f"VendorID,{TRIP_HEADER}"

    def ingest_file(name, *trips):
        write(f"trips/{name}", header, *(f"2,{line}" for line in trips))
        return follow_trip_files(
            spark, str(tmp_path / "trips"), zones, out, header=header
        )

    ingest_file("1.csv", trip(tip=1), trip("2030-01-01 00:00:00", tip=5))
    assert collect_sorted_rows(ingest_file("2.csv", trip(tip=2), trip("N/A"))) == [
        (date(2023, 2, 3), "X to Y", 2, Decimal(3), 1.5),
        (date(2030, 1, 1), "X to Y", 1, Decimal(5), 5.0),
    ]


def test_cli_runs_job_with_options(spark, write, zones, out, caplog):
    trips = write(
        "trips.csv", TRIP_HEADER, trip(), trip(ends="2,99"), trip(fare="12,50")
    )
    cli.main(["export-trips", trips, zones, out, "--single-file"])
    assert "Left out 1 lines" in caplog.text
    [file] = Path(out).glob("enriched_trips_*/*.csv")
    assert file.read_text().splitlines() == [
        "row_id,pickup_at,trip_distance,fare_amount,tip_amount,pickup_zone,dropoff_zone,route",
        "0,2023-02-03 10:00:00,2.00,10.00,1.00,Field,Mill,X to Y",
    ]


def test_cli_loads_and_shows_stored_table(spark, write, out, capsys):
    cli.main(["reload-month", write("a.csv", trip(fare=12.34)), "2023-02", "1", out])
    cli.main(["read-table", out])
    assert "|12.34" in capsys.readouterr().out


def test_cli_lists_and_saves_queries(spark, empty_dir, out, capsys):
    cli.main(["list"])
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == list(get_named_queries())

    cli.main(["query", "trip_count", empty_dir, "--save-to", out])
    assert collect_sorted_rows(spark.read.parquet(out)) == [("green", 0), ("yellow", 0)]


def test_cli_persists_query_output_tables(spark, odd_dir, out):
    cli.main(["query", "repeated_trips", odd_dir, "--output", out])
    assert spark.read.parquet(out).where("copies > 1").count() > 0
    with pytest.raises(ValueError, match="writes no tables"):
        cli.main(["query", "trip_count", odd_dir, "--output", out])
