"""Tests for late data, restarts and timeouts in file streams. All records are synthetic."""

import os
import time
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tests.support import (
    make_arrow_table,
    get_query_plan,
    collect_sorted_rows,
    settings,
)
from tripflow.jobs import log_monitor
from tripflow.jobs.log_capture import capture_log
from tripflow.plans.streams import log_stream_restart
from tripflow.sources import schemas, streams
from tripflow.sources.streams import stream_parquet
from tripflow.sources.tables import TableReader
from tripflow.storage.snapshots import SnapshotTable
from tripflow.streaming import backlog, log_hosts, log_records, log_windows, sinks
from tripflow.streaming.backlog import Backlog, arrival_unit
from tripflow.streaming.ledger_fees import hourly_fees
from tripflow.streaming.log_windows import LatenessReport
from tripflow.streaming.runner import (
    LATE_UPDATES,
    OVERFLOWED_TOTALS,
    run_flows,
    run_available_now,
)
from tripflow.weblog.records import parse_records


def at(seconds):
    return datetime(2023, 6, 15) + timedelta(seconds=seconds)


def make_request_record(host="h", resource="/a.gif", status=200, own_time=0):
    return f"0,{host},{own_time},GET,{resource},{status},10"


class ParquetSourceDir:
    """A streaming source directory that receives Parquet files one at a time."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder = folder
        self._layout = schema
        self._files = 0
        self.stream = stream_parquet(spark, str(folder), schema)

    def land(self, *rows):
        self._files += 1
        pq.write_table(
            make_arrow_table(self._layout, rows), self.folder / f"{self._files}.parquet"
        )


class LogSourceDir(ParquetSourceDir):
    def __init__(self, spark, folder):
        super().__init__(spark, folder, schemas.ACCESS_LINES_SCHEMA)
        self.records = parse_records(self.stream)

    def send(self, seconds, *records):
        self.land((seconds, at(seconds), " ".join(records)))


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield
    assert not spark.streams.active


@pytest.fixture
def log(spark, tmp_path):
    return LogSourceDir(spark, tmp_path / "log")


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def one_file_per_batch(monkeypatch):
    monkeypatch.setattr(streams, "BYTES_PER_CORE_AND_BATCH", 1)


@pytest.fixture
def triggers(monkeypatch):
    """Record the trigger options used to start each streaming query."""
    calls = []
    original_trigger = DataStreamWriter.trigger
    monkeypatch.setattr(
        DataStreamWriter,
        "trigger",
        lambda self, **kwargs: calls.append(kwargs) or original_trigger(self, **kwargs),
    )
    return calls


def delete_last_commits(folder):
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in folder.rglob("checkpoint/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_monitor_resumes_without_data_loss_or_duplicates(spark, log, out, tmp_path):
    log.send(10, make_request_record(), "", make_request_record(resource="/b.html"))
    log_monitor.run_log_monitor(spark, str(log.folder), out)
    delete_last_commits(tmp_path)
    log.send(40, make_request_record("other"), make_request_record(status=404))
    monitor = log_monitor.run_log_monitor(spark, str(log.folder), out)

    assert collect_sorted_rows(monitor.state()) == [
        ("gif", at(-30), None, 1),
        ("gif", at(0), None, 3),
        ("gif", at(30), None, 2),
        ("ok_get", None, "h", 2),
        ("ok_get", None, "other", 1),
        ("records", None, None, 5),
    ]
    assert SnapshotTable(spark, f"{out}/ok_gets/table").read().count() == 2


@pytest.mark.parametrize("slice_bytes", [1, backlog.BYTES_PER_SLICE])
def test_files_with_overlapping_time_ranges_lose_no_rows_at_any_batch_size(
    spark, log, out, one_file_per_batch, monkeypatch, slice_bytes
):
    monkeypatch.setattr(backlog, "BYTES_PER_SLICE", slice_bytes)
    for server in range(4):
        log.land(*((n, at(400 * n + server), make_request_record()) for n in range(25)))
    monitor = log_monitor.run_log_monitor(spark, str(log.folder), out)

    assert collect_sorted_rows(monitor.flows.gifs.read().agg(F.sum("gif_count"))) == [
        (200,)
    ]
    assert monitor.report.finished and not monitor.report.problems


def test_backlog_slices_are_processed_in_order_and_cleaned_up(log, out, tmp_path):
    log.land(*((hour, at(3_600 * hour), "") for hour in (11, 0, 2, 9)))
    log.land(*((hour, at(3_600 * hour), "") for hour in (10, 1)))
    source_backlog = Backlog(
        log.stream, arrival_unit(), f"{tmp_path}/backlog", fewest_slices=3
    )
    batches = []
    flow = sinks.foreach_batch_sink(
        source_backlog.rows,
        out,
        "append",
        lambda batch_df, _: batches.append(collect_sorted_rows(batch_df, "line_id")),
    )
    source_backlog.run([flow])
    assert batches == [[(0,), (1,)], [(2,), (9,)], [(10,), (11,)]]
    assert len(list(tmp_path.glob("backlog/**/*.parquet"))) == 2


def test_live_backlog_processes_files_on_arrival(log, out, tmp_path):
    source_backlog = Backlog(log.stream, arrival_unit(), f"{tmp_path}/backlog")
    processed_rows = []

    def process_batch(batch_df, batch_id):
        processed_rows.extend(collect_sorted_rows(batch_df, "line_id"))
        if len(processed_rows) == 2:
            raise InterruptedError("made-up end")
        log.send(2, "")

    log.send(1, "")
    with pytest.raises(StreamingQueryException, match="made-up end"):
        source_backlog.run(
            [
                sinks.foreach_batch_sink(
                    source_backlog.rows, out, "append", process_batch
                )
            ],
            live=True,
            seconds=120,
        )
    assert processed_rows == [(1,), (2,)]


def test_monitor_reports_lines_behind_watermark(spark, log, out):
    log.land(*((hour, at(3_600 * hour), make_request_record()) for hour in (1, 2)))
    log_monitor.run_log_monitor(spark, str(log.folder), out)
    log.send(0, make_request_record())
    assert log_monitor.run_log_monitor(spark, str(log.folder), out).report.problems == {
        LATE_UPDATES: 2
    }


def test_live_text_source_uses_ingestion_time(spark, tmp_path, out, triggers):
    folder = tmp_path / "text"
    folder.mkdir()
    for name, age in (("a", 0), ("b", 0), ("c", 600)):
        (folder / name).write_text(make_request_record())
        os.utime(folder / name, (time.time() - age,) * 2)
        monitor = log_monitor.run_log_monitor(
            spark, str(folder), out, "text", live=True, seconds=0
        )

    assert collect_sorted_rows(monitor.flows.gifs.read().agg(F.sum("gif_count"))) == [
        (6,)
    ]
    assert triggers[-1] == {"processingTime": "10 seconds"}


def test_capture_preserves_timestamps_on_restart_and_reports_pending_input(
    spark, tmp_path, out, triggers, one_file_per_batch
):
    folder = tmp_path / "text"
    folder.mkdir()
    for mtime, text in enumerate(["a\n\na\n", "É \r\nb\rc"]):
        (folder / f"log {mtime}").write_text(text, newline="")
        os.utime(folder / f"log {mtime}", (mtime, mtime))
    first_run = capture_log(spark, str(folder), out, seconds=0, trigger_seconds=86_400)
    initial_rows = collect_sorted_rows(first_run.lines, "received_at", "line_text")
    assert first_run.input_left and [text for _, text in initial_rows] == ["", "a", "a"]

    assert not capture_log(spark, str(folder), out, seconds=0).input_left
    assert triggers[-1] == {"processingTime": "10 seconds"}
    delete_last_commits(tmp_path)
    (folder / "_END").touch()
    all_rows = collect_sorted_rows(
        capture_log(spark, str(folder), out).lines, "received_at", "line_text"
    )
    assert all_rows[:3] == initial_rows and [text for _, text in all_rows[3:]] == [
        "b",
        "c",
        "É ",
    ]


def test_finalized_days_are_read_without_shuffle(log, out):
    for seconds in (100, 101, 86_500):
        log.send(seconds, make_request_record())
        counts = run_available_now(log_windows.host_counts(log.records, out))
    assert collect_sorted_rows(counts, "request_count") == [(1,), (1,), (2,), (2,)]
    assert "Exchange" not in get_query_plan(counts)


def test_small_result_is_single_file_regardless_of_state_partitions(log, out):
    log.land(*((n, at(60 * n), make_request_record()) for n in range(1, 20)))
    assert (
        len(run_available_now(log_windows.gif_counts(log.records, out)).inputFiles())
        == 1
    )


def test_batch_replay_is_idempotent(log, out, tmp_path):
    log.send(10, make_request_record(), make_request_record())
    run_available_now(log_windows.host_counts(log.records, out))
    delete_last_commits(tmp_path)
    log.send(40, make_request_record())
    counts = run_available_now(log_windows.host_counts(log.records, out))
    expected = [(at(-30), 2), (at(0), 3), (at(30), 1)]
    assert collect_sorted_rows(counts, "window_start", "request_count") == expected


def test_processed_files_are_not_reread(log, out):
    log.send(10, make_request_record())
    run_available_now(log_hosts.host_totals(log.records, out))
    (log.folder / "1.parquet").write_text("no longer Parquet")
    log.send(5, make_request_record(status=500))
    assert collect_sorted_rows(
        run_available_now(log_hosts.host_totals(log.records, out))
    ) == [("h", 2, 1, 20, at(10))]


def test_new_file_with_old_mtime_is_processed(log, out):
    log.send(10, make_request_record())
    run_available_now(log_records.build_record_log_flow(log.records, out))
    log.send(20, make_request_record())
    last_year = time.time() - timedelta(days=365).total_seconds()
    os.utime(log.folder / "2.parquet", (last_year, last_year))
    assert (
        run_available_now(log_records.build_record_log_flow(log.records, out)).count()
        == 2
    )


def test_closed_window_is_emitted_once_and_never_updated(log, out):
    def run_and_collect_rates():
        rates = run_available_now(log_windows.closed_error_rates(log.records, out))
        return collect_sorted_rows(rates, "window_end", "response_count", "error_rate")

    log.send(
        10,
        make_request_record(),
        make_request_record(status=503),
        make_request_record(status="?"),
    )
    log.send(32, make_request_record())
    assert run_and_collect_rates() == []
    log.send(33, make_request_record())
    assert run_and_collect_rates() == [(at(30), 2, 0.5)]
    log.send(11, make_request_record(status=500))
    assert run_and_collect_rates() == [(at(30), 2, 0.5)]


def test_records_behind_watermark_are_dropped_and_reported(log, out):
    for arrival_time, event_time in enumerate([1_000, 2_000]):
        log.send(arrival_time, make_request_record(own_time=event_time))
        log_windows.count_by_event_time(log.records, out)
    log.send(2, make_request_record(own_time=2_001))
    _, report = log_windows.count_by_event_time(log.records, out)
    assert report == LatenessReport(
        records=1, dropped_window_entries=0, released_windows=2
    )

    log.send(
        3,
        make_request_record(own_time=1_001),
        make_request_record(own_time=1_999),
        make_request_record(own_time="-"),
    )
    counts, report = log_windows.count_by_event_time(log.records, out)
    assert report == LatenessReport(
        records=2, dropped_window_entries=2, released_windows=0
    )
    assert collect_sorted_rows(counts, "request_count") == [(1,), (1,), (3,), (3,)]


def test_resource_can_enter_top_k_in_later_batch(log, out):
    log.send(
        1,
        *[make_request_record(resource="/first")] * 3,
        *[make_request_record(resource="/second")] * 2,
    )
    run_available_now(log_windows.top_resources(log.records, out, k=1))
    log.send(2, *[make_request_record(resource="/second")] * 2)
    top_resources = run_available_now(log_windows.top_resources(log.records, out, k=1))
    assert (
        collect_sorted_rows(top_resources, "resource", "request_count")
        == [("/second", 4)] * 2
    )


def test_visit_spans_runs_and_ends_after_session_gap(log, out):
    log.send(0, make_request_record("stays"), make_request_record("leaves"))
    run_available_now(log_hosts.host_visits(log.records, out))
    log.send(1_800, make_request_record("stays"))
    log.send(1_810, make_request_record("leaves"))
    visits = run_available_now(log_hosts.host_visits(log.records, out))
    assert collect_sorted_rows(visits) == [
        ("leaves", at(0), at(0), 1, 10),
        ("leaves", at(1_810), at(1_810), 1, 10),
        ("stays", at(0), at(1_800), 2, 20),
    ]


@pytest.mark.parametrize(
    "flow", [log_windows.host_bytes, log_hosts.host_totals, log_hosts.host_visits]
)
def test_byte_total_overflow_does_not_fail_stream(log, out, flow):
    log.send(0, make_request_record("honest"), *[f"0,liar,0,GET,/,200,{'9' * 18}"] * 10)
    log.send(9_000, make_request_record("later"))
    totals_flow = flow(log.records, out)
    report = run_flows([totals_flow])
    totals = collect_sorted_rows(totals_flow.read(), "hostname", "total_bytes")
    assert set(totals) == {("honest", 10), ("liar", None), ("later", 10)}
    assert report.problems == {OVERFLOWED_TOTALS: totals.count(("liar", None))}


def test_duplicates_are_dropped_regardless_of_lateness(log, out):
    log.send(0, make_request_record("a"), make_request_record("a"))
    run_available_now(log_records.build_deduplication_flow(log.records, out))
    log.send(10**8, make_request_record("a"), make_request_record("b"), "")
    deduplicated_df = run_available_now(
        log_records.build_deduplication_flow(log.records, out)
    )
    assert collect_sorted_rows(deduplicated_df, "hostname", "received_at") == [
        ("a", at(0)),
        ("b", at(10**8)),
    ]


def test_each_record_is_either_valid_or_quarantined(log, out):
    invalid_records = {
        "1,h": "too_few_fields",
        "1,,x,GET,/a,b,200,5": "too_many_fields",
        "1,,x,GET,/,200,5": "no_hostname",
        "1,h,x,GET,/,20,5": "bad_time",
        "1,h,9,GET,/,20,x": "bad_responsecode",
        "1,h,9,GET,/,200,": "bad_bytes",
    }
    log.send(0, "1,h,9,GET,/,304,-", "", *invalid_records)
    validated_df = run_available_now(
        log_records.build_validation_flow(log.records, out)
    )

    assert (
        dict(
            collect_sorted_rows(
                log_records.get_quarantined_records(validated_df),
                "record_text",
                "reason",
            )
        )
        == invalid_records
    )
    valid_rows = collect_sorted_rows(
        log_records.get_valid_records(validated_df),
        "requested_at",
        "responsecode",
        "bytes",
    )
    assert valid_rows == [(datetime(1970, 1, 1, 0, 0, 9), 304, None)]


def test_transactions_join_blocks_regardless_of_arrival_order(spark, tmp_path, out):
    blocks = ParquetSourceDir(spark, tmp_path / "blocks", schemas.BLOCKS_SCHEMA)
    transactions = ParquetSourceDir(
        spark, tmp_path / "transactions", schemas.TRANSACTIONS_SCHEMA
    )

    def make_transaction(tx_hash, block_hash):
        return dict(
            tx_hash=tx_hash, block_hash=block_hash, gas="21000", gas_price="9" * 20
        )

    def run_and_collect_fees():
        typed_streams = schemas.cast_transactions(
            transactions.stream
        ), schemas.cast_blocks(blocks.stream)
        return collect_sorted_rows(run_available_now(hourly_fees(*typed_streams, out)))

    early_block = dict(block_hash="early", block_timestamp="3600")
    blocks.land(early_block)
    transactions.land(
        make_transaction("t1", "late"),
        make_transaction("t2", "never"),
        make_transaction("t3", None),
    )
    assert run_and_collect_fees() == []

    blocks.land(early_block, dict(block_hash="late", block_timestamp="7199"))
    transactions.land(make_transaction("t1", "late"), make_transaction("t4", "early"))
    assert run_and_collect_fees() == [
        (datetime(1970, 1, 1, 1), 2, Decimal(2 * 21_000 * (10**20 - 1)))
    ]


def test_fee_overflow_affects_only_its_own_hour(spark, tmp_path, out, caplog):
    blocks = ParquetSourceDir(spark, tmp_path / "blocks", schemas.BLOCKS_SCHEMA)
    transactions = ParquetSourceDir(
        spark, tmp_path / "transactions", schemas.TRANSACTIONS_SCHEMA
    )
    typed_streams = schemas.cast_transactions(transactions.stream), schemas.cast_blocks(
        blocks.stream
    )
    max_fee_tx = dict(block_hash="costly", gas="9" * 18, gas_price="9" * 20)
    low_fee_tx = dict(tx_hash="t0", block_hash="cheap", gas="1", gas_price="1")
    transactions.land(
        low_fee_tx, dict(max_fee_tx, tx_hash="t1"), dict(max_fee_tx, tx_hash="t2")
    )
    blocks.land(dict(block_hash="cheap", block_timestamp="0"))
    first_hour = (datetime(1970, 1, 1), 1, 1)
    assert collect_sorted_rows(run_available_now(hourly_fees(*typed_streams, out))) == [
        first_hour
    ]

    blocks.land(dict(block_hash="costly", block_timestamp="3600"))
    hourly_rows = collect_sorted_rows(
        run_available_now(hourly_fees(*typed_streams, out))
    )
    assert hourly_rows == [first_hour, (datetime(1970, 1, 1, 1), 2, None)]
    assert "exceed 38 digits" in caplog.text


def test_restart_query_stops_with_pending_input_and_writes_exactly_once(
    spark, odd_dir, out, monkeypatch
):
    run_results, original_run = [], Backlog.run

    def run_and_record_count(*args, **kwargs):
        finished = original_run(*args, **kwargs).finished
        run_results.append(
            (finished, spark.read.parquet(f"{out}/records/table").count())
        )

    monkeypatch.setattr(Backlog, "run", run_and_record_count)
    log_stream_restart(spark, odd_dir, out)

    records = collect_sorted_rows(
        parse_records(TableReader(spark, odd_dir).access_lines()),
        "line_id",
        "record_no",
    )
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{out}/records/table"), "line_id", "record_no"
        )
        == records
    )
    [(first_finished, first_count), last_result] = run_results
    assert not first_finished and 0 < first_count < len(records)
    assert last_result == (True, len(records))


def test_timeout_completes_current_batch_and_reports_pending_input(
    one_file_per_batch, log, out
):
    batch_counts = []

    def process_batch_slowly(batch_df, batch_id):
        time.sleep(1)
        batch_counts.append(batch_df.count())

    for seconds in range(3):
        log.send(seconds, make_request_record())
    report = run_flows(
        [sinks.foreach_batch_sink(log.records, out, "append", process_batch_slowly)],
        seconds=0,
    )
    assert not report.finished and batch_counts[:1] == [1]
    assert os.path.exists(f"{out}/checkpoint/commits/0")


def test_live_run_stops_at_timeout(log, out):
    log.send(0, make_request_record())
    flow = log_records.build_record_log_flow(log.records, out)
    start = time.monotonic()
    run_flows([flow], live=True, seconds=2)

    assert 2 <= time.monotonic() - start < 30
    assert run_available_now(flow).count() == 1


def test_failing_flow_stops_other_flows(log, out):
    def fail_batch(batch_df, batch_id):
        raise OSError("made-up failure")

    log.send(0, make_request_record())
    healthy_flow = log_records.build_record_log_flow(log.records, f"{out}/healthy")
    failing_flow = sinks.foreach_batch_sink(
        log.records, f"{out}/broken", "append", fail_batch
    )
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        run_flows([healthy_flow, failing_flow], live=True)


def test_socket_lines_are_spooled_printed_and_counted(spark, log, monkeypatch, capsys):
    # Stub the socket source with a file stream to avoid opening a port.
    monkeypatch.setattr(log_monitor, "open_lines", lambda *args: log.stream)
    log.send(
        0,
        make_request_record("visitor.example"),
        make_request_record("visitor.example"),
    )
    counts = log_monitor.watch_log(spark, "socket://logs.example:5000", seconds=3)

    assert collect_sorted_rows(counts) == [("visitor.example", 2)]
    stdout = capsys.readouterr().out
    assert "2 rows (append mode)" in stdout
    assert "2 rows (update mode)" in stdout
    assert "ok_get_count" in stdout
